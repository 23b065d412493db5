"""Price history: changes between consecutive observations of a product at a seller."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def price_changes(obs: DataFrame) -> DataFrame:
    """One row per observation whose price differs from the previous one.

    ``obs`` holds (seller_slug, product_url, local_time, price).  Same-time observations collapse
    first (smallest price wins), in a partial aggregation.  Each day of a product is compared by
    itself; only the last price of each day is carried on to the next, so a product with very many
    observations is spread over as many tasks as it has days.
    """
    product = ["seller_slug", "product_url"]
    points = obs.groupBy(*product, "local_time").agg(F.min("price").alias("price")).withColumn("day", F.to_date("local_time"))
    earlier_days = Window.partitionBy(*product).orderBy("day")
    last_of_day = F.max_by(F.struct("price"), F.col("local_time"))
    days = points.groupBy(*product, "day").agg(last_of_day.alias("last")).select(
        *product, "day", F.lag("last").over(earlier_days).alias("carried"))
    within_day = Window.partitionBy(*product, "day").orderBy("local_time")
    before = F.coalesce(F.lag(F.struct("price")).over(within_day), F.col("carried"))
    changed = points.join(days, [*product, "day"]).withColumn("before", before).where(
        F.col("before").isNotNull() & ~F.col("price").eqNullSafe(F.col("before.price")))
    change = F.col("price") - F.col("previous_price")
    return changed.withColumn("previous_price", F.col("before.price")).select(
        *product, "local_time", "previous_price", "price", change.alias("change"),
        F.when(F.col("previous_price") != 0, change / F.col("previous_price") * 100).alias("pct_change"))


def lowest_before(obs: DataFrame, days: int = 30) -> DataFrame:
    """Add ``earlier`` and ``lowest_before``: number and lowest price of a product's observations in the ``days`` before.

    ``obs`` holds one row per (seller_slug, product_url, title, local_time) with a ``price``.  The span ends before
    the observation itself.  Whole days count by their lowest price; only the first and the last day of the span are
    looked at row by row, so a product with very many observations is spread over as many tasks as it has days."""
    product = ["seller_slug", "product_url", "title"]
    points = obs.withColumn("day", F.to_date("local_time"))
    by_day = Window.partitionBy(*product).orderBy(F.unix_date("day")).rangeBetween(1 - days, -1)
    between = points.groupBy(*product, "day").agg(F.min("price").alias("least"), F.count("*").alias("n")).select(
        *product, "day", F.min("least").over(by_day).alias("least"), F.coalesce(F.sum("n").over(by_day), F.lit(0)).alias("n"))
    # The span's first day is laid over its last one: what came later that day than this row did lies within the span.
    span = F.make_dt_interval(days=F.lit(days))
    first_day = points.select(*product, (F.col("local_time") + span).alias("local_time"), F.date_add("day", days).alias("day"),
                              F.col("price").alias("old")).join(between.select(*(F.col(c).alias(f"_{c}") for c in (*product, "day"))), [
                                  F.col("seller_slug") == F.col("_seller_slug"), F.col("product_url") == F.col("_product_url"),
                                  F.col("title").eqNullSafe(F.col("_title")), F.col("day") == F.col("_day")], "left_semi")
    rows = points.unionByName(first_day, allowMissingColumns=True)
    own = F.col("old").isNull()
    one_day = Window.partitionBy(*product, "day")
    before = one_day.orderBy("local_time", own.desc()).rowsBetween(Window.unboundedPreceding, -1)
    after = one_day.orderBy(F.desc("local_time"), own.asc()).rowsBetween(Window.unboundedPreceding, -1)
    seen = rows.withColumns({"_today": F.min("price").over(before), "_n_today": F.count("price").over(before),
                             "_first": F.min("old").over(after), "_n_first": F.count("old").over(after)}).where(own)
    same = [seen["seller_slug"] == between["seller_slug"], seen["product_url"] == between["product_url"],
            seen["title"].eqNullSafe(between["title"]), seen["day"] == between["day"]]
    return seen.join(between, same).select(
        *(seen[c] for c in obs.columns), (F.col("_n_today") + F.col("_n_first") + F.col("n")).alias("earlier"),
        F.least("_today", "_first", "least").alias("lowest_before"))
