"""Jobs that follow listings over time: staging by delivery day, price indices and claimed discounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.functions.text import strip_ws
from pricelake.operators import history, pricing, temporal
from pricelake.plans import silver
from pricelake.plans.context import ListingContext
from pricelake.session import materialize, new_shared_path, stored_version


def latest_of_day(rows: DataFrame, ties: tuple = (), carry: tuple = ()) -> DataFrame:
    """One row per delivery day, seller and dedup value; ``merged`` counts the input rows it stands for.

    ``rows`` have profile, local time, dedup value and prices.  The latest observation wins, then the smallest
    title, the lowest prices and the smallest ``ties``, nulls last; the choice is one partial aggregation.
    Columns in ``ties`` and ``carry`` come along."""
    day = F.regexp_extract("source_file", r"_(\d{8})_", 1)
    ranked = [-temporal.local_micros(F.col("local_time"))]
    for c in ("title", "cur_price", "old_price", *ties):
        ranked += [F.col(c).isNull(), F.col(c)]
    order = [c.alias(f"o{i}") for i, c in enumerate(ranked)]
    kept = ["local_time", "title", "cur_price", "old_price", *ties, *carry]
    picked = (rows.withColumns({"title": strip_ws("title"), "delivery_date": F.when(day != "", F.try_to_date(day, "yyyyMMdd"))})
              .where(F.col("dedup_value").isNotNull()).groupBy("delivery_date", "seller_slug", "dedup_value")
              .agg(F.min(F.struct(*order, *kept)).alias("w"), F.count("*").alias("merged")))
    return picked.select("delivery_date", "seller_slug", "dedup_value", "merged", *(f"w.{c}" for c in kept))


def delivered_listings(rows: DataFrame) -> DataFrame:
    """The staging rows of each delivery day: title, time and prices of the latest observation."""
    return latest_of_day(rows).select(
        "delivery_date", "seller_slug", "dedup_value", "title", "local_time", F.col("cur_price").alias("product_current_price"),
        F.col("old_price").alias("product_old_price"), "merged")


def newest_load(spark: SparkSession, table: str) -> int:
    """Number of the last load of the table, 0 before the first."""
    return spark.read.parquet(table).agg(F.max("load")).first()[0] if stored_version(spark, table) else 0


def load_days(delivered: DataFrame, table: str) -> None:
    """Add whole delivery days to the staging table at ``table``.

    Each load is a new folder, partitioned by day.  ``read_days`` takes a day from its newest load,
    so loading a day again replaces that day only, and nothing stored is touched."""
    load = newest_load(delivered.sparkSession, table) + 1
    delivered.write.partitionBy("delivery_date").parquet(f"{table}/load={load}")


def read_loads(spark: SparkSession, table: str, part: str, kind: str) -> DataFrame:
    """All loads of a table.  The partition column gets its type here: folder names alone don't tell it."""
    rows = spark.read.parquet(table)
    return rows.select(F.col(part).cast(kind), *(c for c in rows.columns if c != part))


def newest_rows(loads: DataFrame, part: str) -> DataFrame:
    """A table written in loads, with every value of the partition column ``part`` as last loaded."""
    newest = loads.groupBy(part).agg(F.max("load").alias("newest"))
    same = loads[part].eqNullSafe(newest[part]) & (loads["load"] == newest["newest"])
    return loads.join(newest, same, "left_semi").drop("load")


def read_days(spark: SparkSession, table: str) -> DataFrame:
    """The staging table: every delivery day as last loaded."""
    return newest_rows(read_loads(spark, table, "delivery_date", "date"), "delivery_date")


def daily_staging_load(spark: SparkSession, tables: str, table: str | None = None) -> DataFrame:
    """Load all seller files into the staging table by delivery day, and return the table."""
    table = table or new_shared_path(spark, "daily-staging")
    rows = pricing.add_price_features(ListingContext.of(spark, tables).keyed(conformed=False))
    load_days(delivered_listings(rows), table)
    return read_days(spark, table)


def price_index(prices: DataFrame) -> DataFrame:
    """Chained monthly index per category from (``category``, ``product``, ``month``, ``price``).

    A month's index is the one before times the geometric mean of price changes, over the
    products priced in both months; new and dropped products leave it alone."""
    monthly = prices.groupBy("category", "product", "month").agg(F.avg("price").alias("price"))
    by_month = Window.partitionBy("category").orderBy("month")
    months = monthly.select("category", "month").distinct().withColumn("previous", F.lag("month").over(by_month))
    by_product = Window.partitionBy("category", "product").orderBy("month")
    moved = monthly.withColumns({"last_month": F.lag("month").over(by_product), "last_price": F.lag("price").over(by_product)})
    ratio = F.when(F.col("last_month") == F.col("previous"), F.ln(F.col("price") / F.col("last_price")))
    steps = moved.join(months, ["category", "month"]).withColumn("ratio", ratio).groupBy("category", "month").agg(
        F.count("*").alias("products"), F.count("ratio").alias("matched"), F.coalesce(F.avg("ratio"), F.lit(0.0)).alias("step"))
    return steps.select("category", "month", "products", "matched", (100 * F.exp(F.sum("step").over(by_month))).alias("price_index"))


def category_price_index(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly price index per category over products observed in successive months."""
    ctx = ListingContext.of(spark, tables)
    rows = silver.keyed_rows(ctx.listings.distinct(), ctx.profiles, ctx.as_of, known_time="timed")
    rows = silver.enrich_rows(rows, ctx.registry, ctx.marketplace).withColumn("url", strip_ws("product_url"))
    priced = rows.where("url != '' and cur_price > 0 and timed")
    return price_index(priced.select(
        F.coalesce("category", F.lit("unknown")).alias("category"), F.struct("seller_slug", "url", strip_ws("title").alias("title")).alias("product"),
        F.trunc("local_time", "month").alias("month"), F.col("cur_price").alias("price")))


def real_discounts(spark: SparkSession, tables: str, days: int = 30) -> DataFrame:
    """Every claimed discount beside the lowest price that the seller charged for the product in the ``days`` before.

    Rows without an address, a price or a readable scrape time are left out.  Rows of the same moment are one
    observation: the lowest price, with the highest old price beside it."""
    ctx = ListingContext.of(spark, tables)
    rows = pricing.add_price_features(silver.keyed_rows(ctx.portions, ctx.profiles, ctx.as_of, known_time="timed"))
    rows = rows.withColumns({"product_url": strip_ws("product_url"), "title": strip_ws("title")})
    # As part of the aggregate, not as a filter before it, the condition reads each time and price once.
    best = F.min(F.when(F.expr("timed and cur_price > 0"),
                        F.struct("cur_price", F.col("old_price").isNull(), -F.col("old_price"), "old_price")))
    seen = (rows.where("product_url != ''")
            .groupBy("seller_slug", "product_url", "title", "local_time").agg(best.alias("best")).where("best is not null")
            .select("seller_slug", "product_url", "title", "local_time", F.col("best.cur_price").alias("price"), "best.old_price"))
    seen = materialize(seen, "observations")
    current, old, low = F.col("price"), F.col("old_price"), F.col("lowest_before")
    return history.lowest_before(seen, days).where(old > current).select(
        "seller_slug", "product_url", "title", "local_time", current.alias("product_current_price"), old.alias("product_old_price"),
        ((old - current) / old * 100).alias("claimed_pct"), "earlier", "lowest_before", ((low - current) / low * 100).alias("real_pct"))
