"""The star schema: fact_product and the product, seller, date and time dimensions.

Every mart is rebuilt in full from staging.  "One row per key" rules are
grouped aggregations over ordering structs, which Spark combines partially
on the map side, so a key that holds a large share of the rows does not land
whole in one task.  Date and time dimensions are derived from the distinct
keys only, after the shuffle has shrunk them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.operators import temporal
from pricelake.schemas import DATE_COLUMNS, DIM_PRODUCT_COLUMNS, FACT_COLUMNS, LOCAL_ZONE, TIME_COLUMNS

FACT_MEASURES = ("product_current_price", "product_old_price", "product_discount_amount",
                 "product_discount_percentage", "product_has_discount", "product_availability",
                 "product_count", "product_weight", "product_measuring_unit")


def fact_id(url, date_id, time_id, seller) -> F.Column:
    """MD5 of URL, date key, time key and seller concatenated without separators."""
    return F.md5(F.concat(url, date_id.cast("string"), time_id.cast("string"), seller))


def fact_product(staging: DataFrame) -> DataFrame:
    """One fact per (product URL, date key, time key, seller) with hashed keys and measures."""
    grain = ["product_url", "date_id", "time_id", "product_seller"]
    rows = staging.filter(F.col("product_url").isNotNull())
    picked = (rows.groupBy(*grain)
              .agg(F.min(F.struct(*[F.col(m) for m in FACT_MEASURES])).alias("m"))
              .select(*grain, "m.*"))
    return picked.select(
        fact_id(F.col("product_url"), F.col("date_id"), F.col("time_id"), F.col("product_seller")).alias("fact_id"),
        F.md5(F.col("product_url")).alias("product_sk"),
        F.md5(F.col("product_seller")).alias("seller_sk"),
        "date_id", "time_id", *FACT_MEASURES,
    ).select(*FACT_COLUMNS)


def dim_product(staging: DataFrame) -> DataFrame:
    """Latest attributes per product URL by (date key, time key), keyed by the URL's MD5."""
    attrs = [c for c in DIM_PRODUCT_COLUMNS if c not in ("product_sk", "product_url")]
    rows = staging.filter(F.col("product_url").isNotNull())
    latest = (rows.groupBy("product_url")
              .agg(F.max(F.struct("date_id", "time_id", *attrs)).alias("w"))
              .select("product_url", *[F.col(f"w.{a}").alias(a) for a in attrs]))
    return latest.withColumn("product_sk", F.md5(F.col("product_url"))).select(*DIM_PRODUCT_COLUMNS)


def dim_seller(staging: DataFrame, marketplace: tuple = ()) -> DataFrame:
    """One row per seller name with its MD5 key and marketplace flag."""
    rows = staging.filter(F.col("product_url").isNotNull())
    agg = rows.groupBy("product_seller").agg(
        F.max(F.col("product_is_marketplace_seller").cast("int")).alias("_mp"))
    flag = F.col("_mp") == 1
    if marketplace:
        flag = flag | F.lower(F.col("product_seller")).isin(*marketplace)
    return agg.select(F.md5(F.col("product_seller")).alias("seller_sk"), "product_seller",
                      flag.alias("product_is_marketplace_seller"))


def dim_date(fact: DataFrame, holidays: DataFrame | None, holiday_country: str | None = None) -> DataFrame:
    """One row per observed date key with its calendar and holiday columns."""
    keys = fact.select("date_id").distinct().filter(F.col("date_id").isNotNull())
    dated = keys.withColumn("date", temporal.date_of_id(F.col("date_id")))
    out = temporal.add_date_features(dated, holidays, "date", holiday_country)
    return out.select(*DATE_COLUMNS)


def dim_time(fact: DataFrame) -> DataFrame:
    """One row per observed time key with its clock columns and the local zone label."""
    keys = fact.select("time_id").distinct().filter(F.col("time_id").isNotNull())
    clocks = keys.withColumn("_clock", temporal.clock_of_id(F.col("time_id")))
    sql = temporal.time_columns_sql("_clock")
    sql["time_id"] = "time_id"
    return clocks.selectExpr(*[f"{sql[c]} AS {c}" for c in TIME_COLUMNS],
                             f"'{LOCAL_ZONE}' AS timestamp_timezone")


def time_spine(fact: DataFrame) -> DataFrame:
    """One ``date_day`` per date observed in the facts; gaps stay gaps."""
    return (fact.select("date_id").distinct().filter(F.col("date_id").isNotNull())
            .select(temporal.date_of_id(F.col("date_id")).alias("date_day")))


@dataclass
class Marts:
    staging: DataFrame
    fact: DataFrame
    product: DataFrame
    seller: DataFrame
    date: DataFrame
    time: DataFrame
    marketplace: tuple = ()
    days: DataFrame | None = None

    def spine(self) -> DataFrame:
        return time_spine(self.fact) if self.days is None else self.days


def build_marts(staging: DataFrame, holidays: DataFrame | None = None, marketplace: tuple = (),
                holiday_country: str | None = None) -> Marts:
    fact = fact_product(staging)
    return Marts(staging=staging, fact=fact, product=dim_product(staging),
                 seller=dim_seller(staging, marketplace),
                 date=dim_date(fact, holidays, holiday_country), time=dim_time(fact),
                 marketplace=marketplace)


def store_marts(marts: Marts, folder: str) -> Marts:
    """Write every mart under a new folder, facts partitioned by ``date_id``, and return the stored marts.

    The dimensions of dates and times derive from the stored facts.  Readers of an earlier build
    are not disturbed; the new one takes its place for all later jobs.
    """
    spark, stored = marts.fact.sparkSession, {}

    def store(name: str, df: DataFrame, *partitions: str) -> DataFrame:
        # Rows of one partition go together first; otherwise every task would write a file for each.
        rows = df.hint("rebalance", *partitions) if partitions else df
        rows.write.partitionBy(*partitions).parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}").select(df.columns)

    for name in ("fact", "product", "seller", "date", "time"):
        stored[name] = store(name, getattr(marts, name), *(["date_id"] if name == "fact" else []))
    stored["days"] = store("spine", marts.spine())
    return Marts(staging=marts.staging, marketplace=marts.marketplace, **stored)
