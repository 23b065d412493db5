"""Access to the stored input tables, one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "listings",
    "listing_messages",
    "fetched_docs",
    "prediction_cache",
    "crawl_frontier",
    "seller_profiles",
    "taxonomy_rules",
    "holiday_payloads",
    "catalog_responses",
    "payload_fields",
    "shop_products",
    "brand_names",
    "category_keywords",
    "page_states",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A table stored as a few large unsplittable files scans in a few tasks,
    which serialises the per-row cleaning work.  Such scans are redistributed
    round-robin; scans that are already wide are left alone, so large inputs
    pay no extra shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
