"""Crawl frontier state: merging runs into one row per URL and the pending work list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.session import stored_version

DONE = "done"


def merge_crawl_state(runs: DataFrame) -> DataFrame:
    """One state row per URL (as written) from rows applied in (run_id, updated_at) order.

    Site and discovery time come from the earliest row; status is the latest
    non-null one, except that a URL once done stays done; updated_at is the
    latest non-null value; attempts the maximum; last_run the greatest run.
    All rules are aggregates over ordering structs, combined partially before
    the shuffle, so a URL seen in every run costs one row per map task.
    """
    order = [F.col("run_id"), F.col("updated_at")]
    agg = runs.groupBy("url").agg(
        F.min(F.struct(*order, F.col("site"), F.col("discovered_at"))).alias("first"),
        F.max(F.when(F.col("status").isNotNull(), F.struct(*order, F.col("status")))).alias("last_status"),
        F.max(F.when(F.col("updated_at").isNotNull(), F.struct(*order))).alias("last_update"),
        F.max(F.col("status") == DONE).alias("ever_done"),
        F.max("attempts").alias("attempts"),
        F.max("run_id").alias("last_run"))
    status = F.when(F.coalesce(F.col("ever_done"), F.lit(False)), F.lit(DONE)).otherwise(F.col("last_status.status"))
    return agg.select("url", F.col("first.site").alias("site"), status.alias("status"),
                      F.col("first.discovered_at").alias("discovered_at"),
                      F.col("last_update.updated_at").alias("updated_at"),
                      F.col("attempts").cast("int").alias("attempts"), "last_run")


def upsert_state(state: DataFrame, runs: DataFrame) -> DataFrame:
    """Merge new crawl runs into a stored state table by URL; the result replaces the old version."""
    as_rows = state.select("url", "site", "status", "discovered_at", "updated_at", "attempts",
                           F.col("last_run").alias("run_id"))
    return merge_crawl_state(as_rows.unionByName(runs.select(*as_rows.columns)))


def store_state(runs: DataFrame, path: str) -> DataFrame:
    """Merge crawl runs into the newest version of the state table at ``path``, as its next version."""
    spark, version, state = runs.sparkSession, 0, merge_crawl_state(runs)
    if stored_version(spark, path):
        stored = spark.read.parquet(path)
        version = stored.agg(F.max("version")).first()[0]
        state = upsert_state(stored.where(F.col("version") == version), runs)
    state.write.parquet(f"{path}/version={version + 1}")
    return spark.read.parquet(f"{path}/version={version + 1}")


def pending_counts(state: DataFrame) -> DataFrame:
    """Merged URLs per site and status (null as 'unknown')."""
    return state.groupBy("site", F.coalesce(F.col("status"), F.lit("unknown")).alias("status")).agg(
        F.count(F.lit(1)).alias("urls"))
