"""Session settings and shared-folder helpers."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution for skewed sellers, UTC as
# the session zone so instants print the same everywhere.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "pricelake",
                  conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder for job state and stored steps that all machines share: ``spark.checkpoint.dir``.

    A local session may do without the setting and uses its warehouse folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path and re.match(r"local(\[|$)", spark.sparkContext.master):
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_pricelake"
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a folder that the cluster shares")
    return path.rstrip("/")


def stored_version(spark: SparkSession, path: str) -> tuple | None:
    """Size, number of files and time of the last change of a stored table; ``None`` if there is none."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(place):
        return None
    content = files.getContentSummary(place)
    if not content.getFileCount():
        return None
    return content.getLength(), content.getFileCount(), files.getFileStatus(place).getModificationTime()


def new_shared_path(spark: SparkSession, label: str) -> str:
    """A fresh, never reused location under the shared folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a frame to a new Parquet folder under the shared folder and read it back.

    Cuts lineage so later stages and retries read stored rows instead of
    recomputing, and survives the loss of executors.
    """
    spark = df.sparkSession
    path = new_shared_path(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the jobs that run inside the block; the earlier ones return afterwards."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a configuration table to the driver after checking its size."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; it is configuration, not data")
    return rows
