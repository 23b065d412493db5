"""Sums of per-task vectors: each task adds up its own rows, Spark adds up the tasks' sums."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def total(rows: DataFrame, partial: Callable[[Iterator[pa.RecordBatch]], np.ndarray | None], width: int) -> np.ndarray:
    """Sum over all tasks of the ``width`` numbers that ``partial`` makes of a task's batches (``None``: nothing).

    Only ``width`` numbers reach the driver, however many tasks there are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = partial(batches)
        if values is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(width, dtype=np.int32)), pa.array(values, pa.float64())],
                                             ["position", "value"])

    sums = rows.mapInArrow(run, "position int, value double").groupBy("position").agg(F.sum("value").alias("value"))
    out = np.zeros(width)
    for position, value in sums.collect():
        out[position] = value
    return out
