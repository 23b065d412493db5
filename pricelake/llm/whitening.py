"""Whitened principal components of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors X (one per row, spread over the cluster) are reduced to a small bidiagonal
matrix B with X V = U B.  A step needs the products Xv and X'u; a task makes both of each of its
rows, so one pass over the table is one step, and only vectors as long as an embedding travel.

A left vector u has one entry per row, but it always is X a for some short a.  The driver keeps a
and X'u in its place.  They give the inner products of all left vectors, so both sides are
reorthogonalised in full against all earlier vectors.  The SVD of B yields the components as soon as
their residuals vanish, at the latest after as many steps as the vectors have entries.

Entries are read in fixed point (``fixed_point``), which makes sums and deviations exact.

Defined results: vectors that are null, empty, or hold null, non-finite or enormous entries are
dropped, and so are vectors of another length than most (ties: the longer ones).  Repeated rows
count as often as they occur.  Directions without any spread give no component, so a table of equal
vectors, or an empty one, gives no rows.  A deviation too large for 64 bits is null.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.vector_sums import total
from pricelake.session import materialize

SCALE, SHIFT = 1024, 100_000
NO_SPREAD = 1e-11  # singular values below this share of the largest one are rounding errors
CONVERGED = 1e-14  # residual of a component, as a share of the largest singular value


class Fit(NamedTuple):
    """Number of vectors, exact sums per dimension, components as columns, and their variances."""
    count: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, rows: np.ndarray) -> np.ndarray:
        return rows - np.array([s / self.count for s in self.sums])

    def whiten(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ self.components / np.sqrt(self.variances)


def fixed_point(embeddings: DataFrame, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """(``id_column``, ``x``): entries in steps of 1 / ``SCALE``, shifted by ``SHIFT``; unusable vectors are left out."""
    usable = F.forall(column, lambda c: F.coalesce(F.abs(c.cast("double")) < 2.0 ** 40, F.lit(False)))  # NaN is larger
    x = F.transform(column, lambda c: F.floor(c.cast("double") * SCALE) + SHIFT)
    rows = embeddings.where(F.coalesce(usable, F.lit(False)) & (F.size(column) > 0)).select(id_column, x.alias("x"))
    length = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("x") == (length["length"] if length else 0))


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The column ``x`` as one row per vector."""
    return batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def bidiagonalise(rows: DataFrame, mean: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Leading right singular vectors (columns) and singular values of the centred rows."""
    width = len(mean)
    random = np.random.default_rng(0)
    right, left, images = (np.zeros((width, 0)) for _ in range(3))  # v, a with u = X a, and X'u
    alphas, betas = [], []

    def both_products(a: np.ndarray) -> np.ndarray:
        def partial(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            out = np.zeros(width)
            for batch in batches:
                x = matrix(batch) - mean
                out += (x @ a) @ x
            return out
        return total(rows, partial, width)

    def next_right(v: np.ndarray) -> tuple[np.ndarray, float]:
        for _ in range(2):
            v = v - right @ (right.T @ v)
        return v, float(np.linalg.norm(v))

    v, size = next_right(random.standard_normal(width))
    while True:
        right = np.column_stack([right, v / size])
        a = right[:, -1] - (left[:, -1] * betas[-1] if betas else 0)
        image = both_products(a)
        for _ in range(2):
            overlap = left.T @ image
            a, image = a - left @ overlap, image - images @ overlap
        alpha = float(np.sqrt(max(a @ image, 0)))
        largest = max([alpha, *alphas])
        spread = alpha > NO_SPREAD * largest
        alphas.append(alpha if spread else 0.0)
        left = np.column_stack([left, a / alpha if spread else 0 * a])
        images = np.column_stack([images, image / alpha if spread else 0 * a])
        small = np.diag(alphas) + np.diag(betas, 1)
        u, values, vt = np.linalg.svd(small)
        if len(alphas) == width:
            break
        v, beta = next_right(images[:, -1] - alphas[-1] * right[:, -1])
        if beta > NO_SPREAD * largest:
            size = beta
            if len(values) > wanted and np.all(beta * np.abs(u[-1, :wanted]) < CONVERGED * values[0]):
                break
        else:  # this part of the space is used up: go on in what is left of it
            beta = 0.0
            v, size = next_right(random.standard_normal(width))
        betas.append(beta)
    keep = min(wanted, int(np.sum(values > NO_SPREAD * values[0])))
    return right @ vt[:keep].T, values[:keep]


def fit(rows: DataFrame, wanted: int = 8) -> Fit | None:
    """Components of the vectors in ``x``; ``None`` if there are no rows or all are equal."""
    sums = rows.select(F.posexplode("x")).groupBy("pos").agg(
        F.sum(F.col("col").cast("decimal(20,0)")).alias("total"), F.count("*").alias("n")).orderBy("pos").collect()
    if not sums:
        return None
    count, exact = sums[0]["n"], [int(r["total"]) for r in sums]
    mean = np.array([s / count for s in exact])

    def squares(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return np.array([sum(float(np.sum((matrix(b) - mean) ** 2)) for b in batches)])

    spread = total(rows, squares, 1)[0] / count
    if not spread > 0:
        return None
    components, values = bidiagonalise(rows, mean, wanted)
    return Fit(count, exact, components, values ** 2 / count, spread)


def identity_error(rows: DataFrame, model: Fit) -> float:
    """Largest difference between the covariance of the whitened rows and the identity."""
    k = len(model.variances)

    def products(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        out = np.zeros((k + 1, k))
        for batch in batches:
            white = model.whiten(matrix(batch))
            out += np.vstack([white.T @ white, white.sum(axis=0)])
        return out.ravel()

    sums = total(rows, products, (k + 1) * k).reshape(k + 1, k) / model.count
    return float(np.abs(sums[:k] - np.outer(sums[k], sums[k]) - np.eye(k)).max())


def deviations(x: np.ndarray, count: int, sums: list[int]) -> list[int | None]:
    """Sum over the dimensions of (count * x - sum) ** 2, exactly."""
    largest = float(np.abs(count * x.astype(float) - np.array(sums, float)).max(initial=0))
    if largest ** 2 * x.shape[1] < 2 ** 62:
        return ((count * x - np.array(sums, np.int64)) ** 2).sum(axis=1).tolist()
    exact = ((count * x.astype(object) - np.array(sums, object)) ** 2).sum(axis=1)
    return [value if value < 2 ** 63 else None for value in exact]


def whitened_components(embeddings: DataFrame, wanted: int = 8, id_column: str = "vec_id",
                        column: str = "embedding") -> DataFrame:
    """One row per usable vector and component: its whitened coordinate, with the figures of the fit."""
    rows = materialize(fixed_point(embeddings, id_column, column), "fixed-point-vectors")
    model = fit(rows, wanted)
    error = identity_error(rows, model) if model else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if model else ():
            x, k = matrix(batch), len(model.variances)
            each = np.repeat(np.arange(len(x)), k)
            n = len(each)
            yield pa.RecordBatch.from_arrays([
                batch[id_column].take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(n, model.count)), pa.array(deviations(x, model.count, model.sums), pa.int64()).take(pa.array(each)),
                pa.array(model.whiten(x).ravel()), pa.array(np.tile(model.variances / model.total_variance, len(x))),
                pa.array(np.full(n, error))],
                [id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = rows.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(project, f"`{id_column}` {kind}, component int, n bigint, deviation bigint, whitened double, "
                                    "explained double, identity_error double")


def whitening_report(spark: SparkSession, tables: str) -> DataFrame:
    """The eight leading whitened components of every vector of ``embeddings``."""
    return whitened_components(spark.read.parquet(f"{tables}/embeddings.parquet"))
