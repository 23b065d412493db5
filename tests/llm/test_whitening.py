"""Whitened components, compared with an eigendecomposition of the covariance matrix."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from pricelake.llm.whitening import deviations, fixed_point, whitened_components

SCHEMA = "vec_id bigint, embedding array<float>, x string, n string"


def rows_of(spark, vectors):
    return spark.createDataFrame([(i, v, "x", None) for i, v in enumerate(vectors)], SCHEMA)


def whitened(rows: pd.DataFrame) -> np.ndarray:
    rows = rows.sort_values(["vec_id", "component"])
    return rows.whitened.to_numpy().reshape(-1, rows.component.max())


@pytest.mark.parametrize("width, wanted", [(3, 8), (20, 8), (20, 3)])
def test_equals_eigenvectors_of_the_covariance(spark, width, wanted):
    random = np.random.default_rng(width)
    vectors = random.standard_normal((200, width)) * np.geomspace(0.1, 3, width) + 0.5
    vectors[:, 1] = vectors[:, 0]  # one direction has no spread
    rows = whitened_components(rows_of(spark, vectors.tolist()), wanted).toPandas()
    x = np.floor(vectors.astype(np.float32).astype(float) * 1024) + 100_000
    centred = x - x.mean(axis=0)
    values, components = np.linalg.eigh(centred.T @ centred / len(x))
    keep = np.argsort(-values)[:min(wanted, width - 1)]
    expected = centred @ components[:, keep] / np.sqrt(values[keep])
    got = whitened(rows)
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-8)
    first = rows[rows.vec_id == 0].sort_values("component")
    assert np.allclose(first.explained, values[keep] / values.sum()) and rows.identity_error.max() < 1e-10
    assert first.deviation.iloc[0] == sum((200 * int(v) - int(s)) ** 2 for v, s in zip(x[0], x.sum(axis=0)))


def test_equal_variances_give_a_full_set(spark):
    corners = [[a, b, c] for a in (0.0, 1.0) for b in (0.0, 1.0) for c in (0.0, 1.0)]
    rows = whitened_components(rows_of(spark, corners)).toPandas()
    white = whitened(rows)
    assert white.shape == (8, 3) and np.allclose(white.T @ white / 8, np.eye(3)) and np.allclose(rows.explained, 1 / 3)


def test_unusable_vectors_are_left_out(spark):
    vectors = [None, [], [1.0, None], [math.nan, 1.0], [math.inf, 1.0], [1e30, 1.0], [1.0], [0.0, 1.0], [0.0, 1.0], [2.0, 3.0]]
    df = rows_of(spark, vectors)
    assert sorted(r["vec_id"] for r in fixed_point(df).collect()) == [7, 8, 9]
    rows = whitened_components(df).collect()
    assert len(rows) == 3 and rows[0]["n"] == 3
    assert whitened_components(df.where("vec_id in (7, 8)")).count() == 0  # equal vectors have no spread
    assert whitened_components(df.limit(0)).count() == 0
    assert whitened_components(df.selectExpr("cast(null as bigint) vec_id", "embedding")).where("vec_id is null").count() == 3


def test_deviations_stay_exact_beyond_doubles():
    x = np.array([[2 ** 20, 5], [2 ** 31, 0]])
    sums = [3, 1]
    exact = [sum((1001 * int(v) - s) ** 2 for v, s in zip(row, sums)) for row in x]
    assert deviations(x, 1001, sums) == [value if value < 2 ** 63 else None for value in exact]
