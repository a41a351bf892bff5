"""Whitening against the eigenvectors of a numerical library."""

import numpy as np
from pyspark.sql import functions as F

from airq.llm import whitening


def _frame(spark, vectors):
    return spark.createDataFrame([([int(v) for v in row],) for row in vectors], "x array<bigint>")


def _whitened(rows, fitted):
    found = rows.select(F.col("x"), whitening.applied(fitted)("x").alias("w")).select("x", "w.*").collect()
    return np.array([r.x for r in found], object), np.array([r.whitened for r in found]), [r.deviation for r in found]


def test_components_equal_numerical_ones(spark):
    chance = np.random.default_rng(1)
    vectors = np.unique(chance.integers(-50, 50, (300, 8)) * [9, 8, 7, 6, 5, 4, 3, 0] + 1_000_000, axis=0)
    rows = _frame(spark, vectors)
    fitted = whitening.fit(whitening.distinct_vectors(rows.union(rows)), 8, 5, 999_990)
    x, found, deviation = _whitened(rows, fitted)
    n, sums = len(vectors), vectors.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(vectors.T.astype(float), bias=True))
    wanted = (x - sums / n).astype(float) @ axes[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    assert fitted.rows == n and fitted.sums == sums.tolist()
    assert np.allclose(abs(found), abs(wanted), atol=1e-9)
    assert np.allclose(fitted.explained, values[::-1][:5] / values.sum())
    assert deviation == [int(((n * row - sums) ** 2).sum()) for row in x]
    assert whitening.identity_error(rows, fitted) < 1e-9


def test_equal_roots_and_directions_without_variance(spark):
    corners = [[a, b, 5] for a in (0, 10) for b in (0, 10)]
    rows = _frame(spark, corners)
    fitted = whitening.fit(rows, 3)
    assert len(fitted.axes) == 2 and np.allclose(fitted.explained, 0.5)
    assert whitening.identity_error(rows, fitted) < 1e-9
    one = whitening.fit(_frame(spark, [[1, 2]]), 2)
    assert one.rows == 1 and len(one.axes) == 0 and one.explained == []


def test_huge_entries_stay_exact(spark):
    vectors = [[1 << 50, -3], [-(1 << 49), 7], [12345, 1 << 45]]
    sums = whitening.moments(_frame(spark, vectors), 2)
    assert sums[1][2] == sum(a * b for a, b in vectors) and sums[1][1] == sum(a * a for a, _ in vectors) and sums[0] == [3, *map(sum, zip(*vectors))]
    fitted = whitening.fit(_frame(spark, vectors), 2)
    assert _whitened(_frame(spark, vectors), fitted)[2] == [None, None, None]  # beyond a long
    assert whitening.identity_error(_frame(spark, vectors), fitted) < 1e-6


def test_only_whole_finite_vectors_count(spark):
    rows = [[1.0, 2.0], None, [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [], [3.0], [1.0, 2.0]]
    frame = spark.createDataFrame([(row,) for row in rows], "v array<double>").where(whitening.usable(F.col("v")))
    assert sorted(r.v for r in frame.collect()) == [[1.0, 2.0], [1.0, 2.0], [3.0]]
    assert whitening.usual_length(frame) == 2 and whitening.usual_length(frame.limit(0)) == 0
    empty = whitening.fit(_frame(spark, []), 0)
    assert empty.rows == 0 and _whitened(_frame(spark, []), empty)[2] == []


def test_polynomial_of_a_known_matrix(spark):
    assert whitening.characteristic_polynomial(spark, [[7, 0, 0], [0, 7, 0], [0, 0, 3]]) == [-147, 91, -17, 1]
    assert [(root / 2**whitening.PLACES, times) for root, times in whitening.largest_roots([-147, 91, -17, 1], 3)] == [(7, 2), (3, 1)]
