"""Whitening against the plain covariance and a general eigenvalue routine."""

import math

import numpy as np
import pytest

from eventlake.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, n string"


def test_components_of_graded_and_dependent_dimensions():
    rng = np.random.default_rng(4)
    rows = rng.normal(size=(50, 6)) * [1e6, 1e3, 1, 1e-3, 1, 1]
    rows[:, 4] = rows[:, 2] - 2 * rows[:, 3]
    rows[:, 5] = 0
    values, units = whitening.principal_components(rows.T @ rows)
    assert len(values) == 4 and (np.diff(values) <= 0).all()
    assert units.T @ units == pytest.approx(np.eye(4), abs=1e-12)
    assert np.sqrt(values) == pytest.approx(np.linalg.svd(rows, compute_uv=False)[:4], rel=1e-9)


def test_rows_against_plain_covariance(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, (rng.normal(size=5) * [3, 2, 1, 1, .5]).tolist()) for i in range(40)]
    vectors += [(3, vectors[3][1]), (None, vectors[4][1]), (50, vectors[5][1])]
    odd = [(60, None), (61, [1.0, None, 0.0, 0.0, 0.0]), (62, [math.nan] * 5), (63, [math.inf, 0.0, 0.0, 0.0, 0.0])]
    table = spark.createDataFrame([(i, v, "a", "b") for i, v in vectors + odd], SCHEMA).repartition(3)
    found = whitening.whiten(spark, table, 3).collect()

    grid = lambda v: tuple(math.floor(64 * float(np.float32(c))) + 1000000 for c in v)
    fit = sorted({grid(v) for _, v in vectors})
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    away = np.array([[(n * a - s) / n for a, s in zip(x, sums)] for x in fit])
    values, units = np.linalg.eigh(away.T @ away / n)
    values, units = values[::-1], units[:, ::-1]
    assert len(found) == 3 * len(vectors) and {r.n for r in found} == {n}
    for r in found:
        x = grid(dict(vectors)[r.vec_id])
        k = r.component - 1
        want = np.array([(n * a - s) / n for a, s in zip(x, sums)]) @ units[:, k] / math.sqrt(values[k])
        assert abs(r.whitened) == pytest.approx(abs(want), rel=1e-8, abs=1e-9)
        assert r.deviation == sum((n * a - s) ** 2 for a, s in zip(x, sums))
        assert r.explained == pytest.approx(values[k] / values.sum()) and r.identity_error < 1e-10


def test_values_beyond_a_long(spark):
    rows = [(1, [3e38, 0.0]), (2, [1.0, 2.0]), (3, [1e6, 2.0]), (4, [2.0])]
    found = whitening.whiten(spark, spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {r.vec_id for r in found} == {1, 2, 3, 4} and {r.deviation for r in found} == {None}


def test_nothing_to_whiten(spark):
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, [])]):
        table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
        assert whitening.whiten(spark, table).collect() == []
