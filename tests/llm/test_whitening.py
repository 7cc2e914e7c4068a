"""Eigenvalues against numpy's, and whitening against a plain computation on small tables."""

import math

import numpy as np
import pytest

from taxitrace.llm.spectrum import count_above, leading_eigenpairs
from taxitrace.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, x string, component int"


def symmetric(values, seed=0):
    axes, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))
    matrix = axes * values @ axes.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize(
    "values",
    [[5, 3, 2, 1, 0.5], [3, 3, 3, 1], [7, 7 - 1e-9, 1, 0], [1, 0, 0, 0], [1e12, 1e4, 0], [2], list(np.linspace(1, 1.001, 30)), [4, 4, 2, 2, 2, 2]],
)
def test_leading_eigenpairs(values):
    matrix = symmetric(np.array(values, float))
    got, vectors = leading_eigenpairs(matrix, 4)
    scale = max(values)
    want = [v for v in sorted(values, reverse=True)[:4] if v > scale * 1e-11]
    assert np.allclose(got, want, rtol=0, atol=1e-11 * scale)
    assert np.allclose(vectors @ vectors.T, np.eye(len(got)), atol=1e-10)
    assert np.abs(matrix @ vectors.T - vectors.T * got).max() < 1e-10 * scale


def test_counts_above():
    matrix = symmetric(np.array([5.0, 3, -1, -4]))
    assert [count_above(matrix, x) for x in (-5, -2, 0, 4, 6)] == [4, 3, 2, 1, 0]
    assert count_above(np.zeros((3, 3)), 0) == 0 and count_above(np.array([[0.0, 1], [1, 0]]), 0) == 1


def test_whitened_vectors(spark):
    rng = np.random.default_rng(2)
    given = (rng.normal(size=(300, 6)) * [4, 3, 2, 1, 0.5, 0.1] / 8).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(given)] + [(i, given[0].tolist()) for i in range(300, 500)]
    odd = [(900, None), (901, []), (902, [1.0] * 5 + [None]), (903, [math.nan] * 6), (904, [math.inf] * 6), (905, [1.0] * 5), (906, [3e38] * 6)]
    table = spark.createDataFrame([(i, v, "x", 9) for i, v in rows + odd], SCHEMA).repartition(3)
    got = sorted(whiten(table).collect())
    x = np.floor(np.array([v for _, v in rows], np.float64) * 256)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1][:4], axes.T[::-1][:4]
    assert [(r.vec_id, r.component) for r in got] == [(i, c) for i, _ in rows for c in range(1, 5)]
    assert [r.deviation for r in got[::4]] == ((n * x - sums) ** 2).sum(1).astype(int).tolist() and {r.n for r in got} == {n}
    want = (x - sums / n) @ (axes / np.sqrt(values)[:, None]).T
    placed = np.array([r.whitened for r in got]).reshape(-1, 4)
    assert np.allclose(placed * np.sign((placed * want).sum(0)), want, atol=1e-9)
    assert np.allclose([r.explained for r in got[:4]], values / np.cov(fit.T, bias=True).trace())
    assert len({r.identity_error for r in got}) == 1 and got[0].identity_error < 1e-9


def test_tables_without_variance_give_no_rows(spark):
    for rows in ([], [(1, None, "", 0)], [(1, [1.0, 2.0], "", 0), (2, [1.0, 2.0], "", 0)]):
        assert whiten(spark.createDataFrame(rows, SCHEMA)).collect() == []
