"""Whitened vectors against a dense eigendecomposition, and odd vectors.  Vectors are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest

from goldleaf.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string"


@pytest.mark.parametrize(
    "spectrum",
    [np.linspace(86, 44, 150), 1 / np.arange(1, 121) ** 1.5, np.array([3.0, 3, 1, 0, 0]), np.zeros(30), np.ones(1)],
)
def test_leading_directions_reach_double_precision(spectrum):
    size = len(spectrum)
    turn = np.linalg.qr(np.random.default_rng(5).standard_normal((size, size)))[0]
    matrix = (turn * spectrum) @ turn.T
    values, directions = whitening.leading_directions(lambda x: matrix @ x, size, 12)
    assert len(values) == min(size, 12)
    assert np.abs(values - np.sort(spectrum)[::-1][:12]).max() < 1e-12 * 86
    assert np.linalg.norm(matrix @ directions - directions * values, axis=0).max() < 1e-13 * 86
    assert np.abs(directions.T @ directions - np.eye(len(values))).max() < 1e-13


def test_whitened_vectors_match_a_dense_decomposition(spark):
    pick = np.random.default_rng(2)
    vectors = (pick.standard_normal((80, 6)) * [5, 4, 3, 2, 1, 0.5]).astype(np.float32).tolist()
    odd = [None, [], [1.0] * 5, [1.0, None, 1.0, 1.0, 1.0, 1.0], [math.nan] * 6, [math.inf] * 6, [3e38] * 6]
    rows = [(i, v, "x") for i, v in enumerate([*vectors, vectors[0], vectors[0], *odd])]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA), count=4, scale=64).collect()

    x = np.floor(64 * np.array(vectors + vectors[:1] * 2)).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = (fit * n - sums) / n
    covariance = centred.T @ centred / n
    values, directions = (a[..., ::-1] for a in np.linalg.eigh(covariance))
    expected = ((x * n - sums) / n) @ directions[:, :4] / np.sqrt(values[:4])
    assert len(found) == 82 * 4 and {r.n for r in found} == {n}
    got = np.zeros((82, 4))
    for r in found:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.deviation == int(((n * x[r.vec_id] - sums) ** 2).sum())
        assert abs(r.explained - values[r.component - 1] / np.trace(covariance)) < 1e-12
        assert r.identity_error < 1e-12
    got *= np.sign((got * expected).sum(axis=0))
    assert np.abs(got - expected).max() < 1e-10


@pytest.mark.parametrize("rows", [[], [(1, None, "x")], [(1, [2.0, 3.0], "x")], [(1, [2.0], "x"), (2, [2.0], "x")]])
def test_without_variance_there_are_no_components(spark, rows):
    whitened = whitening.whiten(spark.createDataFrame(rows, SCHEMA))
    assert whitened.collect() == []
    assert set(whitened.columns) == {"vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"}
