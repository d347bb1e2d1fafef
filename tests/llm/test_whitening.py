"""Whitening against numpy's eigenvectors, and odd vectors."""

import math

import numpy as np
import pytest

from statvault.llm import queries, whitening
from statvault.llm.eigen import leading_eigenpairs


@pytest.mark.parametrize("size", [1, 2, 5, 64, 300])
def test_leading_eigenpairs(size):
    rng = np.random.default_rng(size)
    square, thin = rng.normal(size=(size, size)), rng.normal(size=(size, 2))
    for matrix in (square @ square.T, thin @ thin.T, np.eye(size) * 3, np.zeros((size, size)),
                   np.diag(1 + 1e-3 * np.arange(size))):
        values, axes = leading_eigenpairs(lambda x, m=matrix: m @ x, size, 4)
        top = np.linalg.eigvalsh(matrix)[::-1][:4]
        scale = max(top[0], 1e-9)
        assert np.abs(values - top).max() < 1e-12 * scale * size
        assert np.abs(matrix @ axes - axes * values).max() < 1e-11 * scale
        assert np.abs(axes.T @ axes - np.eye(len(values))).max() < 1e-12


def test_whitened_embeddings(spark, sf001):
    found = {(r.vec_id, r.component): r for r in queries.whitened_embeddings(spark, sf001).collect()}
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding").collect()
    x = np.floor(256 * np.array([r.embedding for r in rows])).astype(int)
    distinct = np.unique(x, axis=0)
    n, mean = len(distinct), distinct.mean(axis=0)
    covariance = np.cov(distinct.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    assert len(found) == 4 * len(rows)
    for c in range(1, 5):
        expected = (x - mean) @ axes[:, -c] / np.sqrt(values[-c])
        got = np.array([found[r.vec_id, c].whitened for r in rows])
        assert min(np.abs(got - expected).max(), np.abs(got + expected).max()) < 1e-9
        one = found[rows[0].vec_id, c]
        assert one.n == n and one.explained == pytest.approx(values[-c] / np.trace(covariance), rel=1e-9)
        assert one.identity_error < 1e-9
        assert one.deviation == int(((n * x[0] - distinct.sum(axis=0))**2).sum())


def test_odd_vectors(spark):
    good = [[float(i % 5), i * i / 7, 0.25 * (i % 3)] for i in range(30)]
    odd = [None, [], [1.0, None, 2.0], [1.0, math.nan, 2.0], [math.inf, 0.0, 0.0], [1.0, 2.0]]
    rows = spark.createDataFrame([(i, v, "a", 1) for i, v in enumerate(good + good[:3] + odd)],
                                 "id int, v array<double>, block string, n int")
    found = whitening.whiten(rows, "id", "v").collect()
    assert {(r.id, r.component) for r in found} == {(i, c) for i in range(33) for c in (1, 2, 3)}
    assert {r.n for r in found} == {30}
    assert whitening.whiten(rows.where("id = 3"), "id", "v").count() == 0  # no variance
    assert whitening.whiten(rows.where("v is null"), "id", "v").count() == 0
    assert whitening.whiten(rows.where("id < 2"), "id", "v").count() == 2  # one line
    far = spark.createDataFrame([(i, [i * 1e13, 0.0]) for i in range(3)], "id int, v array<double>")
    assert [r.deviation for r in whitening.whiten(far, "id", "v").orderBy("id").collect()] == [None, 0, None]
