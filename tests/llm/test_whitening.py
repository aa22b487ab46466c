"""Whitening against plain numpy on small vectors, and its eigenvectors on matrices with equal eigenvalues.

All vectors are made up for these tests.
"""

from __future__ import annotations

import numpy as np
import pytest

from ledgerflow.llm import whitening

RNG = np.random.default_rng(7)
SCHEMA = "vec_id long, embedding array<float>, n string, x int"


def rotated(values: list[float]) -> tuple[np.ndarray, np.ndarray]:
    """A symmetric matrix with these eigenvalues, and its eigenvectors, in extended precision."""
    size = len(values)
    q = np.linalg.qr(RNG.normal(size=(size, size)))[0].astype(np.longdouble)
    for _ in range(4):
        q = q @ (3 * np.eye(size, dtype=np.longdouble) - q.T @ q) / 2
    a = q @ np.diag(np.array(values, np.longdouble)) @ q.T
    return (a + a.T) / 2, q


@pytest.mark.parametrize(
    "values", [[9.0, 5, 3, 1], [4.0, 4, 4, 1, 1], [7.0, 7 - 1e-9, 7 - 2e-9, 2], [1e6, 1, 1e-3, 1e-6], [3.0], [0.0, 0]]
)
def test_eigenvectors_have_more_than_double_precision(values):
    a, q = rotated(values)
    value, x = whitening.refined_eigenvectors(a)
    eps = np.finfo(np.longdouble).eps * 200
    assert np.abs(x.T @ x - np.eye(len(a))).max() < eps
    assert np.abs(a @ x - x * value).max() <= eps * max(values)
    assert np.abs(value - np.array(values, np.longdouble)).max() <= eps * max(values)
    if len(set(values)) == len(values):
        assert np.abs(np.abs((x * q).sum(axis=0)) - 1).max() < 1e-15


def test_rows_match_numpy(spark, scratch):
    vectors = (RNG.normal(size=(300, 6)) * [1, 2, 3, 4, 5, 6] + 50).astype(np.float32)
    rows = [(i, v.tolist(), "kept", 1) for i, v in enumerate(vectors)]
    odd = [None, [], [1.0, None, 2.0, 3.0, 4.0, 5.0], [float("nan")] * 6, [float("inf")] + [1.0] * 5, [1.0, 2.0]]
    rows += [(1000 + i, v, None, None) for i, v in enumerate(odd)] + [rows[0], (None, rows[1][1], "", 0)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = whitening.whiten_embeddings(table, f"{scratch}/fit", components=4).collect()

    x = np.floor(64 * vectors.astype(float)).astype(np.int64)
    fit = np.unique(x, axis=0)
    value, vector = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    value, vector = value[::-1], vector[:, ::-1]
    assert len(got) == 4 * 302 and {r.n for r in got} == {len(fit)}
    sums = fit.sum(axis=0)
    for r in got:
        k, row = r.component - 1, x[1 if r.vec_id is None else r.vec_id]
        assert int(r.deviation) == int(((len(fit) * row - sums) ** 2).sum())
        expected = (row - sums / len(fit)) @ vector[:, k] / np.sqrt(value[k])
        assert abs(abs(r.whitened) - abs(expected)) < 1e-9
        assert abs(r.explained - value[k] / value.sum()) < 1e-12
        assert r.identity_error < 1e-9


def test_sums_stay_exact_for_large_entries(spark):
    rows = [[2**40 + i, -(2**41) - 3 * i] for i in range(50)]
    found = whitening.moments(spark.createDataFrame([(r,) for r in rows], "x array<long>").repartition(3))
    assert found.n == 50 and found.sums == [sum(c) for c in zip(*rows, strict=True)]
    assert found.products == [[sum(r[i] * r[j] for r in rows) for j in range(2)] for i in range(2)]


@pytest.mark.parametrize("rows", [[], [(1, None, "", 1)], [(1, [1.0, 2.0], "", 1), (2, [1.0, 2.0], "", 1)]])
def test_nothing_to_scale_gives_no_rows(spark, scratch, rows):
    found = whitening.whiten_embeddings(spark.createDataFrame(rows, SCHEMA), f"{scratch}/fit")
    assert found.collect() == []
    assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
