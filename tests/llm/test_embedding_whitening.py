"""Whitening against NumPy's eigenvectors of the whole covariance matrix."""

from __future__ import annotations

import math

import numpy as np
import pytest

from adpulse.llm.embedding_whitening import SHIFT, main_components, whiten


@pytest.mark.parametrize("eigenvalues", [
    np.linspace(1, 1.1, 64), np.exp(-np.arange(100) / 10), [5, 5, 5, 2, 2, 1], [9] + [0] * 63, [3] * 20, [0] * 12, [4]])
def test_components_of_any_spectrum(eigenvalues):
    width = len(eigenvalues)
    turn, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((width, width)))
    matrix = turn @ np.diag(np.array(eigenvalues, float)) @ turn.T
    found = main_components(lambda block: matrix @ block, width)
    expected = np.sort(eigenvalues)[::-1][:8]
    np.testing.assert_allclose(found.values, expected, atol=1e-11 * max(1, max(eigenvalues)))
    np.testing.assert_allclose(found.vectors.T @ found.vectors, np.eye(len(expected)), atol=1e-11)
    np.testing.assert_allclose(matrix @ found.vectors, found.vectors * found.values, atol=1e-11 * max(1, max(eigenvalues)))


def plain_whitening(rows):
    """``{(place in rows, component): (n, deviation, |whitened|, explained)}`` by NumPy."""
    sound = [(i, v) for i, v in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    width = max(len(v) for _, v in sound)
    x = np.array([[math.floor(1024 * c) + SHIFT for c in [*v, *[0.0] * (width - len(v))]] for _, v in sound])
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:8], vectors[:, ::-1][:, :8]
    whitened = np.abs(centred @ vectors / np.sqrt(values))
    deviations = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for row in x]
    return sorted((i, c + 1, n, deviations[at], round(whitened[at, c], 6), round(values[c] / (centred ** 2).sum() * n, 6))
                  for at, (i, _) in enumerate(sound) for c in range(len(values)))


def test_whitened_vectors(spark):
    random = np.random.default_rng(5)
    rows = [(i, [float(c) for c in np.float32(random.standard_normal(12) * np.arange(1, 13))]) for i in range(400)]
    rows += [(400, None), (401, [1.0, None] * 6), (402, [float("nan")] * 12), (403, [float("inf")] * 12),
             (404, [0.5]), (405, []), (7, rows[7][1]), (None, rows[8][1])]
    table = spark.createDataFrame([(i, v, i) for i, v in rows], "vec_id long, embedding array<float>, x long")
    found = whiten(table.repartition(5)).collect()
    assert {r["identity_error"] for r in found} == {found[0]["identity_error"]}
    assert found[0]["identity_error"] < 1e-9
    expected = sorted(plain_whitening([(-1 if i is None else i, v) for i, v in rows]))
    actual = sorted((-1 if r["vec_id"] is None else r["vec_id"], r["component"], r["n"], r["deviation"],
                     round(abs(r["whitened"]), 6), round(r["explained"], 6)) for r in found)
    assert len(actual) == len(expected)
    for a, e in zip(actual, expected):
        assert a[:4] == e[:4] and a[4:] == pytest.approx(e[4:], abs=3e-6)


def test_tables_without_variance(spark):
    schema = "vec_id long, embedding array<double>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, None), (2, [])], schema)).count() == 0
    same = whiten(spark.createDataFrame([(1, [1.0, 2.0])] * 3, schema)).collect()
    assert [(r["n"], r["deviation"], r["whitened"], r["explained"], r["identity_error"]) for r in same] == [
        (3, 0, None, 0.0, 0.0)] * 6
    # A squared distance that no long holds.
    far = whiten(spark.createDataFrame([(1, [1e7]), (2, [-1e7])], schema)).collect()
    assert [r["deviation"] for r in far] == [None, None] and abs(far[0]["whitened"]) == pytest.approx(1)
