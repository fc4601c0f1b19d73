"""Whitening against the dense eigenvalue solver, on easy and hard spectra."""

from __future__ import annotations

import numpy as np
import pytest

from logstats.llm import whitening

DRAW = np.random.default_rng(1)


def turned(values):
    """A matrix with these singular values."""
    left, right = (np.linalg.qr(DRAW.standard_normal((len(values), len(values))))[0] for _ in range(2))
    return left * np.asarray(values, float) @ right


@pytest.mark.parametrize("matrix", [
    np.array([[3.0]]), np.eye(20), turned(range(1, 25)), turned([1] * 12 + [0.5] * 12), turned(1 + 1e-9 * np.arange(24)),
    turned(10.0 ** -np.arange(0, 8, 0.25)), turned([5, 4, 3] + [0] * 17),
    # Pairs of values that agree to many digits although nothing separates them.
    np.linalg.cholesky(np.diag(np.abs(np.arange(-10, 11)) + 2.0) + np.diag(np.ones(20), 1) + np.diag(np.ones(20), -1)).T,
])
def test_solver(matrix):
    diagonal, above, right = whitening.bidiagonal(matrix)
    values = whitening.squared_singular_values(diagonal, above)
    want = np.linalg.svd(matrix, compute_uv=False)
    kept = int((want > 1e-12 * want[0]).sum())
    np.testing.assert_allclose(np.sqrt(values[:kept]), want[:kept], rtol=1e-7)
    found = right @ whitening.directions(diagonal, above, values[:kept])
    np.testing.assert_allclose(found.T @ found, np.eye(kept), atol=1e-12)
    away = matrix @ found / np.sqrt(values[:kept])
    np.testing.assert_allclose(away.T @ away, np.eye(kept), atol=1e-7)


def table(spark, vectors, parts=5):
    return spark.createDataFrame(list(enumerate(vectors)), "id long, vector array<long>").repartition(parts)


def test_rows_far_from_zero(spark, monkeypatch):
    monkeypatch.setattr(whitening, "_TRIANGLES_AT_ONCE", 2)
    x = (DRAW.standard_normal((300, 6)) @ DRAW.standard_normal((6, 6)) * 30).astype(int) + 1_000_000
    odd = [None, [1, None]]
    got = whitening.whitened_components(table(spark, x.tolist() + odd), 4).toPandas().sort_values(["component", "id"])
    assert len(got) == 300 * 4 and (got["n"] == 300).all()
    exact = [sum((300 * int(v) - int(s)) ** 2 for v, s in zip(row, x.sum(axis=0))) for row in x]
    assert [int(d) for d in got["deviation"][:300]] == exact
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 300)
    for component in range(1, 5):
        rows = got[got["component"] == component]
        want = centred @ vectors[:, -component] / np.sqrt(values[-component])
        np.testing.assert_allclose(np.abs(rows["whitened"]), np.abs(want), atol=1e-8)
        np.testing.assert_allclose(rows["explained"], values[-component] / values.sum(), rtol=1e-9)
    assert got["identity_error"].max() < 1e-9 and got["identity_error"].nunique() == 1


def test_huge_numbers_and_vectors_of_unequal_length(spark):
    big = 1 << 40
    got = whitening.whitened_components(table(spark, [[big], [-big, 0], [0, 0], []])).collect()
    assert {int(r["deviation"]) for r in got} == {(4 * big) ** 2, 0}
    assert sorted(round(r["whitened"], 9) for r in got) in ([-round(2**0.5, 9), 0, 0, round(2**0.5, 9)],)


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[4, 5]], [[4, 5]] * 3])
def test_nothing_varies(spark, vectors):
    assert whitening.whitened_components(table(spark, vectors)).count() == 0
