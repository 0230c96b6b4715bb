"""Whitening against NumPy's eigensolver, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from brewstat.llm.whitening import polar_factor, spectral_components, whiten


def spectra():
    rng = np.random.default_rng(5)
    for values in ([3.0], [2, 2, 2], [5, 1, 1, 1e-9, 0], np.geomspace(1, 1e-12, 30), np.r_[np.ones(20), 2 + np.zeros(20)],
                   rng.uniform(0, 1, 64), np.zeros(4), [4, 4 - 1e-9, 1]):
        q, _ = np.linalg.qr(rng.standard_normal((len(values), len(values))))
        a = q * np.asarray(values, dtype=float) @ q.T
        yield (a + a.T) / 2
    yield np.diag([1.0, 2, 3, 4])
    yield np.zeros((0, 0))


@pytest.mark.parametrize("a", list(spectra()))
def test_components_take_the_matrix_apart(a):
    values, vectors = spectral_components(a)
    size = np.abs(a).max(initial=0)
    assert np.allclose(values, np.linalg.eigvalsh(a)[::-1] if len(a) else [], atol=1e-13 * max(size, 1) * max(len(a), 1))
    assert np.allclose(vectors.T @ vectors, np.eye(len(a)), atol=1e-12)
    assert np.allclose(a @ vectors, vectors * values, atol=1e-12 * max(size, 1))


def test_polar_factor_is_the_sign_of_a_symmetric_matrix():
    values, q = np.linalg.eigh(np.cov(np.random.default_rng(2).standard_normal((9, 40))) - np.eye(9))
    assert np.allclose(polar_factor(q * values @ q.T), q * np.sign(values) @ q.T, atol=1e-13)


def test_whitened_vectors_are_uncorrelated(spark):
    rng = np.random.default_rng(1)
    x = (rng.standard_normal((500, 6)) @ rng.standard_normal((6, 6)) * 40).astype(int) + 1_000_000
    rows = [(i, [int(c) for c in v], "kept") for i, v in enumerate(x)]
    rows += [(900, None, "x"), (901, [1, None, 3, 4, 5, 6], "x"), (902, [1, 2], "x"), (903, [], "x")]
    table = spark.createDataFrame(rows, "id long, v array<long>, whitened string")
    white, model = whiten(table, "v", 4)
    assert white.columns == ["id", "v", "whitened"] and model.n == 500 and (model.sums == x.sum(axis=0)).all()
    got = {r.id: r.whitened for r in white.collect()}
    assert set(got) == set(range(500))
    w = np.array([got[i] for i in range(500)])
    assert np.allclose(np.cov(w.T, bias=True), np.eye(4), atol=1e-9)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs(w), np.abs(want), atol=1e-8)


def test_odd_tables_are_whitened_without_a_crash(spark):
    nothing = spark.createDataFrame([(1, None), (2, [float("nan")])], "id long, v array<double>")
    white, model = whiten(nothing, "v", 3)
    assert white.count() == 0 and model.n == 0
    same = spark.createDataFrame([(i, [2.5, 1.0 * (i % 2)]) for i in range(8)], "id long, v array<float>")
    white, _ = whiten(same, "v", 5)  # the first entry never varies
    assert sorted({tuple(round(abs(c), 9) for c in r.whitened) for r in white.collect()}) == [(1.0, 0.0)]
