"""Whitening against a direct calculation, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from chargeflow.llm.whitening import fit_whitening, refined_axes, usable_vectors, whiten

SCHEMA = "vec_id long, embedding array<float>, n int, cell string, vector string"


def embeddings(spark, vectors):
    return spark.createDataFrame([(i, v, 7, "c", "v") for i, v in enumerate(vectors)], SCHEMA)


def matrix_with(values, seed=1):
    """A symmetric matrix with the given eigenvalues."""
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    whole = (turn.astype(np.longdouble) * np.array(values, np.longdouble)) @ turn.T.astype(np.longdouble)
    return (whole + whole.T) / 2


@pytest.mark.parametrize("values", [
    [10, 5, 3, 2, 1, 0.5], [4, 4, 4, 1, 1, 0], [3 + 1e-9, 3, 3 - 1e-9, 1, 1e-6, 1e-9], [1, 1, 1], [0, 0], [5]])
def test_refined_axes_are_exact_for_clustered_eigenvalues(values):
    a = matrix_with(values)
    found, axes = refined_axes(a)
    assert np.allclose(found, values, rtol=0, atol=1e-14 * max(values))
    assert np.abs(axes.T @ axes - np.eye(len(values))).max() < 1e-15 * 4
    # Each axis is an eigenvector: what the matrix adds in other directions is rounding.
    assert np.abs(a @ axes - axes * found).max() <= 4e-15 * max(*values, 1)


def test_close_eigenvalues_are_told_apart():
    """Vectors of eigenvalues that single precision cannot separate are right, not only their plane."""
    values = [2 + 1e-9, 2, 1, 0.5]
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(4, 4)))[0]
    axes = refined_axes(matrix_with(values))[1]
    assert np.abs(np.abs(np.sum(axes * turn, axis=0)) - 1).max() < 1e-9


def test_whitened_values(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 12)) * np.linspace(2, 0.1, 12)).astype(np.float32).tolist()
    odd = [None, [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [], [1.0, 2.0]]
    table = usable_vectors(embeddings(spark, vectors + odd + vectors[:1]))
    fitted = fit_whitening(table)
    rows = whiten(table, fitted).toPandas()
    x = np.floor(1024 * np.array(vectors + vectors[:1], np.float64)).astype(np.int64) + 100_000
    n, ids = len(x), [*range(300), 306]
    assert sorted(rows["vec_id"].unique()) == ids and len(rows) == 8 * n
    assert (rows["n"] == n).all() and (rows["identity_error"] < 1e-12).all()
    deviation = dict(zip(ids, ((n * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()))
    assert all(deviation[i] == d for i, d in zip(rows["vec_id"], rows["deviation"]))
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    for k in range(1, 9):
        own = rows[rows["component"] == k].sort_values("vec_id")
        want = (x - x.mean(axis=0)) @ axes[:, -k] / np.sqrt(values[-k])
        assert np.allclose(own["whitened"], want * np.sign(want[0] * own["whitened"].iloc[0]), atol=1e-8)
        assert np.allclose(own["explained"], values[-k] / values.sum())
    wide = rows.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(np.cov(wide.T, bias=True) - np.eye(8)).max() < 1e-9


@pytest.mark.parametrize("vectors,components", [([], 0), ([None], 0), ([[1.0, 2.0]], 0), ([[1.0, 2.0]] * 3, 0),
                                                ([[1.0, 5.0], [2.0, 5.0]], 1)])
def test_few_or_constant_vectors(spark, vectors, components):
    """Axes without variance are left out, so such tables give fewer components or none."""
    table = usable_vectors(embeddings(spark, vectors))
    assert whiten(table, fit_whitening(table)).count() == components * len(vectors)
