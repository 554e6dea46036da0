"""Whitened vectors against numpy's eigenvectors, and odd rows. All vectors here are made up."""

import numpy as np
import pytest

from ferry.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, x string, size string, n int, component int"


@pytest.mark.parametrize("matrix", [np.diag([3.0, 3, 3, 1, 0, 0]), np.eye(5), np.zeros((4, 4)), np.array([[2.0]]), np.array([[2.0, 1], [1, 2]])])
def test_components_solve_the_eigenproblem(matrix):
    """Equal eigenvalues get orthogonal components."""
    values, vectors = whitening.leading_components(matrix, 4)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:4], atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_whitened_vectors_equal_numpy(spark):
    draw = np.random.default_rng(7)
    vectors = (draw.standard_normal((300, 6)) * [3, 2, 1, 0.5, 0.2, 0.1]).tolist()
    odd = [None, [], [1.0], [None, *vectors[0][1:]], [float("nan"), *vectors[0][1:]], [float("inf"), *vectors[0][1:]]]
    rows = [(i, v, "x", "x", 1, 1) for i, v in enumerate([*vectors, *vectors[:90], *odd])] + [(None, vectors[3], None, None, None, None)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    grid = np.floor(256 * np.array(vectors)).astype(np.int64)
    fitted = np.unique(grid, axis=0)
    n, sums, covariance = len(fitted), fitted.sum(axis=0), np.cov(fitted.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    assert len(found) == 4 * (len(vectors) + 91)
    signs = {}
    for r in found:
        x = grid[3 if r.vec_id is None else r.vec_id % 300]
        wanted = (x - sums / n) @ axes[:, -r.component] / np.sqrt(values[-r.component])
        assert abs(r.whitened) == pytest.approx(abs(wanted), abs=1e-9)
        if abs(wanted) > 1e-6:
            signs.setdefault(r.component, set()).add(np.sign(r.whitened * wanted))
        assert (r.n, r.deviation) == (n, int(((n * x - sums) ** 2).sum()))
        assert r.explained == pytest.approx(values[-r.component] / np.trace(covariance), rel=1e-9)
        assert r.identity_error < 1e-9
    assert all(len(s) == 1 for s in signs.values())


def test_huge_entries_and_tables_without_variance(spark):
    rows = [(i, v, "x", "x", 1, 1) for i, v in enumerate([[1.0, 2.0], [1.0, 2.0], [3e30, 1.0], [0.5, 0.5]])]
    table = spark.createDataFrame(rows, SCHEMA)
    found = whitening.whiten(table).collect()
    assert {r.vec_id for r in found} == {0, 1, 2, 3} and all(r.deviation is None for r in found)
    assert whitening.whiten(table.where("vec_id < 2")).count() == 0
    assert whitening.whiten(table.where("false")).count() == 0
