"""Whitening against numpy's own eigenvectors, on small made-up vectors with odd rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tripline.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, n int, component string"


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors, among them NULL, empty, too short, with NULL, NaN and infinite entries, and repeated rows."""
    draw = np.random.default_rng(2)
    rows = (draw.standard_normal((300, 12)) @ draw.standard_normal((12, 12))).tolist()
    rows += [rows[0]] * 20 + [None, [], [1.0] * 5, [None] + [1.0] * 11, [math.nan] * 12, [math.inf] + [0.0] * 11, [1e30] * 12]
    return spark.createDataFrame([(i, r, 1, "c") for i, r in enumerate(rows)], SCHEMA)


def test_whitened_vectors_and_measures(vectors):
    kept = {r.vec_id: r.embedding for r in vectors.where("vec_id < 320").collect()}
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in v] for v in kept.values()])
    n, mean = len(x), x.mean(axis=0)
    values, axes = np.linalg.eigh((x - mean).T @ (x - mean) / n)
    values, axes = values[::-1], axes[:, ::-1]
    want = (x - mean) @ axes / np.sqrt(values)
    got = np.zeros((n, 12))
    rows = whitening.whiten(vectors).collect()
    assert len(rows) == 12 * n
    for r in rows:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9) and r.identity_error < 1e-9
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-7)
    exact = {i: sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, x.sum(axis=0))) for i, row in zip(kept, x)}
    assert {r.vec_id: r.deviation for r in rows} == exact


def test_only_leading_components_are_returned(vectors):
    assert {r.component for r in whitening.whiten(vectors, 3).select("component").distinct().collect()} == {1, 2, 3}


def test_tables_without_variance_give_no_rows(vectors):
    for rows in (vectors.limit(0), vectors.where("vec_id = 5"), vectors.where("vec_id >= 300 AND vec_id < 320"), vectors.where("vec_id >= 324")):
        assert whitening.whiten(rows).count() == 0


@pytest.mark.parametrize("values", [[3.0] * 6, [5, 5, 5 - 1e-10, 2, 2, 1e-4], [1, 0, 0, 0], [7.0]])
def test_equal_and_close_eigenvalues_get_orthogonal_vectors(values):
    turn = np.linalg.qr(np.random.default_rng(4).standard_normal((len(values),) * 2))[0]
    matrix = turn @ np.diag(values) @ turn.T
    found, vectors = whitening.leading_eigenpairs((matrix + matrix.T) / 2, 32)
    assert np.allclose(found, [v for v in values if v > 0], atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12) and np.allclose(matrix @ vectors, vectors * found, atol=1e-12)


def test_counts_of_eigenvalues_above_a_shift():
    matrix = np.random.default_rng(6).standard_normal((20, 20))
    matrix += matrix.T
    for shift in (-9.0, -1.0, 0.0, 0.5, 4.0, 20.0):
        assert whitening.eigenvalues_above(matrix, shift) == (np.linalg.eigvalsh(matrix) > shift).sum()


def test_a_distance_too_large_for_a_long_is_null():
    axes = whitening.Axes(1 << 20, np.zeros(2, np.int64), *[None] * 3, 0.0)
    assert whitening._deviations(np.array([[3, 4], [1 << 12, 0], [1 << 11, 0]]), axes) == [25 << 40, None, 1 << 62]
