"""Exact polynomials, roots and components against numpy, and whitening of small made-up vectors."""

import numpy as np

from tripkit.llm import embedding_whitening
from tripkit.llm.characteristic import characteristic_polynomial, eigenvectors, largest_roots

VECTORS = "vec_id long, embedding array<double>, component int, steps string"


def test_polynomial_of_a_matrix_without_full_rank():
    draw = np.random.default_rng(1)
    rows = draw.integers(-9, 9, (3, 6))
    matrix = (rows.T @ rows).tolist()
    polynomial = characteristic_polynomial(matrix)
    assert polynomial[:3] == [0, 0, 0] and polynomial[6] == 1 and polynomial[5] == -sum(matrix[i][i] for i in range(6))
    roots = [r / 2**64 for r in largest_roots(polynomial, 9, 64)]
    assert np.allclose(roots, np.linalg.eigvalsh(matrix)[:2:-1], rtol=1e-12)


def test_repeated_roots_get_vectors_at_right_angles():
    matrix = [[9 if i == j == 0 else 5 * (i == j) for j in range(5)] for i in range(5)]
    roots = largest_roots(characteristic_polynomial(matrix), 5, 64)
    vectors = eigenvectors(matrix, roots, 64)
    assert [r >> 64 for r in roots] == [9, 5, 5, 5, 5]
    assert np.allclose(vectors @ vectors.T, np.eye(5), atol=1e-15)


def whitened(spark, vectors):
    rows = [(i, v, 1, "x") for i, v in enumerate(vectors)]
    return embedding_whitening.whiten(spark.createDataFrame(rows, VECTORS), ["vec_id", "steps"]).collect()


def test_whitening_equals_numpy(spark):
    draw = np.random.default_rng(2)
    good = (draw.normal(size=(400, 20)) * np.linspace(0.2, 3, 20)).tolist()
    odd = [None, [], [float("nan")] * 20, [float("inf")] + [0.0] * 19, [None] + [0.0] * 19, [1.0] * 3, [2.0**41] * 20]
    found = whitened(spark, good + good[:30] + odd)
    steps = np.floor(64 * np.array(good)).astype(int)
    n, total = len(steps), steps.sum(axis=0)
    variance, axes = np.linalg.eigh(np.cov(steps.T, bias=True))
    variance, axes = variance[::-1][:16], axes[:, ::-1][:, :16]
    expected = (steps - total / n) @ axes / np.sqrt(variance)
    values = np.full((430, 16), np.nan)
    for r in found:
        values[r.row.vec_id, r.component - 1] = r.whitened
        assert r.n == n and r.deviation == ((n * steps[r.row.vec_id % 400] - total) ** 2).sum()
        assert abs(r.explained / (variance[r.component - 1] / np.cov(steps.T, bias=True).trace()) - 1) < 1e-12
        assert r.identity_error < 1e-12
    signs = np.sign((values[:400] * expected).sum(axis=0))
    assert np.allclose(values * signs, np.concatenate([expected, expected[:30]]), atol=1e-9)


def test_very_large_entries_stay_exact(spark):
    found = whitened(spark, [[2.0**39, 1.0], [-(2.0**39), 2.0], [0.0, 4.0]])
    assert {r.component for r in found} == {1, 2} and len(found) == 6
    assert all(r.deviation is None or r.deviation < 2**63 for r in found)
    assert max(r.identity_error for r in found) < 1e-9


def test_vectors_without_variance_give_no_rows(spark):
    assert whitened(spark, [[1.0, 2.0]] * 5) == [] == whitened(spark, []) == whitened(spark, [None])
