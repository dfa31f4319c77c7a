"""Whitening against a plain eigendecomposition of the same vectors."""

import numpy as np
import pytest

from contrail.llm.eigen_slices import count_above, largest_eigenpairs
from contrail.llm.whitening import learn_whitening, whitened, whitened_components

SCHEMA = "vec_id long, vector array<long>, component string, whitened string"


def covariance_with(values: list[float], seed: int = 0) -> np.ndarray:
    basis, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return (basis * values) @ basis.T


@pytest.mark.parametrize("values", [
    [3.0], [2.0, 1.0], list(range(40, 0, -1)), [5.0] * 10 + [3.0] * 20 + [0.1] * 9,
    [7 + 1e-9 * k for k in range(20)] + [1.0] * 20, [10.0**-k for k in range(12)], [4.0, 3.0] + [0.0] * 30, [0.0] * 5,
])
def test_eigenpairs(values):
    matrix = covariance_with(values)
    found, vectors = largest_eigenpairs(matrix, 16)
    expected = np.sort(np.linalg.eigvalsh(matrix))[::-1][: len(found)]
    assert len(found) == min(16, sum(v > 1e-12 for v in values))
    assert np.allclose(found, expected, rtol=0, atol=1e-12 * max(values))
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)


def test_eigenvalues_are_counted_by_signs():
    values = np.array([9.0, 4.0, 4.0, 1.0, 0.0, -2.0])
    matrix = covariance_with(list(values))
    for bound in (-3, -1, 0.5, 2, 5, 10):
        assert count_above(matrix, bound) == (values > bound).sum()


def test_components_of_far_integer_vectors(spark):
    rng = np.random.default_rng(5)
    mixing = rng.standard_normal((20, 20))
    points = (np.floor(9 * rng.standard_normal((300, 20)) @ mixing) + 1_000_000).astype(int).tolist()
    vectors = points + points[:40]  # copies weigh nothing in the fit
    rows = [(i, v, "clash", "clash") for i, v in enumerate(vectors)]
    rows += [(900, None, "", ""), (901, [None, *points[0][1:]], "", ""), (902, [1, 2], "", ""), (903, [], "", "")]
    found = whitened_components(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert len(found) == 16 * len(vectors)

    fit = np.array(points, float)
    centred = fit - fit.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(fit))
    values, directions = values[::-1][:16], directions[:, ::-1][:, :16]
    expected = (np.array(vectors) - fit.mean(axis=0)) @ directions / np.sqrt(values)
    result = np.zeros((len(vectors), 16))
    sums = [sum(column) for column in zip(*points)]
    for r in found:
        result[r.vec_id, r.component - 1] = r.whitened
        assert r.n == 300 and r.identity_error < 1e-9
        assert r.deviation == sum((300 * x - s) ** 2 for x, s in zip(vectors[r.vec_id], sums))
        assert r.explained == pytest.approx(values[r.component - 1] / centred.var(axis=0).sum(), rel=1e-9)
    signs = np.sign((result * expected).sum(axis=0))
    assert np.allclose(result * signs, expected, atol=1e-7)


def test_vectors_of_doubles(spark):
    points = np.random.default_rng(2).standard_normal((200, 5)) * [5, 4, 3, 2, 1]
    frame = spark.createDataFrame([(v,) for v in [*points.tolist(), [float("nan")] * 5, [float("inf")] * 5]], "vector array<double>")
    learned = learn_whitening(frame)
    assert learned.count == 200
    good = frame.filter("forall(vector, c -> abs(c) < 1e9 and not isnan(c))")
    result = np.array([r[0] for r in good.select(whitened(learned)(good["vector"])).collect()])
    assert np.allclose(np.cov(result.T, bias=True), np.eye(5), atol=1e-9)


@pytest.mark.parametrize("rows", [[], [(1, None, "", "")], [(1, [5, 6], "", "")], [(1, [5, 6], "", ""), (2, [5, 6], "", "")]])
def test_nothing_varies(spark, rows):
    assert whitened_components(spark.createDataFrame(rows, SCHEMA)).collect() == []
