"""Whitened vectors, compared with a dense eigendecomposition."""

import numpy as np
import pytest

from tidemark.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, label int, component string, whitened string, steps string"


def table(spark, rows):
    """The extra columns have the names of results."""
    return spark.createDataFrame([(i, v, 0, "c", "w", "s") for i, v in rows], SCHEMA)


def made_up_vectors(count, dimensions, seed=1):
    rng = np.random.default_rng(seed)
    mixed = rng.normal(size=(count, dimensions)) * np.linspace(3, 0.5, dimensions)
    return (mixed @ np.linalg.qr(rng.normal(size=(dimensions, dimensions)))[0] + 5).astype(np.float32)


@pytest.mark.parametrize("dimensions, components", [(40, 10), (6, 32)])
def test_matches_dense_decomposition(spark, dimensions, components):
    vectors = made_up_vectors(300, dimensions)
    odd = [None, [None] * dimensions, [float("nan")] * dimensions, [float("inf")] * dimensions, [1.0], []]
    rows = [*enumerate(vectors.tolist()), *((1000 + i, v) for i, v in enumerate(odd)), (0, vectors[5].tolist()), (None, vectors[6].tolist())]
    used = np.vstack([vectors, vectors[5:7]]).astype(float)
    out = whitening.whitened_components(table(spark, rows).repartition(3), components=components)
    assert out.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    found = out.toPandas()
    count, kept = len(used), min(components, dimensions)
    assert len(found) == count * kept and set(found.n) == {count} and found.identity_error.max() < 1e-9

    x = np.floor(64 * used).astype(np.int64)
    centred = (count * x - x.sum(0)) / count
    values, directions = np.linalg.eigh(centred.T @ centred / count)
    values, directions = values[::-1][:kept], directions[:, ::-1][:, :kept]
    white = centred @ directions / np.sqrt(values)
    exact = ((count * x - x.sum(0)) ** 2).sum(1)
    own = found[found.vec_id.between(1, 299)].sort_values(["vec_id", "component"])
    given = own.whitened.to_numpy().reshape(-1, kept)
    sign = np.sign((given * white[1:300]).sum(0))
    assert np.allclose(given, white[1:300] * sign, atol=1e-8)
    assert own.deviation.tolist() == np.repeat(exact[1:300], kept).tolist()
    assert np.allclose(own.explained.to_numpy()[:kept], values / np.trace(centred.T @ centred / count))


def test_large_entries_keep_exact_deviations(spark):
    # Made-up sizes: the second pair's squares exceed 64 bits.
    small = whitening.whitened_components(table(spark, [(1, [2.0**20, 0.0]), (2, [0.0, 0.0])])).collect()
    assert {r.deviation for r in small} == {2**52}
    large = whitening.whitened_components(table(spark, [(1, [2.0**36, 0.0]), (2, [0.0, 0.0])])).collect()
    assert {r.deviation for r in large} == {None} and len(large) == 2


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_no_variance_gives_no_rows(spark, rows):
    assert whitening.whitened_components(table(spark, rows)).count() == 0


@pytest.mark.parametrize("tail", [np.linspace(1, 0.1, 90), np.full(90, 1.0), np.zeros(90)])
def test_close_and_equal_eigenvalues(tail):
    values = np.concatenate([np.linspace(4, 1.0001, 10), tail])
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(100, 100)))[0]
    covariance = (turn * values) @ turn.T
    found, directions = whitening.leading_eigenvectors(lambda block: covariance @ block, 100, 10)
    assert np.allclose(found, values[:10], atol=1e-11)
    assert np.abs(covariance @ directions - directions * found).max() < 1e-10
