import hashlib

import numpy as np
import pytest

from postmart.llm import centroids, whitening

SCHEMA = "vec_id long, embedding array<float>, cluster string"


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors: three clouds of six dimensions, copies among them."""
    rng = np.random.default_rng(3)
    rows = np.concatenate([rng.normal(middle, 0.2, (60, 6)) for middle in (-1, 0, 1)] + [np.full((5, 6), 0.25)])
    return rows.astype(np.float32)


def _table(spark, vectors):
    odd = [(900, None, "x"), (901, [], None), (902, [1.0] * 5, "x"), (903, [1.0] * 5 + [None], "x"),
           (904, [1.0] * 5 + [float("nan")], "x"), (905, [float("inf")] * 6, "x"), (906, [1e30] * 6, "x")]
    return spark.createDataFrame([(n, v.tolist(), "x") for n, v in enumerate(vectors)] + odd, SCHEMA).repartition(3)


def test_search_equals_comparing_all_centroids():
    rng = np.random.default_rng(5)
    for width in (1, 3, 64):
        vectors = rng.integers(-9, 9, (500, width))
        middles = np.concatenate([rng.integers(-9, 9, (20, width)), vectors[:5], vectors[:5]])  # ties and copies
        distances = ((vectors[:, None] - middles) ** 2).sum(axis=2)
        numbers, found = centroids.Search(middles).nearest(vectors)
        assert (numbers == distances.argmin(axis=1)).all() and (found == distances.min(axis=1)).all()


def test_clusters_equal_plain_k_means(spark, vectors):
    found = centroids.cluster(_table(spark, vectors), count=4, rounds=3, width=6).collect()
    points = np.floor(vectors.astype(np.float64) * 1024).astype(int)
    first = sorted(range(len(points)), key=lambda n: hashlib.sha256(f"3:{n}".encode()).hexdigest())[:4]
    middles = points[first]
    for _ in range(3):
        nearest = ((points[:, None] - middles) ** 2).sum(axis=2).argmin(axis=1)
        middles = np.array([points[nearest == k].sum(axis=0) // (nearest == k).sum() if (nearest == k).any() else middles[k]
                            for k in range(4)])
    distances = ((points[:, None] - middles) ** 2).sum(axis=2)
    nearest, least = distances.argmin(axis=1), distances.min(axis=1)
    expected = [(n, nearest[n], least[n], least[nearest == nearest[n]].sum(), least.sum(), middles[nearest[n]].tolist())
                for n in range(len(points))]
    assert sorted(map(tuple, found)) == expected


def test_few_vectors_make_few_clusters(spark, vectors):
    assert centroids.cluster(_table(spark, vectors[:0]), width=6).count() == 0
    few = centroids.cluster(_table(spark, vectors[:2]), width=6).collect()
    assert sorted((r.vec_id, r.distance) for r in few) == [(0, 0), (1, 0)]


def test_factor_and_rotation_give_eigenvectors():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(50, 9)) @ rng.normal(size=(9, 9))
    rows[:, 4] = rows[:, 2] - rows[:, 7]  # one dimension depends on others
    scatter = rows.T @ rows
    factor = whitening.pivoted_cholesky(scatter)
    assert factor.shape == (9, 8) and np.allclose(factor @ factor.T, scatter)
    columns = whitening.orthogonal_columns(factor)
    lengths = (columns ** 2).sum(axis=0)
    assert np.allclose(lengths, np.linalg.eigvalsh(scatter)[::-1][:8])
    assert np.allclose(scatter @ columns, columns * lengths)


def test_whitened_vectors_equal_an_eigen_decomposition(spark, vectors):
    found = whitening.whiten(_table(spark, vectors), components=4).orderBy("vec_id", "component").collect()
    points = np.floor(vectors.astype(np.float64) * 1024).astype(int)
    count, total = len(points), points.sum(axis=0)
    centred = points - total / count
    values, directions = np.linalg.eigh(centred.T @ centred / count)
    expected = centred @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.array([r.whitened for r in found]).reshape(count, 4)
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected)
    assert [r.deviation for r in found[::4]] == ((count * points - total) ** 2).sum(axis=1).tolist()
    assert np.allclose([r.explained for r in found[:4]], values[::-1][:4] / values.sum())
    assert {r.n for r in found} == {count} and 0 <= found[0].identity_error < 1e-12


def test_vectors_without_variance_have_no_components(spark, vectors):
    for few in (vectors[:0], vectors[:1], np.repeat(vectors[:1], 3, axis=0)):
        assert whitening.whiten(_table(spark, few).where("vec_id < 900")).count() == 0
    assert whitening.whiten(_table(spark, vectors[:3]).where("vec_id < 900")).count() == 3 * 2
