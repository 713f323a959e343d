"""Centroid clustering against plain rounds that measure every distance."""

import hashlib

import numpy as np
import pytest

from sensorcast.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_rounds(ids, vectors, k, rounds, seed=2):
    numbers = np.floor(256 * vectors.astype(np.float64)).astype(np.int64)
    centres = numbers[sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"{seed}:{ids[i]}".encode()).hexdigest())[:k]]
    for left in range(rounds, -1, -1):
        squared = ((numbers[:, None, :] - centres[None]) ** 2).sum(axis=2)
        nearest = squared.argmin(axis=1)
        if left:
            centres = np.array([numbers[nearest == j].sum(axis=0) // (nearest == j).sum() if (nearest == j).any() else c for j, c in enumerate(centres)])
    return nearest, squared.min(axis=1), centres


def made_up_vectors(n, d, seed):
    """Loose groups, exact copies and coarse values, so that distances tie and clusters run empty."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(12, d))[rng.integers(0, 12, n)] + 0.3 * rng.normal(size=(n, d))
    vectors[: n // 4] = np.round(vectors[: n // 4])
    vectors[n // 2: n // 2 + n // 8] = vectors[0]
    return vectors.astype(np.float32)


@pytest.mark.parametrize("n, k, block_rows, per_task", [(900, 12, 50, 2), (900, 12, 4096, 32), (300, 40, 17, 1), (5, 8, 4096, 32)])
def test_every_vector_lands_where_plain_rounds_put_it(spark, monkeypatch, n, k, block_rows, per_task):
    monkeypatch.setattr(centroids, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(centroids, "BLOCKS_PER_TASK", per_task)
    vectors = made_up_vectors(n, 6, n + k)
    ids = [int(i) * 3 for i in range(n)]
    unusable = [[float("nan")] * 6, [float("inf")] + [0.0] * 5, [None] * 6, [1.0] * 5, [], None, [1e30] * 6]
    rows = [(i, v.tolist(), "x") for i, v in zip(ids, vectors)] + [(10_000 + i, v, None) for i, v in enumerate(unusable)]
    got = {r["vec_id"]: r for r in centroids.cluster_vectors(spark.createDataFrame(rows, SCHEMA), k, 5, 6).collect()}
    nearest, squared, centres = plain_rounds(ids, vectors, k, 5)
    assert sorted(got) == ids
    for i, j, distance in zip(ids, nearest.tolist(), squared.tolist()):
        r = got[i]
        assert (r["cluster"], r["distance"]) == (j, distance)
        assert (r["cluster_inertia"], r["inertia"]) == (squared[nearest == j].sum(), squared.sum())
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centres[j].tolist())).encode()).hexdigest()


def test_only_vectors_with_an_expired_gap_are_measured_again():
    heaps = centroids.GapHeaps(2, np.empty(0, "<i4"), np.empty(0), np.empty(0, "<i4"))
    heaps.push(np.array([0, 0, 1, 1]), np.arange(4), np.array([5.0, 1.0, 2.0, 3.0]))
    again = centroids.GapHeaps(2, *heaps.arrays())
    assert again.pop_expired(np.array([0.5, 2.5])) == ([2], [1])
    assert again.pop_expired(np.array([5.0, 2.5])) == ([1, 0], [0, 0])
    assert [len(keys) for keys, _ in again.heaps] == [0, 1]


def test_repeated_rows_count_and_an_empty_table_has_no_clusters(spark):
    rows = [(1, [0.0, 0.0], "a")] * 3 + [(2, [1.0, 0.0], "b"), (None, [1.0, 0.1], None)]
    got = centroids.cluster_vectors(spark.createDataFrame(rows, SCHEMA), 2, 5, 2).collect()
    assert sorted((r["vec_id"] or 0) for r in got) == [0, 1, 1, 1, 2]
    assert centroids.cluster_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
