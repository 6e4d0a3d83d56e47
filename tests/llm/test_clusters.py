"""Clusters against a search that compares every vector with every centroid."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from velotrip.llm.centroid_clusters import CentroidSearch, cluster_vectors

VECTORS = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows: list[tuple], k: int, rounds: int, size: int) -> list[tuple]:
    """The same clustering in plain whole numbers, one vector at a time."""

    def usable(vector) -> bool:
        return vector is not None and len(vector) == size and all(x is not None and math.isfinite(x) for x in vector)

    known = [(i, [math.floor(64 * float(x)) for x in vector]) for i, vector in rows if usable(vector)]
    hashed = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), v) for i, v in known if i is not None)
    centroids = [v for _, v in hashed[:k]]

    def nearest(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, vector in known:
            members[nearest(vector)[1]].append(vector)
        centroids = [[sum(x) // len(own) for x in zip(*own)] if own else c for own, c in zip(members, centroids)]
    found = [(i, *nearest(vector)) for i, vector in known]
    inertia = [sum(d for _, d, n in found if n == c) for c in range(len(centroids))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return [(i, n, d, inertia[n], sum(inertia), digests[n]) for i, d, n in found]


def by_id(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=lambda row: (row[0] is None, row))


@pytest.fixture(scope="module")
def odd_vectors() -> list[tuple]:
    """Groups of equal and near vectors, ties, and vectors that don't count."""
    draw = np.random.default_rng(3)
    centres = draw.normal(0, 0.3, (6, 8))
    rows = [(i, (centres[i % 6] + draw.normal(0, 0.05, 8)).astype(np.float32).tolist()) for i in range(300)]
    rows += [(1000 + i, [0.25] * 8) for i in range(150)]  # a large group of copies
    rows += [(2000, [0.0] * 8), (2001, [-0.0] * 8), (2001, [-0.0] * 8), (None, [0.1] * 8)]
    rows += [(3000, None), (3001, []), (3002, [1.0] * 7), (3003, [1.0] * 9), (3004, [math.nan] + [0.0] * 7)]
    rows += [(3005, [math.inf] + [0.0] * 7), (3006, [None] + [0.0] * 7)]
    return rows


@pytest.mark.parametrize(("k", "rounds"), [(5, 3), (1, 1), (16, 0)])
def test_clusters_equal_plain_search(spark, odd_vectors, k, rounds):
    frame = spark.createDataFrame([(*row, "own column") for row in odd_vectors], VECTORS).repartition(4)
    found = cluster_vectors(frame, k, rounds, dimensions=8)
    assert by_id(found.collect()) == by_id(plain_clusters(odd_vectors, k, rounds, 8))


def test_fewer_vectors_than_clusters_and_none(spark, odd_vectors):
    frame = spark.createDataFrame([(*row, None) for row in odd_vectors], VECTORS)
    few = [(1, [0.5] * 8), (2, [0.75] * 8)]
    assert by_id(cluster_vectors(frame.where("vec_id < 0"), dimensions=8).collect()) == []
    assert cluster_vectors(frame.where("vec_id >= 3000"), dimensions=8).count() == 0
    found = cluster_vectors(spark.createDataFrame([(*row, None) for row in few], VECTORS), dimensions=8)
    assert by_id(found.collect()) == by_id(plain_clusters(few, 16, 3, 8))


@pytest.mark.parametrize("spread", [1, 40, 2**25])
def test_search_is_exact_with_ties(spread):
    draw = np.random.default_rng(spread)
    centroids = draw.integers(-spread, spread + 1, (60, 4))
    centroids[30:40] = centroids[:10]  # equal centroids: the first one counts
    vectors = np.concatenate([draw.integers(-spread, spread + 1, (500, 4)), centroids])
    distances = ((vectors[:, None, :] - centroids[None]) ** 2).sum(axis=2)
    numbers, best = CentroidSearch(centroids).nearest(vectors)
    assert (best == distances.min(axis=1)).all()
    assert (numbers == distances.argmin(axis=1)).all()
