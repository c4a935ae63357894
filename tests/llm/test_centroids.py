"""Clusters against plain loops over whole numbers."""

import hashlib
from collections import Counter
from math import floor, inf, isfinite, nan

import numpy as np
import pytest

from lakegate.llm import centroids


def by_hand(rows, k, rounds, size, seed):
    kept = [(i, [floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and isfinite(x) for x in v)]
    kept.sort(key=lambda r: (hashlib.sha256(f"{seed}:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    middle = [v for _, v in kept[:k]]

    def place(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(middle))

    for _ in range(rounds):
        members = [[] for _ in middle]
        for _, v in kept:
            members[place(v)[1]].append(v)
        middle = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, middle)]
    near = [(i, *place(v)[::-1]) for i, v in kept]
    inertia = Counter()
    for _, cluster, distance in near:
        inertia[cluster] += distance
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in middle]
    return Counter((i, c, d, inertia[c], inertia.total(), digest[c]) for i, c, d in near)


def random_rows(n, size):
    random = np.random.default_rng(7)
    around = random.normal(size=(12, size))
    vectors = (around[random.integers(0, 12, n)] + random.normal(scale=0.2, size=(n, size))).astype(np.float32)
    return [(k, v) for k, v in enumerate(vectors.tolist())]


@pytest.mark.parametrize("n", [900, 25, 0])
def test_clusters_equal_plain_loops(spark, tmp_path, n):
    rows = random_rows(n, 64)
    if n:
        rows += [(1, rows[0][1]), (1, rows[0][1]), (None, rows[2][1]), (None, None), (5000, []), (5001, [1.0] * 63),
                 (5002, [nan] + [0.0] * 63), (5003, [inf] + [0.0] * 63), (5004, [None] + [0.0] * 63), (5005, [0.0] * 64)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr(
        "*", "1 id", "2 cluster", "3 far", "4 vector").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = Counter(map(tuple, centroids.cluster_embeddings(spark, str(tmp_path)).collect()))
    assert got == (by_hand(rows, 40, 5, 64, "2") if n else Counter())


def test_bounds_drop_only_centroids_that_are_farther():
    vectors = np.array([v for _, v in random_rows(500, 16)])
    vectors = np.floor(vectors * 256).astype(np.int64)
    middle = vectors[:30]
    pivots = centroids.spread_out(middle, 8)
    far, middle_far = (np.sqrt(centroids.squared(x, pivots)) for x in (vectors, middle))
    cluster, distance, compared = centroids.nearest(vectors, far, middle, middle_far)
    every = centroids.squared(vectors, middle)
    assert (cluster == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert compared < every.size / 2


def test_huge_components_are_bounded(spark):
    rows = [(1, [3e38, 0.0]), (2, [-3e38, 0.0]), (3, [0.0, 0.0])]
    found = centroids.cluster_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), k=1, rounds=0, size=2)
    assert sorted(r.distance for r in found.collect())[0] == 0
