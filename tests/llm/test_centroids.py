"""Clustering around centroids against brute force, on vectors made up for the test."""

from __future__ import annotations

import hashlib
import math
import os

import numpy as np
import pytest

from recordflow.llm.centroids import cluster_vectors, clustered_embeddings, distance_tables, nearest_centroids


def _brute_force(rows, count, rounds, dims, scale):
    """``(id, cluster, distance)`` of all rows, and the centroids, by plain loops over whole vectors."""
    kept = [(i, [math.floor(scale * float(x)) for x in v]) for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:count]
    centroids = [v for _, v in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        found = [nearest(v)[1] for _, v in kept]
        for n in set(found):
            own = [v for (_, v), c in zip(kept, found, strict=True) if c == n]
            centroids[n] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    return [(i, nearest(v)[1], nearest(v)[0]) for i, v in kept], centroids


@pytest.mark.parametrize("dims", [5, 64])
def test_clusters_equal_brute_force(spark, dims):
    rng = np.random.default_rng(3)
    middle = rng.normal(size=(12, dims))
    rows = [(n, (middle[n % 12] + rng.normal(size=dims) * 0.5).tolist()) for n in range(500)]
    rows += [(n, rows[7][1]) for n in range(500, 530)] + [rows[3], rows[3]]  # equal vectors, repeated rows
    rows += [(600, None), (601, []), (602, [1.0] * (dims - 1)), (603, [math.nan] * dims), (604, [math.inf] * dims)]
    rows += [(605, [None] + [0.0] * (dims - 1)), (606, [0.0] * dims), (607, [1000.0] * dims)]
    vectors = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id bigint, embedding array<double>, cluster int")
    want, centroids = _brute_force(rows, 16, 3, dims, 64)
    got, found = cluster_vectors(vectors, dims=dims)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert found.tolist() == centroids
    few, found = cluster_vectors(vectors.where("vec_id < 4"), dims=dims, rounds=1)
    assert sorted(map(tuple, few.collect())) == sorted(_brute_force([r for r in rows if r[0] < 4], 16, 1, dims, 64)[0])
    none, found = cluster_vectors(vectors.where("vec_id between 600 and 605"), dims=dims)
    assert none.isEmpty() and len(found) == 0


def test_few_distances_take_whole_vectors():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-100, 100, (16, 64))
    vectors = centroids[rng.integers(0, 16, 1000)] + rng.integers(-20, 20, (1000, 64))
    low = np.tile(np.arange(-120, 136, 4), (64, 1))
    cells = ((vectors + 120) // 4).astype(np.uint8)
    nearest, fetched = nearest_centroids(cells, vectors, distance_tables(low, low + 3, centroids), centroids)
    assert (nearest == ((vectors[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)).all()
    assert fetched < 100


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_embeddings_of_the_sample_tables(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    if not os.path.exists(f"{tables}/embeddings.parquet"):
        pytest.skip("no such tables")
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect()]
    found, centroids = _brute_force(rows, 16, 3, 64, 64)
    inertia = {c: sum(d for _, n, d in found if n == c) for c in range(16)}
    sums = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    want = sorted((i, c, d, inertia[c], sum(inertia.values()), sums[c]) for i, c, d in found)
    assert sorted(map(tuple, clustered_embeddings(spark, tables).collect())) == want
