"""Clusters of vectors against plain integer arithmetic.  All vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random

from tributary.llm import clustering

VECTORS = "vec_id long, embedding array<float>"


def plain_clusters(rows, clusters, rounds, dimensions, seed=2):
    usable = [(i, v) for i, v in rows if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    whole = [(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest(), [math.floor(x * 256) for x in v], i) for i, v in usable]
    centroids = [v for _, v, _ in sorted(whole)[:clusters]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, v, _ in whole:
            groups.setdefault(near(v)[1], []).append(v)
        for k, group in groups.items():
            centroids[k] = [sum(column) // len(group) for column in zip(*group)]
    return centroids, {i: near(v)[::-1] for _, v, i in whole}


def test_equals_plain_arithmetic(spark):
    draw = random.Random(3)
    # Values with few bits are the same as floats and as doubles.
    rows = [(i, [draw.randint(-40, 40) / 64 for _ in range(5)]) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(100)]
    rows += [(500, None), (501, [1.0]), (502, [0.0] * 6), (503, [math.nan] * 5), (504, [math.inf] + [0.0] * 4), (505, [None] + [0.0] * 4), (506, [])]
    vectors = spark.createDataFrame(rows, VECTORS)
    centroids = clustering.fit(vectors, clusters=7, rounds=3, dimensions=5)
    expected, clusters = plain_clusters(rows, 7, 3, 5)
    assert centroids == expected
    found = clustering.with_inertia(clustering.assigned(vectors, centroids, dimensions=5), centroids).collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == clusters
    assert len(found) == 400
    for r in found:
        assert r.centroid == expected[r.cluster]
        assert r.cluster_inertia == sum(d for k, d in clusters.values() if k == r.cluster)
        assert r.inertia == sum(d for _, d in clusters.values())


def test_few_vectors_and_none(spark):
    for rows in ([], [(1, [1.0, 2.0])], [(1, [1.0, 2.0])] * 3):
        vectors = spark.createDataFrame(rows, VECTORS)
        centroids = clustering.fit(vectors, clusters=2, dimensions=2)
        found = clustering.with_inertia(clustering.assigned(vectors, centroids, dimensions=2), centroids).collect()
        assert [(r.cluster, r.distance, r.inertia) for r in found] == [(0, 0, 0)] * len(rows)


def test_huge_components_and_clashing_columns(spark):
    rows = [(1, [3e38, -3e38]), (2, [0.0, 0.0]), (None, [1.0, 1.0])]
    vectors = spark.createDataFrame(rows, VECTORS).selectExpr("*", "5 as Cluster", "6 as vector", "7 as nearest", "8 as draw")
    centroids = clustering.fit(vectors, clusters=3, rounds=1, dimensions=2)
    found = clustering.assigned(vectors, centroids, dimensions=2)
    assert sorted(c.lower() for c in found.columns) == ["cluster", "distance", "draw", "embedding", "nearest", "vec_id", "vector"]
    assert {(r["vector"], r["nearest"], r["draw"], r["distance"]) for r in found.collect()} == {(6, 7, 8, 0)}
