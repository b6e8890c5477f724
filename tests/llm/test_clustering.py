"""Clustering against plain k-means over all distances."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from curbside.llm.clustering import choose_pivots, cluster_vectors, nearest_centroids


def plain_clusters(rows, clusters, rounds, scale, seed=2):
    """Cluster and distance by row, comparing every vector with every centroid."""
    vectors = [[math.floor(scale * x) for x in v] for _, v in rows]
    order = sorted(range(len(rows)), key=lambda i: (hashlib.sha256(f"{seed}:{rows[i][0]}".encode()).hexdigest(), rows[i][1]))
    centroids = [vectors[i] for i in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        found = [nearest(v)[1] for v in vectors]
        for n in range(len(centroids)):
            own = [v for v, f in zip(vectors, found) if f == n]
            if own:
                centroids[n] = [sum(x) // len(own) for x in zip(*own)]
    return [(i, nearest(v)[1], nearest(v)[0], centroids[nearest(v)[1]]) for (i, _), v in zip(rows, vectors)]


def test_equals_plain_clustering(spark):
    rng = np.random.default_rng(7)
    rows = [(i, v) for i, v in enumerate(rng.normal(size=(300, 5)).round(2).tolist())]
    rows += [(1000 + i, rows[3][1]) for i in range(150)] + [rows[5], rows[5], (-1, [0.0] * 5), (-2, [-0.001] * 5)]
    odd = [(2000, None), (2001, [1.0] * 4), (2002, [1.0, None, 1.0, 1.0, 1.0]), (2003, [math.nan] * 5), (2004, [math.inf] * 5), (2005, [])]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, cluster string")
    found = cluster_vectors(table, 5, clusters=12, rounds=3, scale=16, pivots=4).collect()
    expected = plain_clusters(rows, 12, 3, 16)
    assert sorted((r.vec_id, r.cluster, r.distance, r.centroid) for r in found) == sorted(expected)
    assert {r.inertia for r in found} == {sum(e[2] for e in expected)}
    assert all(r.cluster_inertia == sum(e[2] for e in expected if e[1] == r.cluster) for r in found)


def test_pivots_rule_out_centroids_of_other_groups():
    rng = np.random.default_rng(1)
    centres = rng.integers(-4000, 4000, (40, 16))
    vectors = centres[rng.integers(0, 40, 5000)] + rng.integers(-50, 50, (5000, 16))
    pivots = choose_pivots(centres, 12)
    table = np.sqrt(((vectors[:, None] - pivots[None]) ** 2).sum(axis=2))
    best, distance, compared = nearest_centroids(vectors, table, centres, pivots)
    exact = ((vectors[:, None] - centres[None]) ** 2).sum(axis=2)
    assert (best == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()
    assert compared < 0.1 * exact.size


def test_few_none_and_too_large_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    few = cluster_vectors(spark.createDataFrame([(None, [1.0, 2.0]), (4, [1.0, 2.0])], schema), 2).collect()
    assert sorted((r.vec_id is None, r.cluster, r.distance, r.inertia) for r in few) == [(False, 0, 0, 0), (True, 0, 0, 0)]
    none = cluster_vectors(spark.createDataFrame([(1, None)], schema), 2)
    assert none.count() == 0 and none.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"]
    with pytest.raises(ValueError):
        cluster_vectors(spark.createDataFrame([(1, [1e9, 0.0])], schema), 2)
