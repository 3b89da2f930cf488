"""k-means with pivots against comparing every vector with every centroid; all vectors are made up here."""

from __future__ import annotations

import hashlib

import numpy as np

from geoconcord.llm import pivot_clusters as pc


def _brute_force(vectors, clusters, rounds):
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    x = np.array([np.floor(256 * np.array(vectors[i], float)) for i in order]).astype(np.int64)
    centroids = x[:clusters].copy()
    for left in range(rounds, -1, -1):
        distances = ((x[:, None] - centroids[None]) ** 2).sum(-1)
        cluster = distances.argmin(1)
        for c in np.unique(cluster) if left else []:
            centroids[c] = x[cluster == c].sum(0) // (cluster == c).sum()
    inertia = np.bincount(cluster, distances.min(1), len(centroids)).astype(int)
    return {i: (c, d, inertia[c], inertia.sum(), centroids[c].tolist()) for i, c, d in zip(order, cluster, distances.min(1))}


def test_clusters_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = {i: (rng.normal(size=6) * 0.3 + i % 7).tolist() for i in range(400)}
    vectors |= {i: [0.5] * 6 for i in range(400, 450)} | {450: [-3.0] * 6, 451: [9e3] * 6}
    odd = [(900, None), (901, []), (902, [1.0] * 5), (903, [1.0] * 5 + [None]), (904, [float("nan")] * 6),
           (905, [float("inf")] * 6), (906, [1e30] * 6)]
    rows = [(i, v, "x") for i, v in [*vectors.items(), *odd]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster string").repartition(5)
    for clusters, rounds in ((9, 4), (500, 1)):
        got = pc.cluster_vectors(table, dimensions=6, clusters=clusters, rounds=rounds).collect()
        assert {r.vec_id: tuple(r[1:]) for r in got} == _brute_force(vectors, clusters, rounds)


def test_tables_without_usable_or_different_vectors(spark):
    table = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(5)], "vec_id long, embedding array<float>")
    assert pc.cluster_vectors(table, dimensions=3).collect() == []
    assert {r[1:5] for r in pc.cluster_vectors(table, dimensions=2, clusters=3).collect()} == {(0, 0, 0, 0)}


def test_bounds_never_exceed_distances():
    rng = np.random.default_rng(6)
    points = rng.integers(-1000, 1000, (300, 8)) * rng.integers(0, 2, (300, 1)) ** 2
    pivots = pc.Pivots.among(points[:30])
    bounds = pc.lower_bounds(pivots.distances(points), pivots.distances(points[:50]), pivots)
    exact = np.sqrt(((points[:, None] - points[None, :50]) ** 2).sum(-1))
    assert (bounds <= exact).all() and bounds.max() > 0.5 * exact.max()
