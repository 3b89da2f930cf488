"""Proximity joins, nearest neighbours and connected components against brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from geo_oracle import python_vincenty
from geoconcord.operators import compare, spatial


def _points(n=120, seed=3):
    rnd = random.Random(seed)
    pts = []
    for i in range(n):
        pts.append((f"{i:04d}", rnd.uniform(-97.02, -97.0), rnd.uniform(36.0, 36.02)))
    pts.append(("0900", -97.01, 36.01))       # exact duplicate location of a new key
    pts.append(("0901", -97.01, 36.01))
    for j in range(12):                        # a chain of points 25 m apart
        pts.append((f"c{j:03d}", -98.0 + j * 25 / 90000.0, 35.0))
    pts.append(("lone", 10.0, -40.0))          # isolated point
    pts.append(("am1", 179.99995, 0.0))        # pair across the antimeridian
    pts.append(("am2", -179.99995, 0.0))
    return pts


def _dist(a, b):
    return python_vincenty(a[1], a[2], b[1], b[2])


def test_pairs_within_matches_brute_force(spark):
    pts = _points()
    df = spark.createDataFrame(pts, "k string, lon double, lat double")
    got = {(r.a_k, r.b_k) for r in spatial.pairs_within(df, df, 200.0).where("a_k < b_k").collect()}
    want = {(a[0], b[0]) for a in pts for b in pts if a[0] < b[0] and _dist(a, b) <= 200.0}
    assert got == want and ("am1", "am2") in got


def test_pairs_within_of_a_stored_table_are_not_broadcast(spark, scratch):
    spark.createDataFrame(_points(), "k string, lon double, lat double").write.parquet(f"{scratch}/points")
    df = spark.read.parquet(f"{scratch}/points")
    pairs = spatial.pairs_within(df, df, 200.0)
    assert pairs.where("a_k < b_k").count() > 12
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("radius", [0.0, 2.0, 27.0])
def test_pairs_within_finds_points_across_cube_faces(spark, radius):
    """Neighbours at every offset around the radius, near the equator, the poles and the antimeridian."""
    rnd = random.Random(8)
    pts = []
    for lon, lat in [(0.0, 0.0), (179.9999999, 0.0), (-97.3, 35.2), (45.0, 89.9999), (10.0, -60.0)]:
        pts += [(f"{len(pts) + i:04d}", lon + rnd.uniform(-4e-4, 4e-4), min(lat + rnd.uniform(-4e-4, 4e-4), 90.0)) for i in range(40)]
    pts += [(f"x{p[0]}", *p[1:]) for p in pts[::9]]
    df = spark.createDataFrame(pts, "k string, lon double, lat double")
    got = [(r.a_k, r.b_k) for r in spatial.pairs_within(df, df, radius).where("a_k < b_k").collect()]
    want = [(a[0], b[0]) for a in pts for b in pts if a[0] < b[0] and _dist(a, b) <= radius]
    assert sorted(got) == sorted(want) and want


def test_nearest_other_matches_brute_force(spark):
    pts = _points()
    df = spark.createDataFrame(pts, "uwi_10 string, lon double, lat double")
    got = {r.uwi_10: (r.nearest_uwi_10, r.distance_m) for r in spatial.nearest_other(df).collect()}
    for p in pts:
        best = min(((_dist(p, q), q[0]) for q in pts if q[0] != p[0]))
        assert got[p[0]][0] == best[1], p
        assert abs(got[p[0]][1] - best[0]) < 1e-6
    single = spark.createDataFrame([("x", 1.0, 1.0)], "uwi_10 string, lon double, lat double")
    assert spatial.nearest_other(single).collect()[0].nearest_uwi_10 is None


def test_pads_are_components_of_the_30m_graph(spark):
    pts = _points()
    df = spark.createDataFrame(pts, "uwi_10 string, lon double, lat double")
    got = {r.uwi_10: (r.pad_id, r.pad_size) for r in spatial.well_pad_clusters(df).collect()}
    parent = {p[0]: p[0] for p in pts}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a in pts:
        for b in pts:
            if a[0] < b[0] and _dist(a, b) <= 30.0:
                parent[find(b[0])] = find(a[0])
    groups = {}
    for p in pts:
        groups.setdefault(find(p[0]), []).append(p[0])
    for members in groups.values():
        for m in members:
            assert got[m] == (min(members), len(members))
    assert got["c011"] == ("c000", 12)


@pytest.mark.parametrize("links_per_task", [0, 100, 10_000])
def test_components_of_chains_and_stars_take_the_smallest_label(spark, links_per_task):
    order = list(range(300))
    random.Random(5).shuffle(order)
    chain = [f"c{i:03}" for i in order]
    star = [f"s{i:03}" for i in range(200)]
    edges = list(zip(chain, chain[1:])) + [(star[-1], s) for s in star] + [("key:1", star[7]), (star[7], "key:1")]
    labels = [(n, n) for n in [*chain, *star, "alone"]] + [("key:1", "￿")]
    found = spatial.connected_components(spark, spark.createDataFrame(labels, "node string, label string"),
                                         spark.createDataFrame(edges, "src string, dst string"), links_per_task)
    expected = {n: "c000" for n in chain} | {n: "s000" for n in [*star, "key:1"]} | {"alone": "alone"}
    assert sorted(map(tuple, found.collect())) == sorted(expected.items())


def test_points_are_worked_out_once_per_row(spark):
    calls = spark.sparkContext.accumulator(0)

    @F.udf("lon double, lat double, srid int")
    def placed(lon):
        calls.add(1)
        return None if lon is None else (lon, 36.0, 4326)

    rows = [("ENV", "1000000001", -97.0), ("SP", "1000000001", -97.1), ("OCC", "1000000001", None), ("OCC", "1000000002", None)]
    raw = spark.createDataFrame(rows, "vendor string, uwi_10 string, lon double")
    long = raw.select("vendor", "uwi_10", F.col("uwi_10").alias("uwi_14"), placed("lon").alias("geom"))
    found = compare.vendor_pivot(long).collect()
    assert [(r.uwi_10, r.geom_ENV.lon, r.geom_OCC, r.geom_SP.lon) for r in found] == [("1000000001", -97.0, None, -97.1)]
    assert calls.value == len(rows)


def test_identity_groups_link_by_key_or_place_without_broadcasting_records(spark):
    rows = [("OCC", "1", "1000000001", "A", 1.0, 40.0), ("ENV", "1", "1000000001", "B", 2.0, 40.0),
            ("SP", "1", None, "B", 2.0001, 40.0), ("SP", "2", None, "C", 2.0001, 40.0), ("OCC", "2", None, None, None, None)]
    long = spark.createDataFrame(rows, "vendor string, source_key string, uwi_10 string, lease string, lon double, lat double") \
        .withColumn("geom", F.when(F.col("lon").isNotNull(), F.struct("lon", "lat")))
    groups = spatial.well_identity_groups(long, F.col("lease"))
    assert {(r.vendor, r.source_key): (r.group_id, r.group_size) for r in groups.collect()} == {
        ("OCC", "1"): ("ENV:1", 3), ("ENV", "1"): ("ENV:1", 3), ("SP", "1"): ("ENV:1", 3), ("SP", "2"): ("SP:2", 1), ("OCC", "2"): ("OCC:2", 1)}
    plan = groups._jdf.queryExecution().executedPlan().toString().splitlines()
    assert any("SortMergeJoin [node" in line and "LeftSemi" in line for line in plan)
    assert any("SortMergeJoin [node" in line and "Inner" in line for line in plan)
