"""Known geodesic answers, datum shift checks, WKT round trips and distance laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from geo_oracle import python_vincenty
from geoconcord.functions import geodesy as G
from geoconcord.operators import standardize as st

# (lon1, lat1, lon2, lat2, metres): published and regression values, 1 mm tolerance.
KNOWN = [
    (0.0, 0.0, 1.0, 0.0, 111319.491),
    (0.0, 0.0, 0.0, 90.0, 10001965.729),
    (144.4248678889, -37.9510334167, 143.9264955278, -37.6528211389, 54972.271),
    (-97.7, 36.0, -97.7, 36.0, 0.0),
    (-97.7, 36.0, -97.7, 36.0045, 499.316),
    (-97.7, 36.0, -97.6945, 36.0, 495.900),
    (-97.7, 36.0, 97.7, 36.0, 11876000.423),
    (179.999, 10.0, -179.999, 10.0, 219.279),
]


def test_known_distances(spark):
    df = spark.createDataFrame([k[:4] for k in KNOWN], "x1 double, y1 double, x2 double, y2 double")
    got = df.select(G.vincenty_distance("x1", "y1", "x2", "y2").alias("d")).collect()
    for (x1, y1, x2, y2, want), row in zip(KNOWN, got):
        assert abs(row.d - want) < 1e-3, (x1, y1, x2, y2, row.d)


def test_nearly_antipodal_falls_back_to_sphere(spark):
    df = spark.createDataFrame([(0.0, 0.0, 179.7, 0.5)], "x1 double, y1 double, x2 double, y2 double")
    d = df.select(G.vincenty_distance("x1", "y1", "x2", "y2").alias("d"), G.spherical_distance("x1", "y1", "x2", "y2")
                  .alias("s")).collect()[0]
    assert d.d == pytest.approx(d.s)
    assert 19.9e6 < d.d < 20.1e6


def test_distance_laws_against_reference(spark):
    import random
    rnd = random.Random(7)
    rows = []
    for _ in range(300):
        lon1, lat1 = rnd.uniform(-110, -90), rnd.uniform(25, 48)
        rows.append((lon1, lat1, lon1 + rnd.gauss(0, 0.02), lat1 + rnd.gauss(0, 0.02)))
        rows.append((rnd.uniform(-180, 180), rnd.uniform(-80, 80), rnd.uniform(-180, 180), rnd.uniform(-80, 80)))
    df = spark.createDataFrame(rows, "x1 double, y1 double, x2 double, y2 double")
    out = df.select("*", G.vincenty_distance("x1", "y1", "x2", "y2").alias("ab"),
                    G.vincenty_distance("x2", "y2", "x1", "y1").alias("ba"),
                    G.vincenty_distance("x1", "y1", "x1", "y1").alias("aa")).collect()
    for r in out:
        ref = python_vincenty(r.x1, r.y1, r.x2, r.y2)
        if not math.isnan(ref):
            assert abs(r.ab - ref) < 1e-4
        assert abs(r.ab - r.ba) < 1e-6
        assert r.aa == 0.0


def test_null_points_give_null_and_mixed_srid_fails(spark):
    df = spark.createDataFrame([(1.0, 2.0, None, None)], "x1 double, y1 double, x2 double, y2 double")
    pts = df.select(G.make_point("x1", "y1").alias("p"), G.make_point("x2", "y2").alias("q"))
    assert pts.select(G.point_distance("p", "q").alias("d")).collect()[0].d is None
    mixed = df.select(G.make_point("x1", "y1").alias("p"), G.make_point("x1", "y1", G.SRID_NAD27).alias("q"))
    with pytest.raises(Exception):
        mixed.select(G.point_distance("p", "q")).collect()


def test_unknown_srid_rejected():
    with pytest.raises(ValueError):
        G.check_srid(4276)


def test_invalid_coordinates_give_no_point(spark):
    rows = [(float("nan"), 1.0), (181.0, 1.0), (1.0, 91.0), (None, 1.0), (97.7, 36.0)]
    df = spark.createDataFrame(rows, "lon double, lat double")
    got = [r.p for r in df.select(G.make_point("lon", "lat").alias("p")).collect()]
    assert got[:4] == [None, None, None, None]
    assert got[4].lon == 97.7  # a wrong-sign longitude is kept, never repaired


def test_nad27_shift(spark):
    df = spark.createDataFrame([(-97.7, 36.0), (-98.0, 35.8)], "lon double, lat double")
    moved = df.select(G.transform_point(G.make_point("lon", "lat", G.SRID_NAD27)).alias("p")).collect()
    assert moved[0].p.lon == pytest.approx(-97.70032569, abs=1e-8)
    assert moved[0].p.lat == pytest.approx(36.00008040, abs=1e-8)
    assert moved[1].p.lon == pytest.approx(-98.00033399, abs=1e-8)
    assert moved[1].p.lat == pytest.approx(35.80008353, abs=1e-8)
    assert moved[0].p.srid == G.SRID_WGS84


def test_wkt_round_trip_and_parsing(spark):
    df = spark.createDataFrame([(-97.7003256948998, 36.0000804046042), (1e-5, -2.0)], "lon double, lat double")
    text = df.select(G.point_to_wkt(G.make_point("lon", "lat")).alias("w"))
    rows = text.collect()
    assert rows[0].w == "POINT (-97.700325695 36.000080405)"
    back = text.select(G.wkt_to_point("w").alias("p")).collect()
    for orig, b in zip(df.collect(), back):
        assert abs(b.p.lon - orig.lon) <= 5e-10 and abs(b.p.lat - orig.lat) <= 5e-10
    odd = spark.createDataFrame([("POINT (1e-5 2)",), ("POINT EMPTY",), ("junk",), (None,)], "w string")
    parsed = [r.p for r in odd.select(G.wkt_to_point("w").alias("p")).collect()]
    assert parsed[0].lon == 1e-5 and parsed[1:] == [None, None, None]


def test_points_are_moved_only_where_they_are_wanted(spark):
    report = spark.createDataFrame([("1", "36.0", " -97.7 "), ("2", "91", "-97.7"), ("3", "x", "-97.7"), ("4", "36.0", None)],
                                   "API string, Latitude string, Longitude string") \
        .selectExpr("*", *[f"string(null) {c}" for c in ("Regulatory_API", "County_Name", "Current_Operator", "Lease_Name", "Well_Num", "Final_Status")])
    located = st.standardize(report, st.SP).where("geom IS NOT NULL").select("uwi_14", "geom")
    filters = [line for line in located._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in line]
    assert filters and not any("aggregate(" in line for line in filters)
    (row,) = located.collect()
    assert row.uwi_14 == "1" and abs(row.geom.lon + 97.70032569) < 1e-8 and abs(row.geom.lat - 36.00008040) < 1e-8
