"""Anomaly scores against plain Python, on wells made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict
from statistics import median_low

import pytest

from geo_oracle import python_vincenty
from geoconcord.functions.geodesy import POINT_TYPE
from geoconcord.operators import models


def _medians(rows, group, value):
    found = defaultdict(list)
    for r in rows:
        found[r[group]].append(r[value])
    return {g: median_low(v) for g, v in found.items()}


def test_anomaly_scores_equal_plain_python(spark):
    rng = random.Random(6)
    wells = {}
    for i in range(40):
        lon, lat, county = -97 + rng.random(), 36 + rng.random(), rng.choice(["ADA", "BELL", None])
        for vendor in rng.sample(["OCC", "ENV", "SP"], rng.choice([1, 2, 3, 3])):
            off = rng.choice([0.0, 1e-4, 1e-3, 2e-2])
            wells[f"10001{i:05d}", vendor] = (county, lon + off * rng.random(), lat + off * rng.random())
    long = spark.createDataFrame(
        [(v, k, k + "0000", c, (lon, lat, 4326)) for (k, v), (c, lon, lat) in wells.items()] * 2,
        f"vendor string, uwi_10 string, uwi_14 string, county string, geom {POINT_TYPE.simpleString()}")

    rows = []
    for (key, vendor), (county, lon, lat) in wells.items():
        others = [p for (k, v), p in wells.items() if k == key and v != vendor]
        if others:
            near = min(python_vincenty(lon, lat, x, y) for _, x, y in others)
            rows.append({"key": key, "vendor": vendor, "county": county, "lon": lon, "lat": lat, "near": near})
    typical = _medians(rows, "vendor", "near")
    for r in rows:
        r["dev"] = abs(r["near"] - typical[r["vendor"]])
    spread, mid_lon, mid_lat = _medians(rows, "vendor", "dev"), _medians(rows, "county", "lon"), _medians(rows, "county", "lat")
    for r in rows:
        r["off"] = python_vincenty(r["lon"], r["lat"], mid_lon[r["county"]], mid_lat[r["county"]])
    usual = _medians(rows, "county", "off")

    got = {(r.uwi_10, r.vendor): r for r in models.location_anomaly_scores(long).collect()}
    assert got.keys() == {(r["key"], r["vendor"]) for r in rows}
    for r in rows:
        pair = (r["near"] - typical[r["vendor"]]) / (1.4826 * spread[r["vendor"]])
        county = r["off"] / usual[r["county"]] - 1
        found = got[r["key"], r["vendor"]]
        assert (found.pair_score, found.county_score, found.anomaly_score) == pytest.approx(
            (pair, county, max(pair, county)), rel=1e-4, abs=1e-4)
