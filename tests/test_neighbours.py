"""Nearest neighbours and county outliers against comparing all pairs."""

from __future__ import annotations

import random

import pytest

from geo_oracle import python_vincenty
from geoconcord.operators import neighbours


def _wells() -> list[tuple[str, float, float]]:
    rnd = random.Random(8)
    wells = [(f"10{rnd.randrange(3):03}{i:05}", rnd.uniform(-97.1, -97.0), rnd.uniform(36.0, 36.1)) for i in range(120)]
    wells += [(f"20001{i:05}", -98.0, 35.0) for i in range(40)]                                 # many wells at one place
    wells += [(f"20002{i:05}", -98.0 + i % 7 * 1e-6, 35.0 + i // 7 * 1e-6) for i in range(60)]  # and many next to it
    wells += [(f"30001{i:05}", 20.0 + i // 5, -40.0 + i % 5) for i in range(25)]                # equal distances
    wells += [("3000200000", 179.99995, 0.0), ("3000200001", -179.99995, 0.0), ("3000300000", 97.0, 36.0), ("3000300001", 0.0, 90.0)]
    rnd.shuffle(wells)
    return wells


def _nearest(wells: list, count: int) -> dict:
    return {k: sorted((python_vincenty(x, y, a, b), o) for o, a, b in wells if o != k)[:count] for k, x, y in wells}


@pytest.mark.parametrize("leaf_bits", [4, 11])
def test_neighbours_equal_brute_force(spark, monkeypatch, leaf_bits):
    monkeypatch.setattr(neighbours, "LEAF_BITS", leaf_bits)
    wells = _wells()
    frame = spark.createDataFrame(wells, "uwi_10 string, lon double, lat double")
    found = {r.uwi_10: r.neighbours for r in neighbours.nearest_neighbours(frame, 10).collect()}
    expected = _nearest(wells, 10)
    assert found.keys() == expected.keys()
    for key, near in expected.items():
        assert [n.distance_m for n in found[key]] == pytest.approx([d for d, _ in near], abs=1e-5), key
        if near[-1][0] == 0:
            assert [n.key for n in found[key]] == [o for _, o in near]


def test_county_outliers(spark):
    # A well of county 20001 amid ten of 10001, a tie between two counties, and the last well of its kind.
    line = [(f"10001{i:05}", 10.0 + i * 1e-3, 50.0) for i in range(11)] + [("2000100000", 10.0055, 50.0)]
    found = {r.uwi_10: r for r in neighbours.county_outliers(spark.createDataFrame(line, "uwi_10 string, lon double, lat double")).collect()}
    odd = found["2000100000"]
    assert (odd.county_key, odd.own_neighbours, odd.neighbour_county, odd.outlier) == ("20001", 0, "10001", True)
    assert odd.farthest_m == pytest.approx(max(d for d, _ in _nearest(line, 10)["2000100000"]), abs=1e-6)
    assert sum(r.outlier for r in found.values()) == 1 and found["1000100005"].own_neighbours == 9
    few = [("1000100000", 0.0, 0.0), ("1000200000", 0.0, 0.0), ("1000300000", 0.0, 0.0)]
    rows = neighbours.county_outliers(spark.createDataFrame(few, "uwi_10 string, lon double, lat double")).orderBy("uwi_10").collect()
    assert [(r.neighbour_county, r.own_neighbours, r.farthest_m, r.outlier) for r in rows] == [
        ("10002", 0, 0.0, False), ("10001", 0, 0.0, False), ("10001", 0, 0.0, False)]
    alone = neighbours.county_outliers(spark.createDataFrame(few[:1], "uwi_10 string, lon double, lat double")).collect()
    assert tuple(alone[0]) == ("1000100000", "10001", 0, None, None, False)
    assert neighbours.county_outliers(spark.createDataFrame([], "uwi_10 string, lon double, lat double")).isEmpty()
