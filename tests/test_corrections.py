"""Correction reports, evidence for disputed wells, reconciliation and pads per vendor against plain Python."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import datetime
from statistics import median_low

import pytest
from pyspark.sql import functions as F

from geo_oracle import python_vincenty
from geoconcord.functions.geodesy import POINT_TYPE
from geoconcord.operators import compare, corrections, gold_stats, report, spatial, wells
from geoconcord.plans import jobs, layers

VENDORS = ("ENV", "OCC", "SP")


def metres(a, b):
    return python_vincenty(a[0], a[1], b[0], b[1])


@pytest.fixture(scope="module")
def long(spark, small_tables):
    return layers.lazy_long_table(spark, small_tables, extra=("source_key", "spud_day")).checkpoint(eager=True)


def chosen_points(rows):
    best = {}
    for r in rows:
        if r.uwi_10 is not None and r.geom is not None:
            order = (r.uwi_14 is None, r.uwi_14 or "", r.geom.lon, r.geom.lat)
            known = best.get((r.vendor, r.uwi_10))
            best[r.vendor, r.uwi_10] = min(known, order) if known else order
    return {k: v[2:] for k, v in best.items()}


def test_corrections_name_the_cause(spark):
    key, point = "1000100001", POINT_TYPE.simpleString()
    good = (-97.0, 36.0)
    # Wells made up for the test: the last vendor errs in a known way, or not at all.
    wrong = {"1": ((97.0, 36.0), (97.0, 36.0), "longitude_sign"), "2": ((36.0, -97.0), None, "swapped"),
             "3": ((-97.1, 36.0), (-97.1, 36.0), "misplaced"), "4": ((-97.001, 36.0), (-97.001, 36.0), None),
             "5": ((500.0, 36.0), None, "misplaced"), "6": ((None, 36.0), None, None)}
    rows = []
    for well, (typed, read, _) in wrong.items():
        for vendor, (lon, lat), geom in (("OCC", good, good), ("SP", good, good), ("ENV", typed, read)):
            rows += 2 * [(vendor, f"r{well}", key[:-1] + well, key[:-1] + well + "0000", lat, lon, geom and (*geom, 4326))]
    rows.append(("ENV", "side", key, key + "0100", 10.0, 10.0, (10.0, 10.0, 4326)))  # a sidetrack isn't judged
    rows.append(("ENV", "none", None, None, 10.0, 10.0, (10.0, 10.0, 4326)))
    long = spark.createDataFrame(rows, "vendor string, source_key string, uwi_10 string, uwi_14 string, "
                                       f"surface_latitude double, surface_longitude double, geom {point}")
    found = corrections.vendor_corrections(long).collect()
    assert all(r.vendor == "ENV" for r in found) and len(found) == 4
    assert {r.uwi_10[-1]: r.cause for r in found} == {w: cause for w, (_, _, cause) in wrong.items() if cause}
    offsets = {r.uwi_10[-1]: r.offset_m for r in found}
    assert offsets["2"] is None and offsets["3"] == pytest.approx(metres((-97.1, 36.0), good), abs=1e-6)


def test_corrections_equal_brute_force(long):
    rows = [r for r in long.collect() if r.uwi_10 is not None]
    points = chosen_points(rows)
    placed = [r for r in rows if r.surface_latitude is not None and r.surface_longitude is not None]
    first = {}
    for r in placed:
        first[r.vendor, r.uwi_10] = min(r.uwi_14, first.get((r.vendor, r.uwi_10), r.uwi_14))
    expected = {}
    for r in placed:
        others = [points.get((v, r.uwi_10)) for v in VENDORS if v != r.vendor]
        if None in others or r.uwi_14 != first[r.vendor, r.uwi_10] or metres(*others) > 500:
            continue
        off = None if r.geom is None else min(metres(r.geom, p) for p in others)
        if off is None or off > 500:
            expected[r.vendor, r.source_key] = off
    found = {(r.vendor, r.source_key): r.offset_m for r in corrections.vendor_corrections(long).collect()}
    assert found == pytest.approx(expected, abs=1e-6) and len(found) > 3


def test_evidence_and_reconciliation_equal_brute_force(spark, small_tables, long):
    gold = compare.surface_locations(long).checkpoint(eager=True)
    table = jobs._well_table(spark, small_tables)
    offsets = wells.repo_vs_vendor_offsets(table, gold).checkpoint(eager=True)
    disputed = report.disagreement_report(gold, 1.0)  # nearly every well, so that many have records
    by_well = defaultdict(lambda: defaultdict(dict))
    for r in offsets.collect():
        by_well[r.uwi_10][r.vendor][r.id] = r.offset_m
    found = corrections.disputed_well_evidence(disputed, offsets).collect()
    assert {r.uwi_10 for r in found} == {r.uwi_10 for r in disputed.collect()} and len({r.uwi_10 for r in found}) == len(found)
    for r in found:
        medians = {v: median_low(d.values()) for v, d in by_well[r.uwi_10].items()}
        assert (r.env_m, r.occ_m, r.sp_m) == tuple(medians.get(v) for v in VENDORS)
        assert r.records == len({i for d in by_well[r.uwi_10].values() for i in d})
        assert r.supported_vendor == (min(VENDORS, key=medians.get) if medians else None)
    assert any(r.records > 1 for r in found) and any(r.records == 0 for r in found)

    def text(value):
        return None if value is None else re.sub(r"[.,]", "", " ".join(value.upper().split())) or None

    def values(r):
        name = r.well_name
        if r.vendor == "ENV" and name and r.well_number and name.endswith(" " + r.well_number):
            name = name[:-len(r.well_number) - 1]
        return {"county": text(r.county), "lease": text(name), "operator": text(r.operator), "spud": r.spud_day}

    theirs = defaultdict(list)
    for r in long.collect():
        if r.uwi_10 is not None:
            theirs[r.uwi_10].append((values(r), r.geom))
    merged = jobs.merged_repository_wells(spark, small_tables)
    stored = {r.uwi_10: r for r in merged.collect()}
    unknown = min(stored.keys() & theirs.keys())  # a well that no vendor has
    del theirs[unknown]
    others = long.where(F.col("uwi_10").isNull() | (F.col("uwi_10") != unknown))
    found = {r.uwi_10: r for r in corrections.reconcile_stored_wells(merged, others.unionByName(others)).collect()}
    assert found.keys() == stored.keys() | theirs.keys()
    for key, r in found.items():
        assert r.found_in == ("both" if key in stored and key in theirs else "stored" if key in stored else "vendors")
        if r.found_in != "both":
            assert (r.unconfirmed, r.missing, r.offset_m) == (None, None, None)
            continue
        s = stored[key]
        own = {"county": text(s.county), "lease": text(s.leasename), "operator": text(s.operator),
               "spud": s.spud_date and s.spud_date.date()}
        known = {f: {v[f] for v, _ in theirs[key]} - {None} for f in own}
        assert r.unconfirmed == ("+".join(f for f in own if own[f] and known[f] and own[f] not in known[f]) or None)
        assert r.missing == ("+".join(f for f in own if not own[f] and known[f]) or None)
        points = [g for _, g in theirs[key] if g]
        if points and s.surface_lat is not None and s.surface_lon is not None:
            assert r.offset_m == pytest.approx(min(metres((s.surface_lon, s.surface_lat), g) for g in points), abs=1e-6)
    assert {r.found_in for r in found.values()} == {"both", "stored", "vendors"}


def test_spud_days_follow_each_vendors_form(long):
    days = {r.vendor: r.day for r in long.groupBy("vendor").agg(F.min("spud_day").alias("day")).collect()}
    assert days.keys() == set(VENDORS) and all(d > datetime(1900, 1, 1).date() for d in days.values())


def test_pads_per_vendor_equal_brute_force(spark, long):
    # Wells on a line made up for the test: one vendor's points leave a gap where the others' do not.
    at = {"ENV": [0, 20, 40, 60, 500], "OCC": [0, 20, 90, 110, 500], "SP": [0, 20, 40, 480, 500]}
    rows = [(v, f"100010000{i}", f"100010000{i}0000", (-97.0 + m / 90_000, 36.0, 4326)) for v, own in at.items() for i, m in enumerate(own)]
    made = spark.createDataFrame(rows + rows[:3], f"vendor string, uwi_10 string, uwi_14 string, geom {POINT_TYPE.simpleString()}")
    pads = spark.createDataFrame([(f"100010000{i}", f"100010000{0 if i < 4 else 4}") for i in range(4)] + [("1000100004", "1000100004")],
                                 "uwi_10 string, pad_id string")
    found = {(r.vendor, int(r.uwi_10[-1])): (int(r.pad_id[-1]), r.pad_size, r.splits, r.merges)
             for r in spatial.vendor_pad_clusters(made, pads).collect()}
    assert [found["ENV", i] for i in range(5)] == 4 * [(0, 4, False, False)] + [(4, 1, False, False)]
    assert [found["OCC", i] for i in range(5)] == 2 * [(0, 2, True, False)] + 2 * [(2, 2, True, False)] + [(4, 1, False, False)]
    assert [found["SP", i] for i in range(5)] == 3 * [(0, 3, True, False)] + [(3, 2, True, True), (3, 2, False, True)]

    points = chosen_points(long.collect())
    consensus = gold_stats.consensus_location(compare.surface_locations(long))
    found = spatial.vendor_pad_clusters(long, spatial.well_pad_clusters(consensus)).collect()
    assert {(r.vendor, r.uwi_10) for r in found} == points.keys()
    pad = {(r.vendor, r.uwi_10): r.pad_id for r in found}
    near = [(a, b) for a in points for b in points if a[0] == b[0] and a[1] < b[1]
            and abs(points[a][1] - points[b][1]) < 0.001 and metres(points[a], points[b]) <= 30]
    assert near and all(pad[a] == pad[b] for a, b in near)
    assert len({(r.vendor, r.pad_id) for r in found}) >= len(points) - len(near)
