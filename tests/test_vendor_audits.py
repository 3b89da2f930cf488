"""Audits and vendor comparisons on a few built rows with known answers. All rows are made up here."""

from __future__ import annotations

from datetime import datetime

import pytest
from test_reports import GOLD_DDL, ROWS

from geoconcord.operators import gold_stats, quality
from geoconcord.operators.standardize import SILVER_COLUMNS, SILVER_SCHEMA
from geoconcord.plans.layers import BRONZE, BRONZE_TABLES, SILVER, SILVER_TABLES, SurfaceJob
from geoconcord.sources.feeds import SP_BRONZE_COLUMNS
from geoconcord.sources.store import TableStore

A, B, C = "7100100001", "7100100002", "7200100003"


@pytest.fixture(scope="module")
def long(spark):
    def row(vendor, key, lat=None, **more):
        values = {"vendor": vendor, "uwi_10": key, "geom": None if lat is None else (-97.05, lat, 4326)} | more
        return tuple(values.get(c) for c in SILVER_COLUMNS)

    return spark.createDataFrame([
        row("OCC", A, 36.01, well_status=" ac", well_name="SMITH", operator="Big Oil"),
        row("ENV", A, 36.01, uwi_14="1", well_status="Z", well_name="Smith 1", well_number="1", operator="BIG  OIL"),
        row("ENV", A, 36.02, uwi_14="2", well_status="A", well_name="Smith 2", well_number="2"),
        row("SP", A, 36.01),
        row("OCC", B, 36.01, well_name="Jones"), row("SP", B, 36.01, well_name="Brown", operator="Small"), row("ENV", B),
        row("OCC", C), row("OCC", None, 36.01, well_status="AC", well_name="x"),
    ], SILVER_SCHEMA)


@pytest.fixture(scope="module")
def gold(spark):
    return spark.createDataFrame(ROWS, GOLD_DDL)


@pytest.fixture(scope="module")
def pages(spark):
    at = [datetime(2025, 1, day) for day in (1, 2, 3)]
    feature = lambda oid, status: f'{{"objectid": {oid}, "api": 7100100001, "wellstatus": {status}}}'
    rows = [("X", 0, at[0], 0, feature(1, '"AC"'), None)] * 2 + [
        ("X", 0, at[1], 0, feature(1, '"AC"'), None), ("X", 0, at[2], 0, feature(1, '"PA"'), None),
        ("X", 0, at[0], 1, feature(2, "null"), None), ("X", 0, at[2], 1, feature(2, '"AC"'), None),
        ("Y", 0, at[0], None, None, "{}")]
    return spark.createDataFrame(rows, "county string, result_offset long, fetched_at timestamp, position int, attributes string, error string")


def test_status_codes_of_the_smallest_full_key_are_combined(long):
    got = {(r.occ_status, r.env_status, r.sp_status): r.wells for r in quality.status_crosswalk(long).collect()}
    assert got == {("AC", "Z", None): 1, (None, None, None): 2}


def test_names_and_operators_that_differ_after_normalization(long):
    assert [r.uwi_10 for r in quality.name_mismatch(long).collect()] == [B]
    assert quality.operator_mismatch(long).count() == 0
    top = quality.approx_top_operators(long).collect()
    assert [r.est_rows for r in top] == [2.0, 1.0]


def test_vendor_sets(long):
    assert {r.vendors: r.wells for r in quality.vendor_coverage(long).collect()} == {
        "none": 1, "ENV": 0, "OCC": 0, "SP": 0, "ENV+OCC": 0, "ENV+SP": 0, "OCC+SP": 1, "ENV+OCC+SP": 1}
    assert [tuple(r) for r in quality.missing_vendor_wells(long).collect()] == [(B, "ENV", True, "71")]


def test_repeated_keys_and_grid_cells(long):
    (r,) = quality.duplicate_vendor_keys(long).collect()
    assert (r.vendor, r.uwi_10, r.rows, r.distinct_uwi_14, r.distinct_points, r.distinct_names) == ("ENV", A, 2, 2, 2, 2)
    assert r.max_spread_m == pytest.approx(1109.7, abs=0.5)
    got = {r.vendor: (r.cell_lat, r.cell_lon, r.rows, r.wells) for r in quality.grid_density(long).collect()}
    assert got == {"OCC": (36.0, -97.1, 3, 2), "ENV": (36.0, -97.1, 2, 1), "SP": (36.0, -97.1, 2, 2)}


def test_status_changes_between_fetches(pages):
    got = {(r.objectid, r.from_fetch.day, r.to_fetch.day, r.old_status, r.new_status) for r in quality.occ_status_changes(pages).collect()}
    assert got == {(1, 2, 3, "AC", "PA"), (2, 1, 3, None, "AC")}


def test_fetches_per_county(pages):
    got = {r.county: (r.pages, r.error_replies, r.repeated_rows, r.refetched_pages, r.features, r.loaded)
           for r in quality.occ_fetch_audit(pages).collect()}
    assert got == {"X": (3, 0, 1, 1, 2, True), "Y": (0, 1, 0, 0, 0, False)}


def test_consensus_and_the_odd_vendor(gold):
    got = {r.uwi_10: (r.source_vendor, r.spread_m) for r in gold_stats.consensus_location(gold).collect()}
    assert got == {A: ("ENV", 1110.0), B: ("ENV", 500.0), C: ("ENV", 700.0), None: ("ENV", 900.0)}
    assert [tuple(r) for r in gold_stats.odd_vendor_out(gold).collect()] == [(A, "OCC", 2220.0, 0.0)]


def test_distances_per_vendor_pair(gold):
    bands = {(r.pair, r.band_low): r.wells for r in gold_stats.distance_histogram(gold).collect()}
    assert len(bands) == 21 and {k: n for k, n in bands.items() if n} == {
        ("env_occ", 500.0): 2, ("env_occ", 1000.0): 1, ("env_sp", 0.0): 1, ("env_sp", 10.0): 1, ("env_sp", 500.0): 2,
        ("occ_sp", 500.0): 1, ("occ_sp", 1000.0): 1}
    stats = {r.pair: tuple(r)[1:] for r in gold_stats.vendor_pair_stats(gold).collect()}
    assert stats["env_sp"] == (4, 402.5, 10.0, 900.0, 2, 2)
    (rate,) = gold_stats.sampled_disagreement_rate(gold, 1.0).collect()
    assert (rate.sampled, rate.est_percent) == (2, 50.0)
    assert [tuple(r)[:3] for r in gold_stats.vendor_offset_by_county(gold).collect()] == [("71001", "ENV-OCC", 1)]


def test_a_wrong_longitude_sign_is_found(spark):
    gold = spark.createDataFrame([(A, (97.0, 36.0, 4326), (-97.0, 36.0, 4326), None, 1e7, None, None, None)], GOLD_DDL)
    (r,) = gold_stats.sign_flip_candidates(gold).collect()
    assert (r.uwi_10, r.vendor, r.lon, r.corrected_distance_m) == (A, "ENV", 97.0, pytest.approx(0.0, abs=1e-6))


def test_strict_silver_takes_only_rows_that_pass(spark, scratch):
    good = {"API": A + "0000", "Regulatory_API": A, "Latitude": "36.0", "Longitude": "-97.0"}
    rows = [good, good | {"Latitude": "N/A"}, good | {"Regulatory_API": "12"}, good | {"Longitude": None}]
    bronze = spark.createDataFrame([tuple(r.get(c) for c in SP_BRONZE_COLUMNS) for r in rows], ", ".join(f"{c} string" for c in SP_BRONZE_COLUMNS))
    store = TableStore(spark, scratch)
    store.replace(bronze, BRONZE, BRONZE_TABLES["SP"])
    for strict, kept in ((False, 4), (True, 1)):
        SurfaceJob(spark, scratch, store, strict=strict).silver("SP")
        assert store.read(SILVER, SILVER_TABLES["SP"]).count() == kept
