"""The gold table against an independent brute force, and the feed rules on hand-built rows."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F

from brute_force import gold_rows
from geoconcord.operators import compare, standardize as st
from geoconcord.plans.layers import SurfaceJob, lazy_gold
from geoconcord.sources import feeds
from geoconcord.sources.store import TableStore


def _norm(row):
    def pt(p):
        return None if p is None else (round(p[0], 7), round(p[1], 7))

    def d(x):
        return None if x is None else round(x, 3)

    return (row[0], pt(row[1]), pt(row[2]), pt(row[3]), d(row[4]), d(row[5]), d(row[6]), row[7])


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_gold_matches_brute_force(spark, data_root, size):
    d = os.path.join(data_root, size)
    got = lazy_gold(spark, d).collect()
    got_rows = sorted((_norm((r.uwi_10, None if r.geom_ENV is None else (r.geom_ENV.lon, r.geom_ENV.lat),
                              None if r.geom_OCC is None else (r.geom_OCC.lon, r.geom_OCC.lat),
                              None if r.geom_SP is None else (r.geom_SP.lon, r.geom_SP.lat),
                              r.distance_env_occ, r.distance_env_sp, r.distance_occ_sp, r.well_name_ENV))
                       for r in got), key=repr)
    occ = pd.read_parquet(f"{d}/occ_features.parquet")
    env = pd.read_parquet(f"{d}/env_wells.parquet")
    sp = pd.read_parquet(f"{d}/sp_report.parquet")
    want = sorted((_norm(r) for r in gold_rows(occ, env, sp)), key=repr)
    assert len(got_rows) == len(want)
    assert got_rows == want


def test_stored_job_equals_lazy_plan_and_rerun_changes_nothing(spark, small_tables, scratch):
    store = TableStore(spark, scratch)
    first = SurfaceJob(spark, small_tables, store).run_all()
    assert first.exceptAll(lazy_gold(spark, small_tables)).count() == 0
    versions = {t: store.latest("gold", t).version for t in store.tables("gold")}
    again = SurfaceJob(spark, small_tables, store).run_all()
    assert {t: store.latest("gold", t).version for t in store.tables("gold")} == versions
    assert again.exceptAll(first).count() == 0 and first.exceptAll(again).count() == 0


OCC_SCHEMA = "county string, result_offset bigint, fetched_at timestamp, position int, attributes string, error string"


def _attrs(oid, api, status="AC", name="A"):
    # Feature attributes made up for the test.
    api_text = "null" if api is None else str(api)
    return (f'{{"objectid":{oid},"api":{api_text},"well_name":"{name}","well_num":"1","operator":"Op",'
            f'"county":"C","sh_lat":36.0,"sh_lon":-97.0,"wellstatus":"{status}","welltype":"OIL","spud":0}}')


def test_occ_rules(spark):
    t1 = datetime(2025, 1, 1, tzinfo=timezone.utc)
    t2 = datetime(2026, 1, 1, tzinfo=timezone.utc)
    rows = [
        ("A", 0, t1, 0, _attrs(1, 7100100001, "AC"), None),
        ("A", 0, t1, 0, _attrs(1, 7100100001, "AC"), None),      # identical repeat
        ("A", 0, t2, 0, _attrs(1, 7100100001, "PA"), None),      # later fetch wins
        ("A", 0, t2, 1, _attrs(2, None, "AC", "B"), None),       # absent key stays null
        ("A", 0, t2, 1, _attrs(2, None, "AC", "C"), None),       # equal time: greatest text wins
        ("B", 0, t1, 0, _attrs(3, 7100200001), None),
        ("B", 2000, t1, None, None, '{"code":500}'),             # error reply drops county B
    ]
    raw = spark.createDataFrame(rows, OCC_SCHEMA)
    out = {r.objectid: r for r in feeds.occ_bronze(raw).collect()}
    assert set(out) == {1, 2}
    assert out[1].wellstatus == "PA" and out[1].api == "7100100001"
    assert out[2].api is None and out[2].well_name == "C"
    assert out[1].spud == datetime(1970, 1, 1)
    assert sorted(r.objectid for r in feeds.occ_bronze(raw, counties=[" a "]).collect()) == [1, 2]


def test_env_and_sp_filters_and_underscores(spark):
    env = spark.createDataFrame(
        [(1, "0600100001", "XA", "ONE"), (1, "0600100001", "XA", "ONE"), (2, None, "XB", "TWO")],
        "WellID bigint, API_UWI_Unformatted string, StateProvince string, County string")
    for c in feeds.ENV_BRONZE_COLUMNS:
        if c not in env.columns:
            env = env.withColumn(c, F.lit(None).cast("string"))
    assert feeds.env_bronze(env, " xa ", "one").count() == 2
    assert feeds.env_bronze(env).where("WellID = 1").first().API_UWI_Unformatted == "0600100001"
    clash = spark.createDataFrame([(1, 2)], "`County Name` int, `county_name` int")
    with pytest.raises(ValueError):
        feeds.underscore_columns(clash)
    ok = feeds.underscore_columns(spark.createDataFrame([(1,)], "`Regulatory API` int"))
    assert ok.columns == ["Regulatory_API"]


def test_choice_names_and_null_keys(spark):
    def row(vendor, k10, k14, lon, lat, name=None):
        geom = None if lon is None else (lon, lat, 4326)
        return (k10, k14, lat, lon, geom, None, None, name, None, None, vendor, None)

    rows = [
        row("SP", "0507300001", "05073000010100", -97.0, 36.01),
        row("SP", "0507300001", "05073000010000", -97.0, 36.0),   # smallest long key wins
        row("OCC", "0507300001", "05073000010000", -97.0, 36.0),
        row("ENV", "0507300001", "05073000010000", None, None, "N1"),  # pointless ENV rows still name
        row("ENV", "0507300001", "05073000010000", None, None, "N2"),
        row("OCC", None, None, -98.0, 35.0), row("ENV", None, None, -98.0, 35.0, "Z"),
        row("OCC", "0507300009", "05073000090000", -98.0, 35.0),
    ]
    long = spark.createDataFrame(rows, st.SILVER_SCHEMA)
    gold = compare.surface_locations(long).collect()
    keyed = sorted((r.uwi_10 or "", r.well_name_ENV or "") for r in gold)
    assert keyed == [("", ""), ("0507300001", "N1"), ("0507300001", "N2")]
    main = [r for r in gold if r.uwi_10 == "0507300001"][0]
    assert main.geom_SP.lat == 36.0 and main.distance_occ_sp == 0.0 and main.geom_ENV is None
