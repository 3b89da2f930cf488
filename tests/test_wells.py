"""Nested well records: cleaning, latest-row selection, quarantine and upsert laws."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from geoconcord.operators import upsert as up
from geoconcord.operators import wells as W
from geoconcord.sources.store import TableStore


def _records(spark, rows):
    # Nested well records made up for the test: (repo, uwi, chgdate, cumoil, spud, lat).
    data = [{"repo_id": r, "uwi": {"uwi": u, "wsn": 1, "label": "L", "sortname": u},
             "bhloc": None, "locat": {"congress": "1-2N-3W", "lat": lat, "lon": -97.0, "x": 1.0, "y": 2.0},
             "well": {"adddate": "2001-01-01", "chgdate": c, "county": "C", "state": "XA", "fieldname": "F"},
             "zdata": {"spud_date": sp, "cumoil": oil, "cumgas": 1e31, "td": -5.0, "wtrdepth": float("nan")},
             "zflddef": {"active_datum": "KB"}}
            for r, u, c, oil, sp, lat in rows]
    schema = ("repo_id string, uwi struct<uwi:string,wsn:bigint,label:string,sortname:string>, "
              "bhloc struct<lat:double,lon:double>, locat struct<congress:string,lat:double,lon:double,x:double,y:double>, "
              "well struct<adddate:string,chgdate:string,county:string,state:string,fieldname:string>, "
              "zdata struct<spud_date:string,cumoil:double,cumgas:double,td:double,wtrdepth:double>, "
              "zflddef struct<active_datum:string>")
    return spark.createDataFrame(data, schema)


ROWS = [
    ("r1", "7100100001", "2001-01-01", 5.0, "1990-02-30", 36.0),
    ("r1", "7100100001", "2005-01-01", 6.0, "1990-02-03", 36.0),   # latest export wins
    ("r1", "7100100001", "2005-01-01", 6.0, "1990-02-03", 36.0),   # identical copy counts once
    ("r2", "7100100001", None, 7.0, "02/03/1990", 36.001),
    ("r3", "7100100002", "2005-01-01", 1.0, None, 36.0),
    ("r3", "7100100002", "2005-01-01", 2.0, None, 36.0),           # latest rows conflict
    ("r4", None, None, 1.0, "junk", None),
]


def test_clean_and_latest(spark):
    cleaned = W.cleaned_records(_records(spark, ROWS))
    assert cleaned.columns == W.WELL_COLUMNS
    kept, quarantine = W.latest_rows(cleaned)
    k = {(r.repo_id, r.uwi): r for r in kept.collect()}
    assert set(k) == {("r1", "7100100001"), ("r2", "7100100001"), ("r4", None)}
    r1 = k[("r1", "7100100001")]
    assert r1.cumoil == 6.0 and r1.cumgas is None and r1.spud_date == datetime(1990, 2, 3)
    assert k[("r2", "7100100001")].spud_date == datetime(1990, 2, 3)
    assert k[("r4", None)].spud_date is None
    assert {r.repo_id for r in quarantine.collect()} == {"r3"} and quarantine.count() == 2
    ids = {r.id for r in kept.collect()}
    assert len(ids) == 3


def test_well_analyses(spark):
    kept, _ = W.latest_rows(W.cleaned_records(_records(spark, ROWS)))
    checks = {(r.rule, r.value_a) for r in W.elevation_checks(kept).collect()}
    assert ("td_negative", -5.0) in checks
    assert W.repo_overlap(kept).collect()[0].shared_wells == 1
    assert W.repo_location_conflicts(kept).collect()[0].points == 2
    prod = {(r.state, r.fieldname): r for r in W.production_by_field(kept).collect()}
    assert prod[("XA", "F")].distinct_wells == 1 and prod[("XA", "F")].cumgas is None


def test_upsert_counts_and_laws(spark, scratch):
    store = TableStore(spark, scratch)
    target = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", None)], "id string, v double")
    store.replace(target, "wells", "well")
    batch = spark.createDataFrame([("b", 2.5), ("c", None), ("d", 4.0)], "id string, v double")
    c = up.upsert(store, "wells", "well", batch)
    assert (c.inserted, c.updated, c.unchanged) == (1, 1, 1)
    assert sorted(store.read("wells", "well").collect()) == sorted(
        spark.createDataFrame([("a", 1.0), ("b", 2.5), ("c", None), ("d", 4.0)], "id string, v double").collect())
    again = up.upsert(store, "wells", "well", batch)
    assert (again.inserted, again.updated, again.unchanged) == (0, 0, 3)
    for bad in ([("e", 1.0), ("e", 2.0)], [(None, 1.0)]):
        before = store.latest("wells", "well").version
        with pytest.raises(up.BatchKeyError):
            up.upsert(store, "wells", "well", spark.createDataFrame(bad, "id string, v double"))
        assert store.latest("wells", "well").version == before


def test_record_changes(spark):
    cleaned = W.cleaned_records(_records(spark, ROWS[:4]))
    ch = W.well_record_changes(cleaned).collect()
    cols = {r.column_name for r in ch}
    assert {"cumoil", "spud_date", "app_row_changed"} <= cols
    oil = [r for r in ch if r.column_name == "cumoil"][0]
    assert (oil.old_value, oil.new_value) == ("5.0", "6.0")


def test_stored_conflicts_give_the_same_quarantine(spark):
    cleaned = W.cleaned_records(_records(spark, ROWS))
    rows = lambda df: sorted(tuple(map(str, r)) for r in df.collect())
    plain, stored = W.latest_rows(cleaned), W.latest_rows(cleaned, store_conflicts=True)
    assert [rows(df) for df in plain] == [rows(df) for df in stored]
    assert stored[1].count() == 2
