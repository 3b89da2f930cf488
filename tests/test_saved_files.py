"""Records and service replies read from JSON files; all rows are made up here."""

from __future__ import annotations

import json
import math
from datetime import datetime
from pathlib import Path

import pytest

from geoconcord.operators import wells
from geoconcord.plans import jobs
from geoconcord.sources import feeds
from geoconcord.sources.store import TableStore

AT = datetime(2026, 1, 2, 3, 4, 5, 678901)


def _feature(objectid, county, name="A"):
    return {"attributes": {"objectid": objectid, "api": 600100001, "county": county, "well_name": name, "sh_lat": 35.5}}


@pytest.fixture()
def saved(spark, scratch):
    """A folder of replies, the way to replace one, and their list."""
    texts = {
        "b.json": json.dumps({"features": [_feature(1, "O'ÑA"), _feature(2, "O'ÑA")]}),
        "a.json": json.dumps({"features": [_feature(3, "O'ÑA"), {"attributes": None}]}, indent=2),
        "c.json": '{"features": []}',
        "d.json": '{"error": {"code": 500, "message": "made up"}}',
        "e.json": json.dumps({"features": [_feature(4, "ELM")]}),
    }
    for name, text in texts.items():
        Path(scratch, name).write_text(text, "utf-8")
    rows = [("b.json", "O'ÑA", 0, AT), ("a.json", "O'ÑA", 2000, AT), ("c.json", "OAK", 0, AT), ("d.json", "ELM", 2000, AT),
            ("e.json", "ELM", 0, AT)]
    return scratch, spark.createDataFrame(rows, "file string, county string, result_offset long, fetched_at timestamp")


@pytest.mark.parametrize("text", [None, '{"features": [{"attributes": {"objectid": 1', "", "{}", "[]"])
def test_a_lost_or_broken_reply_fails_the_load_and_keeps_the_table(spark, saved, scratch, text):
    folder, listing = saved
    store = TableStore(spark, f"{scratch}/store")
    assert sorted(r.objectid for r in jobs.occ_page_files_ingest(spark, folder, listing, store).collect()) == [1, 2, 3]
    if text is None:
        listing = listing.union(spark.createDataFrame([("gone.json", "ASH", 0, AT)], listing.schema))
    else:
        Path(folder, "b.json").write_text(text, "utf-8")
    with pytest.raises(Exception, match="saved reply|MALFORMED|Malformed"):
        jobs.occ_page_files_ingest(spark, folder, listing, store)
    assert store.read("bronze", "well_header_occ").count() == 3


def test_json_records_keep_values_and_types(spark, scratch):
    remark = ' two\nlines, "quotes",   Ñ\t '
    first = {"zdata": {"wtrdepth": "NaN", "td": 1.0000000150474662e30, "cumoil": 3}, "repo_id": "r1",
             "uwi": {"uwi": "0600100001", "wsn": 9007199254740993}, "well": {"remarks": remark, "label": 12}, "unknown": 1}
    Path(scratch, "z.json").write_text(json.dumps(first) + "\n" + '{"repo_id": "NaN"}\n', "utf-8")
    Path(scratch, "more").mkdir()
    Path(scratch, "more", "a.txt").write_text(json.dumps({"repo_id": "r3", "well": None}, ensure_ascii=False), "utf-8")
    rows = {r.repo_id: r for r in feeds.read_well_json(spark, scratch).collect()}
    assert set(rows) == {"r1", "NaN", "r3"}
    one = rows["r1"]
    assert math.isnan(one.zdata.wtrdepth) and (one.zdata.td, one.zdata.cumoil) == (1.0000000150474662e30, 3.0)
    assert (one.uwi.wsn, one.well.remarks, one.well.label, one.bhloc) == (9007199254740993, remark, "12", None)
    flat = wells.flatten(feeds.read_well_json(spark, f"{scratch}/more"))
    assert dict(flat.dtypes)["bottom_lat"] == "double" and dict(flat.dtypes)["symbol"] == "bigint"


def test_a_cut_off_record_fails_the_read(spark, scratch):
    Path(scratch, "a.json").write_text('{"repo_id": "r1"}\n{"repo_id": "r2", "uwi": {"uw', "utf-8")
    with pytest.raises(Exception, match="MALFORMED|Malformed"):
        feeds.read_well_json(spark, scratch).collect()


def test_json_export_gives_the_same_table_however_it_is_split(spark, small_tables, scratch):
    records = feeds.read_table(spark, small_tables, feeds.WELL_RECORDS_TABLE)
    records.repartition(7).write.json(f"{scratch}/seven")
    records.orderBy("repo_id").coalesce(1).write.json(f"{scratch}/one")
    expected = jobs.nested_well_ingest(spark, small_tables)
    for folder in ("seven", "one"):
        got = jobs.well_json_ingest(spark, f"{scratch}/{folder}")
        assert got.dtypes == expected.dtypes and got.count() == expected.count() and got.exceptAll(expected).isEmpty()
