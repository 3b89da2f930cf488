"""Merged records, release differences and the monthly trend against plain Python over the same rows."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from brute_force import gold_rows
from geo_oracle import python_vincenty
from geoconcord.functions.geodesy import POINT_TYPE
from geoconcord.operators import merge, releases
from geoconcord.plans import jobs, layers

POINT = POINT_TYPE.simpleString()


def test_master_header_takes_the_first_value_of_each_column(spark):
    rows = [
        # vendor, source_key, uwi_10, uwi_14, county, geom
        ("SP", "s1", "1000100001", "10001000010000", "Sped", (1.0, 2.0, 4326)),
        ("OCC", "o1", "1000100001", "10001000010000", "OCCO", None),
        ("ENV", "e2", None, None, "LAST", None),
        ("ENV", "e1", "1000100001", "10001000010000", None, None),
        ("SP", None, None, None, None, None),
    ]
    long = spark.createDataFrame(rows + rows[:2], f"vendor string, source_key string, uwi_10 string, uwi_14 string, county string, geom {POINT}") \
        .withColumns({c: F.col("county") for c in ("operator", "well_name", "well_number", "well_status")})
    groups = spark.createDataFrame([(v, k, "g2" if k is None else "g1", 1 if k is None else 4) for v, k, *_ in rows],
                                   "vendor string, source_key string, group_id string, group_size long")
    found = {r.group_id: r for r in merge.master_headers(long, groups).collect()}
    one = found["g1"]
    assert (one.records, one.vendors, one.uwi_10, one.county, one.lon, one.lat) == (4, "ENV+OCC+SP", "1000100001", "LAST", 1.0, 2.0)
    assert tuple(found["g2"]) == ("g2", 1, "SP", *[None] * 8)


def test_master_headers_do_not_broadcast_the_records(spark):
    long = spark.createDataFrame([("SP", "s1", "1", "1", "A", (1.0, 2.0, 4326))],
                                 f"vendor string, source_key string, uwi_10 string, uwi_14 string, county string, geom {POINT}") \
        .withColumns({c: F.col("county") for c in ("operator", "well_name", "well_number", "well_status")})
    groups = spark.createDataFrame([("SP", "s1", "g", 1)], "vendor string, source_key string, group_id string, group_size long")
    merged = merge.master_headers(long, groups)
    assert "Broadcast" not in merged._jdf.queryExecution().executedPlan().toString()
    assert merged.first().group_id == "g"


def test_merged_records_equal_brute_force(spark, small_tables):
    table = jobs._well_table(spark, small_tables)
    rnd = random.Random(3)
    rows = [r.asDict() for r in table.collect()]
    found = {r.uwi_10: r.asDict() for r in merge.merged_records(table.unionByName(table.limit(0)).orderBy(F.rand(5))).collect()}
    partner = {a: b for pair in merge.RECORD_PAIRS for a, b in (pair, pair[::-1])}

    def has(row, name):
        value = row[name]
        return value is not None and not (isinstance(value, float) and math.isnan(value)) and not (isinstance(value, str) and not value.strip())

    wells = defaultdict(list)
    for row in rows:
        digits = "".join(c for c in row["uwi"] or "" if c in "0123456789")
        if len(digits) >= 10:
            wells[digits[:10]].append(row)
    assert found.keys() == wells.keys() and any(len(w) > 2 for w in wells.values())
    for key, own in wells.items():
        rnd.shuffle(own)
        own.sort(key=lambda r: r["id"])
        own.sort(key=lambda r: r["app_row_changed"] or datetime.min, reverse=True)
        assert (found[key]["records"], found[key]["repos"]) == (len(own), len({r["repo_id"] for r in own}))
        for name in set(found[key]) - {"uwi_10", "records", "repos"}:
            value = next((r[name] for r in own if has(r, name) and (name not in partner or has(r, partner[name]))), None)
            assert found[key][name] == value, (key, name)


def _read(folder: str, table: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{table}.parquet").astype(object).where(lambda d: d.notna(), None)


def _wells(rows: list[tuple]) -> dict:
    """Points and greatest distance of each keyed well."""
    return {r[0]: (r[1:4], max(d for d in r[4:7] if d is not None)) for r in rows if r[0] is not None}


def test_release_changes_equal_brute_force(spark, small_tables):
    env, sp = (_read(small_tables, t) for t in ("env_wells", "sp_report"))
    old, new = (_wells(gold_rows(_read(small_tables, t), env, sp)) for t in ("occ_earlier_fetches", "occ_features"))
    expected = {}
    for key in old.keys() | new.keys():
        (before, was), (after, now) = old.get(key, ((None,) * 3, None)), new.get(key, ((None,) * 3, None))
        if before != after:
            state = (was is not None and was > 500, now is not None and now > 500)
            expected[key] = ("added" if key not in old else "removed" if key not in new else "moved",
                             "+".join(v for v, a, b in zip(("ENV", "OCC", "SP"), before, after) if a != b), was, now,
                             {(True, True): "open", (False, True): "opened", (True, False): "resolved"}.get(state, "none"))
    found = {r.uwi_10: tuple(r)[1:] for r in jobs.gold_release_changes(spark, small_tables).collect()}
    assert found.keys() == expected.keys() and len(found) > 10
    for key, row in expected.items():
        assert found[key] == tuple(pytest.approx(v, abs=1e-3) if isinstance(v, float) else v for v in row)


def test_swapped_releases_give_the_opposite_changes(spark, small_tables):
    old, new = (layers.lazy_gold(spark, small_tables, occ_table=t).checkpoint() for t in ("occ_earlier_fetches", "occ_features"))
    opposite = {"added": "removed", "removed": "added", "opened": "resolved", "resolved": "opened"}
    there, back = (releases.release_changes(*pair).collect() for pair in ((old, new), (new, old)))
    assert sorted((r.uwi_10, r.change, r.dispute) for r in there) == sorted(
        (r.uwi_10, opposite.get(r.change, r.change), opposite.get(r.dispute, r.dispute)) for r in back)


def test_vendor_accuracy_recovers_known_errors(spark, small_tables):
    wells = _wells(gold_rows(*(_read(small_tables, t) for t in ("occ_features", "env_wells", "sp_report"))))
    squares = defaultdict(list)
    for key, (points, far) in wells.items():
        if None not in points and far <= 500:
            (a, b, c) = points
            row = [python_vincenty(*p, *q) ** 2 for p, q in ((a, b), (a, c), (b, c))]
            squares[key[:5]].append(row)
            squares[None].append(row)
    expected = {}
    for county, rows in squares.items():
        ab, ac, bc = (sum(r[i] for r in rows) / len(rows) for i in range(3))
        for vendor, twice in (("ENV", ab + ac - bc), ("OCC", ab + bc - ac), ("SP", ac + bc - ab)):
            expected[county, vendor] = (len(rows), pytest.approx(math.sqrt(max(twice, 0) / 2), abs=1e-4))
    assert {(r.county_key, r.vendor): (r.wells, r.error_m) for r in jobs.vendor_accuracy(spark, small_tables).collect()} == expected


def test_trend_equals_a_gold_table_per_month(spark, small_tables):
    env, sp = (_read(small_tables, t) for t in ("env_wells", "sp_report"))
    pages = pd.concat([_read(small_tables, t) for t in ("occ_earlier_fetches", "occ_features")])
    months = pages["fetched_at"].map(lambda t: t.date().replace(day=1))
    state, expected = {}, []
    for month in sorted(set(months)):
        now = {k: far > 500 for k, (points, far) in _wells(gold_rows(pages[months == month], env, sp)).items() if None not in points}
        again = [k for k in now if k in state]
        if now:
            flagged = sum(now.values())
            expected.append((month, len(now), flagged, pytest.approx(100 * flagged / len(now), abs=0.0051), len(again),
                             sum(now[k] for k in again), sum(state[k] for k in again)))
        state |= now
    found = jobs.vendor_disagreement_trend(spark, small_tables).orderBy("fetch_month").collect()
    assert [tuple(r) for r in found] == expected and sum(r.refetched for r in found)


def test_releases_are_finished_before_they_are_compared(spark, small_tables):
    plan = jobs.gold_release_changes(spark, small_tables)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan and "Join" not in plan
