"""Tables cut into buckets, and the history of agency features that is kept in them."""

from __future__ import annotations

import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from geoconcord.operators import history
from geoconcord.sources import feeds
from geoconcord.sources.store import TableStore


def test_only_the_buckets_of_replaced_keys_are_written(spark, scratch):
    store = TableStore(spark, scratch)
    rows = spark.range(200).select("id", F.lit("old").alias("v")).unionByName(
        spark.createDataFrame([(None, "old"), (None, "older")], "id long, v string"))
    store.replace_keys(rows.select("id"), rows, "l", "t", "id", buckets=16)
    before = store.latest("l", "t").buckets.folders
    keys = spark.createDataFrame([(7,), (None,), (900,)], "id long")
    fresh = spark.createDataFrame([(7, "new", 1), (7, "new", 2), (None, "new", 3)], "id long, v string, n int")
    store.replace_keys(keys, fresh, "l", "t", "id")
    after = store.latest("l", "t").buckets.folders
    touched = {str(b) for b in store.buckets_of("l", "t", keys)}
    assert 0 < len(touched) <= 3 and {b for b in after if after[b] != before.get(b)} <= touched
    assert all(after[b] == before[b] for b in before if b not in touched)
    found = sorted(((r.id is None, r.id, r.v, r.n) for r in store.read("l", "t").collect()), key=repr)
    assert found == sorted([(False, i, "old", None) for i in range(200) if i != 7]
                           + [(False, 7, "new", 1), (False, 7, "new", 2), (True, None, "new", 3)], key=repr)
    # Keys that lose all their rows leave their bucket; appended rows join theirs.
    store.replace_keys(rows.select("id"), fresh.limit(0), "l", "t", "id")
    assert store.read("l", "t").count() == 0 and store.read("l", "t").columns == ["id", "v", "n"]
    store.append(fresh, "l", "t")
    store.append(fresh, "l", "t")
    assert store.read("l", "t", store.buckets_of("l", "t", keys.where("id = 7"))).where("id = 7").count() == 4


def test_commits_that_would_harm_a_table_fail(spark, scratch):
    store = TableStore(spark, scratch)
    rows = spark.range(50).select("id", F.lit("a").alias("v"))
    store.replace(rows, "l", "t")
    store.replace_keys(rows.select("id").where("id = 1"), rows.where("id = 1"), "l", "t", "id")  # cuts the table
    with pytest.raises(ValueError, match="outside"):
        store.replace_keys(rows.select("id").where("id = 1"), rows, "l", "t", "id")
    with pytest.raises(ValueError, match="cut by"):
        store.replace_keys(rows.select("v"), rows, "l", "t", "v")
    with pytest.raises(ValueError, match="column 'v'"):
        store.append(rows.select("id", F.lit(1).alias("v")), "l", "t")
    assert sorted(r.id for r in store.read("l", "t").collect()) == list(range(50))


def expected_versions(rows):
    seen = defaultdict(dict)
    for r in rows:
        if r.attributes is not None and json.loads(r.attributes).get("objectid") is not None:
            own = seen[json.loads(r.attributes)["objectid"]]
            own[r.fetched_at] = max(own.get(r.fetched_at, ""), r.attributes)
    found = set()
    for feature, own in seen.items():
        runs = []
        for time in sorted(own):
            values = {k: v for k, v in json.loads(own[time]).items() if v is not None}
            if not runs or runs[-1][1] != values:
                runs.append((time, values))
        ends = [time for time, _ in runs[1:]] + [None]
        found |= {(feature, time, end, v.get("wellstatus"), v.get("sh_lat")) for (time, v), end in zip(runs, ends)}
    return found


def test_history_equals_brute_force_in_any_order(spark, small_tables, scratch):
    raw = feeds.read_table(spark, small_tables, feeds.OCC_EARLIER_TABLE).unionByName(
        feeds.read_table(spark, small_tables, feeds.OCC_TABLE))
    expected = expected_versions(raw.collect())
    assert sum(end is not None for _, _, end, _, _ in expected) > 10
    store = TableStore(spark, scratch)
    dealt = raw.withColumn("part", F.pmod(F.hash("county", "fetched_at"), F.lit(2)))
    order = [1, 0, 1]  # fetches of all times mixed, some offered twice
    for part in order:
        found = history.add_fetches(store, dealt.where(F.col("part") == part).drop("part"))
    assert {(r.objectid, r.valid_from, r.valid_to, r.wellstatus, r.sh_lat) for r in found.collect()} == expected
    assert found.count() == len(expected)
    time = random.Random(1).choice(sorted(v[1] for v in expected))
    known = {(v[0], v[3]) for v in expected if v[1] <= time and (v[2] is None or v[2] > time)}
    assert {(r.objectid, r.wellstatus) for r in history.as_of(found, time).collect()} == known
