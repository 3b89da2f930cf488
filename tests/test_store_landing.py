"""Versioned tables, atomic replacement, and exact CSV landing round trips."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from geoconcord.sources import landing
from geoconcord.sources.store import TableStore


def test_replace_append_drop(spark, scratch):
    store = TableStore(spark, scratch)
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    store.replace(a, "bronze", "t", run="r1")
    assert store.written_by("bronze", "t", "r1") and store.tables("bronze") == ["t"]
    store.append(spark.createDataFrame([(2, "y", 3.5)], "k int, v string, extra double"), "bronze", "t",
                 files=["f1"])
    rows = sorted(store.read("bronze", "t").collect())
    assert [(r.k, r.extra) for r in rows] == [(1, None), (2, 3.5)]
    assert store.loaded_files("bronze", "t") == {"f1"}
    store.drop("bronze", "t")
    assert not store.exists("bronze", "t") and store.tables("bronze") == []
    with pytest.raises(FileNotFoundError):
        store.read("bronze", "t")


def test_unfinished_write_is_invisible(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace(spark.createDataFrame([(1,)], "k int"), "gold", "t")
    bad = spark.range(3).select(F.raise_error(F.lit("stop midway")).alias("k"))
    with pytest.raises(Exception):
        store.replace(bad, "gold", "t")
    assert [r.k for r in store.read("gold", "t").collect()] == [1]


def test_csv_landing_round_trip(spark, scratch):
    # Odd text made up for the test: quotes, commas, padding, empty text, accents, new lines.
    rows = [("Peñascal", 'He said "hi", twice', "  padded  ", "", 1.0000000150474662e30),
            ("O'KEL MAR", None, "line\nbreak", "x", -97.1139255),
            ("peñascal", "a,b", None, None, None)]
    df = spark.createDataFrame(rows, "county string, a string, b string, c string, d double")
    folder = landing.land_csv(df, f"{scratch}/occ", "county")
    files = landing.list_csv_files(spark, folder)
    assert len({f.rsplit("/", 2)[-2] for f in files}) == 2  # one folder per lower-cased county
    back = landing.load_csv(spark, files, df.schema, landing.folder_header(spark, folder))
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)
    mixed = landing.load_csv(spark, files, df.schema)
    assert mixed.exceptAll(df).count() == 0
