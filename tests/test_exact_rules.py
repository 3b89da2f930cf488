"""Rules that hold to the letter: dates, conflicts between rows, and renamed report columns. All rows are made up here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from geoconcord.functions.cleaning import parse_date_text
from geoconcord.operators import spatial, wells
from geoconcord.session import ensure_checkpoint_dir
from geoconcord.sources import feeds


def test_text_after_a_date_makes_it_no_date(spark):
    rows = spark.createDataFrame([("2003-02-01",), ("2003-02-01\n",), ("02/01/2003\n",), ("2003-02-01T00:00:00\n",)], "d string")
    assert [r.t is None for r in rows.select(parse_date_text("d").alias("t")).collect()] == [False, True, True, True]


def test_a_value_in_a_neighbouring_column_is_a_conflict(spark):
    rows = spark.createDataFrame([("k", 1, "x", None), ("k", 1, None, "x"), ("k", 0, "old", None), ("m", 2, None, "y"), ("m", 2, None, "y")],
                                 "id string, app_row_changed int, a string, b string")
    kept, quarantine = wells.latest_rows(rows)
    assert [tuple(r) for r in kept.collect()] == [("m", 2, None, "y")]
    assert sorted(map(str, quarantine.collect())) == sorted(map(str, rows.where("id = 'k' and app_row_changed = 1").collect()))


def test_report_columns_with_spaces_are_renamed_and_may_not_collide(spark):
    spaced = spark.createDataFrame([("1",) * len(feeds.SP_BRONZE_COLUMNS)], [c.replace("_", " ") for c in feeds.SP_BRONZE_COLUMNS])
    assert feeds.sp_bronze(feeds.underscore_columns(spaced)).columns == list(feeds.SP_BRONZE_COLUMNS)
    with pytest.raises(ValueError):
        feeds.underscore_columns(spaced.withColumn("lease_name", F.lit("x")))


@pytest.mark.parametrize("links_per_task", [0, 40, 1000])
def test_a_long_chain_is_one_component(spark, links_per_task):
    ensure_checkpoint_dir(spark)
    order = [(i * 37) % 151 for i in range(151)]
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    nodes = spark.range(151).select(F.col("id").alias("node"), F.col("id").alias("label"))
    assert {r.component for r in spatial.connected_components(spark, nodes, edges, links_per_task).collect()} == {0}
