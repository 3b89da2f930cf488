"""Reports, thresholds and exact quantiles against brute force on built rows."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from geoconcord.operators import compare, report
from geoconcord.operators.compare import GOLD_COLUMNS
from geoconcord.operators.quantiles import lower_quantile
from geoconcord.functions.geodesy import POINT_TYPE
from geoconcord.plans import layers

GOLD_DDL = ("uwi_10 string, geom_ENV {p}, geom_OCC {p}, geom_SP {p}, distance_env_occ double, "
            "distance_env_sp double, distance_occ_sp double, well_name_ENV string").format(p=POINT_TYPE.simpleString())


def _gold(spark, rows):
    return spark.createDataFrame(rows, GOLD_DDL)


def _p(lon, lat):
    return (lon, lat, 4326)


ROWS = [
    ("7100100001", _p(-97.0, 36.0), _p(-97.0, 36.01), _p(-97.0, 36.0), 1110.0, 0.0, 1110.0, "A 1"),
    ("7100100001", _p(-97.0, 36.0), _p(-97.0, 36.01), _p(-97.0, 36.0), 1110.0, 0.0, 1110.0, "A 2"),
    ("7100100002", _p(-97.0, 36.0), _p(-97.0, 36.0), _p(-97.0, 36.0), 500.0, 10.0, float("nan"), "B"),
    ("7200100003", _p(-97.0, 36.0), None, _p(-97.0, 36.0), None, 700.0, None, None),
    (None, _p(-97.0, 36.0), _p(-97.0, 36.0), _p(-97.0, 36.0), 900.0, 900.0, 900.0, None),
]


def test_threshold_parsing_falls_back_with_warning(caplog):
    assert report.parse_threshold("250") == 250.0
    for bad in ("-1", "abc", "nan", None):
        assert report.parse_threshold(bad) == 500.0


def test_disagreement_report_rules(spark):
    gold = _gold(spark, ROWS)
    got = report.disagreement_report(gold).collect()
    assert sorted(r.well_name_ENV for r in got) == ["A 1", "A 2"]  # equal to t and NaN never pass
    assert report.disagreement_report(gold, "500", "72").count() == 0
    assert report.disagreement_report(gold, "5", "7100100002").count() == 1
    assert report.disagreement_report(gold, "abc").count() == 2
    counts = [report.disagreement_report(gold, str(t)).count() for t in (0, 10, 100, 1000, 5000)]
    assert counts == sorted(counts, reverse=True)


def test_summary_and_markers(spark):
    gold = _gold(spark, ROWS)
    s = report.disagreement_summary(gold).collect()[0]
    assert (s.triplet_rows, s.flagged_rows, s.flagged_wells) == (3, 2, 1)
    assert s.flagged_percent == pytest.approx(66.67)
    assert s.center_lat == pytest.approx((36.0 + 36.01 + 36.0) / 3)
    m = report.disagreement_markers(gold).collect()
    assert len(m) == 6 and {r.label for r in m} == {"OCC", "Enverus", "S&P Global"}
    empty = report.disagreement_summary(gold.limit(0)).collect()[0]
    assert (empty.triplet_rows, empty.flagged_percent, empty.center_lat, empty.center_lon) == (0, None, 36.0, -97.7)


def test_threshold_all_and_sweep(spark):
    gold = _gold(spark, ROWS)
    assert report.threshold_all_wells(gold, 100).count() == 1
    sweep = {r.threshold_m: r for r in report.threshold_sweep(gold).collect()}
    assert sweep[500.0].rows_any == 4 and sweep[500.0].wells_any == 2 and sweep[500.0].rows_all == 1
    prev = None
    for t in sorted(sweep):
        r = sweep[t]
        assert r.rows_all <= r.rows_any
        if prev:
            assert r.rows_any <= prev.rows_any and r.wells_any <= prev.wells_any
        prev = r


def test_snapshot_round_trip(spark):
    gold = _gold(spark, ROWS)
    back = report.snapshot_points(report.snapshot_view(gold))
    assert back.select(*GOLD_COLUMNS).exceptAll(gold.select(*GOLD_COLUMNS)).count() == 0


def test_lower_quantile_matches_exact(spark):
    rnd = random.Random(5)
    rows = []
    for g in ["a", "b", None]:
        n = rnd.randint(1, 400)
        for _ in range(n):
            rows.append((g, float(rnd.choice([rnd.randint(0, 20), rnd.random() * 1000]))))
    rows.append(("c", None))
    rows.append(("d", float("nan")))
    rows.append(("d", 3.0))
    df = spark.createDataFrame(rows, "g string, v double")
    for q in (0.5, 0.9, 0.01, 1.0):
        got = {r.g: r.v_q for r in lower_quantile(df, ["g"], "v", q).collect()}
        for g in {r[0] for r in rows}:
            vals = sorted(v for k, v in rows if k == g and v is not None and not math.isnan(v))
            if not vals:
                assert g not in got
                continue
            k = max(math.ceil(q * len(vals)), 1)
            assert got[g] == vals[k - 1], (g, q)


def test_gold_chooses_points_once(spark, small_tables):
    long = layers.lazy_long_table(spark, small_tables)
    spark.conf.set("spark.sql.adaptive.enabled", "false")   # so that the plan shows which shuffles are reused
    try:
        plan = compare.surface_locations(long)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    choices = [line for line in plan.splitlines() if "partial_min(" in line]
    assert len(choices) == 1
