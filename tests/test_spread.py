"""The greatest distance within a group against comparing all its points."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from geo_oracle import python_vincenty
from geoconcord.functions.geodesy import vincenty_distance
from geoconcord.operators.spread import widest_spread


@pytest.mark.parametrize("limits", [(64, 1_000_000), (0, 4)])
def test_spread_equals_brute_force(spark, limits):
    rnd = random.Random(8)
    ring = lambda n, size: [(-97 + size * math.cos(i * 2 * math.pi / n), 36 + size * math.sin(i * 2 * math.pi / n)) for i in range(n)]
    groups = {
        "ring": ring(60, 0.01), "country": [(rnd.uniform(-104, -94), rnd.uniform(30, 40)) for _ in range(80)],
        "date line": [(rnd.choice((-179.99, 179.99)) + rnd.uniform(-0.005, 0.005), rnd.uniform(-1, 1)) for _ in range(40)],
        "two places": [(-97 + rnd.uniform(0, 1e-6) + far, 36.0) for far in (0, 0.1) for _ in range(30)],
        "two": [(-97.0, 36.0), (-97.0, 36.0001)], "repeated": [(-97.0, 36.0)] * 5, "one": [(-97.0, 36.0)],
    }
    rows = [(g, *p) for g, points in groups.items() for p in points + points[:3]]
    found = {r.name: r.max_spread_m for r in widest_spread(
        spark.createDataFrame(rows, "name string, lon double, lat double"), ["name"], *limits).collect()}
    expected = {g: max(python_vincenty(*a, *b) for a in points for b in points) for g, points in groups.items() if len(set(points)) > 1}
    assert found == pytest.approx(expected, abs=1e-6)


def test_a_key_with_very_many_points(spark):
    turn = F.col("id") * 2.399963
    far = F.sqrt(F.col("id") / 100_000) * 0.02
    disc = spark.range(100_000).select(F.lit("hot").alias("k"), (F.cos(turn) * far - 97).alias("lon"), (F.sin(turn) * far + 36).alias("lat"))
    found = widest_spread(disc, ["k"]).collect()[0].max_spread_m
    rim = disc.where(F.col("lon") < -97.0199).crossJoin(disc.where(F.col("lon") > -96.9801).select(F.col("lon").alias("lon2"), F.col("lat").alias("lat2")))
    least = rim.agg(F.max(vincenty_distance("lon", "lat", "lon2", "lat2"))).collect()[0][0]
    assert least <= found < least * 1.3 and found == pytest.approx(4438, abs=5)
