"""The greatest distance between two points of each group, without comparing all of them.

A group's points are counted in cubes. Two cubes can only hold the farthest pair if
their opposite corners lie farther apart than some pair already measured; the
cubes of the pairs that remain are cut into smaller ones until few points are left to
compare. Groups of few points, the usual case, are compared at once. No task ever
holds a group: cubes are counted by a combinable aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoconcord.functions import geodesy as G
from geoconcord.operators.spatial import ecef
from geoconcord.session import ensure_checkpoint_dir

# Points are compared one by one once this few comparisons are left: per point over all groups, and between two cubes.
PAIRS_PER_POINT, PAIRS_PER_CUBES = 64, 1_000_000
_AXES = ("x", "y", "z")
_SMALLEST_RADIUS = G.WGS84_A * (1 - 1 / G.WGS84_INV_F) ** 2


def _longest_path(chord: Column) -> Column:
    """The longest that the path on the ellipsoid can be between points with this straight-line distance."""
    share = chord / (2 * _SMALLEST_RADIUS)
    arc = 2 * _SMALLEST_RADIUS * F.asin(F.least(share, F.lit(1.0)))
    return F.when(share < 1, arc * (1 + 1e-9) + 1e-6).otherwise(F.lit(float("inf")))


def _cube(level: int) -> Column:
    """The cube of a point after ``level`` cuts; edges are powers of two, so that cubes nest exactly."""
    return F.struct(*[F.floor(F.col(c) / F.col("edge") * 4.0 ** level).alias(c) for c in _AXES])


def _pairs_of(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """Each pair of cubes with every two of their ``parts`` (columns ``g``, ``whole``, ``part``), each two once."""
    a = parts.select("g", F.col("whole").alias("a"), F.col("part").alias("pa"))
    b = parts.select("g", F.col("whole").alias("b"), F.col("part").alias("pb"))
    return pairs.join(a, ["g", "a"]).join(b, ["g", "b"]).where((F.col("a") != F.col("b")) | (F.col("pa") <= F.col("pb")))


def widest_spread(points: DataFrame, keys: Sequence[str], pairs_per_point: int = PAIRS_PER_POINT,
                  pairs_per_cubes: int = PAIRS_PER_CUBES) -> DataFrame:
    """``keys`` and ``max_spread_m``, the greatest ellipsoidal distance between two points of a group.

    ``points`` has ``keys`` (not null), ``lon`` and ``lat`` (valid degrees). Repeated
    points count once, and groups of a single point are left out.
    """
    ensure_checkpoint_dir(points.sparkSession)
    x, y, z = ecef(F.col("lon"), F.col("lat"))
    places = points.select(F.struct(*keys).alias("g"), "lon", "lat").distinct().select("*", x.alias("x"), y.alias("y"), z.alias("z"))
    extent = F.greatest(*[F.max(c) - F.min(c) for c in _AXES], F.lit(1e-6))
    groups = places.groupBy("g").agg(F.count("*").alias("n"), F.pow(F.lit(2.0), F.ceil(F.log2(extent))).alias("edge")).where("n > 1")
    places = places.join(groups.select("g", "edge"), "g").checkpoint(eager=True)

    whole = F.struct(*[F.lit(0).cast("long").alias(c) for c in _AXES])
    pairs = places.groupBy("g").agg((F.count("*") * F.count("*")).alias("work")) \
        .select("g", whole.alias("a"), whole.alias("b"), "work")
    measured, level = [], 0
    allowed = pairs_per_point * places.count()
    while True:
        left = pairs.agg(F.coalesce(F.sum("work"), F.lit(0)), F.coalesce(F.max("work"), F.lit(0))).first()
        if left[0] <= allowed and left[1] <= pairs_per_cubes:
            break
        cube = F.struct(F.count("*").alias("n"), *[F.min(c).alias(f"{c}0") for c in _AXES], *[F.max(c).alias(f"{c}1") for c in _AXES],
                        F.min(F.struct("lon", "lat")).alias("p"))
        parts = places.groupBy("g", (_cube(level - 1) if level else whole).alias("whole"), _cube(level).alias("cube")) \
            .agg(cube.alias("box")).select("g", "whole", F.struct("cube", "box").alias("part"))
        across = F.sqrt(reduce(Column.__add__, [F.pow(F.greatest(
            F.col(f"pa.box.{c}1") - F.col(f"pb.box.{c}0"), F.col(f"pb.box.{c}1") - F.col(f"pa.box.{c}0")), F.lit(2)) for c in _AXES]))
        tried = _pairs_of(pairs.select("g", "a", "b"), parts).select(
            "g", F.col("pa.cube").alias("a"), F.col("pb.cube").alias("b"), (F.col("pa.box.n") * F.col("pb.box.n")).alias("work"),
            _longest_path(across).alias("at_most"),
            G.vincenty_distance("pa.box.p.lon", "pa.box.p.lat", "pb.box.p.lon", "pb.box.p.lat").alias("m")).checkpoint(eager=True)
        best = tried.groupBy("g").agg(F.max("m").alias("m"))
        measured.append(best)
        # Two cubes of one point each are settled.
        pairs = tried.drop("m").join(best, "g").where("work > 1 and at_most > m").select("g", "a", "b", "work").checkpoint(eager=True)
        level += 1
    rest = places.select("g", (_cube(level - 1) if level else whole).alias("whole"), F.struct("lon", "lat").alias("part"))
    measured.append(_pairs_of(pairs.select("g", "a", "b"), rest).select(
        "g", G.vincenty_distance("pa.lon", "pa.lat", "pb.lon", "pb.lat").alias("m")))
    return reduce(DataFrame.unionByName, measured).groupBy("g").agg(F.max("m").alias("max_spread_m")).select("g.*", "max_spread_m")
