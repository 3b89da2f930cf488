"""The nearest neighbours of every point, exactly, however dense or sparse the points lie.

Points are put in the order of a space-filling curve and cut into leaves of equally
many places, so leaves are small where points are dense. A leaf's own places,
or a whole leaf close by, bound how far a place's neighbours can lie; the place is
then sent to those leaves only whose box comes that close. A few places near a
leaf's border visit more than one.

Points at the same place share their neighbours, and of these only the first few
by key can be neighbours of anyone. Each place is therefore searched for once and
carries no more keys than that, even if a third of all points lie there.

Straight-line distances choose the candidates. A path on the ellipsoid is at
least as long as the straight line, and no longer than an arc over the same line
whose radius is the ellipsoid's smallest radius of curvature, so no neighbour is missed.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from geoconcord.functions.geodesy import WGS84_A, WGS84_INV_F, vincenty_arrays
from geoconcord.session import ensure_checkpoint_dir

# Places in a leaf, as a power of two. Leaves grow beyond this only when there would be more than MOST_LEAVES.
LEAF_BITS = 11
# The boxes of all leaves are sent to every task: 56 bytes each.
MOST_LEAVES = 50_000
_CURVE_BITS = 20
_BLOCK = 1 << 20
_SMALLEST_RADIUS = WGS84_A * (1 - 1 / WGS84_INV_F) ** 2

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def earth_centred(lon: np.ndarray, lat: np.ndarray) -> np.ndarray:
    """Rows of x, y and z in metres."""
    f = 1.0 / WGS84_INV_F
    lam, phi = np.radians(lon), np.radians(lat)
    n = WGS84_A / np.sqrt(1.0 - f * (2.0 - f) * np.sin(phi) ** 2)
    return np.stack([n * np.cos(phi) * np.cos(lam), n * np.cos(phi) * np.sin(lam), n * (1.0 - f) ** 2 * np.sin(phi)], axis=1)


def longest_path(chord: np.ndarray) -> np.ndarray:
    """The longest that the shortest path between two points with this straight-line distance can be."""
    share = chord / (2 * _SMALLEST_RADIUS)
    arc = 2 * _SMALLEST_RADIUS * np.arcsin(np.minimum(share, 1.0))
    return np.where(share < 1, arc * (1 + 1e-9) + 1e-6, np.inf)


@F.pandas_udf(LongType())
def _curve_place(lon: pd.Series, lat: pd.Series) -> pd.Series:
    """Where a point comes on the curve: the bits of its three coordinates in turn."""
    cells = ((earth_centred(lon.to_numpy(), lat.to_numpy()) / WGS84_A + 1) / 2 * ((1 << _CURVE_BITS) - 1)).astype(np.int64)
    place = np.zeros(len(cells), np.int64)
    for bit in range(_CURVE_BITS):
        for axis in range(3):
            place |= (cells[:, axis] >> bit & 1) << (3 * bit + axis)
    return pd.Series(place)


def _chords(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(sum((a[:, None, i] - b[None, :, i]) ** 2 for i in range(3)))


def _blocks(rows: int, columns: int) -> list[slice]:
    size = max(1, _BLOCK // max(1, columns))
    return [slice(start, start + size) for start in range(0, rows, size)]


def _coordinates(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table.column("lon").to_numpy(), table.column("lat").to_numpy()


def _visits(table: pa.Table, leaves: np.ndarray, boxes: np.ndarray, count: int) -> pa.Table:
    """The leaves that each place of a leaf must search, and how far its ``count`` nearest points can lie."""
    lon, lat = _coordinates(table)
    own = earth_centred(lon, lat)
    bound = np.full(len(own), np.inf)
    if len(own) >= count:
        for rows in _blocks(len(own), len(own)):
            bound[rows] = longest_path(np.partition(_chords(own[rows], own), count - 1, axis=1)[:, count - 1])
    low, high, points = boxes[:, :3], boxes[:, 3:6], boxes[:, 6]
    gap = np.maximum(0, np.maximum(low - own.max(0), own.min(0) - high))
    close = np.flatnonzero(np.sqrt((gap ** 2).sum(1)) <= bound.max())
    low, high, full = low[close], high[close], points[close] >= count
    out = []
    for rows in _blocks(len(own), 3 * len(close)):
        at = own[rows, None, :]
        farthest = np.sqrt((np.maximum(np.abs(at - low), np.abs(at - high)) ** 2).sum(2))
        reach = np.minimum(bound[rows], longest_path(np.where(full, farthest, np.inf).min(1)))
        nearest = np.sqrt((np.maximum(0, np.maximum(low - at, at - high)) ** 2).sum(2))
        place, leaf = np.nonzero(nearest <= reach[:, None])
        out.append((leaves[close[leaf]], lon[rows][place], lat[rows][place], reach[place]))
    return pa.table([np.concatenate(c) for c in zip(*out)], ["leaf", "lon", "lat", "reach"])


def _found(places: pa.Table, visits: pa.Table, count: int) -> pa.Table:
    """For each visiting place, the ``count`` nearest points of a leaf, of equally near ones those with the smallest keys."""
    lon, lat = _coordinates(places)
    at_lon, at_lat = _coordinates(visits)
    reach = visits.column("reach").to_numpy()
    own, at = earth_centred(lon, lat), earth_centred(at_lon, at_lat)
    lists = places.column("keys").combine_chunks()
    offsets, keys = lists.offsets.to_numpy() - lists.offsets[0].as_py(), lists.flatten()
    rank = np.empty(len(keys), np.int64)
    rank[np.argsort(np.array(keys.to_pylist(), object), kind="stable")] = np.arange(len(keys))
    kind = keys.type
    out = [(np.zeros(0), np.zeros(0), np.zeros(0), np.zeros(0, np.int64))]
    for rows in _blocks(len(at), len(own)):
        chords = _chords(at[rows], own)
        limit = reach[rows]
        if len(own) > count:
            limit = np.minimum(limit, longest_path(np.partition(chords, count - 1, axis=1)[:, count - 1]))
        visit, place = np.nonzero(chords <= limit[:, None])
        visit += rows.start
        distance = vincenty_arrays(at_lon[visit], at_lat[visit], lon[place], lat[place])
        held = offsets[place + 1] - offsets[place]
        begin = np.cumsum(held) - held
        key = np.repeat(offsets[place] - begin, held) + np.arange(held.sum())
        visit, distance = np.repeat(visit, held), np.repeat(distance, held)
        order = np.lexsort((rank[key], distance, visit))
        visit, distance, key = visit[order], distance[order], key[order]
        first = np.searchsorted(visit, visit)
        best = np.arange(len(visit)) - first < count
        out.append((at_lon[visit[best]], at_lat[visit[best]], distance[best], key[best]))
    found_lon, found_lat, distance, key = (np.concatenate(c) for c in zip(*out))
    return pa.table([pa.array(found_lon), pa.array(found_lat), pa.array(distance), keys.take(pa.array(key)).cast(kind)],
                    ["lon", "lat", "distance_m", "key"])


def nearest_neighbours(points: DataFrame, count: int, key: str = "uwi_10") -> DataFrame:
    """``key``, and ``neighbours``: the ``count`` nearest other points with ``distance_m`` and ``key``, nearest first.

    ``points`` has ``key`` (text, unique, not null), ``lon`` and ``lat`` (valid
    degrees). Distances are those on the ellipsoid; equally near points follow by key. A
    point has fewer neighbours only if there are no more points.
    """
    ensure_checkpoint_dir(points.sparkSession)
    points = points.select(F.col(key).alias("key"), "lon", "lat").checkpoint()
    # A point's own key is among those nearest to its place, so one more is searched for.
    wanted = count + 1
    by_key = Window.partitionBy("lon", "lat").orderBy("key")
    places = points.withColumn("n", F.row_number().over(by_key)).where(F.col("n") <= wanted) \
        .groupBy("lon", "lat").agg(F.collect_list("key").alias("keys")).withColumn("place", _curve_place("lon", "lat")).checkpoint()
    number = places.count()
    bits = max(LEAF_BITS, (number // MOST_LEAVES).bit_length())
    # The increasing ids number the rows of each partition in order, from a multiple of 2^33 on.
    leaves = places.repartitionByRange(max(1, number >> bits + 2), "place", "lon", "lat").sortWithinPartitions("place", "lon", "lat") \
        .select(F.shiftright(F.monotonically_increasing_id(), bits).alias("leaf"), "lon", "lat", "keys").checkpoint()

    def box(table: pa.Table) -> pa.Table:
        at = earth_centred(*_coordinates(table))
        held = float(len(table.column("keys").combine_chunks().flatten()))
        return pa.table([table.column("leaf")[:1], pa.array([[*at.min(0), *at.max(0), held]])], ["leaf", "box"])

    summary = leaves.groupBy("leaf").applyInArrow(box, "leaf long, box array<double>").toPandas()
    names, boxes = summary["leaf"].to_numpy(np.int64), np.array(summary["box"].tolist()).reshape(-1, 7)
    visits = leaves.groupBy("leaf").applyInArrow(lambda table: _visits(table, names, boxes, wanted),
                                                 "leaf long, lon double, lat double, reach double")
    found = leaves.groupBy("leaf").cogroup(visits.groupBy("leaf")).applyInArrow(
        lambda own, at: _found(own, at, wanted), "lon double, lat double, distance_m double, key string")
    nearest = found.groupBy("lon", "lat").agg(F.slice(F.array_sort(F.collect_list(F.struct("distance_m", "key"))), 1, wanted).alias("near"))
    others = F.filter("near", lambda n: n["key"] != F.col("key"))
    return points.join(nearest, ["lon", "lat"]).select(F.col("key").alias(key), F.slice(others, 1, count).alias("neighbours"))


def county_outliers(wells: DataFrame, count: int = 10) -> DataFrame:
    """Compare each well's county, the first five characters of its key, with those of its nearest neighbours.

    A well is an outlier if all of them lie in one county that isn't its own.
    Of counties that equally many neighbours have, the smallest is named.
    ``wells`` has ``uwi_10``, ``lon`` and ``lat``, one row per key.
    """
    county = lambda k: F.substring(k, 1, 5)
    near = nearest_neighbours(wells, count).select(
        "uwi_10", county("uwi_10").alias("county_key"), F.array_max("neighbours.distance_m").alias("farthest_m"),
        F.transform("neighbours", lambda n: county(n["key"])).alias("around"))
    in_county = lambda c: F.size(F.filter("around", lambda x: x == c))
    ranked = F.transform(F.array_distinct("around"), lambda c: F.struct((-in_county(c)).alias("n"), c.alias("county")))
    own = in_county(F.col("county_key"))
    return near.select("uwi_10", "county_key", own.cast("long").alias("own_neighbours"),
                       F.array_min(ranked)["county"].alias("neighbour_county"), "farthest_m",
                       ((F.size(F.array_distinct("around")) == 1) & (own == 0)).alias("outlier"))
