"""The point on the ellipsoid that is nearest in total to a well's vendor points.

With two points it is the middle of the path between them. With three, the
search moves from point to point: the three are drawn on a plane with their true
distances and directions from where the search stands, it goes to the plane's
best point (known in closed form), and starts again there. It stands still where
no direction leads nearer. The search begins at the best of the three points.
Where these lie far apart, the sum can have several low places, so a second
search begins at the best of points spread over the Earth.

Wells are worked through in Arrow batches without a shuffle.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from geoconcord.functions.geodesy import vincenty_arrays, vincenty_direct, vincenty_inverse
from geoconcord.operators.compare import GEOM_COLUMNS
from geoconcord.operators.gold_stats import distinct_gold
from geoconcord.operators.report import max_distance

NEAR_M = 10_000.0
# Beyond this spread, metres, one search may end in a low place that isn't the lowest.
_WIDE_M = 1_000_000.0
_STARTS = 400
_STARTS_ROWS = 2_000
_MOST_STEPS = 200
_SMALLEST_STEP_M = 1e-5

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def planar_median(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The point of least total distance to the three corners of each triangle (rows of ``x`` and ``y``)."""
    to_next = np.roll(x, -1, 1) - x, np.roll(y, -1, 1) - y
    to_last = np.roll(x, 1, 1) - x, np.roll(y, 1, 1) - y
    across = np.abs(to_next[0] * to_last[1] - to_next[1] * to_last[0])
    angle = np.arctan2(across, to_next[0] * to_last[0] + to_next[1] * to_last[1])
    opposite = np.roll(np.hypot(*to_next), -1, 1)
    blunt = angle >= np.radians(120)
    weight = opposite / np.where(blunt, 1.0, np.sin(angle + np.radians(60)))
    # At a corner of 120 degrees or more, the corner itself is the best point.
    weight = np.where(blunt.any(1, keepdims=True), blunt, weight)
    total = weight.sum(1)
    weight = np.where(total[:, None] > 0, weight / np.where(total > 0, total, 1.0)[:, None], 1 / 3)
    return (weight * x).sum(1), (weight * y).sum(1)


def _total(lon: np.ndarray, lat: np.ndarray, lons: np.ndarray, lats: np.ndarray) -> np.ndarray:
    return sum(vincenty_arrays(lon, lat, lons[:, i], lats[:, i]) for i in range(lons.shape[1]))


def _search(lon: np.ndarray, lat: np.ndarray, lons: np.ndarray, lats: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the searches from these starts end, and the total distance there."""
    lon, lat = lon.copy(), lat.copy()
    total, share = _total(lon, lat, lons, lats), np.ones(len(lon))
    going = np.arange(len(lon))
    for _ in range(_MOST_STEPS):
        if not len(going):
            break
        ways = [vincenty_inverse(lon[going], lat[going], lons[going, i], lats[going, i]) for i in range(3)]
        distance, azimuth = (np.stack(w, axis=1) for w in zip(*ways))
        x, y = planar_median(distance * np.sin(azimuth), distance * np.cos(azimuth))
        step = np.hypot(x, y) * share[going]
        new_lon, new_lat = vincenty_direct(lon[going], lat[going], np.arctan2(x, y), step)
        new_total = _total(new_lon, new_lat, lons[going], lats[going])
        # Close to the goal, totals differ by less than they are known to.
        better = (new_total <= total[going] + 1e-6) & (step > 0)
        moved = going[better]
        lon[moved], lat[moved], total[moved], share[moved] = new_lon[better], new_lat[better], new_total[better], 1.0
        share[going[~better]] /= 2
        going = going[step > _SMALLEST_STEP_M]
    return lon, lat, total


def _best_starts(lons: np.ndarray, lats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each well, the best of evenly spread points, by distances on a sphere."""
    number = np.arange(_STARTS) + 0.5
    z, turn = 1 - 2 * number / _STARTS, np.pi * (1 + 5 ** 0.5) * number
    flat = np.sqrt(1 - z * z)
    spread = np.stack([flat * np.cos(turn), flat * np.sin(turn), z])
    best = np.zeros(len(lons), int)
    for start in range(0, len(lons), _STARTS_ROWS):
        part = slice(start, start + _STARTS_ROWS)
        lam, phi = np.radians(lons[part]), np.radians(lats[part])
        points = np.stack([np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)], axis=-1)
        best[part] = sum(np.arccos(np.clip(points[:, i] @ spread, -1, 1)) for i in range(3)).argmin(1)
    return np.degrees(np.arctan2(spread[1], spread[0]))[best], np.degrees(np.arcsin(z))[best]


def median_points(lons: np.ndarray, lats: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Longitude, latitude and total distance of the best point for rows of two or three points.

    A missing point is NaN. The order of a row's points does not matter.
    """
    order = np.lexsort((lats, lons), axis=1)
    lons, lats = np.take_along_axis(lons, order, 1), np.take_along_axis(lats, order, 1)
    lon, lat, total = (np.full(len(lons), np.nan) for _ in range(3))
    three = ~np.isnan(lons[:, 2])
    if (two := np.flatnonzero(~three & ~np.isnan(lons[:, 1]))).size:
        distance, azimuth = vincenty_inverse(lons[two, 0], lats[two, 0], lons[two, 1], lats[two, 1])
        lon[two], lat[two] = vincenty_direct(lons[two, 0], lats[two, 0], azimuth, distance / 2)
        total[two] = _total(lon[two], lat[two], lons[two, :2], lats[two, :2])
    if (rows := np.flatnonzero(three)).size:
        lons, lats = lons[rows], lats[rows]
        sums = np.stack([_total(lons[:, i], lats[:, i], lons, lats) for i in range(3)], axis=1)
        first = sums.argmin(1)[:, None]
        found = np.stack(_search(np.take_along_axis(lons, first, 1)[:, 0], np.take_along_axis(lats, first, 1)[:, 0], lons, lats))
        if (wide := np.flatnonzero(sums.min(1) > _WIDE_M)).size:
            other = np.stack(_search(*_best_starts(lons[wide], lats[wide]), lons[wide], lats[wide]))
            nearer = other[2] < found[2, wide]
            found[:, wide[nearer]] = other[:, nearer]
        lon[rows], lat[rows], total[rows] = found
    return lon, lat, total


@F.pandas_udf(StructType([StructField(c, DoubleType()) for c in ("lon", "lat", "total_m")]))
def _median_point(lon_a: pd.Series, lat_a: pd.Series, lon_b: pd.Series, lat_b: pd.Series,
                  lon_c: pd.Series, lat_c: pd.Series) -> pd.DataFrame:
    lons, lats = (np.stack([s.to_numpy(dtype=float, na_value=np.nan) for s in parts], axis=1)
                  for parts in ((lon_a, lon_b, lon_c), (lat_a, lat_b, lat_c)))
    return pd.DataFrame(dict(zip(("lon", "lat", "total_m"), median_points(lons, lats))))


def geometric_medians(gold: DataFrame, near_m: float = NEAR_M) -> DataFrame:
    """Each gold well's most likely surface point and the sum of distances from there to its vendors' points.

    Rows equal in key and points count once. ``near`` marks wells none of whose
    points lie more than ``near_m`` apart. Where several points have the least
    sum, one of them is given.
    """
    columns = [F.col(f"{g}.{c}") for g in GEOM_COLUMNS for c in ("lon", "lat")]
    wells = distinct_gold(gold).select("uwi_10", _median_point(*columns).alias("p"), (max_distance() <= near_m).alias("near"))
    return wells.select("uwi_10", "p.lon", "p.lat", "p.total_m", "near")
