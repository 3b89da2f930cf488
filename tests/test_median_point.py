"""The point nearest in total to a well's vendor points, against searches on a fine grid."""

from __future__ import annotations

import numpy as np
import pytest

from geo_oracle import python_vincenty
from geoconcord.functions.geodesy import vincenty_arrays, vincenty_direct, vincenty_inverse
from geoconcord.operators import median_point


def _total(lon, lat, lons, lats):
    return sum(vincenty_arrays(lon, lat, np.full(np.shape(lon), x), np.full(np.shape(lon), y)) for x, y in zip(lons, lats))


def _least(lons, lats, steps=90):
    """The least total found by grids that narrow around the three best points of the one before."""
    grid = [a.ravel() for a in np.meshgrid(np.linspace(-180, 180, 2 * steps), np.linspace(-89.9, 89.9, steps))]
    best = min(_total(np.array(lons), np.array(lats), lons, lats))
    tops = np.argsort(_total(*grid, lons, lats))[:3]
    for x, y in zip(grid[0][tops], grid[1][tops]):
        reach = 3.0
        while reach > 1e-7:
            around = [a.ravel() for a in np.meshgrid(x + np.linspace(-reach, reach, 21), np.clip(y + np.linspace(-reach, reach, 21), -90, 90))]
            total = _total(*around, lons, lats)
            x, y, reach = around[0][total.argmin()], around[1][total.argmin()], reach / 4
            best = min(best, total.min())
    return best


def test_direct_undoes_inverse():
    rng = np.random.default_rng(4)
    a, b, c, d = rng.uniform(-180, 180, 500), rng.uniform(-89, 89, 500), rng.uniform(-180, 180, 500), rng.uniform(-89, 89, 500)
    distance, azimuth = vincenty_inverse(a, b, c, d)
    near = distance < 1.89e7
    assert vincenty_arrays(*vincenty_direct(a, b, azimuth, distance), c, d)[near].max() < 1e-4


@pytest.mark.parametrize("lons, lats", [
    ([-97.0, -97.001, -97.0005], [36.0, 36.0, 36.002]),            # a small triangle: the point lies inside
    ([-97.0, -97.001, -97.0005], [36.0, 36.0, 36.00001]),          # a blunt corner is the point
    ([-97.0, 97.0, -97.002], [36.0, 36.0, 36.001]),                # one longitude with the wrong sign
    ([-97.0, 97.0, 36.0], [36.0, 36.0, -60.0]),                    # three continents
    ([0.0, 120.0, -120.0], [0.0, 0.0, 0.0]),                       # all around the equator
    ([179.999, -179.999, 180.0], [10.0, 10.0, 10.003]),            # across the date line
    ([-97.0, -97.0, 5.0], [36.0, 36.0, 80.0]),                     # two equal points
])
def test_totals_are_the_least(lons, lats):
    lon, lat, total = median_point.median_points(np.array([lons]), np.array([lats]))
    assert total[0] <= _least(lons, lats) + 0.01
    assert _total(lon, lat, lons, lats)[0] == pytest.approx(total[0], abs=1e-3)
    for order in ([1, 0, 2], [2, 1, 0], [1, 2, 0]):
        again = median_point.median_points(np.array([lons])[:, order], np.array([lats])[:, order])
        assert [a[0] for a in again] == [lon[0], lat[0], total[0]]


def test_small_triangle_has_its_point_where_all_corners_are_120_degrees_apart():
    lons, lats = np.array([[-97.0, -97.05, -97.02]]), np.array([[36.0, 36.01, 36.05]])
    lon, lat, _ = median_point.median_points(lons, lats)
    ways = sorted(np.degrees(vincenty_inverse(np.repeat(lon, 3), np.repeat(lat, 3), lons[0], lats[0])[1]))
    assert np.diff([*ways, ways[0] + 360]) == pytest.approx([120] * 3, abs=1e-3)


def test_gold_wells(spark):
    point = "struct<lon: double, lat: double, srid: int>"
    a, b, far = (-97.0, 36.0, 4326), (-97.01, 36.0, 4326), (97.0, 36.0, 4326)
    apart = python_vincenty(-97.0, 36.0, -97.01, 36.0)
    wide = python_vincenty(-97.0, 36.0, 97.0, 36.0)
    rows = [("two", a, None, b, None, apart, None), ("two", a, None, b, None, apart, None), ("far", a, far, None, wide, None, None),
            (None, a, a, a, 0.0, 0.0, 0.0)]
    gold = spark.createDataFrame(rows, f"uwi_10 string, geom_ENV {point}, geom_OCC {point}, geom_SP {point}, "
                                       "distance_env_occ double, distance_env_sp double, distance_occ_sp double")
    found = {r.uwi_10: r for r in median_point.geometric_medians(gold).collect()}
    assert len(found) == 3 and (found["two"].near, found["far"].near, found[None].near) == (True, False, True)
    assert found["two"].total_m == pytest.approx(apart, abs=1e-4) and found["two"].lon == pytest.approx(-97.005, abs=1e-9)
    assert found["far"].total_m == pytest.approx(wide, abs=1e-3) and abs(found["far"].lon) in (pytest.approx(0, abs=1e-6), pytest.approx(180, abs=1e-6))
    assert (found[None].lon, found[None].lat, found[None].total_m) == pytest.approx((-97.0, 36.0, 0.0), abs=1e-9)
