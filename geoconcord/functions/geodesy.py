"""Point columns, ellipsoidal distance and datum shifts as Spark column expressions.

A point is ``struct<lon:double, lat:double, srid:int>``, longitude first. All
formulas are built from built-in Spark functions so they run inside the JVM.

Distance uses the inverse formula of Vincenty (1975) on the WGS84 ellipsoid,
unrolled into one projection per iteration (:func:`with_distances`), so it
compiles into whole-stage code and the plan grows linearly with the iteration
count. Pairs that do not converge (nearly antipodal points, more than about
18,900 km apart) fall back to the great-circle distance on the mean-radius
sphere, which is within 0.5 % there.

The NAD27 to WGS84 shift converts geodetic coordinates on Clarke 1866 to
geocentric ones, applies the published mean three-parameter shift for the
contiguous United States, and converts back on WGS84 with Bowring's formula.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

# WGS84 ellipsoid: semi-major axis in metres and inverse flattening.
WGS84_A = 6378137.0
WGS84_INV_F = 298.257223563
# Clarke 1866 ellipsoid (NAD27): semi-major and semi-minor axes in metres.
CLARKE1866_A = 6378206.4
CLARKE1866_B = 6356583.8
# Mean NAD27 to WGS84 geocentric shift for the contiguous US, metres (dX, dY, dZ).
NAD27_TO_WGS84_SHIFT = (-8.0, 160.0, 176.0)
# Mean Earth radius used by the spherical fallback, metres.
MEAN_RADIUS = 6371008.8

SRID_WGS84 = 4326
SRID_NAD27 = 4267
SRID_UNKNOWN = 0
KNOWN_SRIDS = (SRID_UNKNOWN, SRID_WGS84, SRID_NAD27)

POINT_TYPE = StructType([
    StructField("lon", DoubleType()),
    StructField("lat", DoubleType()),
    StructField("srid", IntegerType()),
])

VINCENTY_TOLERANCE = 1e-12

# Ship this module's task-side functions by value, so executors need not have
# the package installed to run the vectorized distance.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def let(bindings: dict[str, Column], body) -> Column:
    """Evaluate ``body`` over named values that are each computed once.

    ``body`` receives a struct column holding the bindings. The values enter
    the plan once, however often ``body`` refers to them, which keeps
    expressions small when the optimizer inlines them into filters.
    """
    init = F.struct(*[c.alias(n) for n, c in bindings.items()])
    return F.aggregate(F.array(F.lit(0)), init, lambda acc, _x: acc, body)


def _div(num: Column, den: Column, default: float = 0.0) -> Column:
    """Division that yields ``default`` when the divisor is zero (ANSI-safe)."""
    return F.when(den != 0, num / den).otherwise(F.lit(default))


def valid_coordinates(lon, lat) -> Column:
    """True when both values are finite with |lat| <= 90 and |lon| <= 180."""
    # NaN is greater than any number. Each value stands here once, as filters repeat what it is computed from.
    return F.coalesce((F.abs(_c(lat)) <= 90.0) & (F.abs(_c(lon)) <= 180.0), F.lit(False))


def make_point(lon, lat, srid: int | Column = SRID_WGS84, require_valid: bool = True) -> Column:
    """A point struct, or null when a coordinate is missing (or invalid)."""
    lon, lat = _c(lon).cast("double"), _c(lat).cast("double")
    srid_col = srid if isinstance(srid, Column) else F.lit(srid)
    cond = valid_coordinates(lon, lat) if require_valid else (lon.isNotNull() & lat.isNotNull())
    return F.when(cond, F.struct(lon.alias("lon"), lat.alias("lat"), srid_col.cast("int").alias("srid")))


def make_wgs84_point(lon, lat, srid: int) -> Column:
    """A WGS84 point struct from coordinates in the datum of ``srid``, or null when a coordinate is missing or invalid.

    Whether it is null follows from the coordinates alone, so filters on that move no point.
    """
    if srid == SRID_WGS84:
        return make_point(lon, lat)
    if srid != SRID_NAD27:
        raise ValueError(f"cannot transform points of SRID {srid}")
    return F.when(valid_coordinates(lon, lat), nad27_to_wgs84_struct(_c(lon), _c(lat)))


def check_srid(srid: int) -> int:
    if srid not in KNOWN_SRIDS:
        raise ValueError(f"unknown SRID {srid}; known: {KNOWN_SRIDS}")
    return srid


def spherical_distance(lon1, lat1, lon2, lat2) -> Column:
    """Great-circle (haversine) distance in metres on the mean-radius sphere."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = p2 - p1
    dlam = F.radians(_c(lon2)) - F.radians(_c(lon1))
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2)
    h = F.least(F.greatest(h, F.lit(0.0)), F.lit(1.0))
    return 2 * MEAN_RADIUS * F.asin(F.sqrt(h))


VINCENTY_MAX_ITERATIONS = 200


def vincenty_arrays(lon1, lat1, lon2, lat2) -> np.ndarray:
    """Vincenty's inverse distance in metres for arrays of degrees (WGS84), as :func:`vincenty_inverse` gives it."""
    return vincenty_inverse(lon1, lat1, lon2, lat2)[0]


def vincenty_inverse(lon1, lat1, lon2, lat2) -> tuple[np.ndarray, np.ndarray]:
    """Distance in metres and azimuth at the first point, in radians from north to east (WGS84, arrays of degrees).

    Each element iterates until its longitude on the auxiliary sphere changes
    by at most 1e-12 rad; elements that never converge (nearly antipodal) get
    the spherical distance and azimuth. NaN in any coordinate gives NaN.
    """
    lon1, lat1, lon2, lat2 = (np.asarray(x, dtype=float) for x in (lon1, lat1, lon2, lat2))
    a = WGS84_A
    f = 1.0 / WGS84_INV_F
    b = a * (1.0 - f)
    out = np.full(lon1.shape, np.nan)
    ok = ~(np.isnan(lon1) | np.isnan(lat1) | np.isnan(lon2) | np.isnan(lat2))
    with np.errstate(all="ignore"):
        big_l = np.radians(lon2 - lon1)
        u1 = np.arctan((1.0 - f) * np.tan(np.radians(lat1)))
        u2 = np.arctan((1.0 - f) * np.tan(np.radians(lat2)))
        su1, cu1, su2, cu2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)
        lam = big_l.copy()
        sin_s = np.zeros_like(lam)
        cos_s = np.ones_like(lam)
        sigma = np.zeros_like(lam)
        cos2a = np.ones_like(lam)
        cos2sm = np.zeros_like(lam)
        active = ok.copy()
        done = np.zeros(lam.shape, dtype=bool)
        for _ in range(VINCENTY_MAX_ITERATIONS):
            i = np.nonzero(active)[0]
            if i.size == 0:
                break
            sl, cl = np.sin(lam[i]), np.cos(lam[i])
            s_ = np.hypot(cu2[i] * sl, cu1[i] * su2[i] - su1[i] * cu2[i] * cl)
            c_ = su1[i] * su2[i] + cu1[i] * cu2[i] * cl
            g_ = np.arctan2(s_, c_)
            sa = np.where(s_ != 0, cu1[i] * cu2[i] * sl / np.where(s_ != 0, s_, 1.0), 0.0)
            ca = 1.0 - sa * sa
            cm = np.where(ca != 0, c_ - 2.0 * su1[i] * su2[i] / np.where(ca != 0, ca, 1.0), 0.0)
            c = f / 16.0 * ca * (4.0 + f * (4.0 - 3.0 * ca))
            new = big_l[i] + (1.0 - c) * f * sa * (g_ + c * s_ * (cm + c * c_ * (-1.0 + 2.0 * cm * cm)))
            sin_s[i], cos_s[i], sigma[i], cos2a[i], cos2sm[i] = s_, c_, g_, ca, cm
            settled = (np.abs(new - lam[i]) <= VINCENTY_TOLERANCE) | (s_ == 0)
            lam[i] = new
            done[i[settled]] = True
            active[i[settled]] = False
        u_sq = cos2a * (a * a - b * b) / (b * b)
        big_a = 1.0 + u_sq / 16384.0 * (4096.0 + u_sq * (-768.0 + u_sq * (320.0 - 175.0 * u_sq)))
        big_b = u_sq / 1024.0 * (256.0 + u_sq * (-128.0 + u_sq * (74.0 - 47.0 * u_sq)))
        d_sigma = big_b * sin_s * (cos2sm + big_b / 4.0 * (
            cos_s * (-1.0 + 2.0 * cos2sm ** 2)
            - big_b / 6.0 * cos2sm * (-3.0 + 4.0 * sin_s ** 2) * (-3.0 + 4.0 * cos2sm ** 2)))
        ellipsoidal = np.where(sin_s == 0, 0.0, b * big_a * (sigma - d_sigma))
        p1, p2 = np.radians(lat1), np.radians(lat2)
        h = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(np.radians(lon2 - lon1) / 2) ** 2
        sphere = 2.0 * MEAN_RADIUS * np.arcsin(np.sqrt(np.clip(h, 0.0, 1.0)))
        lam = np.where(done, lam, big_l)
        azimuth = np.arctan2(cu2 * np.sin(lam), cu1 * su2 - su1 * cu2 * np.cos(lam))
    out[ok & done] = ellipsoidal[ok & done]
    out[ok & ~done] = sphere[ok & ~done]
    return out, azimuth


def vincenty_direct(lon, lat, azimuth, distance) -> tuple[np.ndarray, np.ndarray]:
    """Longitude and latitude in degrees after ``distance`` metres from a point on, towards ``azimuth`` in radians (WGS84)."""
    a, f = WGS84_A, 1.0 / WGS84_INV_F
    b = a * (1.0 - f)
    sin_1, cos_1 = np.sin(azimuth), np.cos(azimuth)
    tan_u = (1.0 - f) * np.tan(np.radians(lat))
    cos_u = 1.0 / np.sqrt(1.0 + tan_u * tan_u)
    sin_u = tan_u * cos_u
    from_equator = np.arctan2(tan_u, cos_1)
    sin_a = cos_u * sin_1
    cos2a = 1.0 - sin_a * sin_a
    u_sq = cos2a * (a * a - b * b) / (b * b)
    big_a = 1.0 + u_sq / 16384.0 * (4096.0 + u_sq * (-768.0 + u_sq * (320.0 - 175.0 * u_sq)))
    big_b = u_sq / 1024.0 * (256.0 + u_sq * (-128.0 + u_sq * (74.0 - 47.0 * u_sq)))
    sigma = distance / (b * big_a)
    # Each pass shrinks the error by a factor of about the flattening.
    for _ in range(8):
        mid = np.cos(2.0 * from_equator + sigma)
        sin_s, cos_s = np.sin(sigma), np.cos(sigma)
        sigma = distance / (b * big_a) + big_b * sin_s * (mid + big_b / 4.0 * (
            cos_s * (-1.0 + 2.0 * mid * mid)
            - big_b / 6.0 * mid * (-3.0 + 4.0 * sin_s * sin_s) * (-3.0 + 4.0 * mid * mid)))
    mid = np.cos(2.0 * from_equator + sigma)
    sin_s, cos_s = np.sin(sigma), np.cos(sigma)
    lat_2 = np.arctan2(sin_u * cos_s + cos_u * sin_s * cos_1,
                       (1.0 - f) * np.hypot(sin_a, sin_u * sin_s - cos_u * cos_s * cos_1))
    lam = np.arctan2(sin_s * sin_1, cos_u * cos_s - sin_u * sin_s * cos_1)
    c = f / 16.0 * cos2a * (4.0 + f * (4.0 - 3.0 * cos2a))
    big_l = lam - (1.0 - c) * f * sin_a * (sigma + c * sin_s * (mid + c * cos_s * (-1.0 + 2.0 * mid * mid)))
    lon_2 = np.asarray(lon, float) + np.degrees(big_l)
    return (lon_2 + 180.0) % 360.0 - 180.0, np.degrees(lat_2)


@F.pandas_udf(DoubleType())
def _vincenty_udf(lon1: pd.Series, lat1: pd.Series, lon2: pd.Series, lat2: pd.Series) -> pd.Series:
    return pd.Series(vincenty_arrays(lon1.to_numpy(dtype=float, na_value=np.nan),
                                     lat1.to_numpy(dtype=float, na_value=np.nan),
                                     lon2.to_numpy(dtype=float, na_value=np.nan),
                                     lat2.to_numpy(dtype=float, na_value=np.nan)))


def vincenty_distance(lon1, lat1, lon2, lat2) -> Column:
    """Shortest distance in metres on the WGS84 ellipsoid; null when a coordinate is null.

    Evaluated in Arrow batches by a vectorized pandas UDF. The built-in
    alternative (Vincenty's loop unrolled into column expressions) outgrows
    whole-stage codegen's method size limit after four steps and then ran
    about six times slower on the same data.
    """
    return _vincenty_udf(*(_c(x).cast("double") for x in (lon1, lat1, lon2, lat2)))


def point_distance(p1, p2) -> Column:
    """Ellipsoidal distance in metres between two point structs.

    Null when either point is null; points with different SRIDs fail.
    """
    p1, p2 = _c(p1), _c(p2)
    mixed = p1.isNotNull() & p2.isNotNull() & (p1["srid"] != p2["srid"])
    return F.when(mixed, F.raise_error(F.lit("points with different SRIDs cannot be compared")).cast("double")) \
        .otherwise(vincenty_distance(p1["lon"], p1["lat"], p2["lon"], p2["lat"]))


def with_point_distances(df: DataFrame, pairs: dict[str, tuple]) -> DataFrame:
    """Add the ellipsoidal distance between two point-struct columns per entry of ``pairs``."""
    return df.withColumns({n: point_distance(a, b) for n, (a, b) in pairs.items()})


def nad27_to_wgs84_struct(lon: Column, lat: Column) -> Column:
    """The WGS84 point struct of a NAD27 position at zero height."""
    a1, b1 = CLARKE1866_A, CLARKE1866_B
    e1sq = 1.0 - (b1 * b1) / (a1 * a1)
    dx, dy, dz = NAD27_TO_WGS84_SHIFT

    def geocentric(v: Column) -> Column:
        phi, lam = F.radians(v["lat"]), F.radians(v["lon"])
        sp, cp = F.sin(phi), F.cos(phi)
        n = a1 / F.sqrt(1.0 - e1sq * sp * sp)
        return let({
            "x": n * cp * F.cos(lam) + dx,
            "y": n * cp * F.sin(lam) + dy,
            "z": n * (1.0 - e1sq) * sp + dz,
        }, geodetic)

    def geodetic(v: Column) -> Column:
        x, y, z = v["x"], v["y"], v["z"]
        a2 = WGS84_A
        f2 = 1.0 / WGS84_INV_F
        b2 = a2 * (1.0 - f2)
        e2sq = f2 * (2.0 - f2)
        ep2 = (a2 * a2 - b2 * b2) / (b2 * b2)
        p = F.sqrt(x * x + y * y)
        theta = F.atan2(z * a2, p * b2)
        st, ct = F.sin(theta), F.cos(theta)
        phi2 = F.atan2(z + ep2 * b2 * st * st * st, p - e2sq * a2 * ct * ct * ct)
        return F.struct(F.degrees(F.atan2(y, x)).alias("lon"), F.degrees(phi2).alias("lat"), F.lit(SRID_WGS84).alias("srid"))

    return let({"lon": lon.cast("double"), "lat": lat.cast("double")}, geocentric)


def nad27_to_wgs84(lon, lat) -> tuple[Column, Column]:
    """Longitude and latitude in WGS84 for a NAD27 position at zero height."""
    r = nad27_to_wgs84_struct(_c(lon), _c(lat))
    return r["lon"], r["lat"]


def transform_point(p, to_srid: int = SRID_WGS84) -> Column:
    """Move a point struct to WGS84. NAD27 is shifted; WGS84 is unchanged."""
    check_srid(to_srid)
    if to_srid != SRID_WGS84:
        raise ValueError("only transforms to WGS84 (4326) are supported")

    def body(v: Column) -> Column:
        q = v["p"]
        return (
            F.when(q.isNull(), F.lit(None).cast(POINT_TYPE))
            .when(q["srid"] == SRID_WGS84, q)
            .when(q["srid"] == SRID_NAD27, nad27_to_wgs84_struct(q["lon"], q["lat"]))
            .otherwise(F.raise_error(F.lit("cannot transform a point of this SRID")).cast(POINT_TYPE))
        )

    return let({"p": _c(p)}, body)


def point_to_wkt(p) -> Column:
    """'POINT (lon lat)' with 9 fixed decimals; null stays null."""
    p = _c(p)
    return F.when(p.isNotNull(), F.format_string("POINT (%.9f %.9f)", p["lon"], p["lat"]))


_NUM = r"([-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)"
WKT_POINT_PATTERN = r"(?i)^\s*POINT\s*\(\s*" + _NUM + r"\s+" + _NUM + r"\s*\)\s*$"


def wkt_to_point(text, srid: int = SRID_WGS84) -> Column:
    """Parse 'POINT (x y)' text (any spacing, case or exponent); anything else gives null."""
    text = _c(text)
    ok = text.rlike(WKT_POINT_PATTERN)
    lon = F.regexp_extract(text, WKT_POINT_PATTERN, 1).try_cast("double")
    lat = F.regexp_extract(text, WKT_POINT_PATTERN, 2).try_cast("double")
    return F.when(ok & lon.isNotNull() & lat.isNotNull(), F.struct(
        lon.alias("lon"), lat.alias("lat"), F.lit(srid).alias("srid")))
