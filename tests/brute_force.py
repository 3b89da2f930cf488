"""Independent pandas implementations of the gold selection, used as test oracles."""

from __future__ import annotations

import json
import math
import re

import pandas as pd

from geo_oracle import python_vincenty

CLARKE_A, CLARKE_B = 6378206.4, 6356583.8
WGS_A, WGS_F = 6378137.0, 1 / 298.257223563
SHIFT = (-8.0, 160.0, 176.0)


def nad27_to_wgs84(lon: float, lat: float) -> tuple[float, float]:
    e2 = 1 - CLARKE_B ** 2 / CLARKE_A ** 2
    phi, lam = math.radians(lat), math.radians(lon)
    n = CLARKE_A / math.sqrt(1 - e2 * math.sin(phi) ** 2)
    x = n * math.cos(phi) * math.cos(lam) + SHIFT[0]
    y = n * math.cos(phi) * math.sin(lam) + SHIFT[1]
    z = n * (1 - e2) * math.sin(phi) + SHIFT[2]
    b = WGS_A * (1 - WGS_F)
    e2w = WGS_F * (2 - WGS_F)
    ep2 = (WGS_A ** 2 - b ** 2) / b ** 2
    p = math.hypot(x, y)
    th = math.atan2(z * WGS_A, p * b)
    lat2 = math.atan2(z + ep2 * b * math.sin(th) ** 3, p - e2w * WGS_A * math.cos(th) ** 3)
    return math.degrees(math.atan2(y, x)), math.degrees(lat2)


def _num(text):
    if text is None:
        return None
    t = text.strip()
    return float(t) if re.fullmatch(r"[-+]?(\d+(\.\d*)?|\.\d+)", t) else None


def _valid(lon, lat):
    return (lon is not None and lat is not None and not math.isnan(lon) and not math.isnan(lat)
            and abs(lat) <= 90 and abs(lon) <= 180)


def occ_bronze(occ: pd.DataFrame) -> list[dict]:
    bad = set(occ.loc[occ["error"].notna(), "county"])
    ok = occ[~occ["county"].isin(bad) & occ["attributes"].notna()]
    best: dict = {}
    for row in ok.itertuples():
        a = json.loads(row.attributes)
        oid = a.get("objectid")
        k = (row.fetched_at, row.attributes)
        if oid not in best or k > best[oid][0]:
            best[oid] = (k, a)
    return [a for _, a in best.values()]


def long_rows(occ: pd.DataFrame, env: pd.DataFrame, sp: pd.DataFrame) -> list[dict]:
    rows = []
    for a in occ_bronze(occ):
        key = None if a.get("api") is None else str(int(a["api"]))
        lon, lat = a.get("sh_lon"), a.get("sh_lat")
        rows.append(dict(vendor="OCC", uwi_10=key, uwi_14=None if key is None else key + "0000",
                         geom=(lon, lat) if _valid(lon, lat) else None, well_name=a.get("well_name")))
    for r in env.itertuples():
        key = r.API_UWI_Unformatted
        lon, lat = r.Longitude, r.Latitude
        lon = None if pd.isna(lon) else lon
        lat = None if pd.isna(lat) else lat
        rows.append(dict(vendor="ENV", uwi_10=key, uwi_14=None if key is None else key + "0000",
                         geom=(lon, lat) if _valid(lon, lat) else None, well_name=r.WellName))
    for r in sp.itertuples():
        key = r.Regulatory_API if r.Regulatory_API is not None else r.API[:-4]
        lon, lat = _num(r.Longitude), _num(r.Latitude)
        rows.append(dict(vendor="SP", uwi_10=key, uwi_14=r.API,
                         geom=nad27_to_wgs84(lon, lat) if _valid(lon, lat) else None, well_name=r.Lease_Name))
    return rows


def gold_rows(occ: pd.DataFrame, env: pd.DataFrame, sp: pd.DataFrame) -> list[tuple]:
    rows = long_rows(occ, env, sp)
    chosen: dict = {}
    for r in rows:
        if r["geom"] is None:
            continue
        k = (r["uwi_10"], r["vendor"])
        order = (r["uwi_14"] is None, r["uwi_14"] or "", r["geom"][0], r["geom"][1])
        if k not in chosen or order < chosen[k][0]:
            chosen[k] = (order, r["geom"])
    keys = {k for k, _ in chosen}
    names: dict = {}
    for r in rows:
        if r["vendor"] == "ENV" and r["uwi_10"] is not None:
            names.setdefault(r["uwi_10"], []).append(r["well_name"])
    out = []
    for key in keys:
        pts = {v: chosen.get((key, v), (None, None))[1] for v in ("ENV", "OCC", "SP")}
        if sum(p is not None for p in pts.values()) < 2:
            continue

        def dist(a, b):
            pa, pb = pts[a], pts[b]
            return None if pa is None or pb is None else python_vincenty(pa[0], pa[1], pb[0], pb[1])

        d = (dist("ENV", "OCC"), dist("ENV", "SP"), dist("OCC", "SP"))
        for name in (names.get(key) if key is not None else None) or [None]:
            out.append((key, pts["ENV"], pts["OCC"], pts["SP"], *d, name))
    return out
