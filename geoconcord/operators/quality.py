"""Audits of the vendor feeds and the long well-header table.

Counts that must list every category, even empty ones, are computed with one
global aggregation of conditional counts and unpivoted with ``inline``; no
cross join with a category table is needed. Per-key sets are built from
distinct (key, vendor, value) rows, so repeated rows of a hot key are combined
before any set is formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoconcord.functions import geodesy as G
from geoconcord.functions.text import decimal_text_to_double, normalize_text, sorted_joined, strip_ws, ten_digit_key
from geoconcord.operators import standardize as st
from geoconcord.operators.spread import widest_spread
from geoconcord.operators.standardize import GOLD_VENDORS

VENDOR_ORDER = ("OCC", "ENV", "SP")
COORDINATE_FLAGS = ("null", "unreadable", "out_of_range", "positive_longitude", "swapped", "ok")
KEY_CLASSES = ("null", "digits10", "digits14", "dashed", "other", "leading_zero")
KEY_SOURCES = ("OCC", "ENV", "SP", "REPO")


def _inline_counts(df: DataFrame, cells: list[tuple[dict, Column]], value_name: str) -> DataFrame:
    """One global aggregation of conditional counts, unpivoted to one row per cell."""
    aggs = [F.count_if(cond).cast("long").alias(f"_c{i}") for i, (_, cond) in enumerate(cells)]
    items = [F.struct(*[F.lit(v).alias(k) for k, v in labels.items()], F.col(f"_c{i}").alias(value_name))
             for i, (labels, _) in enumerate(cells)]
    return df.agg(*aggs).select(F.inline(F.array(*items)))


# -- status and names --------------------------------------------------------------

def status_crosswalk(long: DataFrame) -> DataFrame:
    """Per observed combination of the vendors' status codes for the same key, the number of keys."""
    rows = long.where(F.col("uwi_10").isNotNull()).select(
        "uwi_10", "vendor", "uwi_14", F.upper(strip_ws(F.col("well_status"))).alias("status"))
    order = F.struct(F.col("uwi_14").isNull().alias("a"), F.col("uwi_14").alias("b"),
                     F.col("status").isNull().alias("c"), F.col("status").alias("d"))
    per_key = rows.groupBy("uwi_10").agg(*[
        F.min(F.when(F.col("vendor") == v, order)).alias(v) for v in VENDOR_ORDER])
    combos = per_key.select(*[F.col(f"{v}.d").alias(f"{v.lower()}_status") for v in VENDOR_ORDER])
    return combos.groupBy("occ_status", "env_status", "sp_status").agg(F.count("*").alias("wells"))


def lease_name(long: DataFrame) -> Column:
    """The lease name of a row: ENV names lose a trailing ' <well number>'."""
    name, num = F.col("well_name"), F.col("well_number")
    suffix = F.concat(F.lit(" "), num)
    trimmed = F.expr("substring(well_name, 1, length(well_name) - length(well_number) - 1)")
    env_name = F.when(num.isNotNull() & name.endswith(suffix), trimmed).otherwise(name)
    return F.when(F.col("vendor") == "ENV", env_name).otherwise(name)


def _vendor_value_mismatch(long: DataFrame, value: Column, suffix: str) -> DataFrame:
    vals = long.where(F.col("uwi_10").isNotNull()).select("uwi_10", "vendor", normalize_text(value).alias("v")) \
        .where(F.col("v").isNotNull()).distinct()
    per_key = vals.groupBy("uwi_10").agg(
        F.countDistinct("v").alias("n"),
        *[F.collect_set(F.when(F.col("vendor") == v, F.col("v"))).alias(v) for v in VENDOR_ORDER])
    return per_key.where(F.col("n") >= 2).select(
        "uwi_10", *[sorted_joined(F.col(v)).alias(f"{v.lower()}_{suffix}") for v in VENDOR_ORDER])


def name_mismatch(long: DataFrame) -> DataFrame:
    """Keys whose normalized lease names differ between (or within) vendors."""
    return _vendor_value_mismatch(long, lease_name(long), "names")


def operator_mismatch(long: DataFrame) -> DataFrame:
    """Keys whose normalized operators differ between (or within) vendors."""
    return _vendor_value_mismatch(long, F.col("operator"), "operators")


# -- coordinates and keys ----------------------------------------------------------------

def _coordinate_rows(occ: DataFrame, env: DataFrame, sp: DataFrame) -> DataFrame:
    """Per bronze row: vendor, parsed latitude and longitude, and whether SP text is unreadable."""
    def parsed(spec, df, unreadable: Column) -> DataFrame:
        return df.select(F.lit(spec.code).alias("vendor"), spec.latitude().alias("lat"),
                         spec.longitude().alias("lon"), unreadable.alias("unreadable"))

    def bad_text(c: str) -> Column:
        return F.col(c).isNotNull() & decimal_text_to_double(c).isNull()

    return (parsed(st.OCC, occ, F.lit(False))
            .unionByName(parsed(st.ENV, env, F.lit(False)))
            .unionByName(parsed(st.SP, sp, bad_text("Latitude") | bad_text("Longitude"))))


def coordinate_flags() -> dict[str, Column]:
    lat, lon = F.col("lat"), F.col("lon")
    alat = F.when(~F.isnan(lat), F.abs(lat))
    alon = F.when(~F.isnan(lon), F.abs(lon))
    flags = {
        "null": lat.isNull() | lon.isNull(),
        "unreadable": F.col("unreadable"),
        "out_of_range": F.coalesce((alat > 90) | (alon > 180), F.lit(False)),
        "positive_longitude": F.coalesce(F.when(~F.isnan(lon), lon > 0), F.lit(False)),
        "swapped": F.coalesce((alat > 90) & (alon <= 90), F.lit(False)),
    }
    any_flag = F.lit(False)
    for c in flags.values():
        any_flag = any_flag | c
    flags["ok"] = ~any_flag
    return flags


def coordinate_quality(occ: DataFrame, env: DataFrame, sp: DataFrame) -> DataFrame:
    """Per vendor and flag, the number of rows whose coordinates carry it (zeros included)."""
    rows = _coordinate_rows(occ, env, sp)
    flags = coordinate_flags()
    cells = [({"vendor": v, "flag": f}, (F.col("vendor") == v) & flags[f]) for v in VENDOR_ORDER
             for f in COORDINATE_FLAGS]
    return _inline_counts(rows, cells, "rows")


def key_class(c: Column) -> Column:
    digits = F.regexp_replace(c, "-", "")
    return (F.when(c.isNull(), "null")
            .when(c.rlike(r"^[0-9]{10}\z"), "digits10")
            .when(c.rlike(r"^[0-9]{14}\z"), "digits14")
            .when(c.rlike(r"^[0-9-]*-[0-9-]*\z") & digits.rlike(r"^([0-9]{10}|[0-9]{14})\z"), "dashed")
            .otherwise("other"))


def key_format_audit(occ: DataFrame, env: DataFrame, sp: DataFrame, wells: DataFrame) -> DataFrame:
    """Per key source and form, the number of rows (zeros included)."""
    keys = (occ.select(F.lit("OCC").alias("source"), F.col("api").cast("string").alias("k"))
            .unionByName(env.select(F.lit("ENV").alias("source"), F.col("API_UWI_Unformatted").alias("k")))
            .unionByName(sp.select(F.lit("SP").alias("source"), F.col("Regulatory_API").alias("k")))
            .unionByName(wells.select(F.lit("REPO").alias("source"), F.col("uwi.uwi").alias("k"))))
    keys = keys.select("source", "k", key_class(F.col("k")).alias("cls"))
    cells = []
    for s in KEY_SOURCES:
        for c in KEY_CLASSES:
            if c == "leading_zero":
                cond = F.col("cls").isin("digits10", "digits14") & F.col("k").startswith("0")
            else:
                cond = F.col("cls") == c
            cells.append(({"source": s, "key_class": c}, (F.col("source") == s) & cond))
    return _inline_counts(keys, cells, "rows")


def sp_datum_transform(sp: DataFrame) -> DataFrame:
    """Each readable SP location in NAD27 and WGS84, with the shift in metres."""
    lat, lon = decimal_text_to_double("Latitude"), decimal_text_to_double("Longitude")
    rows = sp.select(F.col("API").alias("api_14"), lat.alias("nad27_lat"), lon.alias("nad27_lon")) \
        .where(G.valid_coordinates("nad27_lon", "nad27_lat"))
    moved = G.nad27_to_wgs84_struct(F.col("nad27_lon"), F.col("nad27_lat"))
    rows = rows.withColumn("w", moved).select(
        "api_14", "nad27_lat", "nad27_lon", F.col("w.lat").alias("wgs84_lat"), F.col("w.lon").alias("wgs84_lon"))
    return rows.withColumn("shift_m", G.vincenty_distance("nad27_lon", "nad27_lat", "wgs84_lon", "wgs84_lat"))


# -- feed audits -------------------------------------------------------------------------

def occ_fetch_audit(raw: DataFrame) -> DataFrame:
    """Per landed county: pages, error replies, repeated rows, refetched pages, features, fetch span."""
    d = raw.groupBy(*raw.columns).agg(F.count("*").alias("_c"))
    base = d.groupBy("county").agg(
        F.sum("_c").alias("_rows"), F.count("*").alias("_distinct"),
        F.sum(F.when(F.col("error").isNotNull(), F.col("_c")).otherwise(0)).alias("error_replies"),
        F.min("fetched_at").alias("first_fetch"), F.max("fetched_at").alias("last_fetch"))
    pages = d.where(F.col("error").isNull()).select("county", "result_offset", "fetched_at").distinct()
    page_counts = pages.groupBy("county", "result_offset").agg(F.count("*").alias("_f")) \
        .groupBy("county").agg(F.sum("_f").alias("pages"), F.count_if(F.col("_f") > 1).alias("refetched_pages"))
    feats = d.where(F.col("attributes").isNotNull()).select(
        "county", F.get_json_object("attributes", "$.objectid").try_cast("long").alias("oid")) \
        .where(F.col("oid").isNotNull()).distinct().groupBy("county").agg(F.count("*").alias("features"))
    out = base.join(page_counts, "county", "left").join(feats, "county", "left")
    return out.select(
        "county",
        F.coalesce("pages", F.lit(0)).cast("long").alias("pages"),
        F.col("error_replies").cast("long").alias("error_replies"),
        (F.col("_rows") - F.col("_distinct")).cast("long").alias("repeated_rows"),
        F.coalesce("refetched_pages", F.lit(0)).cast("long").alias("refetched_pages"),
        F.coalesce("features", F.lit(0)).cast("long").alias("features"),
        "first_fetch", "last_fetch",
        (F.col("error_replies") == 0).alias("loaded"),
    )


def occ_status_changes(raw: DataFrame) -> DataFrame:
    """Status changes between consecutive fetches of the same feature."""
    obs = raw.where(F.col("attributes").isNotNull()).select(
        F.get_json_object("attributes", "$.objectid").try_cast("long").alias("objectid"),
        "fetched_at", "attributes").groupBy("objectid", "fetched_at").agg(F.max("attributes").alias("a"))
    obs = obs.select("objectid", "fetched_at",
                     F.get_json_object("a", "$.wellstatus").alias("status"),
                     F.get_json_object("a", "$.api").try_cast("decimal(38,0)").cast("string").alias("api"))
    w = Window.partitionBy("objectid").orderBy("fetched_at")
    seq = obs.select("objectid", "api", F.col("fetched_at").alias("to_fetch"), F.col("status").alias("new_status"),
                     F.lag("fetched_at").over(w).alias("from_fetch"), F.lag("status").over(w).alias("old_status"),
                     F.row_number().over(w).alias("_i"))
    return seq.where((F.col("_i") > 1) & ~F.col("old_status").eqNullSafe(F.col("new_status"))) \
        .select("objectid", "api", "from_fetch", "to_fetch", "old_status", "new_status")


def duplicate_vendor_keys(long: DataFrame) -> DataFrame:
    """Keys on more than one row within a vendor, with distinct keys, points, names and spread.

    The spread is the greatest distance between two points of the key.
    """
    rows = long.where(F.col("uwi_10").isNotNull())
    stats = rows.groupBy("vendor", "uwi_10").agg(
        F.count("*").alias("rows"), F.countDistinct("uwi_14").alias("distinct_uwi_14"),
        F.countDistinct("geom").alias("distinct_points"), F.countDistinct("well_name").alias("distinct_names"),
    ).where(F.col("rows") >= 2)
    pts = rows.where(F.col("geom").isNotNull()).select("vendor", "uwi_10", "geom.lon", "geom.lat")
    spread = widest_spread(pts, ["vendor", "uwi_10"])
    return stats.join(spread, ["vendor", "uwi_10"], "left").select(
        "vendor", "uwi_10", "rows", "distinct_uwi_14", "distinct_points", "distinct_names",
        F.coalesce("max_spread_m", F.lit(0.0)).alias("max_spread_m"))


def _vendor_sets(long: DataFrame) -> DataFrame:
    rows = long.where(F.col("uwi_10").isNotNull())
    return rows.groupBy("uwi_10").agg(
        *[F.max(((F.col("vendor") == v) & F.col("geom").isNotNull()).cast("int")).alias(f"pt_{v}")
          for v in GOLD_VENDORS],
        *[F.max((F.col("vendor") == v).cast("int")).alias(f"rw_{v}") for v in GOLD_VENDORS])


def vendor_coverage(long: DataFrame) -> DataFrame:
    """Number of keys per exact set of vendors that locate them (eight sets, zeros included)."""
    sets = _vendor_sets(long)
    cells = []
    for mask in range(8):
        members = [v for i, v in enumerate(GOLD_VENDORS) if mask & (1 << i)]
        cond = F.lit(True)
        for v in GOLD_VENDORS:
            cond = cond & ((F.col(f"pt_{v}") == 1) if v in members else (F.col(f"pt_{v}") == 0))
        cells.append(({"vendors": "+".join(sorted(members)) or "none"}, cond))
    return _inline_counts(sets, cells, "wells")


def missing_vendor_wells(long: DataFrame) -> DataFrame:
    """Keys located by exactly two vendors, with the missing vendor."""
    sets = _vendor_sets(long)
    n = sum((F.col(f"pt_{v}") for v in GOLD_VENDORS), F.lit(0))
    missing = F.when(F.col("pt_ENV") == 0, "ENV").when(F.col("pt_OCC") == 0, "OCC").otherwise("SP")
    has_rows = F.when(F.col("pt_ENV") == 0, F.col("rw_ENV")).when(F.col("pt_OCC") == 0, F.col("rw_OCC")) \
        .otherwise(F.col("rw_SP")) == 1
    return sets.where(n == 2).select("uwi_10", missing.alias("missing_vendor"), has_rows.alias("has_rows"),
                                     F.substring("uwi_10", 1, 2).alias("state"))


def county_name_crosswalk(long: DataFrame, wells: DataFrame) -> DataFrame:
    """Per county code, source and exact county text, the number of rows."""
    vendor_rows = long.where(F.col("uwi_10").isNotNull()).select(
        F.substring("uwi_10", 1, 5).alias("county_key"), F.col("vendor").alias("source"),
        F.col("county").alias("county_name"))
    repo_rows = wells.select(ten_digit_key(F.col("uwi.uwi")).alias("k"), F.col("well.county").alias("county_name")) \
        .where(F.col("k").isNotNull()).select(
            F.substring("k", 1, 5).alias("county_key"), F.lit("REPO").alias("source"), "county_name")
    return vendor_rows.unionByName(repo_rows).groupBy("county_key", "source", "county_name") \
        .agg(F.count("*").alias("rows"))


def grid_density(long: DataFrame) -> DataFrame:
    """Points per vendor and 0.1-degree cell, with distinct keys."""
    pts = long.where(F.col("geom").isNotNull()).select(
        "vendor", (F.floor(F.col("geom.lat") * 10) / 10).alias("cell_lat"),
        (F.floor(F.col("geom.lon") * 10) / 10).alias("cell_lon"), "uwi_10")
    return pts.groupBy("vendor", "cell_lat", "cell_lon").agg(
        F.count("*").alias("rows"), F.countDistinct("uwi_10").alias("wells"))


def approx_distinct_wells(long: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog estimate of distinct keys per vendor and state (first two key digits)."""
    rows = long.where(F.col("uwi_10").isNotNull())
    return rows.groupBy("vendor", F.substring("uwi_10", 1, 2).alias("state")).agg(
        F.approx_count_distinct("uwi_10", rsd).cast("double").alias("est_wells"))


def approx_top_operators(long: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` normalized operators with the most rows.

    Counts come from one partially aggregated group-by, so they are exact and
    the shuffle carries one row per operator and partition.
    """
    ops = long.select(normalize_text("operator").alias("operator")).where(F.col("operator").isNotNull())
    counts = ops.groupBy("operator").agg(F.count("*").cast("double").alias("est_rows"))
    return counts.orderBy(F.col("est_rows").desc(), F.col("operator")).limit(k)


# -- validation --------------------------------------------------------------------------

QUARANTINE_REASONS = ("no_key", "bad_key", "no_point", "bad_range", "bad_text")


def validated(bronze: DataFrame, spec: st.VendorSpec) -> DataFrame:
    """Every bronze row of a vendor with its source key and failed rules (an array, empty when it passes)."""
    key = spec.uwi_10()
    lat, lon = spec.latitude(), spec.longitude()
    alat = F.when(~F.isnan(lat), F.abs(lat))
    alon = F.when(~F.isnan(lon), F.abs(lon))
    bad_text = F.lit(False)
    if spec is st.SP:
        for c in ("Latitude", "Longitude"):
            bad_text = bad_text | (F.col(c).isNotNull() & decimal_text_to_double(c).isNull())
    rules = [
        ("no_key", key.isNull()),
        ("bad_key", key.isNotNull() & ~key.rlike(r"^[0-9]{10}\z")),
        ("no_point", ~G.valid_coordinates(lon, lat)),
        ("bad_range", F.coalesce((alat > 90) | (alon > 180), F.lit(False))),
        ("bad_text", bad_text),
    ]
    failed = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())
    return bronze.select(F.lit(spec.code).alias("vendor"), spec.source_key().alias("source_key"),
                         F.coalesce(failed, F.array().cast("array<string>")).alias("reasons"), *bronze.columns)


def feed_validation_quarantine(occ: DataFrame, env: DataFrame, sp: DataFrame) -> DataFrame:
    """One row per bronze row and failed rule: vendor, source key, reason."""
    parts = [validated(df, spec).select("vendor", "source_key", F.explode("reasons").alias("reason"))
             for df, spec in ((occ, st.OCC), (env, st.ENV), (sp, st.SP))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def passing_rows(bronze: DataFrame, spec: st.VendorSpec) -> DataFrame:
    """The bronze rows of a vendor that fail no rule."""
    return validated(bronze, spec).where(F.size("reasons") == 0).select(*bronze.columns)
