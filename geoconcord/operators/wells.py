"""Nested well records: flatten, clean, key, deduplicate, and analyse the stored table.

Deduplication keeps, per ``id``, the rows with the latest ``app_row_changed``
(null counts as oldest). Identical rows count once; an id whose latest rows
still differ goes to quarantine. One aggregation per ``id``, combined before the
shuffle, finds the latest row and whether others equal it, so the records are
read once and an id holding a large share of them is never sorted in one task.
Only conflicting ids are looked up a second time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoconcord.functions import geodesy as G
from geoconcord.functions.cleaning import clean_sentinels, parse_dates, python_float_text, surrogate_key
from geoconcord.functions.text import ten_digit_key
from geoconcord.operators.key_filter import possibly_named
from geoconcord.operators.quantiles import lower_quantile, null_safe_join
from geoconcord.operators.spread import widest_spread

# Output column -> nested field, in table order (the id comes first).
FLAT_FIELDS = [
    ("repo_id", "repo_id"),
    ("uwi", "uwi.uwi"), ("wsn", "uwi.wsn"), ("uwi_label", "uwi.label"), ("sortname", "uwi.sortname"),
    ("bottom_lat", "bhloc.lat"), ("bottom_lon", "bhloc.lon"),
    ("congress", "locat.congress"), ("surface_lat", "locat.lat"), ("surface_lon", "locat.lon"),
    ("surface_x", "locat.x"), ("surface_y", "locat.y"),
    ("app_row_created", "well.adddate"), ("app_row_changed", "well.chgdate"),
    ("county", "well.county"), ("elev_fid", "well.elev_fid"), ("elev_zid", "well.elev_zid"),
    ("fieldname", "well.fieldname"), ("fmattd", "well.fmattd"), ("histoper", "well.histoper"),
    ("well_label", "well.label"), ("leasename", "well.leasename"), ("leasenumber", "well.leasenumber"),
    ("operator", "well.operator"), ("prodfm", "well.prodfm"), ("remarks", "well.remarks"),
    ("shortname", "well.shortname"), ("state", "well.state"), ("symcode", "well.symcode"),
    ("symbol", "well.symbol"), ("wellname", "well.wellname"),
    ("last_act_date", "zdata.last_act_date"), ("aband_date", "zdata.aband_date"), ("comp_date", "zdata.comp_date"),
    ("permit_date", "zdata.permit_date"), ("report_date", "zdata.report_date"), ("rig_date", "zdata.rig_date"),
    ("spud_date", "zdata.spud_date"), ("wrs_date", "zdata.wrs_date"),
    ("active_datum_value", "zdata.active_datum_value"), ("cumgas", "zdata.cumgas"), ("cumoil", "zdata.cumoil"),
    ("cumwtr", "zdata.cumwtr"), ("elev_df", "zdata.elev_df"), ("elev_gr", "zdata.elev_gr"),
    ("elev_kb", "zdata.elev_kb"), ("elev_seis", "zdata.elev_seis"), ("td", "zdata.td"),
    ("whipstock", "zdata.whipstock"), ("water_depth", "zdata.wtrdepth"),
    ("active_datum", "zflddef.active_datum"),
]
FLAT_TYPES = {
    "wsn": "bigint", "elev_fid": "bigint", "elev_zid": "bigint", "symbol": "bigint",
    "bottom_lat": "double", "bottom_lon": "double", "surface_lat": "double", "surface_lon": "double",
    "surface_x": "double", "surface_y": "double", "active_datum_value": "double", "cumgas": "double",
    "cumoil": "double", "cumwtr": "double", "elev_df": "double", "elev_gr": "double", "elev_kb": "double",
    "elev_seis": "double", "td": "double", "whipstock": "double", "water_depth": "double",
}
# Date-text columns parsed to timestamps.
DATE_COLUMNS = ["app_row_created", "app_row_changed", "aband_date", "comp_date", "permit_date",
                "report_date", "rig_date", "spud_date", "wrs_date"]
# Measurement and coordinate columns whose placeholder values become null.
SENTINEL_COLUMNS = ["bottom_lat", "bottom_lon", "surface_lat", "surface_lon", "surface_x", "surface_y",
                    "active_datum_value", "cumgas", "cumoil", "cumwtr", "elev_df", "elev_gr", "elev_kb",
                    "elev_seis", "td", "whipstock"]
FLAT_COLUMNS = [name for name, _ in FLAT_FIELDS]
WELL_COLUMNS = ["id", *FLAT_COLUMNS]
KEY_PREFIX = "well"


def _field(records: DataFrame, path: str) -> Column:
    """A nested field, or a typed null when the input lacks it."""
    parts = path.split(".")
    dtype = records.schema
    for p in parts:
        names = {f.name: f for f in dtype.fields} if hasattr(dtype, "fields") else {}
        if p not in names:
            return F.lit(None)
        dtype = names[p].dataType
    return F.col(path)


def flatten(records: DataFrame) -> DataFrame:
    """The 51 flat columns of nested well records; a null struct gives nulls."""
    cols = []
    for name, path in FLAT_FIELDS:
        c = _field(records, path)
        cols.append(c.cast(FLAT_TYPES.get(name, "string")).alias(name))
    return records.select(*cols)


def clean(flat: DataFrame) -> DataFrame:
    """Parse the date columns, null the placeholder numbers, and add the surrogate ``id``."""
    out = clean_sentinels(parse_dates(flat, DATE_COLUMNS), SENTINEL_COLUMNS)
    return out.select(surrogate_key(KEY_PREFIX, "repo_id", "uwi").alias("id"), *FLAT_COLUMNS)


def cleaned_records(records: DataFrame) -> DataFrame:
    return clean(flatten(records))


def _row_hashes(df: DataFrame, columns: list[str]) -> list[Column]:
    # Hashes pass over nulls, so where they stand is hashed too.
    cols = [F.col(c) for c in columns] + [F.col(c).isNull() for c in columns]
    return [F.xxhash64(*cols).alias("_h1"), F.hash(*cols).alias("_h2")]


def latest_rows(cleaned: DataFrame, key: str = "id", order: str = "app_row_changed",
                store_conflicts: bool = False) -> tuple[DataFrame, DataFrame]:
    """(kept, quarantine): one latest row per key, and the distinct latest rows of conflicting keys.

    With ``store_conflicts``, the conflicting keys are worked out at once and kept in a
    checkpoint, so that the quarantine moves hardly any rows of other keys.
    """
    cols = cleaned.columns
    hashed = cleaned.select(*cols, *_row_hashes(cleaned, cols))
    # Of the latest rows, that with the greatest hashes and the least; complements turn the order round.
    at = F.col(order).alias("at")
    most = F.max(F.struct(at, "_h1", "_h2", F.struct(*cols).alias("row"))).alias("most")
    least = F.max(F.struct(at, F.bitwise_not("_h1").alias("h1"), F.bitwise_not("_h2").alias("h2"))).alias("least")
    agree = (F.col("most._h1") == F.bitwise_not("least.h1")) & (F.col("most._h2") == F.bitwise_not("least.h2"))
    kept = hashed.groupBy(key).agg(most, least).where(agree).select("most.row.*")
    narrow = F.max(F.struct(at, "_h1", "_h2")).alias("most")
    conflicts = hashed.groupBy(key).agg(narrow, least).where(~agree).select(key, F.col("most.at").alias("_latest"))
    if store_conflicts:
        conflicts = conflicts.checkpoint(eager=True)
        hashed = possibly_named(hashed, key, conflicts.select(key))
    quarantine = hashed.join(conflicts, key).where(F.col(order).eqNullSafe(F.col("_latest"))) \
        .dropDuplicates(["_h1", "_h2", key]).select(*cols)
    return kept, quarantine


def point_preview(table: DataFrame) -> DataFrame:
    """Surface coordinates with a point (SRID 0), null when either coordinate is null."""
    return table.select("surface_lat", "surface_lon",
                        G.make_point("surface_lon", "surface_lat", G.SRID_UNKNOWN, require_valid=False)
                        .alias("geometry_point"))


def with_point_column(table: DataFrame, name: str = "point_geom") -> DataFrame:
    return table.withColumn(name, G.make_point("surface_lon", "surface_lat", G.SRID_UNKNOWN, require_valid=False))


def lateral_displacement(table: DataFrame, lateral_m: float = 300.0) -> DataFrame:
    """Horizontal offset between surface and bottom-hole location per stored well."""
    ok = G.valid_coordinates("surface_lon", "surface_lat") & G.valid_coordinates("bottom_lon", "bottom_lat")
    rows = table.where(ok).select("id", "repo_id", "uwi", "surface_lon", "surface_lat", "bottom_lon", "bottom_lat")
    rows = rows.withColumn("displacement_m", G.vincenty_distance("surface_lon", "surface_lat",
                                                                  "bottom_lon", "bottom_lat"))
    return rows.select("id", "repo_id", "uwi", "displacement_m", (F.col("displacement_m") > lateral_m).alias("lateral"))


def production_by_field(table: DataFrame) -> DataFrame:
    """Cumulative oil, gas and water per state and field."""
    return table.groupBy("state", "fieldname").agg(
        F.count("*").alias("wells"),
        F.countDistinct(ten_digit_key(F.col("uwi"))).alias("distinct_wells"),
        F.sum("cumoil").alias("cumoil"), F.sum("cumgas").alias("cumgas"), F.sum("cumwtr").alias("cumwtr"))


def spud_year_profile(table: DataFrame) -> DataFrame:
    """Wells per state and spud year, with completions and the lower-median days to complete."""
    rows = table.select("state", F.year("spud_date").alias("spud_year"), "comp_date",
                        F.datediff(F.to_date("comp_date"), F.to_date("spud_date")).alias("days"))
    counts = rows.groupBy("state", "spud_year").agg(
        F.count("*").alias("wells"), F.count("comp_date").alias("completed"))
    med = lower_quantile(rows, ["state", "spud_year"], "days", 0.5, "median_days_to_complete")
    out = null_safe_join(counts, med, ["state", "spud_year"]).select(
        "state", "spud_year", "wells", "completed",
        F.col("median_days_to_complete").cast("long").alias("median_days_to_complete"))
    return out


# Lifecycle date pairs that must be in order (earlier, later).
DATE_RULES = [("permit_date", "spud_date"), ("spud_date", "comp_date"), ("spud_date", "aband_date"),
              ("comp_date", "aband_date"), ("app_row_created", "app_row_changed")]


def date_sequence_violations(table: DataFrame) -> DataFrame:
    """One row per stored record and lifecycle date pair that is out of order."""
    items = [F.when(F.col(a) > F.col(b), F.struct(F.lit(f"{a}<={b}").alias("rule"), F.col(a).alias("earlier_value"),
                                                  F.col(b).alias("later_value")))
             for a, b in DATE_RULES]
    return table.select("id", F.explode(F.array(*items)).alias("r")).where(F.col("r").isNotNull()) \
        .select("id", "r.rule", "r.earlier_value", "r.later_value")


def elevation_checks(table: DataFrame, datum_tolerance: float = 0.5) -> DataFrame:
    """One row per stored record and physically inconsistent elevation reference."""
    def rule(name: str, cond: Column, a: Column, b: Column) -> Column:
        return F.when(cond, F.struct(F.lit(name).alias("rule"), a.cast("double").alias("value_a"),
                                     b.cast("double").alias("value_b")))

    kb, gr, df_, td = F.col("elev_kb"), F.col("elev_gr"), F.col("elev_df"), F.col("td")
    datum, val = F.col("active_datum"), F.col("active_datum_value")
    ref = F.when(datum == "KB", kb).when(datum == "DF", df_).when(datum == "GR", gr)
    items = [
        rule("kb_below_gr", kb < gr, kb, gr),
        rule("df_below_gr", df_ < gr, df_, gr),
        rule("kb_below_df", kb < df_, kb, df_),
        rule("td_negative", td < 0, td, F.lit(None)),
        rule("datum_mismatch", datum.isin("KB", "DF", "GR") & (F.abs(val - ref) > datum_tolerance), val, ref),
    ]
    return table.select("id", F.explode(F.array(*items)).alias("r")).where(F.col("r").isNotNull()) \
        .select("id", "r.rule", "r.value_a", "r.value_b")


def _keyed(table: DataFrame) -> DataFrame:
    return table.withColumn("uwi_10", ten_digit_key(F.col("uwi"))).where(F.col("uwi_10").isNotNull())


def repo_overlap(table: DataFrame) -> DataFrame:
    """For each pair of repositories, the number of distinct keys they share."""
    keys = _keyed(table).select("uwi_10", "repo_id").distinct()
    a, b = keys.alias("a"), keys.alias("b")
    pairs = a.join(b, (F.col("a.uwi_10") == F.col("b.uwi_10")) & (F.col("a.repo_id") < F.col("b.repo_id")))
    return pairs.groupBy(F.col("a.repo_id").alias("repo_a"), F.col("b.repo_id").alias("repo_b")) \
        .agg(F.count("*").alias("shared_wells"))


def repo_location_conflicts(table: DataFrame, max_m: float = 100.0) -> DataFrame:
    """Keys whose stored surface points lie more than ``max_m`` apart."""
    rows = _keyed(table).where(G.valid_coordinates("surface_lon", "surface_lat"))
    stats = rows.groupBy("uwi_10").agg(F.countDistinct("repo_id").alias("repos"), F.count("*").alias("points"))
    pts = rows.select("uwi_10", F.col("surface_lon").alias("lon"), F.col("surface_lat").alias("lat"))
    spread = widest_spread(pts, ["uwi_10"]).where(F.col("max_spread_m") > max_m)
    return stats.join(spread, "uwi_10", "inner").select("uwi_10", "repos", "points", "max_spread_m")


def repo_vs_vendor_offsets(table: DataFrame, gold: DataFrame) -> DataFrame:
    """Distance from each stored well's surface point to each vendor's gold point for its key."""
    rows = _keyed(table).where(F.col("surface_lat").isNotNull() & F.col("surface_lon").isNotNull()) \
        .select("id", "uwi_10", "surface_lon", "surface_lat")
    pts = gold.where(F.col("uwi_10").isNotNull()).select("uwi_10", "geom_ENV", "geom_OCC", "geom_SP") \
        .dropDuplicates(["uwi_10", "geom_ENV", "geom_OCC", "geom_SP"])
    vend = pts.select("uwi_10", F.inline(F.array(*[
        F.struct(F.lit(v).alias("vendor"), F.col(f"geom_{v}").alias("p")) for v in ("ENV", "OCC", "SP")])))
    vend = vend.where(F.col("p").isNotNull())
    joined = rows.join(vend, "uwi_10", "inner")
    out = joined.withColumn("offset_m", G.vincenty_distance("surface_lon", "surface_lat", "p.lon", "p.lat"))
    return out.select("id", "uwi_10", "vendor", "offset_m")


def value_text(df: DataFrame, c: str) -> Column:
    """A column's value as text: timestamps 'YYYY-MM-DD HH:MM:SS', doubles Python-style."""
    dtype = df.schema[c].dataType.simpleString()
    if dtype.startswith("timestamp"):
        return F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss")
    if dtype == "double":
        return python_float_text(c)
    return F.col(c).cast("string")


def well_record_changes(cleaned: DataFrame, key: str = "id", order: str = "app_row_changed") -> DataFrame:
    """Changed fields between consecutive exports of the same stored well.

    Distinct rows per id are ordered by ``app_row_changed`` (null first); ids
    with two distinct rows at the same position are skipped.
    """
    value_cols = [c for c in cleaned.columns if c != key]
    rows = cleaned.dropDuplicates()
    ties = rows.groupBy(key, order).agg(F.count("*").alias("_n")).where(F.col("_n") > 1).select(key).distinct()
    rows = rows.join(ties, key, "left_anti")
    w = Window.partitionBy(key).orderBy(F.col(order).asc_nulls_first())
    texts = rows.select(key, F.col(order).alias("_to"), F.lag(order).over(w).alias("_from"),
                        F.row_number().over(w).alias("_i"),
                        *[F.struct(value_text(rows, c).alias("t"), F.col(c).alias("v")).alias(f"_n_{c}")
                          for c in value_cols])
    w2 = Window.partitionBy(key).orderBy("_i")
    texts = texts.select(key, "_from", "_to", "_i",
                         *[F.col(f"_n_{c}") for c in value_cols],
                         *[F.lag(f"_n_{c}").over(w2).alias(f"_o_{c}") for c in value_cols])
    items = [F.when(~F.col(f"_o_{c}.v").eqNullSafe(F.col(f"_n_{c}.v")), F.struct(
        F.lit(c).alias("column_name"), F.col(f"_o_{c}.t").alias("old_value"), F.col(f"_n_{c}.t").alias("new_value")))
        for c in value_cols]
    changes = texts.where(F.col("_i") > 1).select(key, F.col("_from").alias("from_changed"),
                                                  F.col("_to").alias("to_changed"),
                                                  F.explode(F.array(*items)).alias("ch"))
    return changes.where(F.col("ch").isNotNull()).select(key, "from_changed", "to_changed", "ch.column_name",
                                                         "ch.old_value", "ch.new_value")
