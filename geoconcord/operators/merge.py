"""Merge several records of one well into one, taking each field from the first record that has it.

Each field is one minimum over (order of the record, value), which Spark combines
before the shuffle. So a well with very many records needs no sort, and neither
the order of the input nor repeated rows change the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoconcord.functions.text import ten_digit_key
from geoconcord.operators.quantiles import null_safe_join
from geoconcord.operators.wells import FLAT_COLUMNS

HEADER_FIELDS = ("uwi_10", "county", "operator", "well_name", "well_number", "well_status")
# Fields that mean something only together come from one record that has them all.
RECORD_PAIRS = (("bottom_lat", "bottom_lon"), ("surface_lat", "surface_lon"), ("surface_x", "surface_y"),
                ("active_datum", "active_datum_value"))
# What tells records of a well apart isn't merged.
_RECORD_KEYS = ("repo_id", "uwi", "wsn", "sortname")


def first_value(value: Column, order: list[Column], present: Column | None = None) -> Column:
    """An aggregate: the ``value`` of the first row in ``order`` where it is ``present`` (by default, not null)."""
    present = value.isNotNull() if present is None else present
    ranked = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)], value.alias("value"))
    return F.min(F.when(present, ranked))["value"]


def master_headers(long: DataFrame, groups: DataFrame) -> DataFrame:
    """One header row per real well from all vendor records of it.

    ``long`` is the long well-header table with ``source_key``, ``groups`` names
    the well of each record (:func:`~geoconcord.operators.spatial.well_identity_groups`).
    Records count in the order of vendor, ``uwi_14`` (null last) and
    ``source_key``; each column is the first non-null value in that order.
    """
    order = [F.col("vendor"), F.col("uwi_14").isNull(), F.col("uwi_14"), F.col("source_key")]
    records = null_safe_join(long.hint("merge"), groups, ["vendor", "source_key"], "inner")
    merged = records.groupBy("group_id").agg(
        F.max("group_size").cast("long").alias("records"),
        F.array_join(F.array_sort(F.collect_set("vendor")), "+").alias("vendors"),
        *[first_value(F.col(c), order).alias(c) for c in HEADER_FIELDS], first_value(F.col("geom"), order).alias("geom"))
    return merged.select("group_id", "records", "vendors", *HEADER_FIELDS, "geom.lon", "geom.lat")


def merged_records(table: DataFrame) -> DataFrame:
    """One record per 10-digit well key from the cleaned records of all repositories.

    Each field comes from the latest record that has a value there; the smallest
    ``id`` breaks ties. NaN and blank text are no values. Rows whose ``uwi`` has
    fewer than 10 digits are left out.
    """
    changed = F.col("app_row_changed")
    order = [changed.isNull(), F.lit("1970-01-01").cast(table.schema["app_row_changed"].dataType) - changed, F.col("id")]

    def present(name: str) -> Column:
        value, kind = F.col(name), table.schema[name].dataType.typeName()
        if kind == "string":
            return F.coalesce(value.rlike(r"(?U)\S"), F.lit(False))
        return value.isNotNull() & ~F.isnan(value) if kind == "double" else value.isNotNull()

    partner = {a: b for pair in RECORD_PAIRS for a, b in (pair, pair[::-1])}
    fields = [c for c in FLAT_COLUMNS if c not in _RECORD_KEYS]
    both = {c: present(c) & present(partner[c]) if c in partner else present(c) for c in fields}
    keyed = table.withColumn("uwi_10", ten_digit_key("uwi")).where(F.col("uwi_10").isNotNull())
    return keyed.groupBy("uwi_10").agg(
        F.count("*").alias("records"), F.size(F.collect_set("repo_id")).cast("long").alias("repos"),
        *[first_value(F.col(c), order, both[c]).alias(c) for c in fields])
