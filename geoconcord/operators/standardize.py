"""Standardize vendor bronze rows to one well-header schema and stack them.

A vendor is described by a :class:`VendorSpec`: which columns hold the key,
coordinates and attributes, how the 10-digit key is derived, and which datum
the coordinates use. :func:`standardize` turns bronze rows into the 12-column
silver schema with a WGS84 point; :func:`stack_vendors` unions the silver
frames by name into the long well-header table. Both are narrow (no shuffle).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from geoconcord.functions import geodesy as G
from geoconcord.functions.cleaning import parse_date_text
from geoconcord.functions.text import decimal_text_to_double

SILVER_SCHEMA = StructType([
    StructField("uwi_10", StringType()),
    StructField("uwi_14", StringType()),
    StructField("surface_latitude", DoubleType()),
    StructField("surface_longitude", DoubleType()),
    StructField("geom", G.POINT_TYPE),
    StructField("county", StringType()),
    StructField("operator", StringType()),
    StructField("well_name", StringType()),
    StructField("well_number", StringType()),
    StructField("well_status", StringType()),
    StructField("vendor", StringType()),
    StructField("row_created", TimestampType()),
])
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]


@dataclass(frozen=True)
class VendorSpec:
    """How one vendor's bronze columns map onto the silver schema."""

    code: str
    uwi_10: Callable[[], Column]
    uwi_14: Callable[[Column], Column]
    latitude: Callable[[], Column]
    longitude: Callable[[], Column]
    county: str
    operator: str
    well_name: str
    well_number: str
    well_status: str
    srid: int = G.SRID_WGS84
    source_key: Callable[[], Column] | None = None
    spud_day: Callable[[], Column] | None = None


def _extend_key(uwi_10: Column) -> Column:
    """The 14-digit form of a 10-digit key: append '0000'; null stays null."""
    return F.concat(uwi_10, F.lit("0000"))


def _sp_uwi_10() -> Column:
    """Regulatory key, else the 14-digit key less its last four characters."""
    return F.coalesce(
        F.col("Regulatory_API").cast("string"),
        F.expr("substring(API, 1, greatest(length(API) - 4, 0))").cast("string"),
    )


OCC = VendorSpec(
    code="OCC",
    uwi_10=lambda: F.col("api").cast("string"),
    uwi_14=_extend_key,
    latitude=lambda: F.col("sh_lat").cast("double"),
    longitude=lambda: F.col("sh_lon").cast("double"),
    county="county", operator="operator", well_name="well_name",
    well_number="well_num", well_status="wellstatus",
    source_key=lambda: F.col("objectid").cast("string"),
    spud_day=lambda: F.to_date(F.to_utc_timestamp("spud", F.current_timezone())),
)
ENV = VendorSpec(
    code="ENV",
    uwi_10=lambda: F.col("API_UWI_Unformatted").cast("string"),
    uwi_14=_extend_key,
    latitude=lambda: F.col("Latitude").cast("double"),
    longitude=lambda: F.col("Longitude").cast("double"),
    county="County", operator="ENVOperator", well_name="WellName",
    well_number="WellNumber", well_status="ENVWellStatus",
    source_key=lambda: F.col("WellID").cast("string"),
    spud_day=lambda: F.col("SpudDate").cast("date"),
)
SP = VendorSpec(
    code="SP",
    uwi_10=_sp_uwi_10,
    uwi_14=lambda _k: F.col("API").cast("string"),
    latitude=lambda: decimal_text_to_double("Latitude"),
    longitude=lambda: decimal_text_to_double("Longitude"),
    county="County_Name", operator="Current_Operator", well_name="Lease_Name",
    well_number="Well_Num", well_status="Final_Status",
    srid=G.SRID_NAD27,
    source_key=lambda: F.col("API").cast("string"),
    # Only the report's own form counts; of the known date texts, it alone has slashes.
    spud_day=lambda: F.to_date(F.when(F.col("Spud_Date").contains("/"), parse_date_text("Spud_Date"))),
)
VENDORS = {v.code: v for v in (OCC, ENV, SP)}
# Vendor codes in the column order of the gold wide table.
GOLD_VENDORS = ("ENV", "OCC", "SP")


def standardize(bronze: DataFrame, spec: VendorSpec, load_time: Column | None = None,
                extra: Iterable[str] = ()) -> DataFrame:
    """Bronze rows of one vendor as silver rows (one per input row, duplicates kept).

    ``geom`` is null unless both coordinates are finite and in range; points in
    another datum are moved to WGS84. ``extra`` names additional output
    columns: ``source_key`` and ``spud_day`` (a date), computed by the spec, and others carried from the bronze rows.
    """
    G.check_srid(spec.srid)
    uwi_10 = spec.uwi_10()
    # Columns of their own, so that coordinates given as text are parsed once per row.
    bronze = bronze.withColumns({"_lat": spec.latitude(), "_lon": spec.longitude()})
    lat, lon = F.col("_lat"), F.col("_lon")
    created = load_time if load_time is not None else F.current_timestamp()
    cols = [
        uwi_10.cast("string").alias("uwi_10"),
        spec.uwi_14(uwi_10).cast("string").alias("uwi_14"),
        lat.alias("surface_latitude"),
        lon.alias("surface_longitude"),
        G.make_wgs84_point(lon, lat, spec.srid).alias("geom"),
        F.col(spec.county).cast("string").alias("county"),
        F.col(spec.operator).cast("string").alias("operator"),
        F.col(spec.well_name).cast("string").alias("well_name"),
        F.col(spec.well_number).cast("string").alias("well_number"),
        F.col(spec.well_status).cast("string").alias("well_status"),
        F.lit(spec.code).alias("vendor"),
        created.cast("timestamp").alias("row_created"),
    ]
    computed = {"source_key": spec.source_key, "spud_day": spec.spud_day}
    cols.extend(computed[c]().alias(c) if computed.get(c) else F.col(c) for c in extra)
    return bronze.select(*cols)


def stack_vendors(frames: Iterable[DataFrame]) -> DataFrame:
    """Union silver frames by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), list(frames))
