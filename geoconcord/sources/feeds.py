"""Vendor well-header feeds as bronze DataFrames.

Three feeds arrive in three shapes:

* the state agency's paged feature service, landed as one row per feature (or
  one row per error reply) with the feature's attributes as JSON text;
* a commercial vendor's well-header records, already typed;
* a second vendor's report, every value kept as the CSV text.

Each ``*_bronze`` function turns the raw table into that vendor's bronze rows.
They are lazy DataFrame plans; :mod:`geoconcord.plans.layers` lands and stores them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

OCC_TABLE = "occ_features"
OCC_EARLIER_TABLE = "occ_earlier_fetches"
ENV_TABLE = "env_wells"
SP_TABLE = "sp_report"
WELL_RECORDS_TABLE = "well_records"

# A nested well record, as exported by a project repository.
WELL_RECORD = """
    repo_id string,
    uwi struct<uwi string, wsn bigint, label string, sortname string>,
    bhloc struct<lat double, lon double>,
    locat struct<congress string, lat double, lon double, x double, y double>,
    well struct<adddate string, chgdate string, county string, elev_fid bigint, elev_zid bigint, fieldname string,
        fmattd string, histoper string, label string, leasename string, leasenumber string, operator string,
        prodfm string, remarks string, shortname string, state string, symcode string, symbol bigint, wellname string>,
    zdata struct<last_act_date string, aband_date string, comp_date string, permit_date string, report_date string,
        rig_date string, spud_date string, wrs_date string, active_datum_value double, cumgas double, cumoil double,
        cumwtr double, elev_df double, elev_gr double, elev_kb double, elev_seis double, td double, whipstock double,
        wtrdepth double>,
    zflddef struct<active_datum string>
"""

# Attributes of one feature in the state agency's service, as parsed from JSON.
OCC_ATTRIBUTES = StructType([
    StructField("objectid", LongType()),
    StructField("api", LongType()),
    StructField("well_name", StringType()),
    StructField("well_num", StringType()),
    StructField("operator", StringType()),
    StructField("county", StringType()),
    StructField("sh_lat", DoubleType()),
    StructField("sh_lon", DoubleType()),
    StructField("wellstatus", StringType()),
    StructField("welltype", StringType()),
    StructField("spud", LongType()),
    StructField("plug_date", LongType()),
])

OCC_BRONZE_COLUMNS = [
    "objectid", "api", "well_name", "well_num", "operator", "county",
    "sh_lat", "sh_lon", "wellstatus", "welltype", "spud", "plug_date",
]
ENV_BRONZE_COLUMNS = [
    "WellID", "API_UWI_Unformatted", "API_UWI_14_Unformatted", "StateProvince", "County",
    "Latitude", "Longitude", "ENVOperator", "WellName", "WellNumber", "ENVWellStatus",
    "ENVWellType", "SpudDate", "TotalDepth", "UpdatedDate",
]
SP_BRONZE_COLUMNS = [
    "API", "Regulatory_API", "Lease_Name", "Well_Num", "Current_Operator", "County_Name",
    "State", "Latitude", "Longitude", "Final_Status", "Spud_Date", "Total_Depth",
    "Field_Name", "Datum",
]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_well_json(spark: SparkSession, folder: str) -> DataFrame:
    """Nested well records from every JSON file below ``folder``, one object per line.

    The schema is fixed, so a field that no file has is still a column, null and
    typed. "NaN" as a number's text is NaN. A line that is no record, or has
    a value of the wrong type, fails the read instead of turning into nulls.
    """
    return spark.read.schema(WELL_RECORD).option("mode", "FAILFAST").option("recursiveFileLookup", "true") \
        .option("allowNonNumericNumbers", "true").option("lineSep", "\n").json(folder)


def _region_values(values: str | Iterable[str] | None) -> list[str] | None:
    if values is None:
        return None
    if isinstance(values, str):
        values = [values]
    return [v.strip().upper() for v in values]


def occ_error_counties(raw: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """Distinct counties that received at least one error reply, for each value of the ``per`` columns."""
    return raw.where(F.col("error").isNotNull()).select(*per, "county").distinct()


def occ_latest_features(raw: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """One landed row per feature (and value of the ``per`` columns): the latest fetch, ties to the greatest attributes text.

    Uses a partial-aggregating max over (fetched_at, attributes), so a feature
    landed many times is combined map-side before the shuffle.
    """
    feats = raw.where(F.col("attributes").isNotNull()).select(
        *per, F.get_json_object("attributes", "$.objectid").try_cast("long").alias("objectid"),
        "fetched_at", "attributes",
    )
    return (
        feats.groupBy(*per, "objectid")
        .agg(F.max(F.struct("fetched_at", "attributes")).alias("w"))
        .select(*per, "objectid", F.col("w.fetched_at").alias("fetched_at"), F.col("w.attributes").alias("attributes"))
    )


def occ_parse_attributes(latest: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """Typed bronze columns from the attributes JSON of each feature, after the ``per`` columns."""
    a = F.from_json("attributes", OCC_ATTRIBUTES)
    return latest.select(*per, a.alias("a")).select(
        *per,
        F.col("a.objectid").alias("objectid"),
        F.col("a.api").cast("string").alias("api"),
        *[F.col(f"a.{c}").alias(c) for c in ["well_name", "well_num", "operator", "county", "sh_lat", "sh_lon",
                                              "wellstatus", "welltype"]],
        F.timestamp_millis(F.col("a.spud")).alias("spud"),
        F.timestamp_millis(F.col("a.plug_date")).alias("plug_date"),
    )


def occ_bronze(raw: DataFrame, counties: str | Iterable[str] | None = None, per: tuple[str, ...] = ()) -> DataFrame:
    """The agency's bronze well headers: one row per feature of counties fetched without error.

    With ``per``, the rows of each value of these columns give a table of their own, and all are returned together.

    A county with any error reply yields no rows. The error-county set is joined
    without a hint, so adaptive execution broadcasts it only when its measured
    size allows.
    """
    wanted = _region_values(counties)
    if wanted is not None:
        raw = raw.where(F.col("county").isin(wanted))
    ok = raw.join(occ_error_counties(raw, per), [*per, "county"], "left_anti")
    return occ_parse_attributes(occ_latest_features(ok, per), per)


def occ_dropped_counties(raw: DataFrame, counties: str | Iterable[str] | None = None) -> DataFrame:
    """Counties left out of the bronze table because of an error reply, with reply counts."""
    wanted = _region_values(counties)
    if wanted is not None:
        raw = raw.where(F.col("county").isin(wanted))
    return raw.where(F.col("error").isNotNull()).groupBy("county").agg(F.count("*").alias("error_replies"))


def env_bronze(raw: DataFrame, state: str | None = None, county: str | None = None) -> DataFrame:
    """The commercial vendor's records for a state and county, every record kept as delivered."""
    if state is not None:
        raw = raw.where(F.col("StateProvince") == state.strip().upper())
    if county is not None:
        raw = raw.where(F.col("County") == county.strip().upper())
    return raw.select(*ENV_BRONZE_COLUMNS)


def sp_bronze(raw: DataFrame, counties: str | Iterable[str] | None = None) -> DataFrame:
    """The second vendor's report rows, text values untouched, optionally by county."""
    wanted = _region_values(counties)
    if wanted is not None:
        raw = raw.where(F.upper(F.trim(F.col("County_Name"))).isin(wanted))
    return raw.select(*SP_BRONZE_COLUMNS)


def underscore_columns(df: DataFrame) -> DataFrame:
    """Replace every space in column names with '_'; fail on case-insensitive collisions."""
    new_names = [c.replace(" ", "_") for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, new_names):
        key = new.lower()
        if key in seen:
            raise ValueError(f"columns {seen[key]!r} and {old!r} both become {new!r}")
        seen[key] = old
    return df.withColumnsRenamed({o: n for o, n in zip(df.columns, new_names) if o != n})

