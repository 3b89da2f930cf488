"""The bronze, silver and gold job over the three vendor feeds.

Steps, each a table in a :class:`~geoconcord.sources.store.TableStore`:

1. land the agency and vendor feeds as per-county CSV (``landing`` folder);
2. load them into ``bronze.well_header_occ`` / ``_env`` and the report into
   ``bronze.well_header_sp``;
3. standardize each vendor into ``silver.well_header_<vendor>``;
4. stack them into ``gold.well_header`` (the long table);
5. pivot, measure and name into ``gold.well_surface_locations``.

A run is identified by its inputs and parameters. Every table records the run
that wrote it, so rerunning after a stop skips the steps already committed by
that run, rewrites only what is missing, and never loads a landing file twice.
Replacing a table is atomic per table (see the store), and running the same
job again changes nothing.
"""

from __future__ import annotations

import hashlib
import json
import logging
from dataclasses import asdict, dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from geoconcord.operators import compare, quality, standardize as st
from geoconcord.sources import feeds, landing
from geoconcord.sources.store import TableStore

log = logging.getLogger(__name__)

OCC_BRONZE_SCHEMA = StructType([
    StructField("objectid", LongType()), StructField("api", StringType()),
    StructField("well_name", StringType()), StructField("well_num", StringType()),
    StructField("operator", StringType()), StructField("county", StringType()),
    StructField("sh_lat", DoubleType()), StructField("sh_lon", DoubleType()),
    StructField("wellstatus", StringType()), StructField("welltype", StringType()),
    StructField("spud", TimestampType()), StructField("plug_date", TimestampType()),
])

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
BRONZE_TABLES = {"OCC": "well_header_occ", "ENV": "well_header_env", "SP": "well_header_sp"}
SILVER_TABLES = {"OCC": "well_header_occ", "ENV": "well_header_env", "SP": "well_header_sp"}
LONG_TABLE = "well_header"
WIDE_TABLE = "well_surface_locations"


@dataclass(frozen=True)
class Region:
    """Which part of each feed to load; None loads everything."""

    occ_counties: tuple[str, ...] | None = None
    env_state: str | None = None
    env_county: str | None = None
    sp_counties: tuple[str, ...] | None = None


def _input_fingerprint(spark: SparkSession, tables_dir: str, names: list[str]) -> list:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for n in names:
        p = jvm.org.apache.hadoop.fs.Path(f"{tables_dir.rstrip('/')}/{n}.parquet")
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            out.append([n, None])
            continue
        s = fs.getContentSummary(p)
        st_ = fs.getFileStatus(p)
        out.append([n, s.getLength(), s.getFileCount(), st_.getModificationTime()])
    return out


def run_id_for(spark: SparkSession, tables_dir: str, region: Region) -> str:
    """A stable id for a run over these inputs with these parameters."""
    payload = json.dumps({
        "inputs": _input_fingerprint(spark, tables_dir, [feeds.OCC_TABLE, feeds.ENV_TABLE, feeds.SP_TABLE]),
        "dir": tables_dir, "region": asdict(region),
    }, sort_keys=True, default=str)
    return hashlib.sha256(payload.encode()).hexdigest()[:16]


def log_dropped_counties(raw: DataFrame, counties: tuple[str, ...] | None = None) -> None:
    """Warn of the counties whose rows an error reply keeps out of the bronze table."""
    dropped = [r["county"] for r in feeds.occ_dropped_counties(raw, counties).collect()]
    if dropped:
        log.warning("counties dropped for error replies: %s", ", ".join(sorted(dropped)))


class SurfaceJob:
    """Resumable bronze-silver-gold job writing into ``store``.

    With ``strict``, silver takes only the bronze rows that pass validation.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, store: TableStore,
                 region: Region = Region(), run_id: str | None = None,
                 load_time: datetime | None = None, strict: bool = False):
        self.spark = spark
        self.tables_dir = tables_dir
        self.store = store
        self.region = region
        self.strict = strict
        self.run = run_id or run_id_for(spark, tables_dir, region) + ("-strict" if strict else "")
        self.load_time = load_time or self._run_load_time()

    # -- run record ----------------------------------------------------------------
    def _run_load_time(self) -> datetime:
        """The load time of this run, fixed at its first start so a resumed run reuses it."""
        path = f"{self.store.root}/_runs/{self.run}.json"
        try:
            return datetime.fromisoformat(json.loads(self.store._read_text(path))["load_time"])
        except Exception:
            now = datetime.now(timezone.utc).replace(tzinfo=None)
            try:
                self.store._create_exclusive(path, json.dumps({"load_time": now.isoformat()}))
            except Exception:
                return datetime.fromisoformat(json.loads(self.store._read_text(path))["load_time"])
            return now

    def _load_time_col(self):
        return F.lit(self.load_time.strftime("%Y-%m-%dT%H:%M:%S.%fZ")).cast("timestamp")

    def _done(self, layer: str, table: str) -> bool:
        return self.store.written_by(layer, table, self.run)

    # -- landing -------------------------------------------------------------------
    def _landing_folder(self, vendor: str, df: DataFrame, county_col: str) -> str:
        """A completed landing folder for this run, writing one if none exists."""
        base = f"{self.store.root}/landing/{vendor.lower()}"
        attempt = 0
        while True:
            folder = f"{base}/{self.run}-{attempt:03d}"
            if landing.is_complete(self.spark, folder):
                return folder
            p, fs = landing._fs(self.spark, folder)
            if not fs.exists(p):
                return landing.land_csv(df, folder, county_col)
            attempt += 1

    # -- steps ---------------------------------------------------------------------
    def reset_bronze(self) -> None:
        """Full reload: drop bronze tables not written by this run."""
        for t in self.store.tables(BRONZE):
            if not self._done(BRONZE, t):
                self.store.drop(BRONZE, t, run=self.run)

    def bronze_occ(self) -> None:
        t = BRONZE_TABLES["OCC"]
        if self._done(BRONZE, t):
            return
        raw = feeds.read_table(self.spark, self.tables_dir, feeds.OCC_TABLE)
        log_dropped_counties(raw, self.region.occ_counties)
        folder = self._landing_folder("OCC", feeds.occ_bronze(raw, self.region.occ_counties), "county")
        df = landing.load_folder(self.spark, folder, OCC_BRONZE_SCHEMA)
        self.store.replace(df, BRONZE, t, run=self.run, files=[folder])

    def bronze_env(self) -> None:
        t = BRONZE_TABLES["ENV"]
        if self._done(BRONZE, t):
            return
        raw = feeds.read_table(self.spark, self.tables_dir, feeds.ENV_TABLE)
        bronze = feeds.env_bronze(raw, self.region.env_state, self.region.env_county)
        folder = self._landing_folder("ENV", bronze, "County")
        df = landing.load_folder(self.spark, folder, bronze.schema)
        self.store.replace(df, BRONZE, t, run=self.run, files=[folder])

    def bronze_sp(self) -> None:
        t = BRONZE_TABLES["SP"]
        if self._done(BRONZE, t):
            return
        raw = feeds.read_table(self.spark, self.tables_dir, feeds.SP_TABLE)
        self.store.replace(feeds.sp_bronze(raw, self.region.sp_counties), BRONZE, t, run=self.run)

    def silver(self, code: str) -> None:
        t = SILVER_TABLES[code]
        if self._done(SILVER, t):
            return
        bronze = self.store.read(BRONZE, BRONZE_TABLES[code])
        if self.strict:
            bronze = quality.passing_rows(bronze, st.VENDORS[code])
        self.store.replace(st.standardize(bronze, st.VENDORS[code], self._load_time_col()), SILVER, t, run=self.run)

    def gold_long(self) -> None:
        if self._done(GOLD, LONG_TABLE):
            return
        frames = [self.store.read(SILVER, SILVER_TABLES[c]) for c in ("OCC", "SP", "ENV")]
        self.store.replace(st.stack_vendors(frames), GOLD, LONG_TABLE, run=self.run)
        log.info("three_vendor_count: %d", self.store.read(GOLD, LONG_TABLE).count())

    def gold_wide(self) -> None:
        if self._done(GOLD, WIDE_TABLE):
            return
        long = self.store.read(GOLD, LONG_TABLE)
        self.store.replace(compare.surface_locations(long), GOLD, WIDE_TABLE, run=self.run)

    def run_bronze(self) -> None:
        self.reset_bronze()
        self.bronze_occ()
        self.bronze_env()
        self.bronze_sp()
        log.info("bronze tables: %s", ", ".join(self.store.tables(BRONZE)))

    def run_all(self) -> DataFrame:
        """Run (or resume) every step and return the stored gold wide table."""
        self.run_bronze()
        for code in ("OCC", "ENV", "SP"):
            self.silver(code)
        self.gold_long()
        self.gold_wide()
        return self.store.read(GOLD, WIDE_TABLE)


def lazy_long_table(spark: SparkSession, tables_dir: str, region: Region = Region(),
                    load_time=None, extra=(), occ_table: str = feeds.OCC_TABLE) -> DataFrame:
    """The long well-header table as one lazy plan over the raw tables (no writes)."""
    occ = feeds.occ_bronze(feeds.read_table(spark, tables_dir, occ_table), region.occ_counties)
    env = feeds.env_bronze(feeds.read_table(spark, tables_dir, feeds.ENV_TABLE), region.env_state, region.env_county)
    sp = feeds.sp_bronze(feeds.read_table(spark, tables_dir, feeds.SP_TABLE), region.sp_counties)
    return st.stack_vendors([
        st.standardize(occ, st.OCC, load_time, extra),
        st.standardize(sp, st.SP, load_time, extra),
        st.standardize(env, st.ENV, load_time, extra),
    ])


def lazy_gold(spark: SparkSession, tables_dir: str, region: Region = Region(), occ_table: str = feeds.OCC_TABLE) -> DataFrame:
    """The gold wide table as one lazy plan over the raw tables (no writes)."""
    return compare.surface_locations(lazy_long_table(spark, tables_dir, region, occ_table=occ_table))
