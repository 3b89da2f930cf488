"""Continuous versions of the loads, as Structured Streaming jobs with ``foreachBatch``.

Each job reads its input folder as a file stream. For every micro-batch it

1. appends the batch's raw rows to a raw table in the store (skipped when the
   batch id is already committed, so a replayed batch after a restart adds
   nothing);
2. finds the groups the batch touches (counties, record ids, well keys);
3. recomputes those groups from all raw rows seen so far with the same batch
   operators, and swaps them into the result table (rows of other groups are
   kept as they are).

Because affected groups are recomputed from every row seen so far, rows may
arrive in any order or late: an error reply retracts its county, a later
fetch replaces older values even if it arrived first, and an older export never
replaces a newer one. Progress is kept in the stream's checkpoint folder under
the store; restarting resumes without loss or duplicates. Alerts are an append-only
log of what was raised, changed and withdrawn, from which the open ones follow. The three vendor
feeds are unioned into one tagged stream, so the gold table has one writer.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from geoconcord.operators import compare, report, standardize as st
from geoconcord.operators import upsert as up
from geoconcord.operators import wells as W
from geoconcord.sources import feeds
from geoconcord.sources.store import TableStore

STREAM_LAYER = "stream"


def _applied(store: TableStore, table: str, batch_id: int, stream: str) -> bool:
    c = store.latest(STREAM_LAYER, table)
    return c is not None and c.run is not None and c.run.startswith(f"{stream}:") and \
        int(c.run.split(":")[1]) >= batch_id


def _swap_groups(store: TableStore, table: str, fresh: DataFrame, affected: DataFrame, key: str, run: str) -> None:
    """Replace the rows of the affected groups (null-safe on ``key``) with ``fresh``."""
    if store.exists(STREAM_LAYER, table):
        old = store.read(STREAM_LAYER, table)
        keep = old.join(affected.select(F.col(key).alias("_k")), old[key].eqNullSafe(F.col("_k")), "left_anti")
        merged = keep.unionByName(fresh.select(*old.columns))
    else:
        merged = fresh
    store.replace(merged, STREAM_LAYER, table, run=run)


def _run(spark: SparkSession, source: DataFrame, store: TableStore, name: str,
         handle: Callable[[DataFrame, int], None]) -> None:
    query = (source.writeStream.foreachBatch(handle)
             .option("checkpointLocation", f"{store.root}/_streams/{name}")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_stream(spark: SparkSession, folder: str, schema: StructType, max_files: int = 1) -> DataFrame:
    """A parquet file stream over ``folder``, ``max_files`` new files per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(folder)


# -- agency pages ---------------------------------------------------------------------------

OCC_RAW, OCC_OUT = "occ_raw", "occ_bronze"


def occ_page_stream(spark: SparkSession, folder: str, store: TableStore, schema: StructType, max_files: int = 1) -> DataFrame:
    """Keep the bronze agency table current as landed pages arrive; returns the final table."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        run = f"occ:{batch_id}"
        if _applied(store, OCC_OUT, batch_id, "occ"):
            return
        if not _applied(store, OCC_RAW, batch_id, "occ"):
            store.append(batch, STREAM_LAYER, OCC_RAW, run=run)
        raw = store.read(STREAM_LAYER, OCC_RAW)
        # A feature may be landed under several counties, so it is worked out anew from all of them.
        found = raw.where(F.col("attributes").isNotNull()).withColumn(
            "_id", F.get_json_object("attributes", "$.objectid").try_cast("long"))
        touched = found.join(batch.select("county").distinct(), "county", "left_semi") \
            .select(F.col("_id").alias("objectid")).distinct()
        pages = found.join(touched, F.col("_id").eqNullSafe(F.col("objectid")), "left_semi").drop("_id") \
            .unionByName(raw.where(F.col("attributes").isNull()))
        _swap_groups(store, OCC_OUT, feeds.occ_bronze(pages), touched, "objectid", run)

    _run(spark, read_stream(spark, folder, schema, max_files), store, "occ_pages", handle)
    return store.read(STREAM_LAYER, OCC_OUT)


# -- nested well records ----------------------------------------------------------------------

WELL_RAW, WELL_OUT, WELL_QUARANTINE = "well_raw", "well", "well_quarantine"


def well_record_stream_upsert(spark: SparkSession, folder: str, store: TableStore, schema: StructType, max_files: int = 1) -> DataFrame:
    """Upsert nested well records into the cleaned well table as they arrive; returns the final table."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        run = f"well:{batch_id}"
        if _applied(store, WELL_OUT, batch_id, "well"):
            return
        if not _applied(store, WELL_RAW, batch_id, "well"):
            store.append(W.cleaned_records(batch), STREAM_LAYER, WELL_RAW, run=run)
        cleaned = store.read(STREAM_LAYER, WELL_RAW).select(*W.WELL_COLUMNS)
        ids = W.cleaned_records(batch).select("id").distinct()
        kept, quarantine = W.latest_rows(cleaned.join(ids, "id", "left_semi"))
        _swap_groups(store, WELL_QUARANTINE, quarantine, ids, "id", run)
        _swap_groups(store, WELL_OUT, kept, ids, "id", run)

    _run(spark, read_stream(spark, folder, schema, max_files), store, "well_records", handle)
    return store.read(STREAM_LAYER, WELL_OUT)


# -- vendor feeds to gold ------------------------------------------------------------------------

RAW_TABLES = {"OCC": "occ_raw", "ENV": "env_raw", "SP": "sp_raw"}
GOLD_OUT, ALERT_EVENTS = "gold", "alert_events"
RAISED, CHANGED, WITHDRAWN = "raised", "changed", "withdrawn"
# Recomputed distances can differ in their last digits.
SAME_DISTANCE_M = 1e-6
# Times keep their microseconds on their way through JSON.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def tagged_feed_stream(spark: SparkSession, folders: dict[str, str], schemas: dict[str, StructType], max_files: int = 1) -> DataFrame:
    """The three vendor feeds as one stream of (vendor, row as JSON), ``max_files`` new files of each per micro-batch."""
    parts = []
    for code in ("OCC", "ENV", "SP"):
        s = read_stream(spark, folders[code], schemas[code], max_files)
        parts.append(s.select(F.lit(code).alias("vendor"), F.to_json(F.struct(*s.columns), JSON_OPTIONS).alias("row")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _long_for_keys(store: TableStore, schemas: dict[str, StructType], keys: DataFrame) -> DataFrame:
    """Standardized rows of the affected keys, from all raw rows seen so far."""
    frames = []
    if store.exists(STREAM_LAYER, RAW_TABLES["OCC"]):
        occ = feeds.occ_bronze(store.read(STREAM_LAYER, RAW_TABLES["OCC"]))
        frames.append(st.standardize(occ, st.OCC))
    if store.exists(STREAM_LAYER, RAW_TABLES["ENV"]):
        frames.append(st.standardize(store.read(STREAM_LAYER, RAW_TABLES["ENV"]), st.ENV))
    if store.exists(STREAM_LAYER, RAW_TABLES["SP"]):
        frames.append(st.standardize(store.read(STREAM_LAYER, RAW_TABLES["SP"]), st.SP))
    long = st.stack_vendors(frames)
    return long.join(keys.select(F.col("uwi_10").alias("_k")), long["uwi_10"].eqNullSafe(F.col("_k")),
                     "left_semi")


def _touched_keys(store: TableStore, batch: dict[str, DataFrame]) -> DataFrame:
    """Keys whose gold rows a batch can change.

    An agency row touches every key that its feature has had so far. An error reply
    withdraws its whole county and so touches all features landed there, which
    may fall back to what another county's page said of them.
    """
    keys = []
    if "OCC" in batch:
        attribute = lambda name, kind: F.get_json_object("attributes", f"$.{name}").try_cast(kind)
        rows = store.read(STREAM_LAYER, RAW_TABLES["OCC"]).where(F.col("attributes").isNotNull()).select(
            "county", attribute("objectid", "long").alias("_id"), attribute("api", "decimal(38,0)").cast("string").alias("uwi_10"))
        brought = batch["OCC"].where(F.col("attributes").isNotNull()).select(attribute("objectid", "long").alias("_touched"))
        withdrawn = rows.join(feeds.occ_error_counties(batch["OCC"]), "county", "left_semi").select(F.col("_id").alias("_touched"))
        touched = brought.unionByName(withdrawn).distinct()
        keys.append(rows.join(touched, F.col("_id").eqNullSafe(F.col("_touched")), "left_semi").select("uwi_10"))
    if "ENV" in batch:
        keys.append(batch["ENV"].select(F.col("API_UWI_Unformatted").alias("uwi_10")))
    if "SP" in batch:
        keys.append(st.standardize(batch["SP"], st.SP).select("uwi_10"))
    out = keys[0]
    for k in keys[1:]:
        out = out.unionByName(k)
    return out.distinct()


def refresh_gold(store: TableStore, schemas: dict[str, StructType], batch: DataFrame, batch_id: int) -> DataFrame | None:
    """Take one batch of tagged vendor rows into the raw and gold tables; return the keys it touches (None: none).

    A batch that comes again, whole or because its first run broke off, changes nothing twice.
    """
    run = f"gold:{batch_id}"
    parsed = {}
    for code in ("OCC", "ENV", "SP"):
        rows = batch.where(F.col("vendor") == code)
        if rows.isEmpty():
            continue
        typed = rows.select(F.from_json("row", schemas[code], JSON_OPTIONS).alias("r")).select("r.*")
        if not _applied(store, RAW_TABLES[code], batch_id, "gold"):
            store.append(typed, STREAM_LAYER, RAW_TABLES[code], run=run)
        parsed[code] = typed
    if not parsed:
        return None
    keys = _touched_keys(store, parsed).checkpoint(eager=True)
    if not _applied(store, GOLD_OUT, batch_id, "gold"):
        _swap_groups(store, GOLD_OUT, compare.surface_locations(_long_for_keys(store, schemas, keys)), keys, "uwi_10", run)
    return keys


def open_alerts(events: DataFrame) -> DataFrame:
    """``uwi_10`` and ``max_distance_m`` of the alerts that the log has raised and not withdrawn."""
    last = events.groupBy("uwi_10").agg(F.max(F.struct("batch_id", "event", "max_distance_m")).alias("last"))
    return last.where(F.col("last.event") != WITHDRAWN).select("uwi_10", "last.max_distance_m")


def log_alerts(store: TableStore, keys: DataFrame, batch_id: int, threshold: float = report.DEFAULT_THRESHOLD_M) -> None:
    """Append to the log what the gold table's present state changes about the alerts of ``keys``.

    A well's alert is raised once and, when the well no longer qualifies,
    withdrawn once; in between, a new greatest distance is logged as a change.
    The events of a batch become visible together, so a batch that comes again adds none.
    """
    if _applied(store, ALERT_EVENTS, batch_id, "gold"):
        return
    gold = store.read(STREAM_LAYER, GOLD_OUT).join(keys, "uwi_10", "left_semi")
    now = report.disagreement_report(gold, threshold).groupBy("uwi_10").agg(F.max(report.max_distance()).alias("now_m"))
    if store.exists(STREAM_LAYER, ALERT_EVENTS):
        before = open_alerts(store.read(STREAM_LAYER, ALERT_EVENTS).join(keys, "uwi_10", "left_semi"))
    else:
        before = now.sparkSession.createDataFrame([], "uwi_10 string, max_distance_m double")
    event = F.when(F.col("max_distance_m").isNull(), RAISED).when(F.col("now_m").isNull(), WITHDRAWN) \
        .when(F.abs(F.col("now_m") - F.col("max_distance_m")) > SAME_DISTANCE_M, CHANGED)
    events = now.join(before, "uwi_10", "full").select(
        "uwi_10", event.alias("event"), F.coalesce("now_m", "max_distance_m").alias("max_distance_m"),
        F.lit(batch_id).cast("long").alias("batch_id")).where(F.col("event").isNotNull())
    store.append(events, STREAM_LAYER, ALERT_EVENTS, run=f"gold:{batch_id}")


def gold_stream_refresh(spark: SparkSession, folders: dict[str, str], store: TableStore,
                        schemas: dict[str, StructType], max_files: int = 1) -> DataFrame:
    """Keep the gold table current as vendor rows arrive; returns the final table."""
    _run(spark, tagged_feed_stream(spark, folders, schemas, max_files), store, "vendor_gold",
         lambda batch, batch_id: refresh_gold(store, schemas, batch, batch_id))
    return store.read(STREAM_LAYER, GOLD_OUT)


def disagreement_alert_stream(spark: SparkSession, folders: dict[str, str], store: TableStore,
                              schemas: dict[str, StructType], threshold: float = report.DEFAULT_THRESHOLD_M,
                              max_files: int = 1) -> DataFrame:
    """Log each alert once while vendor rows arrive and keep gold current; returns the alerts open at the end."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        keys = refresh_gold(store, schemas, batch, batch_id)
        if keys is not None:
            log_alerts(store, keys, batch_id, threshold)

    _run(spark, tagged_feed_stream(spark, folders, schemas, max_files), store, "vendor_alerts", handle)
    return open_alerts(store.read(STREAM_LAYER, ALERT_EVENTS))


def schema_of(spark: SparkSession, tables_dir: str, table: str) -> StructType:
    """The schema of an input table, used to declare its stream."""
    return feeds.read_table(spark, tables_dir, table).schema


def describe(store: TableStore) -> str:
    return json.dumps({t: store.latest(STREAM_LAYER, t).version for t in store.tables(STREAM_LAYER)})
