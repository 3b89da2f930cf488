"""Nested well records to the clean, keyed well table.

Steps: read the nested records, flatten and clean them, key each row, keep
the latest row per key (quarantining keys whose latest rows conflict), cut the
lineage of the kept rows with a checkpoint (the key check, the counts and the
merge all read them), empty
the stored well table keeping its schema, upsert the kept rows by ``id``, and
write the quarantine table. The upsert counts are returned with the table.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from geoconcord.operators import upsert as up
from geoconcord.operators import wells as W
from geoconcord.sources import feeds
from geoconcord.session import ensure_checkpoint_dir
from geoconcord.sources.store import TableStore

log = logging.getLogger(__name__)

WELLS_LAYER = "wells"
WELL_TABLE = "well"
QUARANTINE_TABLE = "well_quarantine"


@dataclass
class IngestResult:
    table: DataFrame
    quarantine: DataFrame
    counts: up.UpsertCounts


def clean_well_rows(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(kept, quarantine) rows of the nested records, as lazy plans."""
    raw = feeds.read_table(spark, tables_dir, feeds.WELL_RECORDS_TABLE)
    return W.latest_rows(W.cleaned_records(raw))


def ingest_wells(records: DataFrame, store: TableStore, run: str | None = None) -> IngestResult:
    """Run the ingest of nested ``records`` into ``store`` and return the stored table and counts."""
    ensure_checkpoint_dir(records.sparkSession)
    kept, quarantine = W.latest_rows(W.cleaned_records(records), store_conflicts=True)
    kept = kept.checkpoint(eager=True)
    up.empty_table(store, WELLS_LAYER, WELL_TABLE, kept, run=run)
    counts = up.upsert(store, WELLS_LAYER, WELL_TABLE, kept, run=run)
    store.replace(quarantine, WELLS_LAYER, QUARANTINE_TABLE, run=run)
    log.info("well upsert: %d inserted, %d updated", counts.inserted, counts.updated)
    return IngestResult(store.read(WELLS_LAYER, WELL_TABLE), store.read(WELLS_LAYER, QUARANTINE_TABLE), counts)


def backfill_points(store: TableStore, run: str | None = None, column: str = "point_geom") -> DataFrame:
    """Rewrite the stored well table with an added point column; the old version stays readable until done."""
    table = store.read(WELLS_LAYER, WELL_TABLE)
    store.replace(W.with_point_column(table, column), WELLS_LAYER, WELL_TABLE, run=run)
    return store.read(WELLS_LAYER, WELL_TABLE)
