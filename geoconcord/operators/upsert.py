"""Upsert a batch of keyed rows into a stored table.

The merged table is ``target rows whose key is absent from the batch`` plus
every batch row (the batch wins). Only the buckets of the batch's keys are read and
written anew, and readers keep the old version until the merge is complete. Counts
compare each batch row with the target row of the same key on every column,
null-safely.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoconcord.sources.store import TableStore


class BatchKeyError(ValueError):
    """The batch has a null or repeated key."""


@dataclass
class UpsertCounts:
    inserted: int
    updated: int
    unchanged: int


def check_batch_keys(batch: DataFrame, key: str = "id") -> None:
    """Fail when the batch has a null key or a key on more than one row."""
    bad = batch.groupBy(key).agg(F.count("*").alias("_n")) \
        .where(F.col(key).isNull() | (F.col("_n") > 1)).limit(1).collect()
    if bad:
        raise BatchKeyError(f"batch key {bad[0][key]!r} is null or repeated ({bad[0]['_n']} rows)")


def upsert_counts(target: DataFrame, batch: DataFrame, key: str = "id") -> DataFrame:
    """One row: inserted (new keys), updated (changed rows) and unchanged (identical rows)."""
    cols = [c for c in batch.columns if c != key]
    t = target.select(key, *[F.col(c).alias(f"_t_{c}") for c in cols], F.lit(True).alias("_in_target"))
    j = batch.join(t, key, "left")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_t_{c}"))
    in_t = F.coalesce(F.col("_in_target"), F.lit(False))
    return j.agg(
        F.count_if(~in_t).cast("long").alias("inserted"),
        F.count_if(in_t & ~same).cast("long").alias("updated"),
        F.count_if(in_t & same).cast("long").alias("unchanged"),
    )


def upsert(store: TableStore, layer: str, table: str, batch: DataFrame, key: str = "id",
           run: str | None = None) -> UpsertCounts:
    """Upsert ``batch`` into the stored table (created when absent) and return the counts."""
    check_batch_keys(batch, key)
    if store.exists(layer, table):
        target = store.read(layer, table, store.buckets_of(layer, table, batch))
    else:
        target = batch.limit(0)
    counts = upsert_counts(target, batch, key).collect()[0]
    store.replace_keys(batch.select(key), batch, layer, table, key, run=run)
    return UpsertCounts(counts["inserted"], counts["updated"], counts["unchanged"])


def empty_table(store: TableStore, layer: str, table: str, schema_source: DataFrame, run: str | None = None) -> None:
    """Replace the table with an empty version, keeping the schema."""
    source = store.read(layer, table) if store.exists(layer, table) else schema_source
    store.replace(source.limit(0), layer, table, run=run)
