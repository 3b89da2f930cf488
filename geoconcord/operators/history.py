"""Every version of each agency feature, with the time it was valid.

Landed fetches are kept as observations, cut into buckets by feature. New fetches
join them, and the versions of the features they name are worked out anew from
all their observations. So fetches may be added in any order and more than once,
and features that a fetch doesn't name keep their files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoconcord.sources import feeds
from geoconcord.sources.store import TableStore

HISTORY_LAYER, OBSERVED, VERSIONS = "history", "occ_observed", "occ_versions"


def observations(raw: DataFrame) -> DataFrame:
    """What each fetch said of each feature: the bronze columns and ``observed_at``, one row per feature and fetch.

    Of several replies at one time the greatest attributes text counts. Features
    without an id, and error replies, are left out; the other features of a
    county with an error reply count.
    """
    seen = ("observed_at",)
    latest = feeds.occ_latest_features(raw.withColumn("observed_at", F.col("fetched_at")), per=seen)
    return feeds.occ_parse_attributes(latest, per=seen).where(F.col("objectid").isNotNull())


def versions(observed: DataFrame) -> DataFrame:
    """Runs of equal observations of each feature, with ``valid_from`` and ``valid_to`` (null for the last).

    Null equals null. A feature that a fetch lacks keeps its version, and values
    that return after a change start a new one.
    """
    in_time = Window.partitionBy("objectid").orderBy("observed_at")
    values = F.struct(*feeds.OCC_BRONZE_COLUMNS)
    before = observed.withColumn("_before", F.lag(values).over(in_time))
    starts = before.where(~values.eqNullSafe(F.col("_before")))
    return starts.select(*feeds.OCC_BRONZE_COLUMNS, F.col("observed_at").alias("valid_from"),
                         F.lead("observed_at").over(in_time).alias("valid_to"))


def add_fetches(store: TableStore, raw: DataFrame, run: str | None = None) -> DataFrame:
    """Take landed fetches into the stored history; return the whole history.

    ``raw`` holds landed pages as :mod:`geoconcord.sources.feeds` reads them. A run
    that breaks off between its two commits is mended by repeating it.
    """
    pages = raw.select(F.get_json_object("attributes", "$.objectid").try_cast("long").alias("objectid"), "fetched_at", "attributes") \
        .where(F.col("objectid").isNotNull())
    store.append(pages, HISTORY_LAYER, OBSERVED, run=run, key="objectid")
    named = pages.select("objectid").distinct()
    kept = store.read(HISTORY_LAYER, OBSERVED, store.buckets_of(HISTORY_LAYER, OBSERVED, named)).join(named, "objectid", "left_semi")
    store.replace_keys(named, versions(observations(kept)), HISTORY_LAYER, VERSIONS, "objectid", run=run)
    return store.read(HISTORY_LAYER, VERSIONS)


def as_of(history: DataFrame, time) -> DataFrame:
    """The features as they were known at ``time``, in the bronze columns."""
    at = F.lit(time).cast("timestamp")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))) \
        .select(*feeds.OCC_BRONZE_COLUMNS)
