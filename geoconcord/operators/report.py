"""Disagreement reports over the gold wide table.

All reports are lazy DataFrames over gold; nothing is collected to the driver.
Counts that would need a distinct per threshold are computed from one
aggregation per key followed by one global aggregation, so a hot key is
combined map-side and no cross join or repeated distinct is needed.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoconcord.functions import geodesy as G
from geoconcord.operators.compare import DISTANCE_COLUMNS, GEOM_COLUMNS, GOLD_COLUMNS

log = logging.getLogger(__name__)

DEFAULT_THRESHOLD_M = 500.0
# Map marker labels per vendor code, in the order markers are emitted.
MARKER_LABELS = {"OCC": "OCC", "ENV": "Enverus", "SP": "S&P Global"}
# Map centre used when there is nothing to show (latitude, longitude).
DEFAULT_CENTER = (36.0, -97.7)
# Thresholds of the sweep report, metres.
SWEEP_THRESHOLDS_M = (50.0, 100.0, 200.0, 500.0, 1000.0, 5000.0)


def parse_threshold(text: str | float | None, default: float = DEFAULT_THRESHOLD_M) -> float:
    """A threshold from user text; negative, non-numeric or NaN input warns and gives ``default``."""
    try:
        value = float(str(text).strip()) if text is not None else default
    except ValueError:
        value = float("nan")
    if math.isnan(value) or value < 0:
        log.warning("invalid distance threshold %r; using %s m", text, default)
        return default
    return value


def clean_distance(c) -> Column:
    """NaN distances become null, so they never pass a threshold."""
    c = c if isinstance(c, Column) else F.col(c)
    return F.when(~F.isnan(c), c)


def max_distance(cols=DISTANCE_COLUMNS) -> Column:
    """Largest non-null, non-NaN distance of a row (null when none)."""
    return F.greatest(*[clean_distance(c) for c in cols])


def all_distances_over(t: float, cols=DISTANCE_COLUMNS) -> Column:
    cond = F.lit(True)
    for c in cols:
        d = clean_distance(c)
        cond = cond & d.isNotNull() & (d > t)
    return cond


def any_distance_over(t: float, cols=DISTANCE_COLUMNS) -> Column:
    return F.coalesce(max_distance(cols) > t, F.lit(False))


def triplet_rows(gold: DataFrame) -> DataFrame:
    """Gold rows with a key and all three vendor points."""
    cond = F.col("uwi_10").isNotNull()
    for g in GEOM_COLUMNS:
        cond = cond & F.col(g).isNotNull()
    return gold.where(cond)


def prefix_filter(df: DataFrame, prefix: str = "") -> DataFrame:
    """Rows whose key starts with ``prefix`` (literal, case-sensitive); empty keeps all."""
    if not prefix:
        return df
    return df.where(F.col("uwi_10").startswith(prefix))


def disagreement_report(gold: DataFrame, threshold: str | float = "500", prefix: str = "") -> DataFrame:
    """Triplet rows where some vendor pair is farther apart than the threshold."""
    t = parse_threshold(threshold)
    return prefix_filter(triplet_rows(gold), prefix).where(any_distance_over(t)).select(*GOLD_COLUMNS)


def markers(flagged: DataFrame) -> DataFrame:
    """One map marker per flagged row and vendor point."""
    items = [
        F.struct(F.lit(label).alias("label"), F.col(f"geom_{code}.lat").alias("lat"),
                 F.col(f"geom_{code}.lon").alias("lon"))
        for code, label in MARKER_LABELS.items()
    ]
    return flagged.select("uwi_10", F.col("well_name_ENV").alias("well_name"), F.inline(F.array(*items))) \
        .where(F.col("lat").isNotNull() & F.col("lon").isNotNull()) \
        .select("uwi_10", "well_name", "label", "lat", "lon")


def disagreement_markers(gold: DataFrame, threshold: str | float = "500", prefix: str = "") -> DataFrame:
    return markers(disagreement_report(gold, threshold, prefix))


def percent(part: Column, whole: Column) -> Column:
    """part / whole * 100 rounded half-up to 2 places; null when whole is 0."""
    return F.round(F.try_divide(part.cast("double"), whole.cast("double")) * 100.0, 2)


def disagreement_summary(gold: DataFrame, threshold: str | float = "500", prefix: str = "") -> DataFrame:
    """One row: triplet rows, flagged rows and wells, their percentage and the map centre."""
    t = parse_threshold(threshold)
    trip = triplet_rows(gold)
    cond = any_distance_over(t)
    if prefix:
        cond = cond & F.col("uwi_10").startswith(prefix)
    lat_sum = sum((F.col(f"geom_{c}.lat") for c in MARKER_LABELS), F.lit(0.0))
    lon_sum = sum((F.col(f"geom_{c}.lon") for c in MARKER_LABELS), F.lit(0.0))
    per_key = trip.groupBy("uwi_10").agg(
        F.count("*").alias("n"),
        F.count_if(cond).alias("f"),
        F.sum(F.when(cond, lat_sum)).alias("lat_sum"),
        F.sum(F.when(cond, lon_sum)).alias("lon_sum"),
    )
    n_markers = F.sum("f") * len(MARKER_LABELS)
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("triplet_rows"),
        F.coalesce(F.sum("f"), F.lit(0)).cast("long").alias("flagged_rows"),
        F.count_if(F.col("f") > 0).cast("long").alias("flagged_wells"),
        percent(F.coalesce(F.sum("f"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).alias("flagged_percent"),
        F.coalesce(F.sum("lat_sum") / n_markers, F.lit(DEFAULT_CENTER[0])).alias("center_lat"),
        F.coalesce(F.sum("lon_sum") / n_markers, F.lit(DEFAULT_CENTER[1])).alias("center_lon"),
    )


def county_marker_centres(gold: DataFrame, threshold: str | float = "500", prefix: str = "") -> DataFrame:
    """Per county code (first five key characters), the number and centre of flagged markers."""
    m = disagreement_markers(gold, threshold, prefix)
    return m.groupBy(F.substring("uwi_10", 1, 5).alias("county_key")).agg(
        F.count("*").alias("markers"), F.avg("lat").alias("center_lat"), F.avg("lon").alias("center_lon"))


def threshold_all_wells(gold: DataFrame, threshold: float = 100.0) -> DataFrame:
    """Gold rows where every vendor pair is farther apart than the threshold."""
    return gold.where(all_distances_over(float(threshold))).select(*GOLD_COLUMNS)


def threshold_sweep(gold: DataFrame, thresholds=SWEEP_THRESHOLDS_M) -> DataFrame:
    """Rows with any / all distances over each threshold, and keys with any."""
    ts = [float(t) for t in thresholds]
    m = max_distance()
    per_key = gold.groupBy("uwi_10").agg(
        F.max(m).alias("m"),
        *[F.count_if(F.coalesce(m > t, F.lit(False))).alias(f"any_{i}") for i, t in enumerate(ts)],
        *[F.count_if(all_distances_over(t)).alias(f"all_{i}") for i, t in enumerate(ts)],
    )
    totals = per_key.agg(
        *[F.coalesce(F.sum(f"any_{i}"), F.lit(0)).cast("long").alias(f"any_{i}") for i in range(len(ts))],
        *[F.coalesce(F.sum(f"all_{i}"), F.lit(0)).cast("long").alias(f"all_{i}") for i in range(len(ts))],
        *[F.count_if(F.col("uwi_10").isNotNull() & (F.col("m") > t)).cast("long").alias(f"wells_{i}")
          for i, t in enumerate(ts)],
    )
    rows = [F.struct(F.lit(t).alias("threshold_m"), F.col(f"any_{i}").alias("rows_any"),
                     F.col(f"all_{i}").alias("rows_all"), F.col(f"wells_{i}").alias("wells_any"))
            for i, t in enumerate(ts)]
    return totals.select(F.inline(F.array(*rows)))


def snapshot_view(gold: DataFrame) -> DataFrame:
    """Gold with each point written as WKT text, for export and serving."""
    return gold.select("uwi_10", *[G.point_to_wkt(g).alias(g) for g in GEOM_COLUMNS],
                       *DISTANCE_COLUMNS, "well_name_ENV")


def snapshot_points(snapshot: DataFrame) -> DataFrame:
    """Read a snapshot's WKT columns back into point structs."""
    return snapshot.select("uwi_10", *[G.wkt_to_point(g).alias(g) for g in GEOM_COLUMNS],
                           *DISTANCE_COLUMNS, "well_name_ENV")
