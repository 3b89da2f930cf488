"""Runnable jobs: each takes a session and the folder of input tables and returns a DataFrame.

Jobs that must store tables (the layered loads, the well table, snapshots)
write into a fresh folder under the session's shared checkpoint folder and
return what they read back. Analyses build their input (the long table, the
gold table, the cleaned well table) from the raw tables and materialize it
once with a reliable checkpoint in the shared checkpoint folder, so each job
runs end to end on its own and its branches read the input instead of
recomputing it; in production the reports read the stored gold table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoconcord.operators import (
    compare, corrections, gold_stats, history, median_point, merge, models, neighbours, quality, releases, report, spatial, wells)
from geoconcord.operators.standardize import GOLD_VENDORS
from geoconcord.plans import layers, well_ingest
from geoconcord.plans.layers import BRONZE, BRONZE_TABLES, GOLD, LONG_TABLE, SurfaceJob
from geoconcord.session import ensure_checkpoint_dir, work_root
from geoconcord.functions.text import normalize_text
from geoconcord.sources import feeds, replies
from geoconcord.sources.store import TableStore

SERVING = "serving"
SNAPSHOT_TABLE = "well_surface_snapshot"
MERGED_WELL_TABLE = "well_merged"
CORRECTIONS = "corrections"


def _store(spark: SparkSession) -> TableStore:
    return TableStore(spark, work_root(spark))


def _materialized(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, with its lineage cut."""
    ensure_checkpoint_dir(spark)
    return df.checkpoint(eager=True)


def _gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _materialized(spark, layers.lazy_gold(spark, tables_dir))


def _long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _materialized(spark, layers.lazy_long_table(spark, tables_dir))


def _bronze(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (feeds.occ_bronze(feeds.read_table(spark, tables_dir, feeds.OCC_TABLE)),
            feeds.env_bronze(feeds.read_table(spark, tables_dir, feeds.ENV_TABLE)),
            feeds.sp_bronze(feeds.read_table(spark, tables_dir, feeds.SP_TABLE)))


def _well_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _materialized(spark, well_ingest.clean_well_rows(spark, tables_dir)[0])


# -- ingest and layers -----------------------------------------------------------------

def occ_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agency features landed as per-county CSV and loaded into bronze (error counties dropped)."""
    job = SurfaceJob(spark, tables_dir, _store(spark))
    job.reset_bronze()
    job.bronze_occ()
    return job.store.read(BRONZE, BRONZE_TABLES["OCC"])


def occ_page_files_ingest(spark: SparkSession, folder: str, listing: DataFrame,
                          store: TableStore | None = None) -> DataFrame:
    """The agency's bronze table from a folder of saved service replies and the list of them.

    Counties with an error reply are dropped and logged. A listed reply that is
    missing or unreadable fails the job, and the table in ``store`` stays as it was.
    """
    store = store or _store(spark)
    raw = replies.read_replies(spark, folder, listing)
    layers.log_dropped_counties(raw)
    store.replace(feeds.occ_bronze(raw), BRONZE, BRONZE_TABLES["OCC"])
    return store.read(BRONZE, BRONZE_TABLES["OCC"])


def occ_feature_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each agency feature over the earlier and the latest fetches, with the time it was valid."""
    store = _store(spark)
    history.add_fetches(store, feeds.read_table(spark, tables_dir, feeds.OCC_EARLIER_TABLE))
    return history.add_fetches(store, feeds.read_table(spark, tables_dir, feeds.OCC_TABLE))


def env_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor records landed as per-county CSV and loaded into bronze, every record kept."""
    job = SurfaceJob(spark, tables_dir, _store(spark))
    job.reset_bronze()
    job.bronze_env()
    return job.store.read(BRONZE, BRONZE_TABLES["ENV"])


def sp_report_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The second vendor's report loaded into bronze with its names and text values."""
    job = SurfaceJob(spark, tables_dir, _store(spark))
    job.reset_bronze()
    job.bronze_sp()
    return job.store.read(BRONZE, BRONZE_TABLES["SP"])


def sp_report_underscored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report with spaces in column names replaced by '_' (colliding names fail the job)."""
    store = _store(spark)
    raw = feeds.read_table(spark, tables_dir, feeds.SP_TABLE)
    renamed = feeds.sp_bronze(feeds.underscore_columns(raw))
    store.replace(renamed, BRONZE, BRONZE_TABLES["SP"])
    return store.read(BRONZE, BRONZE_TABLES["SP"])


def bronze_source_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the bronze layer and count the rows of each source."""
    job = SurfaceJob(spark, tables_dir, _store(spark))
    job.run_bronze()
    counts = [job.store.read(BRONZE, BRONZE_TABLES[code]).agg(F.count("*").alias("row_count"))
              .select(F.lit(label).alias("label"), F.col("row_count").cast("long"))
              for code, label in (("OCC", "OCC"), ("SP", "S&P"), ("ENV", "Enverus"))]
    return counts[0].union(counts[1]).union(counts[2]).distinct()


def vendor_well_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The long well-header table: every vendor row in one 12-column WGS84 schema."""
    job = SurfaceJob(spark, tables_dir, _store(spark))
    job.run_bronze()
    for code in ("OCC", "ENV", "SP"):
        job.silver(code)
    job.gold_long()
    return job.store.read(GOLD, LONG_TABLE)


def surface_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold wide table: each vendor's point per key, pairwise distances, ENV name."""
    return SurfaceJob(spark, tables_dir, _store(spark)).run_all()


def surface_snapshot_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold with points as WKT, stored as a Parquet snapshot and read back for serving."""
    store = _store(spark)
    gold = SurfaceJob(spark, tables_dir, store).run_all()
    store.replace(report.snapshot_view(gold), SERVING, SNAPSHOT_TABLE)
    return store.read(SERVING, SNAPSHOT_TABLE)


# -- reports -----------------------------------------------------------------------------

def disagreement_report(spark: SparkSession, tables_dir: str, threshold: str = "500", prefix: str = "") -> DataFrame:
    """Triplet wells where some vendor pair is farther apart than the threshold."""
    return report.disagreement_report(layers.lazy_gold(spark, tables_dir), threshold, prefix)


def disagreement_summary(spark: SparkSession, tables_dir: str, threshold: str = "500", prefix: str = "") -> DataFrame:
    """Triplet and flagged counts, their percentage and the map centre."""
    return report.disagreement_summary(layers.lazy_gold(spark, tables_dir), threshold, prefix)


def disagreement_markers(spark: SparkSession, tables_dir: str, threshold: str = "500", prefix: str = "") -> DataFrame:
    """Map markers for the flagged wells, one per row and vendor."""
    return report.disagreement_markers(layers.lazy_gold(spark, tables_dir), threshold, prefix)


def county_marker_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centre of the flagged markers per county code."""
    return report.county_marker_centres(layers.lazy_gold(spark, tables_dir))


def threshold_all_wells(spark: SparkSession, tables_dir: str, threshold: float = 100.0) -> DataFrame:
    """Gold wells where every vendor pair disagrees by more than the threshold."""
    return report.threshold_all_wells(layers.lazy_gold(spark, tables_dir), threshold)


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and wells over each of several thresholds."""
    return report.threshold_sweep(layers.lazy_gold(spark, tables_dir))


# -- vendor comparisons -------------------------------------------------------------------

def vendor_pair_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold_stats.vendor_pair_stats(_gold(spark, tables_dir))


def county_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold_stats.county_disagreement(layers.lazy_long_table(spark, tables_dir))


def operator_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold_stats.operator_disagreement(layers.lazy_long_table(spark, tables_dir))


def odd_vendor_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold_stats.odd_vendor_out(layers.lazy_gold(spark, tables_dir))


def consensus_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold_stats.consensus_location(layers.lazy_gold(spark, tables_dir))


def geometric_median_location_near(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each gold well's most likely surface point: the one nearest in total to its vendors' points."""
    return median_point.geometric_medians(layers.lazy_gold(spark, tables_dir))


def vendor_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vendor's typical distance from the true wells, per county and over all."""
    return gold_stats.vendor_accuracy(layers.lazy_gold(spark, tables_dir))


def gold_release_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed in the gold table since the agency's earlier fetches: wells, points and disputes."""
    # Each release is finished by itself: in one plan, a task would sort its share of both at once.
    old, new = (_materialized(spark, layers.lazy_gold(spark, tables_dir, occ_table=t)) for t in (feeds.OCC_EARLIER_TABLE, feeds.OCC_TABLE))
    return releases.release_changes(old, new)


def vendor_disagreement_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disagreement rate per month of the agency's fetches, with the earlier state of refetched wells."""
    pages = feeds.read_table(spark, tables_dir, feeds.OCC_EARLIER_TABLE) \
        .unionByName(feeds.read_table(spark, tables_dir, feeds.OCC_TABLE))
    return releases.monthly_disagreement(pages, layers.lazy_long_table(spark, tables_dir).where("vendor != 'OCC'"))


def distance_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold_stats.distance_histogram(layers.lazy_gold(spark, tables_dir))


def vendor_offset_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold_stats.vendor_offset_by_county(layers.lazy_gold(spark, tables_dir))


def sign_flip_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold_stats.sign_flip_candidates(layers.lazy_gold(spark, tables_dir))


def datum_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold_stats.datum_check(_long(spark, tables_dir))


def approx_distance_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold_stats.approx_distance_quantiles(layers.lazy_gold(spark, tables_dir))


def sampled_disagreement_rate(spark: SparkSession, tables_dir: str, fraction: float = 0.1) -> DataFrame:
    return gold_stats.sampled_disagreement_rate(_gold(spark, tables_dir), fraction)


def vendor_correction_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records each vendor should correct, stored as one report per vendor and returned together."""
    store = _store(spark)
    found = _materialized(spark, corrections.vendor_corrections(layers.lazy_long_table(spark, tables_dir, extra=("source_key",))))
    for vendor in GOLD_VENDORS:
        store.replace(found.where(F.col("vendor") == vendor), CORRECTIONS, vendor.lower())
    return reduce(DataFrame.unionByName, [store.read(CORRECTIONS, vendor.lower()) for vendor in GOLD_VENDORS])


def disputed_well_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whose location of each disputed well the stored repository records support."""
    gold = _gold(spark, tables_dir)
    offsets = wells.repo_vs_vendor_offsets(well_ingest.clean_well_rows(spark, tables_dir)[0], gold)
    return corrections.disputed_well_evidence(report.disagreement_report(gold), _materialized(spark, offsets))


# -- feed audits ----------------------------------------------------------------------------

def status_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.status_crosswalk(layers.lazy_long_table(spark, tables_dir))


def name_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.name_mismatch(layers.lazy_long_table(spark, tables_dir))


def operator_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.operator_mismatch(layers.lazy_long_table(spark, tables_dir))


def grid_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.grid_density(layers.lazy_long_table(spark, tables_dir))


def coordinate_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.coordinate_quality(*_bronze(spark, tables_dir))


def key_format_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.key_format_audit(*_bronze(spark, tables_dir),
                                    feeds.read_table(spark, tables_dir, feeds.WELL_RECORDS_TABLE))


def occ_fetch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.occ_fetch_audit(feeds.read_table(spark, tables_dir, feeds.OCC_TABLE))


def occ_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.occ_status_changes(feeds.read_table(spark, tables_dir, feeds.OCC_TABLE))


def duplicate_vendor_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_vendor_keys(_long(spark, tables_dir))


def vendor_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.vendor_coverage(layers.lazy_long_table(spark, tables_dir))


def missing_vendor_wells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.missing_vendor_wells(layers.lazy_long_table(spark, tables_dir))


def county_name_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.county_name_crosswalk(layers.lazy_long_table(spark, tables_dir),
                                         feeds.read_table(spark, tables_dir, feeds.WELL_RECORDS_TABLE))


def sp_datum_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.sp_datum_transform(feeds.read_table(spark, tables_dir, feeds.SP_TABLE))


def approx_distinct_wells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.approx_distinct_wells(layers.lazy_long_table(spark, tables_dir))


def approx_top_operators(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.approx_top_operators(layers.lazy_long_table(spark, tables_dir))


def feed_validation_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows failing validation, one row per failed rule, written as the quarantine table."""
    store = _store(spark)
    store.replace(quality.feed_validation_quarantine(*_bronze(spark, tables_dir)), "quarantine", "vendor_rows")
    return store.read("quarantine", "vendor_rows")


# -- well records -----------------------------------------------------------------------------

def nested_well_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten, clean, key and upsert the nested well records into an emptied well table."""
    records = feeds.read_table(spark, tables_dir, feeds.WELL_RECORDS_TABLE)
    return well_ingest.ingest_wells(records, _store(spark)).table


def well_json_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The same ingest from a folder of JSON exports, one record per line."""
    return well_ingest.ingest_wells(feeds.read_well_json(spark, folder), _store(spark)).table


def merged_repository_wells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One complete record per well from all repositories, written as the merged well table."""
    store = _store(spark)
    store.replace(merge.merged_records(_well_table(spark, tables_dir)), well_ingest.WELLS_LAYER, MERGED_WELL_TABLE)
    return store.read(well_ingest.WELLS_LAYER, MERGED_WELL_TABLE)


def stored_well_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged repository wells against the vendors' wells, with the stored fields that are missing or unconfirmed."""
    return corrections.reconcile_stored_wells(merged_repository_wells(spark, tables_dir),
                                              layers.lazy_long_table(spark, tables_dir, extra=("spud_day",)))


def well_point_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wells.point_preview(well_ingest.clean_well_rows(spark, tables_dir)[0])


def well_point_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the stored well table with an added point column."""
    store = _store(spark)
    well_ingest.ingest_wells(feeds.read_table(spark, tables_dir, feeds.WELL_RECORDS_TABLE), store)
    return well_ingest.backfill_points(store)


def lateral_displacement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wells.lateral_displacement(well_ingest.clean_well_rows(spark, tables_dir)[0])


def production_by_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wells.production_by_field(well_ingest.clean_well_rows(spark, tables_dir)[0])


def spud_year_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wells.spud_year_profile(_well_table(spark, tables_dir))


def date_sequence_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wells.date_sequence_violations(well_ingest.clean_well_rows(spark, tables_dir)[0])


def elevation_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wells.elevation_checks(well_ingest.clean_well_rows(spark, tables_dir)[0])


def repo_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wells.repo_overlap(_well_table(spark, tables_dir))


def repo_location_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wells.repo_location_conflicts(_well_table(spark, tables_dir))


def repo_vs_vendor_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wells.repo_vs_vendor_offsets(_well_table(spark, tables_dir), _gold(spark, tables_dir))


def well_record_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = feeds.read_table(spark, tables_dir, feeds.WELL_RECORDS_TABLE)
    return wells.well_record_changes(wells.cleaned_records(raw))


# -- proximity and identity -----------------------------------------------------------------

def near_duplicate_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of distinct keys whose points in one vendor lie within 2 m."""
    return spatial.near_duplicate_locations(_long(spark, tables_dir))


def nearest_well(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest other gold well of each gold well."""
    return spatial.nearest_well(_materialized(spark, gold_stats.consensus_location(_gold(spark, tables_dir))))


def county_outlier_wells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wells whose nearest neighbours all lie in another county than their key says."""
    consensus = gold_stats.consensus_location(layers.lazy_gold(spark, tables_dir))
    return neighbours.county_outliers(consensus.where(F.col("uwi_10").isNotNull()))


def well_pad_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drilling pads: chains of consensus points each within 30 m of another."""
    return spatial.well_pad_clusters(_materialized(spark, gold_stats.consensus_location(_gold(spark, tables_dir))))


def well_pad_clusters_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drilling pads from each vendor's own points, and whether they split or merge the consensus pads."""
    long = layers.lazy_long_table(spark, tables_dir)
    chosen = _materialized(spark, compare.chosen_points(long))
    consensus = gold_stats.consensus_location(compare.surface_locations(long, chosen=chosen))
    return spatial.vendor_pad_clusters(long, spatial.well_pad_clusters(_materialized(spark, consensus)), chosen=chosen)


def well_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor records resolved into wells by key or by close location with the same lease name."""
    long = _materialized(spark, layers.lazy_long_table(spark, tables_dir, extra=("source_key",)))
    return spatial.well_identity_groups(long, normalize_text(quality.lease_name(long)))


def master_well_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One merged header row per real well, from all vendor records resolved into it."""
    long = _materialized(spark, layers.lazy_long_table(spark, tables_dir, extra=("source_key",)))
    return merge.master_headers(long, spatial.well_identity_groups(long, normalize_text(quality.lease_name(long))))


# -- models ---------------------------------------------------------------------------------------

def disagreement_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learned probability that a well's vendors disagree by more than 500 m, with held-out AUC."""
    return models.disagreement_risk_model(_long(spark, tables_dir))


def location_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Robust anomaly scores of each vendor point against the other vendors and its county."""
    return models.location_anomaly_scores(_long(spark, tables_dir))
