"""Learned and statistical scores over the compared wells.

``disagreement_risk_model`` trains a logistic regression (Spark MLlib) that
predicts, from vendor attributes known before locations are compared (state,
county, operator, statuses and which vendors report the well), whether
the vendors will place a triplet well more than 500 m apart, and scores every
compared well. Training uses a deterministic hash split; the held-out area
under the ROC curve is reported with every score row.

``location_anomaly_scores`` rates each vendor point by two robust z-scores:
its distance to the other vendors' points for the same well against that
vendor pair's typical distance, and its offset from the county's median
position against the county's spread. Medians are exact (two-pass quantiles).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoconcord.functions import geodesy as G
from geoconcord.functions.text import normalize_text, strip_ws
from geoconcord.operators.gold_stats import compared_wells
from geoconcord.operators.quantiles import lower_quantile, null_safe_join
from geoconcord.operators.report import DEFAULT_THRESHOLD_M, any_distance_over, clean_distance
from geoconcord.operators.standardize import GOLD_VENDORS

FEATURE_COLUMNS = ["state", "county", "operator", "status_OCC", "status_ENV", "status_SP", "has_OCC", "has_ENV",
                   "has_SP"]


def risk_features(long: DataFrame) -> DataFrame:
    """Per compared well: attributes known before comparing locations, and the label."""
    wells = compared_wells(long, ("county", "operator", "well_status"))
    lab = F.col("geom_OCC").isNotNull() & F.col("geom_ENV").isNotNull() & F.col("geom_SP").isNotNull()
    return wells.where(F.col("uwi_10").isNotNull()).select(
        "uwi_10",
        F.substring("uwi_10", 1, 2).alias("state"),
        normalize_text(F.coalesce("county_OCC", "county_ENV", "county_SP")).alias("county"),
        normalize_text(F.coalesce("operator_ENV", "operator_OCC", "operator_SP")).alias("operator"),
        *[F.upper(strip_ws(F.col(f"well_status_{v}"))).alias(f"status_{v}") for v in GOLD_VENDORS],
        *[F.col(f"geom_{v}").isNotNull().cast("string").alias(f"has_{v}") for v in GOLD_VENDORS],
        lab.alias("triplet"),
        any_distance_over(DEFAULT_THRESHOLD_M).cast("double").alias("label"),
    )


def disagreement_risk_model(long: DataFrame, train_share: float = 0.8) -> DataFrame:
    """Score every compared well with the learned probability of a > 500 m disagreement.

    Features are hashed into at least 16 times as many buckets as there are
    distinct values, so that few of them share a weight however many there are.
    """
    feats = risk_features(long).withColumn(
        "_fold", (F.abs(F.xxhash64("uwi_10")) % 1000) < int(train_share * 1000))
    values = sum(feats.agg(*[F.approx_count_distinct(c) for c in FEATURE_COLUMNS]).first())
    buckets = max(1 << 16, 1 << (16 * values).bit_length())
    hasher = FeatureHasher(inputCols=FEATURE_COLUMNS, outputCol="features", numFeatures=buckets,
                           categoricalCols=FEATURE_COLUMNS)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    train = feats.where(F.col("triplet") & F.col("_fold"))
    model = Pipeline(stages=[hasher, lr]).fit(train)
    scored = model.transform(feats)
    held = scored.where(F.col("triplet") & ~F.col("_fold"))
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(held) if not held.isEmpty() else None
    return scored.select("uwi_10", vector_to_array("probability")[1].alias("risk"), "label",
                         F.col("_fold").alias("in_training"), F.lit(auc).cast("double").alias("holdout_auc"))


def location_anomaly_scores(long: DataFrame) -> DataFrame:
    """Per vendor point of a compared well: distance-based and county-based robust z-scores.

    Each step's medians need those of the step before; its narrow rows are kept
    in between, so that the feeds are read and compared once.
    """
    wells = compared_wells(long, ("county",))
    rows = wells.select("uwi_10", F.inline(F.array(*[F.struct(
        F.lit(v).alias("vendor"), F.col(f"geom_{v}").alias("p"), F.col(f"county_{v}").alias("county"),
        F.least(*[clean_distance(c) for c in _pair_columns(v)]).alias("d")) for v in GOLD_VENDORS])))
    rows = rows.where(F.col("p").isNotNull()).select(
        "uwi_10", "vendor", normalize_text("county").alias("county"),
        F.col("p.lon").alias("lon"), F.col("p.lat").alias("lat"), F.col("d").alias("nearest_other_m")).checkpoint()
    med_d = lower_quantile(rows, ["vendor"], "nearest_other_m", 0.5, "med_d")
    rows = null_safe_join(rows, med_d, ["vendor"])
    rows = rows.withColumn("abs_dev", F.abs(F.col("nearest_other_m") - F.col("med_d"))).checkpoint()
    mad_d = lower_quantile(rows, ["vendor"], "abs_dev", 0.5, "mad_d")
    med_lat = lower_quantile(rows, ["county"], "lat", 0.5, "med_lat")
    med_lon = lower_quantile(rows, ["county"], "lon", 0.5, "med_lon")
    rows = null_safe_join(null_safe_join(null_safe_join(rows, mad_d, ["vendor"]), med_lat, ["county"]),
                          med_lon, ["county"])
    rows = rows.withColumn("county_offset_m", G.vincenty_distance("lon", "lat", "med_lon", "med_lat")).checkpoint()
    med_off = lower_quantile(rows, ["county"], "county_offset_m", 0.5, "med_off")
    rows = null_safe_join(rows, med_off, ["county"])
    z_pair = F.try_divide(F.col("nearest_other_m") - F.col("med_d"), 1.4826 * F.col("mad_d"))
    z_county = F.try_divide(F.col("county_offset_m") - F.col("med_off"), F.col("med_off"))
    return rows.select("uwi_10", "vendor", "county", "nearest_other_m", "county_offset_m",
                       z_pair.alias("pair_score"), z_county.alias("county_score"),
                       F.greatest(F.coalesce(z_pair, F.lit(0.0)), F.coalesce(z_county, F.lit(0.0)))
                       .alias("anomaly_score"))


def _pair_columns(v: str) -> list[str]:
    return [c for c in ("distance_env_occ", "distance_env_sp", "distance_occ_sp") if v.lower() in c.split("_")]
