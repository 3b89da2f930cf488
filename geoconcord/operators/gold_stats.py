"""Analyses of how the vendors disagree, over the compared wells.

Most analyses need, per well key, each vendor's chosen point together with a
few attributes of the chosen row (county, operator, raw coordinates). They
start from :func:`compared_wells`, which builds exactly the gold selection of
points (one row per key with at least two points) from the long table, with
the attributes carried through the same aggregation. One row per key is what
the gold table holds once its repeated name rows are collapsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoconcord.functions import geodesy as G
from geoconcord.functions.text import normalize_text, strip_ws
from geoconcord.operators import compare
from geoconcord.operators.compare import DISTANCE_COLUMNS, GEOM_COLUMNS
from geoconcord.operators.quantiles import lower_quantile, null_safe_join
from geoconcord.operators.report import (
    DEFAULT_THRESHOLD_M,
    any_distance_over,
    clean_distance,
    max_distance,
    percent,
    triplet_rows,
)
from geoconcord.operators.standardize import GOLD_VENDORS

PAIR_NAMES = {"distance_env_occ": "env_occ", "distance_env_sp": "env_sp", "distance_occ_sp": "occ_sp"}
# Lower bounds of the distance histogram bands, metres; the last band is open.
HISTOGRAM_BANDS_M = (0.0, 1.0, 10.0, 100.0, 500.0, 1000.0, 10000.0)


def compared_wells(long: DataFrame, carry: tuple[str, ...] = (), min_points: int = 2) -> DataFrame:
    """One row per key located by at least ``min_points`` vendors, with distances.

    Columns: ``uwi_10``, ``geom_<V>``, ``<attr>_<V>`` for each carried attribute,
    and the three pairwise distances.
    """
    ch = compare.vendor_choices(long, GOLD_VENDORS, carry)
    cols = [F.col("uwi_10")]
    for v in GOLD_VENDORS:
        cols.append(F.col(f"{v}.geom").alias(f"geom_{v}"))
        cols.extend(F.col(f"{v}.{a}").alias(f"{a}_{v}") for a in carry)
    wide = compare.min_sources_filter(ch.select(*cols), min_points)
    return compare.with_pair_distances(wide)


def distinct_gold(gold: DataFrame) -> DataFrame:
    """Gold rows with repeated (key, points) rows counted once."""
    return gold.select("uwi_10", *GEOM_COLUMNS, *DISTANCE_COLUMNS).dropDuplicates(["uwi_10", *GEOM_COLUMNS])


def _pairs_long(df: DataFrame, extra: list[Column] | None = None) -> DataFrame:
    """One row per (row, vendor pair) with its distance, nulls dropped."""
    items = [F.struct(F.lit(name).alias("pair"), clean_distance(col).alias("d")) for col, name in PAIR_NAMES.items()]
    return df.select(*(extra or []), F.inline(F.array(*items))).where(F.col("d").isNotNull())


def vendor_pair_stats(gold: DataFrame) -> DataFrame:
    """Per vendor pair: wells, mean, lower median, max and counts over 100 m and 500 m."""
    pairs = _pairs_long(distinct_gold(gold))
    stats = pairs.groupBy("pair").agg(
        F.count("*").alias("wells"), F.avg("d").alias("mean_m"), F.max("d").alias("max_m"),
        F.count_if(F.col("d") > 100).alias("over_100"), F.count_if(F.col("d") > 500).alias("over_500"),
    )
    med = lower_quantile(pairs, ["pair"], "d", 0.5, "median_m")
    return stats.join(med, "pair", "left").select("pair", "wells", "mean_m", "median_m", "max_m",
                                                  "over_100", "over_500")


def _rate_by(trips: DataFrame, group: Column, name: str) -> DataFrame:
    flagged = any_distance_over(DEFAULT_THRESHOLD_M)
    out = trips.groupBy(group.alias(name)).agg(
        F.count("*").alias("triplets"), F.count_if(flagged).alias("flagged"))
    return out.select(name, "triplets", "flagged", percent(F.col("flagged"), F.col("triplets")).alias("flagged_percent"))


def _triplets(wells: DataFrame) -> DataFrame:
    cond = F.col("uwi_10").isNotNull()
    for g in GEOM_COLUMNS:
        cond = cond & F.col(g).isNotNull()
    return wells.where(cond)


def county_disagreement(long: DataFrame) -> DataFrame:
    """Per normalized county (OCC's, else ENV's, else SP's), the share of triplets over 500 m."""
    trips = _triplets(compared_wells(long, ("county",)))
    county = normalize_text(F.coalesce(F.col("county_OCC"), F.col("county_ENV"), F.col("county_SP")))
    return _rate_by(trips, county, "county")


def operator_disagreement(long: DataFrame) -> DataFrame:
    """Per normalized ENV operator, the share of triplets over 500 m."""
    trips = _triplets(compared_wells(long, ("operator",)))
    return _rate_by(trips, normalize_text(F.col("operator_ENV")), "operator")


def odd_vendor_out(gold: DataFrame, threshold: float = DEFAULT_THRESHOLD_M) -> DataFrame:
    """For triplets over the threshold, the vendor farthest from the other two."""
    trips = triplet_rows(distinct_gold(gold)).where(any_distance_over(threshold))
    eo, es, os_ = (F.col(c) for c in DISTANCE_COLUMNS)
    scores = {"ENV": eo + es, "OCC": eo + os_, "SP": es + os_}
    agree = {"ENV": os_, "OCC": es, "SP": eo}
    best = F.greatest(*scores.values())
    odd = F.when(scores["ENV"] == best, "ENV").when(scores["OCC"] == best, "OCC").otherwise("SP")
    out = trips.select("uwi_10", odd.alias("odd_vendor"), *DISTANCE_COLUMNS)
    return out.select(
        "uwi_10", "odd_vendor",
        F.when(F.col("odd_vendor") == "ENV", scores["ENV"]).when(F.col("odd_vendor") == "OCC", scores["OCC"])
        .otherwise(scores["SP"]).alias("odd_score_m"),
        F.when(F.col("odd_vendor") == "ENV", agree["ENV"]).when(F.col("odd_vendor") == "OCC", agree["OCC"])
        .otherwise(agree["SP"]).alias("agree_m"),
    )


def _vendor_totals(df: DataFrame) -> dict[str, Column]:
    """Sum of each present vendor point's distances to the other present points."""
    d = {("ENV", "OCC"): "distance_env_occ", ("ENV", "SP"): "distance_env_sp", ("OCC", "SP"): "distance_occ_sp"}

    def dist(a, b):
        return F.coalesce(F.col(d[tuple(sorted((a, b), key=GOLD_VENDORS.index))]), F.lit(0.0))

    return {v: sum((dist(v, w) for w in GOLD_VENDORS if w != v), F.lit(0.0)) for v in GOLD_VENDORS}


def consensus_location(gold: DataFrame) -> DataFrame:
    """Per distinct gold well, the vendor point nearest in total to the others."""
    wells = distinct_gold(gold)
    totals = _vendor_totals(wells)
    present = {v: F.col(f"geom_{v}").isNotNull() for v in GOLD_VENDORS}
    big = F.lit(float("inf"))
    score = {v: F.when(present[v], totals[v]).otherwise(big) for v in GOLD_VENDORS}
    best = F.least(*score.values())
    pick = F.when(present["ENV"] & (score["ENV"] == best), "ENV") \
        .when(present["OCC"] & (score["OCC"] == best), "OCC").otherwise("SP")
    chosen = F.when(pick == "ENV", F.col("geom_ENV")).when(pick == "OCC", F.col("geom_OCC")).otherwise(F.col("geom_SP"))
    spread = F.coalesce(F.greatest(*[clean_distance(c) for c in DISTANCE_COLUMNS]), F.lit(0.0))
    return wells.select("uwi_10", pick.alias("source_vendor"), chosen.alias("p"), spread.alias("spread_m")) \
        .select("uwi_10", "source_vendor", F.col("p.lon").alias("lon"), F.col("p.lat").alias("lat"), "spread_m")


def vendor_accuracy(gold: DataFrame, max_m: float = DEFAULT_THRESHOLD_M) -> DataFrame:
    """How far each vendor's points typically lie from the true wells, per county and (null county) over all.

    If the vendors err independently, the mean squared distance between two of
    them is the sum of their own mean squared errors, so three such means give
    each vendor's error without knowing the true places. Triplets with a
    distance over ``max_m`` are left out as gross errors.
    """
    trips = triplet_rows(distinct_gold(gold)).where(max_distance() <= max_m)
    means = trips.rollup(F.substring("uwi_10", 1, 5).alias("county_key")).agg(
        F.count("*").alias("wells"), *[F.avg(F.col(c) * F.col(c)).alias(c) for c in DISTANCE_COLUMNS])
    env_occ, env_sp, occ_sp = (F.col(c) for c in DISTANCE_COLUMNS)
    squares = {"ENV": env_occ + env_sp - occ_sp, "OCC": env_occ + occ_sp - env_sp, "SP": env_sp + occ_sp - env_occ}
    return means.select("county_key", "wells", F.inline(F.array(*[
        F.struct(F.lit(v).alias("vendor"), F.sqrt(F.greatest(sq / 2, F.lit(0.0))).alias("error_m")) for v, sq in squares.items()]))) \
        .select("county_key", "vendor", "wells", "error_m")


def distance_histogram(gold: DataFrame, bands=HISTOGRAM_BANDS_M) -> DataFrame:
    """Per vendor pair and logarithmic band, the number of distances; empty bands included."""
    pairs = _pairs_long(distinct_gold(gold))
    edges = list(bands) + [float("inf")]
    aggs = []
    items = []
    for col, name in PAIR_NAMES.items():
        for i, lo in enumerate(bands):
            hi = edges[i + 1]
            alias = f"c_{name}_{i}"
            aggs.append(F.count_if((F.col("pair") == name) & (F.col("d") >= lo) & (F.col("d") < hi)).alias(alias))
            items.append(F.struct(F.lit(name).alias("pair"), F.lit(float(lo)).alias("band_low"),
                                  F.col(alias).cast("long").alias("wells")))
    return pairs.agg(*aggs).select(F.inline(F.array(*items)))


def vendor_offset_by_county(gold: DataFrame, max_m: float = 500.0) -> DataFrame:
    """Mean latitude/longitude offset of ENV and SP from OCC per county code, pairs within ``max_m``."""
    wells = distinct_gold(gold).where(F.col("uwi_10").isNotNull())
    items = []
    for other, dcol, label in (("ENV", "distance_env_occ", "ENV-OCC"), ("SP", "distance_occ_sp", "SP-OCC")):
        ok = F.col(f"geom_{other}").isNotNull() & F.col("geom_OCC").isNotNull() & (clean_distance(dcol) <= max_m)
        items.append(F.when(ok, F.struct(
            F.lit(label).alias("pair"),
            (F.col(f"geom_{other}.lat") - F.col("geom_OCC.lat")).alias("dlat"),
            (F.col(f"geom_{other}.lon") - F.col("geom_OCC.lon")).alias("dlon"),
            F.col(dcol).alias("d"))))
    rows = wells.select(F.substring("uwi_10", 1, 5).alias("county_key"), F.explode(F.array(*items)).alias("r")) \
        .where(F.col("r").isNotNull())
    return rows.groupBy("county_key", F.col("r.pair").alias("pair")).agg(
        F.count("*").alias("wells"), F.avg("r.dlat").alias("mean_dlat"), F.avg("r.dlon").alias("mean_dlon"),
        F.avg("r.d").alias("mean_distance_m"))


def sign_flip_candidates(gold: DataFrame, max_m: float = 500.0) -> DataFrame:
    """Vendor points with positive longitude that land near another vendor's point once negated."""
    wells = distinct_gold(gold)
    rows = []
    for v in GOLD_VENDORS:
        for w in GOLD_VENDORS:
            if v != w:
                rows.append(F.struct(F.lit(v).alias("vendor"), F.col(f"geom_{v}").alias("p"),
                                     F.col(f"geom_{w}").alias("q")))
    cand = wells.select("uwi_10", F.inline(F.array(*rows))) \
        .where(F.col("p").isNotNull() & F.col("q").isNotNull() & (F.col("p.lon") > 0))
    cand = cand.withColumn("d", G.vincenty_distance(-F.col("p.lon"), F.col("p.lat"), F.col("q.lon"), F.col("q.lat")))
    best = cand.groupBy("uwi_10", "vendor").agg(
        F.first("p.lon").alias("lon"), F.first("p.lat").alias("lat"), F.min("d").alias("corrected_distance_m"))
    return best.where(F.col("corrected_distance_m") <= max_m)


def datum_check(long: DataFrame) -> DataFrame:
    """Per SP county: do SP points agree better with the others after the NAD27 shift?"""
    wells = compared_wells(long, ("county", "surface_latitude", "surface_longitude"))
    wells = wells.where(F.col("geom_SP").isNotNull()
                        & (F.col("geom_OCC").isNotNull() | F.col("geom_ENV").isNotNull()))
    raw = F.struct(F.col("surface_longitude_SP").alias("lon"), F.col("surface_latitude_SP").alias("lat"))
    wells = wells.withColumn("raw", raw).withColumns({
        "raw_occ": G.vincenty_distance("raw.lon", "raw.lat", "geom_OCC.lon", "geom_OCC.lat"),
        "raw_env": G.vincenty_distance("raw.lon", "raw.lat", "geom_ENV.lon", "geom_ENV.lat"),
    }).select(
        F.upper(strip_ws(F.col("county_SP"))).alias("county"),
        F.least(clean_distance("distance_occ_sp"), clean_distance("distance_env_sp")).alias("shifted_m"),
        F.least(clean_distance("raw_occ"), clean_distance("raw_env")).alias("raw_m"),
    )
    counts = wells.groupBy("county").agg(F.count("*").alias("wells"))
    metrics = wells.select("county", F.inline(F.array(
        F.struct(F.lit("median_shifted_m").alias("metric"), F.col("shifted_m").alias("m")),
        F.struct(F.lit("median_raw_m").alias("metric"), F.col("raw_m").alias("m")))))
    med = lower_quantile(metrics, ["county", "metric"], "m", 0.5, "median") \
        .groupBy("county").pivot("metric", ["median_shifted_m", "median_raw_m"]).agg(F.first("median"))
    out = null_safe_join(counts, med, ["county"])
    return out.select("county", "wells", "median_shifted_m", "median_raw_m",
                      (F.col("median_shifted_m") < F.col("median_raw_m")).alias("shift_helps"))


def approx_distance_quantiles(gold: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile distance per vendor pair and state."""
    pairs = _pairs_long(distinct_gold(gold).where(F.col("uwi_10").isNotNull()),
                        [F.substring("uwi_10", 1, 2).alias("state")])
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy)
    return pairs.groupBy("pair", "state").agg(q.alias("q")).select(
        "pair", "state", F.col("q")[0].alias("p50_m"), F.col("q")[1].alias("p90_m"), F.col("q")[2].alias("p99_m"))


def sampled_disagreement_rate(gold: DataFrame, fraction: float = 0.1, seed: int | None = None,
                              threshold: float = DEFAULT_THRESHOLD_M) -> DataFrame:
    """Estimated share of triplets over the threshold from a Bernoulli sample of triplets."""
    trips = triplet_rows(distinct_gold(gold))
    sample = trips.sample(withReplacement=False, fraction=float(fraction), seed=seed)
    return sample.agg(
        F.count("*").alias("sampled"),
        F.try_divide(F.count_if(any_distance_over(threshold)).cast("double") * 100.0,
                     F.count("*").cast("double")).alias("est_percent"),
    )
