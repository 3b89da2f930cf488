"""How the comparison of vendors changes over time: between two releases, and month by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoconcord.operators import compare
from geoconcord.operators import standardize as st
from geoconcord.operators.compare import GEOM_COLUMNS
from geoconcord.operators.report import DEFAULT_THRESHOLD_M, any_distance_over, max_distance, percent
from geoconcord.operators.standardize import GOLD_VENDORS
from geoconcord.sources import feeds


def release_changes(old: DataFrame, new: DataFrame, threshold: float = DEFAULT_THRESHOLD_M) -> DataFrame:
    """The wells whose vendor points differ between two releases of the gold table.

    Both releases go through one aggregation by key, so a well costs one row per
    release. Repeated rows count once, and rows without a key are skipped. A
    dispute is a distance over ``threshold`` metres.
    """
    state = F.struct(*GEOM_COLUMNS, max_distance().alias("max_m"))
    both = old.select("uwi_10", state.alias("old"), F.lit(None).cast(new.select(state.alias("s")).schema["s"].dataType).alias("new")) \
        .unionByName(new.select("uwi_10", state.alias("new")), allowMissingColumns=True).where(F.col("uwi_10").isNotNull())
    wells = both.groupBy("uwi_10").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    differs = {v: ~F.col(f"old.geom_{v}").eqNullSafe(F.col(f"new.geom_{v}")) for v in GOLD_VENDORS}
    over = lambda release: F.coalesce(F.col(f"{release}.max_m") > threshold, F.lit(False))
    dispute = F.when(over("old") & over("new"), "open").when(over("new"), "opened").when(over("old"), "resolved").otherwise("none")
    vendors = F.concat_ws("+", *[F.when(d, v) for v, d in differs.items()])
    return wells.where(vendors != "").select(
        "uwi_10", F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("moved").alias("change"),
        vendors.alias("vendors"), F.col("old.max_m").alias("old_max_m"), F.col("new.max_m").alias("new_max_m"),
        dispute.alias("dispute"))


def utc_month(time: Column) -> Column:
    """The first day of a timestamp's calendar month in UTC."""
    return F.trunc(F.to_utc_timestamp(time, F.current_timezone()), "month")


def monthly_disagreement(pages: DataFrame, others: DataFrame, threshold: float = DEFAULT_THRESHOLD_M) -> DataFrame:
    """Per month in which agency ``pages`` were fetched, how many fully located wells the vendors dispute.

    ``others`` holds the other vendors' rows of the long table. The agency's rows of
    each month are read as if that month's pages were all there are. Wells
    located in an earlier month too are compared with their latest earlier
    state: that is the well's previous row, so one plan serves all months.
    """
    month = ("fetch_month",)
    occ = feeds.occ_bronze(pages.withColumn("fetch_month", utc_month(F.col("fetched_at"))), per=month)
    occ = compare.vendor_choices(st.standardize(occ, st.OCC, extra=month), ("OCC",), per=month)
    rest = compare.vendor_choices(others, ("ENV", "SP"))
    wells = occ.join(rest, "uwi_10").select("fetch_month", "uwi_10", *[F.col(f"{v}.geom").alias(f"geom_{v}") for v in GOLD_VENDORS])
    wells = compare.with_pair_distances(compare.min_sources_filter(wells, len(GOLD_VENDORS))) \
        .select("fetch_month", "uwi_10", any_distance_over(threshold).alias("flagged"))
    before = F.lag("flagged").over(Window.partitionBy("uwi_10").orderBy("fetch_month"))
    return wells.withColumn("before", before).groupBy("fetch_month").agg(
        F.count("*").alias("wells"), F.count_if("flagged").alias("flagged"),
        percent(F.count_if("flagged"), F.count("*")).alias("flagged_percent"),
        F.count("before").alias("refetched"), F.count_if(F.col("before").isNotNull() & F.col("flagged")).alias("flagged_after"),
        F.count_if("before").alias("flagged_before"))
