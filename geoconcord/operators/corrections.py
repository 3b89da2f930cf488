"""What each party should mend: vendor records, stored fields, and whom the stored records support in a dispute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoconcord.functions import geodesy as G
from geoconcord.functions.text import normalize_text
from geoconcord.operators import compare
from geoconcord.operators import standardize as st
from geoconcord.operators.quality import lease_name
from geoconcord.operators.quantiles import lower_quantile
from geoconcord.operators.report import DEFAULT_THRESHOLD_M
from geoconcord.operators.standardize import GOLD_VENDORS

# Fields that stored records and vendors both have, in the order of their names.
COMPARED_FIELDS = ("county", "lease", "operator", "spud")


def _by_vendor(value) -> Column:
    """The value that ``value(vendor code)`` gives for the row's vendor."""
    out = F.lit(None)
    for vendor in GOLD_VENDORS:
        out = F.when(F.col("vendor") == vendor, value(vendor)).otherwise(out)
    return out


def _point(lon: Column, lat: Column) -> Column:
    """Coordinates as the long table reads them: the second vendor's are moved to WGS84."""
    return _by_vendor(lambda v: G.make_point(lon, lat) if st.VENDORS[v].srid == G.SRID_WGS84
                      else G.transform_point(G.make_point(lon, lat, st.VENDORS[v].srid)))


def vendor_corrections(long: DataFrame, near_m: float = DEFAULT_THRESHOLD_M) -> DataFrame:
    """The vendor records whose well the other two vendors place together, but elsewhere, with the likely cause.

    ``long`` is the long well-header table with ``source_key``. Only a vendor's
    records with the smallest ``uwi_14`` of a key are judged, so sidetracks are not
    reported. The cause is a wrong longitude sign or swapped coordinates if mending
    that brings the record within ``near_m`` of both other points.
    """
    lon, lat = F.col("surface_longitude"), F.col("surface_latitude")
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    keyed = long.where(F.col("uwi_10").isNotNull())
    records = keyed.where(finite(lon) & finite(lat)) \
        .select("vendor", "source_key", "uwi_10", "uwi_14", "surface_latitude", "surface_longitude", "geom").distinct()
    first = records.groupBy("vendor", "uwi_10").agg(F.min("uwi_14").alias("_first"))
    records = records.join(first, ["vendor", "uwi_10"]).where(F.col("uwi_14").eqNullSafe(F.col("_first")))

    chosen = compare.vendor_pivot(keyed)
    other = {v: [f"geom_{o}" for o in GOLD_VENDORS if o != v] for v in GOLD_VENDORS}
    rows = records.join(chosen, "uwi_10").select(
        *records.columns, *[_by_vendor(lambda v, i=i: F.col(other[v][i])).alias(f"p{i}") for i in (0, 1)]) \
        .where(F.col("p0").isNotNull() & F.col("p1").isNotNull())
    apart = G.with_point_distances(rows, {"_apart": ("p0", "p1"), "_d0": ("geom", "p0"), "_d1": ("geom", "p1")})
    wrong = apart.where((F.col("_apart") <= near_m) & (F.col("geom").isNull() | (F.least("_d0", "_d1") > near_m)))
    mended = wrong.withColumns({"_turned": _point(-lon, lat), "_swapped": _point(lat, lon)})
    mended = G.with_point_distances(mended, {f"{c}{i}": (c, f"p{i}") for c in ("_turned", "_swapped") for i in (0, 1)})
    fits = lambda c: (F.col(f"{c}0") <= near_m) & (F.col(f"{c}1") <= near_m)
    return mended.select(
        "vendor", "source_key", "uwi_10", "surface_latitude", "surface_longitude", F.least("_d0", "_d1").alias("offset_m"),
        F.when(fits("_turned"), "longitude_sign").when(fits("_swapped"), "swapped").otherwise("misplaced").alias("cause"))


def disputed_well_evidence(disputed: DataFrame, offsets: DataFrame) -> DataFrame:
    """For each disputed well, how far stored records lie from each vendor's point, and which vendor they support.

    ``disputed`` holds the wells' ``uwi_10``; ``offsets`` is
    :func:`~geoconcord.operators.wells.repo_vs_vendor_offsets`. Medians are lower
    medians over records; wells without records get nulls.
    """
    keys = disputed.where(F.col("uwi_10").isNotNull()).select("uwi_10").distinct()
    evidence = offsets.join(keys, "uwi_10", "left_semi").groupBy("uwi_10", "id", "vendor").agg(F.min("offset_m").alias("offset_m"))
    records = evidence.groupBy("uwi_10").agg(F.countDistinct("id").alias("records"))
    medians = lower_quantile(evidence, ["uwi_10", "vendor"], "offset_m", 0.5, "median")
    medians = medians.groupBy("uwi_10").agg(
        *[F.max(F.when(F.col("vendor") == v, F.col("median"))).alias(f"{v.lower()}_m") for v in GOLD_VENDORS],
        F.min(F.struct("median", "vendor"))["vendor"].alias("supported_vendor"))
    return keys.join(records, "uwi_10", "left").join(medians, "uwi_10", "left").select(
        "uwi_10", F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        *[f"{v.lower()}_m" for v in GOLD_VENDORS], "supported_vendor")


def reconcile_stored_wells(stored: DataFrame, long: DataFrame) -> DataFrame:
    """Stored wells against vendors' wells: where each is found, and which stored fields are missing or unconfirmed.

    ``stored`` holds one merged record per ``uwi_10``; ``long`` is the long table with
    ``spud_day``. A field is unconfirmed if vendors have values and none is the stored
    one. ``offset_m`` is the distance from the stored point to the nearest vendor point.
    """
    texts = {"county": F.col("county"), "lease": F.col("leasename"), "operator": F.col("operator")}
    own = stored.select(
        "uwi_10", *[normalize_text(c).alias(f"s_{n}") for n, c in texts.items()],
        F.to_date("spud_date").cast("string").alias("s_spud"), G.make_point("surface_lon", "surface_lat").alias("s_point"),
        F.lit(True).alias("is_stored"))
    vendor = long.where(F.col("uwi_10").isNotNull()).select(
        "uwi_10", normalize_text(F.col("county")).alias("county"), normalize_text(lease_name(long)).alias("lease"),
        normalize_text(F.col("operator")).alias("operator"), F.col("spud_day").cast("string").alias("spud"), "geom").distinct()
    # The stored record meets each vendor row, so a well's rows are never gathered.
    met = G.with_point_distances(vendor.join(own, "uwi_10", "left"), {"_offset": ("s_point", "geom")})
    per_well = met.groupBy("uwi_10").agg(
        F.min("_offset").alias("offset_m"), *[F.count(f).alias(f"n_{f}") for f in COMPARED_FIELDS],
        *[F.count_if(F.col(f) == F.col(f"s_{f}")).alias(f"same_{f}") for f in COMPARED_FIELDS])
    both = own.join(per_well, "uwi_10", "full")
    is_stored, is_vendor = F.col("is_stored").isNotNull(), F.col("n_county").isNotNull()

    def named(condition) -> Column:
        names = F.concat_ws("+", *[F.when(is_stored & is_vendor & condition(f), F.lit(f)) for f in COMPARED_FIELDS])
        return F.nullif(names, F.lit(""))

    return both.select(
        "uwi_10", F.when(is_stored & is_vendor, "both").when(is_stored, "stored").otherwise("vendors").alias("found_in"),
        named(lambda f: F.col(f"s_{f}").isNotNull() & (F.col(f"n_{f}") > 0) & (F.col(f"same_{f}") == 0)).alias("unconfirmed"),
        named(lambda f: F.col(f"s_{f}").isNull() & (F.col(f"n_{f}") > 0)).alias("missing"), "offset_m")
