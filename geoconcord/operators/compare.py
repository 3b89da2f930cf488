"""Compare vendors: pivot the long well-header table to one point per vendor,
measure pairwise ellipsoidal distances and attach the ENV well name.

Plan shape: one aggregation on ``uwi_10`` (conditional minimum per vendor,
partially aggregated map-side, so a hot key is combined before the shuffle),
then an equi-join to the ENV names. The aggregation also tells which keys have a
name. Only these are joined, by an inner join, so that adaptive execution may
split a hot key on either side; the others follow with a null name.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoconcord.functions import geodesy as G
from geoconcord.operators.standardize import GOLD_VENDORS

GOLD_COLUMNS = [
    "uwi_10", "geom_ENV", "geom_OCC", "geom_SP",
    "distance_env_occ", "distance_env_sp", "distance_occ_sp", "well_name_ENV",
]
DISTANCE_COLUMNS = ["distance_env_occ", "distance_env_sp", "distance_occ_sp"]
GEOM_COLUMNS = ["geom_ENV", "geom_OCC", "geom_SP"]


def vendor_pairs(vendors=GOLD_VENDORS) -> list[tuple[str, str]]:
    return list(combinations(vendors, 2))


def distance_column(a: str, b: str) -> str:
    return f"distance_{a.lower()}_{b.lower()}"


def vendor_choices(long: DataFrame, vendors=GOLD_VENDORS, carry: tuple[str, ...] = (), per: tuple[str, ...] = (),
                   flags: dict[str, Column] | None = None) -> DataFrame:
    """Per ``uwi_10`` (null keys form one group), value of the ``per`` columns and vendor, the chosen row with a point.

    That is the row with the smallest (uwi_14, lon, lat), nulls last. Returns the ``per`` columns, ``uwi_10``
    and one struct column per vendor holding ``geom`` and the ``carry`` columns of the chosen row (null when
    the vendor has no point). Each of ``flags`` adds a column that says whether any row of the group meets its
    condition; rows without a point count for it, so there may be groups without any point.
    """
    flags = flags or {}
    located = F.col("geom").isNotNull()
    # Flat, as rows are sorted by key to find the smallest: this is what a row takes there.
    ranked = F.struct(F.col("uwi_14").isNull().alias("k_null"), F.col("uwi_14").alias("k"), F.col("geom.lon").alias("lon"),
                      F.col("geom.lat").alias("lat"), F.col("geom.srid").alias("srid"), *[F.col(c).alias(f"c_{c}") for c in carry])
    aggs = [F.min(F.when((F.col("vendor") == v) & located, ranked)).alias(f"c_{v}") for v in vendors]
    aggs += [F.coalesce(F.bool_or(condition), F.lit(False)).alias(name) for name, condition in flags.items()]
    # Groups are dropped, not rows: a filter on rows would work out every point a second time where they aren't stored.
    counts = F.bool_or(reduce(or_, flags.values(), located)).alias("_counts")
    out = long.groupBy(*per, "uwi_10").agg(*aggs, counts).where("_counts")
    chosen = lambda c: F.when(c.isNotNull(), F.struct(
        F.struct(c["lon"].alias("lon"), c["lat"].alias("lat"), c["srid"].alias("srid")).alias("geom"), *[c[f"c_{x}"].alias(x) for x in carry]))
    return out.select(*per, "uwi_10", *[chosen(F.col(f"c_{v}")).alias(v) for v in vendors], *flags)


def vendor_pivot(long: DataFrame, vendors=GOLD_VENDORS, flags: dict[str, Column] | None = None) -> DataFrame:
    """One row per key with ``geom_<vendor>`` columns (the chosen point or null), and the ``flags`` of :func:`vendor_choices`."""
    ch = vendor_choices(long, vendors, flags=flags)
    return ch.select("uwi_10", *[F.col(f"{v}.geom").alias(f"geom_{v}") for v in vendors], *(flags or {}))


def point_count(vendors=GOLD_VENDORS) -> Column:
    return reduce_sum([F.col(f"geom_{v}").isNotNull().cast("int") for v in vendors])


def reduce_sum(cols: list[Column]) -> Column:
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


def min_sources_filter(wide: DataFrame, k: int = 2, vendors=GOLD_VENDORS) -> DataFrame:
    """Keep keys located by at least ``k`` vendors."""
    return wide.where(point_count(vendors) >= k)


def with_pair_distances(wide: DataFrame, vendors=GOLD_VENDORS) -> DataFrame:
    """Add ``distance_<a>_<b>`` in metres for every vendor pair; null when a point is null."""
    return G.with_point_distances(wide, {
        distance_column(a, b): (F.col(f"geom_{a}"), F.col(f"geom_{b}"))
        for a, b in vendor_pairs(vendors)
    })


def has_env_name() -> Column:
    """Whether a row of the long table names its key: ENV rows do, repeated and pointless ones too, but not null keys."""
    return (F.col("vendor") == "ENV") & F.col("uwi_10").isNotNull()


def chosen_points(long: DataFrame) -> DataFrame:
    """The :func:`vendor_pivot` of the long table, with ``named``: whether an ENV row names the key."""
    return vendor_pivot(long, flags={"named": has_env_name()})


def surface_locations(long: DataFrame, min_points: int = 2, chosen: DataFrame | None = None) -> DataFrame:
    """The gold wide table from the long well-header table, and its :func:`chosen_points` where they are at hand."""
    # Distances are measured once per key, before names repeat its row.
    wide = with_pair_distances(min_sources_filter(chosen_points(long) if chosen is None else chosen, min_points))
    names = long.where(has_env_name()).select(F.col("uwi_10").alias("_key"), F.col("well_name").alias("well_name_ENV"))
    # Null-safe, though no key is null: a plain equality would join right where the keys were
    # grouped, and adaptive execution can't split a hot key there.
    named = wide.where("named").join(names, F.col("uwi_10").eqNullSafe(F.col("_key")))
    nameless = wide.where("NOT named").withColumn("well_name_ENV", F.lit(None).cast("string"))
    return named.select(*GOLD_COLUMNS).unionByName(nameless.select(*GOLD_COLUMNS))
