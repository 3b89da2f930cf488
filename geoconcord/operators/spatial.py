"""Proximity joins and connected components over well points.

Candidate pairs come from an exact grid in Earth-centred (x, y, z) metres. The
straight-line chord between two surface points never exceeds their ellipsoidal
distance, so a point's partners within ``r`` lie in the cubes that come within
``r`` of it, at any latitude and across the antimeridian. Cubes are a few times
``r`` wide, so that most points are near few of them. Only pairs whose chord is
short enough get the exact distance.

Connected components contract the graph: in each round every group joins the
neighbour, or itself, that drew the smallest random number, and links within a
group go. Numbers hold for three rounds, in which stars of any size vanish, and
are then drawn anew, so that long chains shrink by a fixed share too. Rounds are
checkpointed to cut lineage. Once only a fixed small number of links is left, a
single task joins their ends by union-find, which saves the many last rounds.
What each round joined is followed from the last round back to the first, so that
a round costs no more than the links it had, and nodes are read only at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import product
from operator import add

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoconcord.functions import geodesy as G
from geoconcord.operators import compare
from geoconcord.operators.neighbours import nearest_neighbours
from geoconcord.operators.standardize import GOLD_VENDORS
from geoconcord.session import ensure_checkpoint_dir

# Links that one task may join at the end of a search for connected components.
LINKS_PER_TASK = 10_000
# Width of a grid cube in search radii: wider cubes hold more candidates, narrower ones need more copies of a point.
EDGE_PER_REACH = 4
# By how much rounding may change a coordinate or a distance, with ample room.
ROUNDING_M = 1e-3


def ecef(lon: Column, lat: Column) -> tuple[Column, Column, Column]:
    """Earth-centred x, y and z in metres."""
    a = G.WGS84_A
    f = 1.0 / G.WGS84_INV_F
    e2 = f * (2.0 - f)
    phi, lam = F.radians(lat), F.radians(lon)
    n = a / F.sqrt(1.0 - e2 * F.pow(F.sin(phi), 2))
    return n * F.cos(phi) * F.cos(lam), n * F.cos(phi) * F.sin(lam), n * (1.0 - e2) * F.sin(phi)


def cubes_near(axes: list[Column], reach_m: float, edge_m: float) -> Column:
    """The hashes of all grid cubes that come within ``reach_m`` of a point: at most eight, if ``edge_m`` is twice that or more."""
    ends = [[F.floor((axis + side) / edge_m) for side in ((-reach_m, reach_m) if reach_m else (0.0,))] for axis in axes]
    return F.array_distinct(F.array(*[F.xxhash64(*corner) for corner in product(*ends)]))


def pairs_within(left: DataFrame, right: DataFrame, radius_m: float, on: list[str] | None = None,
                 lon: str = "lon", lat: str = "lat") -> DataFrame:
    """All (left, right) point pairs within ``radius_m`` on the ellipsoid, with ``distance_m``.

    Column names of ``left`` get prefix ``a_`` and of ``right`` prefix ``b_``;
    ``on`` lists extra columns that must be equal (joined as well).
    """
    reach = float(radius_m) + ROUNDING_M
    edge = EDGE_PER_REACH * reach
    axes = [F.col(c) for c in ("_x", "_y", "_z")]
    placed = lambda df, side: df.select(*[F.col(c).alias(f"{side}_{c}") for c in df.columns],
                                        *[value.alias(c) for c, value in zip(("_x", "_y", "_z"), ecef(F.col(lon), F.col(lat)))])
    probes = placed(left, "a").withColumn("_probe", F.explode(cubes_near(axes, reach, edge))).drop("_x", "_y", "_z")
    homes = placed(right, "b").withColumn("_home", cubes_near(axes, 0.0, edge)[0]).drop("_x", "_y", "_z")
    cond = [probes["_probe"] == homes["_home"]] + [probes[f"a_{c}"] == homes[f"b_{c}"] for c in on or []]
    # Points that are stored compactly look small enough to broadcast, though their rows are many.
    joined = probes.hint("merge").join(homes, cond, "inner").drop("_probe", "_home")
    ends = zip(ecef(F.col(f"a_{lon}"), F.col(f"a_{lat}")), ecef(F.col(f"b_{lon}"), F.col(f"b_{lat}")))
    near = joined.where(reduce(add, [(a - b) * (a - b) for a, b in ends]) <= reach * reach)
    return near.withColumn("distance_m", G.vincenty_distance(f"a_{lon}", f"a_{lat}", f"b_{lon}", f"b_{lat}")) \
        .where(F.col("distance_m") <= radius_m)


def nearest_other(points: DataFrame, key: str = "uwi_10") -> DataFrame:
    """For each point, the nearest point of another key (ties to the smallest key) and its distance.

    ``points`` has ``key`` (unique), ``lon``, ``lat``. A key without any other point gets nulls.
    """
    nearest = F.get("neighbours", F.lit(0))
    return nearest_neighbours(points, 1, key).select(
        key, nearest["key"].alias(f"nearest_{key}"), nearest["distance_m"].alias("distance_m"))


def _joined_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each end of the links with one end that stands for all it is connected to."""
    into = {}

    def root(x):
        while into.setdefault(x, x) != x:
            into[x] = x = into[into[x]]
        return x

    kind = None
    for batch in batches:
        kind = batch.schema.field("src").type
        for a, b in zip(batch.column("src").to_pylist(), batch.column("dst").to_pylist()):
            into[root(a)] = root(b)
    if into:
        yield pa.RecordBatch.from_arrays([pa.array(list(into), kind), pa.array([root(x) for x in list(into)], kind)], ["group", "into"])


def connected_components(spark: SparkSession, nodes: DataFrame | None, edges: DataFrame,
                         links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """Component label of every node: the smallest ``label`` reachable through ``edges``.

    ``nodes`` has ``node`` and ``label`` (comparable; nodes that should never
    name a component carry a label larger than every real one); without it, the
    ends of the edges are the nodes and label themselves. Nodes are unique.
    ``edges`` has ``src`` and ``dst``. Returns ``node`` and ``component``.
    """
    ensure_checkpoint_dir(spark)
    # The round is a column, not a literal, so that all rounds share their compiled code.
    links = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))) \
        .where(F.col("src") != F.col("dst")).distinct().withColumn("turn", F.lit(0)).checkpoint(eager=True)
    if nodes is None:
        nodes = links.select(F.col("src").alias("node"), F.col("src").alias("label")).distinct()
    steps = []
    while (left := links.count()) > links_per_task:
        drawn = lambda c: F.struct(F.xxhash64(F.floor(F.col("turn") / 3), F.col(c)).alias("draw"), F.col(c).alias("name"))
        step = links.groupBy(F.col("src").alias("group")).agg(F.min(F.least(drawn("src"), drawn("dst")))["name"].alias("into"))
        ends = [step.select(F.col("group").alias(c), F.col("into").alias(f"{c}_into")) for c in ("src", "dst")]
        links = links.join(ends[0], "src").join(ends[1], "dst").where("src_into != dst_into") \
            .select(F.col("src_into").alias("src"), F.col("dst_into").alias("dst"), (F.col("turn") + 1).alias("turn")) \
            .distinct().checkpoint(eager=True)
        steps.append(step)
    if left or not steps:
        kind = links.schema["src"].dataType.simpleString()
        steps.append(links.select("src", "dst").coalesce(1).mapInArrow(_joined_ends, f"group {kind}, into {kind}"))
    joined = steps.pop()
    while steps:
        later = joined.select(F.col("group").alias("into"), F.col("into").alias("last"))
        joined = steps.pop().join(later, "into", "left").select("group", F.coalesce("last", "into").alias("into"))
    groups = nodes.join(joined.select(F.col("group").alias("node"), F.col("into").alias("group")), "node", "left") \
        .select("node", "label", "group").checkpoint(eager=True)
    linked, alone = groups.where("group IS NOT NULL"), groups.where("group IS NULL AND node IS NOT NULL")
    names = linked.groupBy("group").agg(F.min("label").alias("component"))
    return linked.join(names, "group").select("node", "component") \
        .unionByName(alone.select("node", F.col("label").alias("component")))


def near_duplicate_locations(long: DataFrame, radius_m: float = 2.0) -> DataFrame:
    """Pairs of distinct keys whose points in one vendor lie within ``radius_m``."""
    pts = long.where(F.col("uwi_10").isNotNull() & F.col("geom").isNotNull()).select(
        "vendor", "uwi_10", F.col("geom.lon").alias("lon"), F.col("geom.lat").alias("lat")).distinct()
    pairs = pairs_within(pts, pts, radius_m, on=["vendor"]).where(F.col("a_uwi_10") < F.col("b_uwi_10"))
    return pairs.groupBy(F.col("a_vendor").alias("vendor"), F.col("a_uwi_10").alias("uwi_a"),
                         F.col("b_uwi_10").alias("uwi_b")).agg(F.min("distance_m").alias("min_distance_m"))


def nearest_well(consensus: DataFrame) -> DataFrame:
    """For each consensus point, the nearest other well and its distance."""
    pts = consensus.where(F.col("uwi_10").isNotNull()).select("uwi_10", "lon", "lat").dropDuplicates(["uwi_10"])
    return nearest_other(pts, "uwi_10").select("uwi_10", "nearest_uwi_10", "distance_m")


def well_pad_clusters(consensus: DataFrame, radius_m: float = 30.0) -> DataFrame:
    """Drilling pads: connected groups of consensus points linked within ``radius_m``."""
    spark = consensus.sparkSession
    pts = consensus.where(F.col("uwi_10").isNotNull()).select("uwi_10", "lon", "lat").dropDuplicates(["uwi_10"])
    links = pairs_within(pts, pts, radius_m).where(F.col("a_uwi_10") < F.col("b_uwi_10")) \
        .select(F.col("a_uwi_10").alias("src"), F.col("b_uwi_10").alias("dst"))
    nodes = pts.select(F.col("uwi_10").alias("node"), F.col("uwi_10").alias("label"))
    comp = connected_components(spark, nodes, links)
    sizes = comp.groupBy("component").agg(F.count("*").alias("pad_size"))
    return comp.join(sizes, "component").select(F.col("node").alias("uwi_10"), F.col("component").alias("pad_id"),
                                                "pad_size")


def vendor_pad_clusters(long: DataFrame, pads: DataFrame, radius_m: float = 30.0, chosen: DataFrame | None = None) -> DataFrame:
    """Drilling pads as each vendor's own points show them, against the ``pads`` of the consensus points.

    A vendor has one point per key, chosen as for the gold table. It ``splits`` a
    consensus pad whose wells lie in several of its pads, and a pad of it that holds
    wells of several consensus pads ``merges`` them. Points are read several times, so
    ``chosen``, the stored :func:`compare.chosen_points` of ``long``, saves choosing them anew.
    """
    chosen = compare.chosen_points(long) if chosen is None else chosen
    points = chosen.where(F.col("uwi_10").isNotNull()).select("uwi_10", F.inline(F.array(*[
        F.struct(F.lit(v).alias("vendor"), F.col(f"geom_{v}").alias("p")) for v in GOLD_VENDORS]))) \
        .where(F.col("p").isNotNull()).select("vendor", "uwi_10", "p.lon", "p.lat", F.concat_ws(":", "vendor", "uwi_10").alias("node"))
    links = pairs_within(points, points, radius_m, on=["vendor"]).where(F.col("a_node") < F.col("b_node")) \
        .select(F.col("a_node").alias("src"), F.col("b_node").alias("dst"))
    groups = connected_components(long.sparkSession, points.select("node", F.col("node").alias("label")), links)
    well = lambda node: F.substring_index(node, ":", -1)
    wells = groups.select(F.substring_index("node", ":", 1).alias("vendor"), well("node").alias("uwi_10"), well("component").alias("pad_id")) \
        .join(pads.select("uwi_10", F.col("pad_id").alias("consensus_pad_id")), "uwi_10", "left").checkpoint(eager=True)
    several = lambda c: F.coalesce(F.min(c) != F.max(c), F.lit(False))
    own = wells.groupBy("vendor", "pad_id").agg(F.count("*").alias("pad_size"), several("consensus_pad_id").alias("merges"))
    split = wells.where(F.col("consensus_pad_id").isNotNull()).groupBy("vendor", "consensus_pad_id").agg(several("pad_id").alias("splits"))
    return wells.join(own, ["vendor", "pad_id"]).join(split, ["vendor", "consensus_pad_id"], "left").select(
        "vendor", "uwi_10", "pad_id", "pad_size", "consensus_pad_id", F.coalesce("splits", F.lit(False)).alias("splits"), "merges")


# Label of key nodes in identity groups: above every record label, so keys never name a group.
_KEY_LABEL = "\uffff"


def well_identity_groups(long: DataFrame, name: Column, radius_m: float = 25.0) -> DataFrame:
    """Group vendor records into wells, linked by equal key or by close points with equal lease names.

    ``long`` carries ``source_key``; ``name`` is the normalized lease name of a row.
    Records sharing a key are linked through one node per key (a star, not all pairs).
    """
    spark = long.sparkSession
    recs = long.select("vendor", "source_key", "uwi_10", "geom", name.alias("lease")) \
        .withColumn("node", F.concat_ws(":", "vendor", "source_key")).dropDuplicates(["node", "uwi_10", "geom", "lease"])
    key_edges = recs.where(F.col("uwi_10").isNotNull()).select(
        F.col("node").alias("src"), F.concat(F.lit("key:"), F.col("uwi_10")).alias("dst")).distinct()
    pts = recs.where(F.col("geom").isNotNull() & F.col("lease").isNotNull()).select(
        "node", "lease", F.col("geom.lon").alias("lon"), F.col("geom.lat").alias("lat")).distinct()
    near = pairs_within(pts, pts, radius_m, on=["lease"]).where(F.col("a_node") < F.col("b_node")) \
        .select(F.col("a_node").alias("src"), F.col("b_node").alias("dst"))
    record_nodes = recs.select("node").distinct().select("node", F.col("node").alias("label"))
    key_nodes = key_edges.select(F.col("dst").alias("node")).distinct().select("node", F.lit(_KEY_LABEL).alias("label"))
    comp = connected_components(spark, record_nodes.unionByName(key_nodes), key_edges.unionByName(near))
    comp = comp.join(record_nodes.select("node").hint("merge"), "node", "left_semi")
    sizes = comp.groupBy("component").agg(F.count("*").alias("group_size"))
    names = recs.select("node", "vendor", "source_key").dropDuplicates(["node"])
    return comp.join(sizes, "component").join(names.hint("merge"), "node").select(
        "vendor", "source_key", F.col("component").alias("group_id"), "group_size")
