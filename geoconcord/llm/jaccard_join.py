"""Link documents whose sets of word shingles are nearly equal, exactly and without comparing all pairs.

The universe of shingles is cut into segments by hash, finer for larger sets.
Two sets that differ in at most ``d`` shingles cannot differ in ``d + 1``
segments, so they agree in one of any ``d + 1`` segments, or differ by a single
shingle in one that counts double. Each set is therefore indexed under the
contents of its first segments, as many as its size asks for. Empty segments
count nothing, so they are skipped. Crowded ones are also indexed with each
shingle left out in turn and then count double. For every band of sizes, the
number of segments and the crowding limit are those of least expected cost.

Sets that meet in the index are first compared by profile: for each of four to eight
times as many classes as the set has shingles, whether an odd number of them falls
in it. Profiles cannot differ in more bits than the sets do in shingles, and hardly
in fewer, so texts are read for little else than true links. Equal sets are one
node of the link graph. At first the sets of an index entry are compared with one
of them only, then twice each with the most similar one of another component.
Entries whose sets have come to lie in one component are done, so that groups of
near copies give links in proportion to their size. Among the sets that are left,
every pair whose profiles allow it is compared, so no link between components is
missed. Entries that hold the same sets are worked through once, and
large ones are cut into blocks, each pair of which is a task's work of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice
from math import exp, factorial, inf, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoconcord.llm.wordhash import mix, shingle_set
from geoconcord.operators.key_filter import possibly_named
from geoconcord.operators.spatial import connected_components

BAND_GROWTH = 1.5
MEMBERS_PER_TASK_GROUP = 256
SMALLEST_PROFILE = 128
SETS_PER_BLOCK = 4096
NEAREST_TURNS = 2
_SEGMENT, _BAND = np.uint64(0xD6E8FEB86659FD93), 0xA0761D6478BD642F


@dataclass(frozen=True)
class Similarity:
    """Sets are similar when 100 times their intersection is at least ``percent`` times their union."""

    percent: int

    def largest_partner(self, size: int) -> int:
        return size * 100 // self.percent

    def most_differences(self, size: int) -> int:
        """How many elements a similar set can lack or have in addition."""
        return (100 - self.percent) * (size + self.largest_partner(size)) // (100 + self.percent)

    def holds(self, a: np.ndarray, b: np.ndarray) -> bool:
        if 100 * min(len(a), len(b)) < self.percent * max(len(a), len(b)):
            return False
        shared = len(np.intersect1d(a, b, assume_unique=True))
        return 100 * shared >= self.percent * (len(a) + len(b) - shared)


    def possible(self, sizes: np.ndarray, differences: np.ndarray) -> np.ndarray:
        """Whether sets of these total sizes with at least so many differences can be similar."""
        return differences * (100 + self.percent) <= (100 - self.percent) * sizes


def band_of(size: int) -> int:
    band, top = 0, 1
    while size > top:
        band, top = band + 1, int(top * BAND_GROWTH) + 1
    return band


def _band_sizes(band: int) -> tuple[int, int]:
    low, top = 0, 1
    for _ in range(band):
        low, top = top, int(top * BAND_GROWTH) + 1
    return low + 1, top


@lru_cache(None)
def allocation(band: int, similarity: Similarity) -> tuple[int, float]:
    """Segments of a band, and from how many shingles on a segment counts double.

    Costs are the index entries of a set, with those of single-shingle segments
    counted three times, as unrelated texts often share them. A choice must
    leave sets of the band's smallest and largest size five standard deviations
    above the weight they need; if none does, the one that comes closest is taken.
    """
    low, high = _band_sizes(band)
    low = max(1, low * similarity.percent // 100)
    need = {s: similarity.most_differences(s) + 1 for s in (low, high)}
    best = (inf, inf), (1, inf)
    for segments in sorted({max(1, int(need[high] * f) + 1) for f in (1, 1.15, 1.3, 1.5, 1.75, 2, 2.5, 3, 4, 6)}):
        for crowded in (3, 4, 5, 6, 8, inf):
            cost, lack = 0.0, 0.0
            for size, wanted in need.items():
                mean = size / segments
                p = [exp(-mean) * mean ** i / factorial(i) for i in range(9)]
                filled = 1 - p[0]
                double = 0.0 if crowded == inf else 1 - sum(p[:int(crowded)])
                left_out = 0.0 if crowded == inf else mean - sum(i * p[i] for i in range(int(crowded) - 1))
                weight = segments * (filled + double)
                spread = sqrt(segments * (filled * p[0] + double * (1 - double)))
                lack = max(lack, wanted - (weight - 5 * spread))
                cost += min(1.0, wanted / weight) * segments * (filled + left_out + 2 * p[1])
            best = min(best, ((max(0.0, lack), cost), (segments, crowded)))
    return best[1]


def index_entries(shingles: np.ndarray, similarity: Similarity) -> tuple[np.ndarray, bool]:
    """The index keys of a set, and whether its segments carry too little weight to find every similar set."""
    size = len(shingles)
    need = similarity.most_differences(size) + 1
    spread = mix(shingles)
    keys, short = [], False
    for band in sorted({band_of(size), band_of(similarity.largest_partner(size))}):
        segments, crowded = allocation(band, similarity)
        segment = (shingles % np.uint64(segments)).astype(np.int64)
        count = np.bincount(segment, minlength=segments)
        weight = np.cumsum((count > 0).astype(np.int64) + (count >= crowded))
        short |= bool(weight[-1] < need)
        end = min(int(np.searchsorted(weight, need)) + 1, segments)
        content = np.zeros(segments, np.uint64)
        np.add.at(content, segment, spread)
        content += np.arange(1, segments + 1, dtype=np.uint64) * _SEGMENT + np.uint64(_BAND * (band + 1) % (1 << 64))
        keys.append(content[:end][count[:end] > 0])
        if crowded < inf:
            dropped = (count[segment] >= crowded - 1) & (segment < end)
            keys.append(content[segment[dropped]] - spread[dropped])
    return mix(np.concatenate(keys)).view(np.int64), short


def profile(shingles: np.ndarray) -> bytes:
    """One bit per class: whether an odd number of shingles falls in it."""
    classes = max(8 * SMALLEST_PROFILE, 1 << (4 * len(shingles) - 1).bit_length())
    odd = np.bincount((shingles >> np.uint64(24)).astype(np.int64) % classes, minlength=classes) % 2
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _folded(profiles: np.ndarray, width: int) -> np.ndarray:
    """Rows of profiles as they would be with fewer classes, ``width`` words of 64 bits."""
    while profiles.shape[-1] > width:
        profiles = np.bitwise_xor(*np.split(profiles, 2, axis=-1))
    return profiles


def differences(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """In how many shingles the set of one profile and those of others differ at least."""
    width = min(one.shape[-1], others.shape[-1])
    return np.bitwise_count(_folded(one, width) ^ _folded(others, width)).sum(axis=-1, dtype=np.int64)


def _words(profiles: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(profiles), np.uint64).reshape(len(profiles), -1)


def _as_bytes(text: pa.Scalar) -> bytes:
    value = text.as_py()
    return b"" if value is None else value.encode("utf-8", "replace")


def shingle_sets(docs: DataFrame, similarity: Similarity, width: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` (equal for equal sets), ``short`` and ``profile`` of every document."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                found = shingle_set(_as_bytes(text), width)
                short = bool(len(found)) and index_entries(found, similarity)[1]
                rows.append((len(found), int(mix(mix(found).sum(keepdims=True)).view(np.int64)[0]), short, profile(found)))
            columns = [list(c) for c in zip(*rows)] or [[]] * 4
            types = (pa.int64(), pa.int64(), pa.bool_(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types))],
                                             ["doc_id", "n_shingles", "set_id", "short", "profile"])

    return docs.mapInArrow(measure, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                                    "n_shingles long, set_id long, short boolean, profile binary")


def _index(docs: DataFrame, similarity: Similarity, width: int) -> DataFrame:
    """``key`` and ``set_id``: where each set is indexed. Copies within a task are indexed once."""
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            keys, owners = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for text in batch.column("text"):
                found = shingle_set(_as_bytes(text), width)
                owner = mix(mix(found).sum(keepdims=True)).view(np.int64)
                if len(found) and int(owner[0]) not in seen:
                    seen.add(int(owner[0]))
                    keys.append(index_entries(found, similarity)[0])
                    owners.append(np.repeat(owner, len(keys[-1])))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (keys, owners)], ["key", "set_id"])

    return docs.select("text").mapInArrow(entries, "key long, set_id long")


def similar_pairs(docs: DataFrame, pairs: DataFrame, similar: Callable[[bytes, bytes], bool]) -> DataFrame:
    """Those ``pairs`` (``a``, ``b``: document ids) whose texts are similar.

    Texts travel once per pair, those of ``a`` once per a few hundred partners,
    and a task holds one text at a time next to the current one. Texts that no
    pair names stay where they are. The pairs are read several times and should
    be checkpointed.
    """
    shares = pairs.groupBy("a").agg(F.ceil(F.count("*") / MEMBERS_PER_TASK_GROUP).alias("shares"))
    part = F.pmod(F.xxhash64("b"), F.col("shares"))
    wanted = pairs.join(shares, "a").select("a", part.alias("part"), F.lit(1).alias("place"), F.col("b").alias("doc_id")) \
        .unionByName(shares.select("a", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("part"),
                                   F.lit(0).alias("place"), F.col("a").alias("doc_id")))
    named = possibly_named(docs.select("doc_id", "text"), "doc_id", wanted.select("doc_id"))
    dealt = named.join(wanted, "doc_id").repartition("a", "part") \
        .sortWithinPartitions("a", "part", "place")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, prepared = b"", None
        for batch in batches:
            found = []
            for a, b, place, text in zip(*(batch.column(c) for c in ("a", "doc_id", "place", "text"))):
                if place.as_py() == 0:
                    first = _as_bytes(text)
                elif similar(first, _as_bytes(text)):
                    found.append((a.as_py(), b.as_py()))
            columns = [list(c) for c in zip(*found)] or [[], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, batch.schema.field("a").type) for c in columns], ["a", "b"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return dealt.mapInArrow(compare, f"a {kind}, b {kind}")


def _pairs_of_short(nodes: DataFrame, similarity: Similarity, block: int = 512) -> DataFrame:
    """Pairs of the few sets that the index may miss with every set whose profile allows a link, in blocks."""
    out = nodes.sparkSession.createDataFrame([], "a long, b long")
    rows = nodes.where("short").select("set_id", "n", "profile").toLocalIterator()
    while part := list(islice(rows, block)):
        def compare(batches: Iterator[pa.RecordBatch], part: list = part) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                owner, size = (batch.column(c).to_numpy() for c in ("set_id", "n"))
                profiles = batch.column("profile").to_pylist()
                length = np.array([len(p) for p in profiles])
                for width in np.unique(length):
                    rows = np.flatnonzero(length == width)
                    others = _words([profiles[i] for i in rows])
                    for a, n, own in part:
                        apart = np.maximum(differences(_words([own]), others), np.abs(size[rows] - n))
                        near = similarity.possible(size[rows] + n, apart) & (owner[rows] != a)
                        b = owner[rows[near]]
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(b), a)), pa.array(b)], ["a", "b"])

        out = out.unionByName(nodes.select("set_id", "n", "profile").mapInArrow(compare, "a long, b long"))
    return out


def _components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` of every linked document."""
    return connected_components(links.sparkSession, None, links.select(F.col("a").alias("src"), F.col("b").alias("dst")))


def _joined(found: DataFrame, links: DataFrame) -> DataFrame:
    """The components after further ``links``, worked out on the components that these connect."""
    name = lambda end: found.select(F.col("node").alias(end), F.col("component").alias(f"{end}_in"))
    ends = links.join(name("a"), "a").join(name("b"), "b").where("a_in != b_in")
    joined = _components(ends.select(F.col("a_in").alias("a"), F.col("b_in").alias("b")))
    return found.join(joined.select(F.col("node").alias("component"), F.col("component").alias("_now")), "component", "left") \
        .select("node", F.coalesce("_now", "component").alias("component")).checkpoint()


def _unsettled(shared: DataFrame, found: DataFrame) -> DataFrame:
    """The index entries whose sets lie in more than one component, with each set's component.

    Of entries that hold the same sets, one is kept; they are told apart by
    their size and two sums of hashes.
    """
    entry = Window.partitionBy("key")
    members = F.struct(F.count("*").over(entry).alias("sets"), *(
        F.sum(F.xxhash64("set_id", F.lit(seed)).cast("decimal(20)")).over(entry).alias(f"sum_{seed}") for seed in (1, 2)))
    open_ = shared.join(found, F.col("doc_id") == F.col("node")).select("key", "set_id", "doc_id", "component") \
        .withColumn("low", F.min("component").over(entry)).withColumn("high", F.max("component").over(entry)) \
        .withColumn("members", members).where("low < high")
    # Entries with the same sets give each of these the same keys, so all keep the same one.
    return open_.groupBy("members", "set_id").agg(F.min("key").alias("key"), F.first("component").alias("component"),
                                                  F.first("doc_id").alias("doc_id"), F.first("members.sets").alias("sets"))


def _possible_pairs(entries: DataFrame, similarity: Similarity, nearest: bool) -> DataFrame:
    """``a`` and ``b``: sets of one index entry in different components whose profiles allow a link; and its ``key``.

    Every entry with such a pair gives a row; ``a`` and ``b`` are null if other
    entries gave all of its pairs. Entries without one need not be tried again,
    as components only grow. With ``nearest``, each set is paired only with the one whose profile differs least.

    An entry's sets are dealt to blocks, and a task gets two blocks at a time.
    There the sets are ordered by size and compared with the next larger ones,
    so that only pairs that pass leave the task.
    """
    def compare(held: list[tuple], within: bool) -> Iterator[tuple[int, int]]:
        held.sort()
        size, component, owner, block = (np.array(c) for c in list(zip(*held))[:4])
        ends = np.searchsorted(size, size * 100 // similarity.percent, side="right")
        # Profiles grow with the sets, so those of one length are neighbours.
        length = np.array([len(h[4]) for h in held])
        bounds = [0, *(np.flatnonzero(np.diff(length)) + 1), len(held)]
        runs = [(low, high, _words([h[4] for h in held[low:high]])) for low, high in zip(bounds, bounds[1:])]
        least, partner = np.full(len(held), np.iinfo(np.int64).max), np.full(len(held), -1)
        for start, stop, rows in runs:
            for low, high, others in runs:
                if low < start or low >= ends[stop - 1]:
                    continue
                others = _folded(others, rows.shape[1])
                for i in range(start, stop):
                    first, last = max(low, i + 1), min(high, ends[i])
                    other = first + np.flatnonzero((component[first:last] != component[i]) & (within | (block[first:last] != block[i])))
                    apart = differences(rows[i - start], others[other - low])
                    near = similarity.possible(size[other] + size[i], apart)
                    other, apart = other[near], apart[near]
                    if not nearest:
                        yield from ((min(owner[i], owner[j]), max(owner[i], owner[j])) for j in other)
                    elif len(other):
                        closer = apart < least[other]
                        least[other[closer]], partner[other[closer]] = apart[closer], i
                        if apart.min() < least[i]:
                            least[i], partner[i] = apart.min(), other[apart.argmin()]
        for i in np.flatnonzero(partner >= 0):
            yield min(owner[i], owner[partner[i]]), max(owner[i], owner[partner[i]])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held = None, []
        seen: set[tuple[int, int]] = set()

        def flush() -> list[tuple]:
            possible = set(compare(held, cell[1] == cell[2])) if len(held) > 1 else set()
            new = possible - seen
            seen.update(new)
            return [(a, b, cell[0]) for a, b in new or possible and {(None, None)}]

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], ["a", "b", "key"])

        for batch in batches:
            found = []
            for *at, n, component, owner, block, own in zip(*(batch.column(c).to_pylist() for c in (
                    "key", "one", "two", "n", "component", "set_id", "block", "profile"))):
                if at != cell:
                    found += flush()
                    cell, held = at, []
                held.append((n, component, owner, block, own))
            yield table(found)
        yield table(flush())

    blocks = F.ceil(F.col("sets") / SETS_PER_BLOCK)
    dealt = entries.withColumn("block", F.pmod(F.xxhash64("set_id"), blocks)) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))) \
        .withColumn("one", F.least("block", "other")).withColumn("two", F.greatest("block", "other"))
    return dealt.repartition("key", "one", "two").sortWithinPartitions("key", "one", "two") \
        .mapInArrow(pairs, "a long, b long, key long")


def jaccard_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text", width: int = 5,
                   percent: int = 80) -> DataFrame:
    """The id, ``n_shingles`` and ``component_id`` of every document: the smallest id reachable by links.

    Sets hold the distinct runs of ``width`` words; a shorter text is one run.
    Documents link when 100 * intersection >= ``percent`` * union. Null, empty
    and blank texts have no shingles and link with nothing. Ids should be unique
    and not null. ``percent`` must be above 50: at 50 and below, similar sets need
    not share any segment.
    """
    if not 50 < percent <= 100:
        raise ValueError(f"the index serves similarities above 50 %, not {percent} %")
    similarity = Similarity(percent)
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text"))
    sets = shingle_sets(docs, similarity, width).checkpoint()
    nodes = sets.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("short").alias("short"),
        F.first("profile").alias("profile")).checkpoint()

    def similar(a: bytes, b: bytes) -> bool:
        return similarity.holds(shingle_set(a, width), shingle_set(b, width))

    @F.pandas_udf("boolean")
    def possible(sizes: pd.Series, a: pd.Series, b: pd.Series) -> pd.Series:
        apart = [differences(_words([x]), _words([y]))[0] for x, y in zip(a, b)]
        return pd.Series(similarity.possible(sizes.to_numpy(), np.array(apart, np.int64)))

    def compared(pairs: DataFrame) -> DataFrame:
        """Links among pairs of sets, by their documents; pairs whose profiles differ too much are not compared."""
        a, b = (nodes.select(F.col("set_id").alias(s), F.col("doc_id").alias(f"{s}_doc"), F.col("n").alias(f"{s}_n"),
                             F.col("profile").alias(f"{s}_profile")) for s in "ab")
        pairs = pairs.distinct().checkpoint()
        a, b = (possibly_named(ends, s, pairs.select(s)) for ends, s in ((a, "a"), (b, "b")))
        near = pairs.join(a, "a").join(b, "b") \
            .where(100 * F.least("a_n", "b_n") >= percent * F.greatest("a_n", "b_n")) \
            .where(possible(F.col("a_n") + F.col("b_n"), "a_profile", "b_profile"))
        return similar_pairs(docs, near.select(F.col("a_doc").alias("a"), F.col("b_doc").alias("b")).checkpoint(), similar)

    entry = Window.partitionBy("key")
    shared = _index(docs, similarity, width).withColumn("low", F.min("set_id").over(entry)) \
        .withColumn("high", F.max("set_id").over(entry)).where("low < high").select("key", "set_id").distinct()
    shared = shared.join(nodes.select("set_id", "doc_id"), "set_id").checkpoint()
    found = nodes.select(F.col("doc_id").alias("node"), F.col("doc_id").alias("component"))
    for turn in range(NEAREST_TURNS + 2):
        unsettled = _unsettled(shared, found).checkpoint()
        shared = unsettled.select("key", "set_id", "doc_id")
        if turn == 0:
            leader = F.min(F.struct(F.xxhash64("set_id"), "set_id", "component")).over(entry)
            pairs = unsettled.withColumn("leader", leader).where("component != leader.component") \
                .select(F.col("leader.set_id").alias("a"), F.col("set_id").alias("b")) \
                .unionByName(_pairs_of_short(nodes, similarity))
        else:
            profiles = possibly_named(nodes.select("set_id", "n", "profile"), "set_id", unsettled.select("set_id"))
            tried = _possible_pairs(unsettled.join(profiles, "set_id"), similarity, nearest=turn <= NEAREST_TURNS).checkpoint()
            shared = shared.join(tried.select("key").distinct(), "key", "left_semi")
            pairs = tried.where("a is not null").select("a", "b")
        more = compared(pairs).checkpoint()
        if not more.isEmpty():
            found = _joined(found, more)
    own = nodes.join(found, F.col("doc_id") == F.col("node")).select("set_id", F.col("component").alias("component_id"))
    return sets.join(own, "set_id", "left").select(
        F.col("doc_id").alias(id_column), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
