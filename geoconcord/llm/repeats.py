"""Find and cut out long byte strings that occur more than once in a collection of texts.

This is suffix-array deduplication on a sample of suffixes that cannot miss a
repeat. Every window of ``length`` bytes has an anchor, its position of least
hash, which lies at the same place in each copy of the window. Only anchors
whose following bytes occur elsewhere too can belong to a repeat, so only their
suffixes are sorted.

The sort is a distributed string merge sort. Tasks sort the suffixes of their
documents into runs and send them front-coded: each without the prefix it shares
with the one before. Receivers merge the runs with a loser tree that keeps, for
every waiting suffix, how much of it agrees with the last one put out, and never
looks at these bytes again. In the merged order copies are neighbours. Suffixes
that agree in full with the one before are settled at once, most of them before they
are sent, so that a very common passage costs its receiver one suffix per run; for
the others, the windows around the anchors are compared inside each stretch of common prefixes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoconcord.llm.wordhash import _BASE, _POWERS, mix

GRAM = 32
SUFFIXES_PER_GROUP = 20_000
_POOL_ROWS = 4096
_RUN_BYTES = 32 << 20


@dataclass(frozen=True)
class Windows:
    """Windows of ``length`` bytes, each with its anchor among the first ``reach`` positions."""

    length: int

    @property
    def reach(self) -> int:
        return max(1, min(self.length * 3 // 5, self.length - GRAM + 1))

    @property
    def common(self) -> int:
        """The bytes from an anchor on that all of its windows hold."""
        return self.length - self.reach + 1

    def anchors(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each anchor with the first and last start of its windows and the hash of its common bytes."""
        n = len(text) - self.length + 1
        if n <= 0:
            return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
        gram = min(GRAM, self.common)
        up, down = _POWERS.upto(len(text) + 1)
        total = np.zeros(len(text) + 1, np.uint64)
        np.cumsum((np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)) * up[:-1], out=total[1:])
        grams = n + self.reach - 1
        bits = np.uint64(len(text).bit_length())
        value = mix((total[gram:gram + grams] - total[:grams]) * down[:grams])
        value = (value >> bits << bits) | np.arange(grams, dtype=np.uint64)
        # The least value of each stretch is that of the end of one block and the start of the next.
        blocks = -(-grams // self.reach)
        padded = np.full(blocks * self.reach, np.iinfo(np.uint64).max)
        padded[:grams] = value
        padded = padded.reshape(blocks, self.reach)
        ahead = np.minimum.accumulate(padded, axis=1).ravel()
        back = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
        least = np.minimum(back[:n], ahead[self.reach - 1:self.reach - 1 + n]) & ((np.uint64(1) << bits) - np.uint64(1))
        first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        last = np.append(first[1:], n) - 1
        at = least[first].astype(np.int64)
        return at, first, last, mix((total[at + self.common] - total[at]) * down[at])


def _as_bytes(text: pa.Scalar) -> bytes:
    value = text.as_py()
    return b"" if value is None else value.encode("utf-8", "replace")


def _agreement(a: bytes, b: bytes, start: int) -> int:
    """How many leading bytes agree, given that the first ``start`` do."""
    end = min(len(a), len(b))
    while start < end and a[start:start + 64] == b[start:start + 64]:
        start += 64
    if start >= end:
        return end
    stop = min(start + 64, end)
    x = int.from_bytes(a[start:stop], "little") ^ int.from_bytes(b[start:stop], "little")
    return start + ((x & -x).bit_length() - 1) // 8 if x else stop


def front_coded(suffixes: list[bytes]) -> tuple[np.ndarray, np.ndarray, bytes]:
    """Sorted suffixes as shared prefix lengths, lengths of the rest, and all rests."""
    shared, rests, before = [], [], b""
    for s in suffixes:
        shared.append(_agreement(before, s, 0))
        rests.append(s[shared[-1]:])
        before = s
    return np.array(shared, np.int32), np.array([len(r) for r in rests], np.int32), b"".join(rests)


def decoded(shared: np.ndarray, lengths: np.ndarray, rests: bytes) -> Iterator[tuple[bytes, int]]:
    """The suffixes of a front-coded run, each with what it shares with the one before."""
    at, before = 0, b""
    for common, length in zip(shared.tolist(), lengths.tolist()):
        before = before[:common] + rests[at:at + length]
        at += length
        yield before, common


def merged(runs: list[Iterator[tuple[bytes, int]]]) -> Iterator[tuple[int, bytes, int]]:
    """All suffixes in order: the run, the suffix, and what it shares with the one put out before.

    Inner nodes of the tree hold the loser of the match below them. Losers and
    challenger are known to share some bytes with the last winner; if these
    counts differ, the longer one is smaller and no byte is compared.
    """
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    losers: list[tuple[int, bytes | None, int]] = [(-1, None, 0)] * leaves

    def match(a: tuple[int, bytes | None, int], b: tuple[int, bytes | None, int]):
        """Winner and loser; the loser's count is turned to what it shares with the winner."""
        if a[1] is None or b[1] is None:
            return (b, a) if a[1] is None else (a, b)
        if a[2] != b[2]:
            return (a, b) if a[2] > b[2] else (b, a)
        common = _agreement(a[1], b[1], a[2])
        if a[1][common:common + 1] <= b[1][common:common + 1]:
            return a, (b[0], b[1], common)
        return b, (a[0], a[1], common)

    def pull(run: int) -> tuple[int, bytes | None, int]:
        suffix, common = next(runs[run], (None, 0)) if run < len(runs) else (None, 0)
        return run, suffix, common

    level = [(run, suffix, 0) for run, suffix, _ in map(pull, range(leaves))]
    width = leaves
    while width > 1:
        width //= 2
        results = [match(level[2 * i], level[2 * i + 1]) for i in range(width)]
        losers[width:2 * width] = [lost for _, lost in results]
        level = [won for won, _ in results]
    winner = level[0]
    while winner[1] is not None:
        yield winner
        node = (winner[0] + leaves) // 2
        winner = pull(winner[0])
        while node:
            winner, losers[node] = match(winner, losers[node])
            node //= 2


def repeated_starts(rows: np.ndarray, first: np.ndarray, last: np.ndarray, length: int) -> np.ndarray:
    """Which windows of each row occur in another row at the same column.

    ``rows`` are texts aligned at their anchors; a row's own windows start in
    the columns from ``first`` to ``last``. The window's hash rolls on from
    column to column.
    """
    out = np.zeros((len(rows), int(last.max()) + 1), bool)
    base, value = np.uint64(_BASE), np.zeros(len(rows), np.uint64)
    leading = np.uint64(pow(_BASE, length, 1 << 64))
    for j in range(length):
        value = value * base + rows[:, j] + np.uint64(1)
    for column in range(out.shape[1]):
        own = np.flatnonzero((first <= column) & (column <= last))
        if len(own) > 1:
            order = own[np.argsort(value[own], kind="stable")]
            same = value[order[1:]] == value[order[:-1]]
            out[order[1:][same], column] = out[order[:-1][same], column] = True
        if column + length < rows.shape[1]:
            value = value * base + rows[:, column + length] + np.uint64(1) - leading * (rows[:, column] + np.uint64(1))
    return out


def _runs_of(batches: Iterator[pa.RecordBatch], windows: Windows, groups: int) -> Iterator[pa.RecordBatch]:
    """Sort the wanted suffixes of the documents into front-coded runs, one for each group of common bytes."""
    names = ["part", "owners", "shared", "lengths", "rests"]

    def flush(held: list[list]) -> pa.RecordBatch:
        held.sort()
        # Of equal suffixes one is sent, marked as repeated. The others are settled and go to groups of their own.
        kept, settled = [], []
        for h in held:
            if kept and h[:2] == kept[-1][:2] and h[5] - h[3] == kept[-1][5] - kept[-1][3]:
                kept[-1][6] = 1
                settled.append([-1 - h[2] % groups, b"", *h[2:]])
            else:
                kept.append(h)
        held = sorted(settled) + kept
        parts = np.array([h[0] for h in held], np.int64)
        cuts = np.flatnonzero(np.concatenate([[True], parts[1:] != parts[:-1]])).tolist() + [len(held)]
        columns: list[list] = [[] for _ in names]
        for a, b in zip(cuts, cuts[1:]):
            shared, lengths, rests = front_coded([h[1] for h in held[a:b]])
            owners = np.array([h[2:] for h in held[a:b]], np.int64)
            for c, v in zip(columns, (held[a][0], owners.tobytes(), shared.tobytes(), lengths.tobytes(), rests)):
                c.append(v)
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), *(pa.array(c, pa.binary()) for c in columns[1:])], names)

    held, size = [], 0
    for batch in batches:
        for doc, text, places in zip(*(batch.column(c) for c in ("doc_id", "text", "places"))):
            raw, wanted = _as_bytes(text), np.array(places.as_py(), np.int64)
            at, first, last, common = windows.anchors(raw)
            chosen = np.flatnonzero(np.isin(at, wanted))
            for a, lo, hi, part in zip(*(x[chosen].tolist() for x in (at, first, last, common % np.uint64(groups)))):
                # What follows the anchor, then what stands before it, read backwards.
                suffix = raw[a:hi + windows.length].ljust(windows.length + windows.reach, b"\0") + raw[lo:a][::-1]
                held.append([part, suffix, doc.as_py(), a, lo, hi, 0])
                size += len(suffix)
        if size > _RUN_BYTES:
            yield flush(held)
            held, size = [], 0
    if held:
        yield flush(held)


def _repeats_in(table: pa.Table, windows: Windows) -> pa.Table:
    """Merge the runs of a group; give the repeated windows as ranges of starts per document."""
    def ranges(rows: np.ndarray) -> pa.Table:
        return pa.table([pa.array(rows[:, i]) for i in range(3)], ["doc_id", "first", "last"])

    cells = lambda name, kind: [np.frombuffer(v.as_py(), kind) for v in table.column(name)]
    owners = [o.reshape(-1, 5) for o in cells("owners", np.int64)]
    if table.column("part")[0].as_py() < 0:
        return ranges(np.concatenate(owners)[:, [0, 2, 3]])
    rests = (v.as_py() for v in table.column("rests"))
    runs = [decoded(*run) for run in zip(cells("shared", np.int32), cells("lengths", np.int32), rests)]
    taken = [0] * len(runs)
    found: list[np.ndarray] = []
    pool: list[tuple[bytes, np.ndarray]] = []
    twins: list[tuple[int, np.ndarray]] = []
    width = windows.length + windows.reach

    def settle() -> None:
        """Compare the windows of the pooled suffixes, which share no window with any outside the pool."""
        own = np.array([o for _, o in pool]).reshape(-1, 5)
        if len(pool) + len(twins) > 1 or own[:, 4].any():
            rows = np.zeros((len(pool), windows.reach - 1 + width), np.uint8)
            for row, (suffix, o) in zip(rows, pool):
                row[windows.reach - 1:] = np.frombuffer(suffix[:width], np.uint8)
                if before := suffix[width:]:
                    row[windows.reach - 1 - len(before):windows.reach - 1] = np.frombuffer(before[::-1], np.uint8)
            shift = windows.reach - 1 - own[:, 1]
            repeated = repeated_starts(rows, own[:, 2] + shift, own[:, 3] + shift, windows.length)
            for i in {*np.flatnonzero(own[:, 4]), *(i for i, _ in twins)}:
                repeated[i, own[i, 2] + shift[i]:own[i, 3] + shift[i] + 1] = True
            edges = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            (row, start), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
            found.append(np.stack([own[row, 0], start - shift[row], end - 1 - shift[row]], axis=1))
            if twins:
                found.append(np.array([[o[0], o[2], o[3]] for _, o in twins]))
        pool.clear()
        twins.clear()

    for run, suffix, common in merged(runs):
        owner = owners[run][taken[run]]
        taken[run] += 1
        if common < windows.common and len(pool) >= _POOL_ROWS:
            settle()
        if pool and common == len(suffix) == len(pool[-1][0]):
            twins.append((len(pool) - 1, owner))
        else:
            pool.append((suffix, owner))
    settle()
    return ranges(np.concatenate(found) if found else np.zeros((0, 3), np.int64))


def covered(ranges: list[tuple[int, int]], length: int) -> list[tuple[int, int]]:
    """The maximal byte runs that windows starting in these ranges cover, as start and end."""
    spans: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if spans and first <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], last + length))
        else:
            spans.append((first, last + length))
    return spans


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text", length: int = 400) -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Texts count as UTF-8 bytes, null as empty; matches stay within a document,
    may overlap, and are judged on the texts as given. Returns the id (a unique
    long), ``n_bytes``, ``n_removed``, ``spans`` (maximal removed runs as start
    and end; null where a whole text occurs more than once), ``n_spans`` and
    ``kept_sha256``, the hash of what is left.
    """
    windows = Windows(length)
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    sizes = docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("sha"))
    whole = sizes.where(F.col("n_bytes") >= length).groupBy("sha").agg(F.min("doc_id").alias("kept"), F.count("*").alias("n"))
    sizes = sizes.join(whole.where("n > 1").drop("n"), "sha", "left").checkpoint()
    later_copies = sizes.where("doc_id != kept").select("doc_id")

    def anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(4)]
            for doc, value in zip(batch.column("doc_id"), batch.column("text")):
                raw = _as_bytes(value)
                at, _, _, common = windows.anchors(raw)
                if len(at):
                    # Equal texts have equal places, so their copies alone do not make an anchor's bytes repeated.
                    name = np.frombuffer(hashlib.blake2b(raw, digest_size=8).digest(), np.uint64)
                    for c, v in zip(columns, (common, np.full(len(at), doc.as_py()), at, mix(name + at.astype(np.uint64)))):
                        c.append(v.astype(np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], ["common", "doc_id", "at", "place"])

    anchors = docs.mapInArrow(anchor_rows, "common long, doc_id long, at long, place long")
    repeated = anchors.groupBy("common").agg(F.min("place").alias("low"), F.max("place").alias("high")) \
        .where("low < high").select("common").checkpoint()
    # With the repeated ones written, the join's partition of a very common passage can be split.
    places = anchors.join(repeated, "common", "left_semi").groupBy("doc_id").agg(F.collect_list("at").alias("places"))
    wanted = places.join(later_copies, "doc_id", "left_anti")
    held = docs.join(wanted, "doc_id").checkpoint()
    suffixes = held.agg(F.sum(F.size("places"))).first()[0] or 0
    groups = max(1, suffixes // SUFFIXES_PER_GROUP)
    runs = held.mapInArrow(lambda batches: _runs_of(batches, windows, groups),
                           "part long, owners binary, shared binary, lengths binary, rests binary")
    ranges = runs.groupBy("part").applyInArrow(lambda table: _repeats_in(table, windows), "doc_id long, first long, last long")
    ranges = ranges.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))

    @F.udf("n_removed long, spans array<struct<start: long, end: long>>, kept_sha256 string")
    def cut(value: str, ranges: list) -> tuple:
        raw = value.encode("utf-8", "replace")
        spans = covered([(r[0], r[1]) for r in ranges], length)
        kept, at = hashlib.sha256(), 0
        for start, end in spans:
            kept.update(raw[at:start])
            at = end
        kept.update(raw[at:])
        return sum(end - start for start, end in spans), spans, kept.hexdigest()

    cuts = held.select("doc_id", "text").join(ranges, "doc_id").select("doc_id", cut("text", "ranges").alias("cut"))
    copied = F.col("kept").isNotNull()
    return sizes.join(cuts, "doc_id", "left").select(
        F.col("doc_id").alias(id_column), "n_bytes",
        F.when(copied, F.col("n_bytes")).otherwise(F.coalesce("cut.n_removed", F.lit(0))).alias("n_removed"),
        F.when(copied, F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end"))))
        .otherwise(F.coalesce("cut.spans", F.array())).alias("spans"),
        F.when(copied, F.lit(1)).otherwise(F.coalesce(F.size("cut.spans"), F.lit(0))).cast("long").alias("n_spans"),
        F.when(copied, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("cut.kept_sha256", "sha")).alias("kept_sha256"))
