"""Find benchmark items that leaked into training documents.

The items form a BM25 inverted index that fits in memory; every passage of every
document is a query against it. An item's score is the share of its own BM25
weight that the passage holds. The index's terms are pairs of neighbouring words:
single words are so common that most passages would hold many of every item.
Block-max WAND finds all items above the threshold: bounds per block of items rule
out nearly every passage at once, and the remaining ones skip through the postings. An item found this way counts as
leaked when the document also repeats its question and its answer word by word,
or repeats the item as a whole and both parts with few words changed.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoconcord.llm.wordhash import shingle_hashes, word_hashes

TERM_WORDS = 2
UNIT_WORDS = 48  # items are indexed in units of so many words at most
PASSAGE_WORDS = 96  # so that one of two overlapping passages holds a whole unit
STRIDE_WORDS = PASSAGE_WORDS // 2
STRIDES_AT_ONCE = 64
BLOCK_UNITS = 16
K1, B = 1.2, 0.75
CHARS_PER_INDEX = 16 << 20  # about 3 million words, for which an index takes some 150 MB
LEAKS = "item_id long, score double, question_overlap double, answer_overlap double"


def split_answer(text: Column) -> tuple[Column, Column]:
    """Question and answer of an item given as one text: its last sentence is the answer."""
    parts = r"(?s)^(.*[.?!:])\s+(\S.*)$"
    found = text.rlike(parts)
    return F.when(found, F.regexp_extract(text, parts, 1)).otherwise(text), \
        F.when(found, F.regexp_extract(text, parts, 2)).otherwise(F.lit(""))


@dataclass(frozen=True)
class ItemIndex:
    """Postings of the items' terms with each term's greatest weight in every block of units that holds it.

    All postings lie in one array, term after term, and so do the blocks' weights, so that the
    index grows with the items' words: it takes about 50 bytes a word.
    """

    items: list[int]
    parts: list[tuple[np.ndarray, np.ndarray]]
    unit_item: np.ndarray
    terms: np.ndarray
    first_posting: np.ndarray  # by term, with one more at the end
    units: np.ndarray
    weights: np.ndarray
    first_block: np.ndarray  # by term, with one more at the end
    blocks: np.ndarray
    block_most: np.ndarray
    short: dict[int, tuple[np.ndarray, np.ndarray]]  # by number of words: items too short to score, and their hashes

    @classmethod
    def build(cls, rows: list[tuple[int, str | None, str | None]], min_words: int) -> ItemIndex:
        items, parts, units, unit_item = [], [], [], []
        short: dict[int, list[tuple[int, int]]] = {}
        for item, question, answer in rows:
            q, a = (word_hashes((t or "").encode("utf-8", "replace"), punctuation=False) for t in (question, answer))
            both = np.concatenate([q, a])
            if len(both) < min_words:
                if len(both):
                    short.setdefault(len(both), []).append((item, int(shingle_hashes(both, len(both))[0])))
                continue
            for at in range(0, len(both), UNIT_WORDS):
                # The last unit reaches back, so that no unit is a mere stub.
                unit = both[max(0, min(at, len(both) - UNIT_WORDS)):at + UNIT_WORDS]
                units.append(shingle_hashes(unit, TERM_WORDS))
                unit_item.append(len(items))
            items.append(item)
            parts.append((q, a))
        whole = {n: (np.array([i for i, _ in found]), np.array([h for _, h in found], np.uint64)) for n, found in short.items()}
        return cls(items, parts, np.array(unit_item, int), *cls._postings(units), whole)

    @staticmethod
    def _postings(units: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        """The vocabulary, and postings and block weights by term, of units given by their terms' hashes."""
        lengths = np.array([len(u) for u in units], int)
        vocabulary, term = np.unique(np.concatenate([*units, np.zeros(0, np.uint64)]), return_inverse=True)
        # Sorted by term, then unit.
        pairs, counts = np.unique(term * max(1, len(units)) + np.repeat(np.arange(len(units)), lengths), return_counts=True)
        term, unit = np.divmod(pairs, max(1, len(units)))
        df = np.bincount(term, minlength=len(vocabulary))
        idf = np.log1p((len(units) - df + 0.5) / (df + 0.5))
        relative = lengths / max(1.0, lengths.mean()) if units else lengths
        weight = idf[term] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * relative[unit]))
        weight /= np.bincount(unit, weight, minlength=len(units))[unit]
        block = unit // BLOCK_UNITS
        starts = np.flatnonzero((np.diff(term, prepend=-1) != 0) | (np.diff(block, prepend=-1) != 0))
        most = np.maximum.reduceat(weight, starts) if len(starts) else weight
        every = np.arange(len(vocabulary) + 1)
        return (vocabulary, np.searchsorted(term, every), unit.astype(np.int32), weight,
                np.searchsorted(term[starts], every), block[starts].astype(np.int32), most)

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """The units that hold a term, in order, and its weight in each."""
        own = slice(self.first_posting[term], self.first_posting[term + 1])
        return self.units[own], self.weights[own]

    def search(self, terms: np.ndarray, threshold: float) -> dict[int, float]:
        """All units whose score for a passage, given by its distinct term numbers, reaches the threshold."""
        found = {}
        end = len(self.unit_item)
        held = [(*(a.tolist() for a in self.postings(t)), self._most_by_block(t)) for t in terms]
        cursors = [[units[0], 0, i, max(most.values())] for i, (units, _, most) in enumerate(held)]

        def forward(cursor: list, unit: int) -> None:
            units = held[cursor[2]][0]
            cursor[1] = bisect_left(units, unit, cursor[1])
            cursor[0] = units[cursor[1]] if cursor[1] < len(units) else end

        while cursors:
            cursors.sort()
            bound, pivot = 0.0, -1
            for i, cursor in enumerate(cursors):
                bound += cursor[3]
                if bound >= threshold:
                    pivot = i
                    break
            if pivot < 0 or (unit := cursors[pivot][0]) == end:
                break
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == unit:
                pivot += 1
            block = unit // BLOCK_UNITS
            ahead = cursors[:pivot + 1]
            if sum(held[c[2]][2].get(block, 0.0) for c in ahead) < threshold:
                beyond = cursors[pivot + 1][0] if pivot + 1 < len(cursors) else end
                unit = min((block + 1) * BLOCK_UNITS, beyond)
            elif ahead[0][0] == unit:
                score = sum(held[c[2]][1][c[1]] for c in ahead)
                if score >= threshold:
                    found[unit] = score
                unit += 1
            for cursor in ahead:
                forward(cursor, unit)
            cursors = [c for c in cursors if c[0] < end]
        return found

    def _most_by_block(self, term: int) -> dict[int, float]:
        own = slice(self.first_block[term], self.first_block[term + 1])
        return dict(zip(self.blocks[own].tolist(), self.block_most[own].tolist()))

    def _possible(self, place: np.ndarray, known: np.ndarray, passages: int, threshold: float) -> Iterator[int]:
        """The passages in which some block's bound reaches the threshold; ``known`` are the words where terms start.

        A passage is two neighbouring strides of words. Strides are bounded a few at a
        time, so a very long text takes no more memory than a short one.
        """
        stride = known // STRIDE_WORDS
        n_blocks = -(-len(self.unit_item) // BLOCK_UNITS)
        for at in range(0, passages, STRIDES_AT_ONCE):
            low, high = np.searchsorted(stride, [at, at + STRIDES_AT_ONCE + 1])
            starts, ends = self.first_block[place[low:high]], self.first_block[place[low:high] + 1]
            n = ends - starts
            entry = np.repeat(starts - np.cumsum(n) + n, n) + np.arange(n.sum())
            cell = np.repeat(stride[low:high] - at, n) * n_blocks + self.blocks[entry]
            bound = np.bincount(cell, self.block_most[entry], (STRIDES_AT_ONCE + 1) * n_blocks).reshape(-1, n_blocks)
            # The margin keeps the bound a bound, in whatever order weights are added up.
            found = np.flatnonzero((bound[:-1] + bound[1:]).max(axis=1) >= threshold - 1e-9) + at
            yield from found[found < passages].tolist()

    def leaks(self, text: str | None, threshold: float, overlap: float, width: int) -> list[tuple]:
        """The leaked items of one document: number, score, and overlap of question and answer."""
        if not text or not self.items and not self.short:
            return []
        words = word_hashes(text.encode("utf-8", "replace"), punctuation=False)
        exact = [(int(item), 1.0, 1.0, 1.0) for n, (items, hashes) in self.short.items() if len(words) >= n
                 for item in items[np.isin(hashes, shingle_hashes(words, n))]]
        return exact + self._scored_leaks(words, threshold, overlap, width) if self.items else exact

    def _scored_leaks(self, words: np.ndarray, threshold: float, overlap: float, width: int) -> list[tuple]:
        terms = shingle_hashes(words, TERM_WORDS)
        place = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = np.flatnonzero(self.terms[place] == terms)
        if not len(known):
            return []
        place = place[known]
        starts = np.arange(0, max(1, len(words) - STRIDE_WORDS), STRIDE_WORDS)
        first, last = np.searchsorted(known, starts), np.searchsorted(known, starts + PASSAGE_WORDS)
        best: dict[int, float] = {}
        for p in self._possible(place, known, len(starts), threshold):
            for unit, score in self.search(np.unique(place[first[p]:last[p]]), threshold).items():
                item = int(self.unit_item[unit])
                best[item] = max(score, best.get(item, 0.0))
        found = []
        for i, score in sorted(best.items()):
            parts = self.parts[i]
            kept = [_overlap(part, words, width) for part in parts]
            # A changed word costs a short part most of its runs, so such parts are measured by single words.
            if min(kept) < overlap <= _overlap(np.concatenate(parts), words, width):
                kept = [max(k, _in_order(part, words, overlap)) for k, part in zip(kept, parts)]
            if min(kept) >= overlap:
                found.append((self.items[i], score, *kept))
        return found


def _overlap(part: np.ndarray, words: np.ndarray, width: int) -> float:
    """The share of the part's word runs that the document holds; 1 for an empty part."""
    if not len(part):
        return 1.0
    width = min(width, len(part))
    own = np.unique(shingle_hashes(part, width))
    return float(np.isin(own, shingle_hashes(words, width)).mean()) if len(words) >= width else 0.0


def _in_order(part: np.ndarray, words: np.ndarray, least: float) -> float:
    """The greatest share of the part's words that one stretch of the document holds in order; 0 if below ``least``.

    Stretches are twice as long as the part and begin every half of its length.
    """
    n, best = len(part), 0
    places: dict[int, int] = {}
    for i, word in enumerate(part.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    known = np.concatenate([[0], np.cumsum(np.isin(words, part))])
    starts = np.arange(0, len(words), max(1, n // 2))
    for start in starts[known[np.minimum(starts + 2 * n, len(words))] - known[starts] >= least * n].tolist():
        # Longest common subsequence, one bit per word of the part; a cleared bit is a word found.
        row = full = (1 << n) - 1
        for word in words[start:start + 2 * n].tolist():
            hit = row & places.get(word, 0)
            row = (row + hit | row - hit) & full
        best = max(best, n - row.bit_count())
    return best / n if best >= least * n else 0.0


def _indexes(items: DataFrame, min_words: int, chars_per_index: int) -> Iterator[ItemIndex]:
    held, chars = [], 0
    for item, question, answer in items.select("item_id", "question", "answer").toLocalIterator():
        size = len(question or "") + len(answer or "")
        if held and chars + size > chars_per_index:
            yield ItemIndex.build(held, min_words)
            held, chars = [], 0
        held.append((item, question, answer))
        chars += size
    if held:
        yield ItemIndex.build(held, min_words)


def find_leaks(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text: str = "text",
               threshold: float = 0.5, overlap: float = 0.8, width: int = 5, min_words: int = 8,
               chars_per_index: int = CHARS_PER_INDEX) -> DataFrame:
    """One row per document and leaked item: the id, ``item_id``, ``score`` and both overlaps.

    ``items`` has ``item_id``, ``question`` and ``answer``. Items of fewer than
    ``min_words`` words could be alike by chance, so a document must hold all
    their words in one run; those without any word are left out. Null and empty
    documents hold no item. Each index covers items of
    ``chars_per_index`` characters together (or one longer item), which bounds what
    is sent to the executors; more text means more passes over the documents.
    """
    out = None
    for index in _indexes(items, min_words, chars_per_index):
        def search(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(key.as_py(), *leak) for key, doc in zip(batch.column(0), batch.column(1))
                         for leak in index.leaks(doc.as_py(), threshold, overlap, width)]
                columns = [list(c) for c in zip(*found)] or [[]] * 5
                types = [batch.schema.types[0], pa.int64(), pa.float64(), pa.float64(), pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                                 [id_column, *(c.split()[0] for c in LEAKS.split(", "))])

        kind = docs.schema[id_column].dataType.simpleString()
        found = docs.select(id_column, text).mapInArrow(search, f"`{id_column}` {kind}, {LEAKS}")
        out = found if out is None else out.unionByName(found)
    return out if out is not None else docs.select(F.col(id_column), *[
        F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in LEAKS.split(", ")]).where(F.lit(False))


def drop_leaked(docs: DataFrame, items: DataFrame, text: str = "text", threshold: float = 0.5, overlap: float = 0.8,
                width: int = 5, min_words: int = 8, chars_per_index: int = CHARS_PER_INDEX) -> DataFrame:
    """The documents that hold no item, with all their columns; decided as in :func:`find_leaks`."""
    for index in _indexes(items, min_words, chars_per_index):
        def keep(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not index.leaks(doc.as_py(), threshold, overlap, width)
                                             for doc in batch.column(text)], pa.bool_()))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
