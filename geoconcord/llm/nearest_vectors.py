"""Approximate nearest neighbours through a few random projections and a kd-tree.

Gaussian projections are stable: the squared distance of two projected points,
divided by their true squared distance, follows a chi-square distribution with
as many degrees of freedom as there are projections. A kd-tree over the
projected points offers candidates roughly from near to far. Each is verified on
the original vectors, until anything nearer than the k-th best so far would,
with the wanted confidence, already have turned up.

The upper levels of the tree deal the vectors to cells that tasks search on
their own. A query looks in its own cell first and then only in those that the
same test does not rule out.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS = 8
LEAF_ROWS = 64
CELL_ROWS = 4096
SAMPLE_ROWS = 20_000
_QUERIES_AT_ONCE = 512
HITS = "query_id long, vec_id long, score double"


def chi_square_limit(confidence: float, freedom: int = DIMENSIONS) -> float:
    """The value that a chi-square variable of even ``freedom`` stays below with this probability."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        x = (low + high) / 4
        below = 1 - exp(-x) * sum(x ** i / factorial(i) for i in range(freedom // 2))
        low, high = ((low + high) / 2, high) if below < confidence else (low, (low + high) / 2)
    return high


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = flat.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(flat), -1).astype(np.float64) if len(flat) else np.zeros((0, 1))


class Projection:
    """Inner products become distances: candidates gain a coordinate that lifts all to one length."""

    def __init__(self, width: int, longest: float, seed: int) -> None:
        self.longest = longest
        self.directions = np.random.default_rng(seed).standard_normal((width + 1, DIMENSIONS))

    def candidates(self, x: np.ndarray) -> np.ndarray:
        lift = np.sqrt(np.maximum(0.0, self.longest ** 2 - np.einsum("ij,ij->i", x, x)))
        return x @ self.directions[:-1] + lift[:, None] * self.directions[-1]

    def queries(self, q: np.ndarray) -> np.ndarray:
        return (q * (self.longest / np.linalg.norm(q, axis=1, keepdims=True))) @ self.directions[:-1]

    def squared_distance(self, score: np.ndarray, length: np.ndarray) -> np.ndarray:
        """The squared distance that an inner product stands for, given the query's length."""
        return np.maximum(0.0, 2 * self.longest ** 2 - 2 * score * self.longest / length)


def kd_cells(points: np.ndarray, rows: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Halve the points at the median of their widest axis until no part has more than ``rows``.

    Returns each part's region as lower and upper corners, and the rows in it.
    """
    parts = [(np.arange(len(points)), np.full(DIMENSIONS, -np.inf), np.full(DIMENSIONS, np.inf))]
    done = []
    while parts:
        inside, low, high = parts.pop()
        spread = np.ptp(points[inside], axis=0) if len(inside) > rows else np.zeros(1)
        if not spread.max() > 0:
            done.append((inside, low, high))
            continue
        axis = int(spread.argmax())
        values = points[inside, axis]
        cut = np.median(values)
        cut = cut if (values < cut).any() else values[values > cut].min()
        left_high, right_low = high.copy(), low.copy()
        left_high[axis] = right_low[axis] = cut
        parts += [(inside[values < cut], low, left_high), (inside[values >= cut], right_low, high)]
    return np.array([[low, high] for _, low, high in done]), [inside for inside, _, _ in done]


def _gaps(points: np.ndarray, boxes: np.ndarray) -> np.ndarray:
    """The squared distance of each point to each box."""
    total = np.zeros((len(points), len(boxes)))
    for d in range(DIMENSIONS):
        x = points[:, d, None]
        total += np.maximum(0.0, np.maximum(boxes[:, 0, d] - x, x - boxes[:, 1, d])) ** 2
    return total


def _scores(q: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Inner products of paired rows, summed component by component, so that equal vectors get equal scores."""
    total = np.zeros(len(x))
    for d in range(x.shape[1]):
        total += q[:, d] * x[:, d]
    return total


def search_cell(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, q: np.ndarray, kth: np.ndarray,
                projection: Projection, k: int, limit: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best ``k`` vectors of a cell for each query: query, vector and score.

    ``kth`` is the k-th best score a query has already, or minus infinity; worse
    vectors are left out. A leaf is scored for all queries that have come to it
    by one matrix product. Its rounding depends on a vector's place, so whatever
    may be among the best, give or take that rounding, is scored again.
    """
    points = projection.candidates(x)
    _, leaves = kd_cells(points, LEAF_ROWS)
    boxes = np.array([[points[rows].min(axis=0), points[rows].max(axis=0)] for rows in leaves])
    widest = max(map(len, leaves))
    members = np.full((len(leaves), widest), -1)
    for leaf, rows in enumerate(leaves):
        members[leaf, :len(rows)] = rows
    gaps = _gaps(projection.queries(q), boxes)
    order = np.argsort(gaps, axis=1)
    length = np.linalg.norm(q, axis=1)
    rounding = 1e-12 * length * projection.longest
    held = [x[rows] for rows in leaves]
    best = np.full((len(q), k), -np.inf)
    best_id = np.full((len(q), k), np.iinfo(np.int64).max)
    active = np.arange(len(q))
    for step in range(len(leaves)):
        leaf = order[active, step]
        least = np.maximum(best[active, -1], kth[active])
        go = ~(gaps[active, leaf] >= limit * projection.squared_distance(least, length[active]))
        active, leaf, least = active[go], leaf[go], least[go]
        if not len(active):
            break
        rough = np.full((len(active), widest), -np.inf)
        by_leaf = np.argsort(leaf, kind="stable")
        for at in np.split(by_leaf, np.flatnonzero(np.diff(leaf[by_leaf])) + 1):
            rough[at, :len(held[leaf[at[0]]])] = q[active[at]] @ held[leaf[at[0]]].T
        asking, place = np.nonzero((rough >= (least - rounding[active])[:, None]) & (members[leaf] >= 0))
        rows = members[leaf[asking], place]
        other = ids[rows] != query_ids[active[asking]]
        asking, place, rows = asking[other], place[other], rows[other]
        if not len(rows):
            continue
        better, line = np.unique(asking, return_inverse=True)
        score, found_id = np.full((len(better), widest), -np.inf), np.full((len(better), widest), np.iinfo(np.int64).max)
        score[line, place], found_id[line, place] = _scores(q[active[asking]], x[rows]), ids[rows]
        better = active[better]
        score = np.concatenate([best[better], score], axis=1)
        found_id = np.concatenate([best_id[better], found_id], axis=1)
        top = np.lexsort((found_id, -score), axis=1)[:, :k]
        best[better], best_id[better] = np.take_along_axis(score, top, 1), np.take_along_axis(found_id, top, 1)
    row, col = np.nonzero(np.isfinite(best))
    return query_ids[row], best_id[row, col], best[row, col]


def usable_vectors(vectors: DataFrame, id_column: str, vector: str) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows whose vector is finite, not zero and of the usual length."""
    good = vectors.select(F.col(id_column).alias("vec_id"), F.col(vector).alias("vector")) \
        .where(F.col("vec_id").isNotNull()).where(F.forall("vector", lambda x: x.isNotNull())) \
        .where(F.forall("vector", lambda x: ~F.isnan(x) & (F.abs(x) < float("inf")))) \
        .where(F.exists("vector", lambda x: x != 0))
    usual = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("vector") == (usual.n if usual else 0))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, id_column: str = "vec_id", vector: str = "embedding",
                    k: int = 20, confidence: float = 0.97, seed: int = 3) -> DataFrame:
    """The ``k`` rows of greatest inner product for each query, itself excluded: ranked, ties to the smaller id.

    ``queries`` holds ids and vectors of the same kind as ``vectors``; a row is
    a query's own if the ids agree. Null and zero vectors, and those with null
    or non-finite components, neither ask nor answer. Of equal vectors, only the
    ``k + 1`` smallest ids can be among the nearest, so only these are searched.
    Cells are cut by at most SAMPLE_ROWS sampled vectors; every row is in a cell.
    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``.
    """
    asked = usable_vectors(queries, id_column, vector)
    good = usable_vectors(vectors, id_column, vector)
    copies = Window.partitionBy("vector").orderBy("vec_id")
    kept = good.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= k + 1).drop("_copy")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    size = good.agg(F.count("*").alias("n"), F.sqrt(F.max(squares)).alias("longest"), F.max(F.size("vector")).alias("w")).first()
    if not size.n:
        return asked.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id",
                            F.lit(0.0).alias("score")).where(F.lit(False))
    projection = Projection(size.w, size.longest, seed)
    limit = chi_square_limit(confidence)
    part = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < min(1.0, SAMPLE_ROWS / size.n) * (1 << 20)
    sample = good.where(part).select("vector").toArrow().column(0)
    cells_wanted = max(1, size.n // CELL_ROWS)
    points = projection.candidates(_matrix(sample)) if len(sample) else np.zeros((1, DIMENSIONS))
    regions, _ = kd_cells(points, max(1, -(-len(points) // cells_wanted)))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("vector"))
            cell = np.argmin(_gaps(projection.candidates(x), regions), axis=1) if len(x) else np.zeros(0, np.int64)
            yield batch.append_column("cell", pa.array(cell, pa.int64()))

    def visits(first: bool):
        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                q = _matrix(batch.column("vector"))
                if not len(q):
                    continue
                gap = _gaps(projection.queries(q), regions)
                home = np.argmin(gap, axis=1)
                kth = batch.column("kth").to_numpy(zero_copy_only=False)
                reach = projection.squared_distance(kth, np.linalg.norm(q, axis=1))
                go = np.zeros(gap.shape, bool) if first else gap < limit * reach[:, None]
                go[np.arange(len(q)), home] = first
                row, cell = np.nonzero(go)
                yield batch.take(pa.array(row)).append_column("cell", pa.array(cell, pa.int64()))
        return send

    def search(_key: tuple, held: pa.Table, asking: pa.Table) -> pa.Table:
        schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
        if not held.num_rows or not asking.num_rows:
            return schema.empty_table()
        ids, x = held.column("vec_id").to_numpy(), _matrix(held.column("vector"))
        query_ids, q, kth = asking.column("vec_id").to_numpy(), _matrix(asking.column("vector")), asking.column("kth").to_numpy()
        found = [search_cell(ids, x, query_ids[i:i + _QUERIES_AT_ONCE], q[i:i + _QUERIES_AT_ONCE],
                             kth[i:i + _QUERIES_AT_ONCE], projection, k, limit) for i in range(0, len(q), _QUERIES_AT_ONCE)]
        return pa.table([pa.array(np.concatenate(c)) for c in zip(*found)], schema)

    layout = f"vec_id long, vector {good.schema['vector'].dataType.simpleString()}"
    celled = kept.mapInArrow(dealt, f"{layout}, cell long")

    def ask(asking: DataFrame, first: bool) -> DataFrame:
        sent = asking.select("vec_id", "vector", "kth").mapInArrow(visits(first), f"{layout}, kth double, cell long")
        return celled.groupBy("cell").cogroup(sent.groupBy("cell")).applyInArrow(search, HITS)

    near = ask(asked.withColumn("kth", F.lit(float("-inf"))), True).checkpoint()
    kth = near.groupBy(F.col("query_id").alias("vec_id")).agg(F.count("*").alias("_n"), F.min("score").alias("_least"))
    known = asked.join(kth, "vec_id", "left").withColumn(
        "kth", F.when(F.col("_n") >= k, F.col("_least")).otherwise(F.lit(float("-inf"))))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.unionByName(ask(known, False)).withColumn("rank", rank).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
