"""Exact k-means over integer vectors, with most distances ruled out by Ptolemy's inequality.

For any four points, the products of opposite sides of a quadrangle and of its
diagonals obey Ptolemy's inequality. So for a vector x, a centroid c and two
pivots p and q::

    d(x, c) >= |d(x, p) d(c, q) - d(x, q) d(c, p)| / d(p, q)

Distances from every vector to the fixed pivots are computed once and stored
beside it. In each round a vector is measured against the centroid of the lowest
bound, then only against those that no pivot pair proves farther away. Bounds are
rounded down by more than floating-point arithmetic can err, and distances that
decide are whole numbers, so the result is that of comparing all pairs.

A round sends one row of sums per centroid and task, combined before the
shuffle. Only centroids reach the driver.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoconcord.session import work_root

# Squared distances of vectors with components within this bound fit into 64 bits at up to 500 dimensions.
LARGEST_COMPONENT = 1 << 26
PIVOTS = 6
# Relative error allowed to a bound; computing it errs by less than a hundredth of this.
_SLACK = 1e-12


@dataclass(frozen=True)
class Pivots:
    """Fixed points and, for each pair of them, their indexes and distance."""
    points: np.ndarray
    first: np.ndarray
    second: np.ndarray
    apart: np.ndarray

    @staticmethod
    def among(points: np.ndarray, count: int = PIVOTS) -> Pivots:
        """Up to ``count`` distinct points that lie far from each other."""
        chosen = [0]
        while len(chosen) < count:
            nearest = np.min([squared_distances(points, points[i]) for i in chosen], axis=0)
            if not nearest.max():
                break
            chosen.append(int(nearest.argmax()))
        pivots = points[chosen]
        first, second = np.array(list(itertools.combinations(range(len(pivots)), 2)), int).reshape(-1, 2).T
        return Pivots(pivots, first, second, np.sqrt(squared_distances(pivots[first], pivots[second])))

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """The distance from each vector to each pivot."""
        return np.stack([np.sqrt(squared_distances(vectors, p)) for p in self.points], axis=1)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between paired rows of whole numbers."""
    difference = a - b
    return np.einsum("...i,...i->...", difference, difference)


def lower_bounds(to_pivots: np.ndarray, from_centroids: np.ndarray, pivots: Pivots) -> np.ndarray:
    """For each vector and centroid, a distance that they are not nearer than, from their distances to the pivots."""
    bounds = np.zeros((len(to_pivots), len(from_centroids)))
    for p, q, apart in zip(pivots.first, pivots.second, pivots.apart):
        one = np.outer(to_pivots[:, p], from_centroids[:, q])
        two = np.outer(to_pivots[:, q], from_centroids[:, p])
        np.maximum(bounds, (np.abs(one - two) - _SLACK * (one + two)) / apart, out=bounds)
    return bounds * (1 - _SLACK)


def nearest_centroids(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray,
                      pivots: Pivots) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest centroid of each vector (of equally near ones the first), its squared distance, and pairs measured."""
    bounds = lower_bounds(to_pivots, pivots.distances(centroids), pivots)
    guess = bounds.argmin(axis=1)
    cluster, best, measured = guess.copy(), squared_distances(vectors, centroids[guess]), len(vectors)
    for number, centroid in enumerate(centroids):
        left = np.flatnonzero((guess != number) & (bounds[:, number] <= np.sqrt(best) * (1 + _SLACK)))
        distance = squared_distances(vectors[left], centroid)
        nearer = (distance < best[left]) | ((distance == best[left]) & (number < cluster[left]))
        cluster[left[nearer]], best[left[nearer]] = number, distance[nearer]
        measured += len(left)
    return cluster, best, measured


def whole_vectors(vectors: DataFrame, id_column: str, value_column: str, dimensions: int, scale: int) -> DataFrame:
    """``id`` and ``v``: each component times ``scale``, rounded down.

    Vectors of another length, and those with a component that is null, not
    finite or beyond LARGEST_COMPONENT after scaling, are left out.
    """
    scaled = F.transform(value_column, lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall(value_column, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST_COMPONENT, F.lit(False)))
    return vectors.where((F.size(value_column) == dimensions) & fits) \
        .select(F.col(id_column).alias("id"), scaled.alias("v"))


def _matrix(column: pa.Array, dtype: type) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(dtype, copy=False)


def _rows(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel())


def _with_pivot_distances(whole: DataFrame, pivots: Pivots) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                to_pivots = pivots.distances(_matrix(batch["v"], np.int64))
                yield pa.RecordBatch.from_arrays([*batch.columns, _rows(to_pivots)], ["id", "v", "to_pivots"])

    id_type = whole.schema["id"].dataType.simpleString()
    return whole.select("id", F.col("v").cast("array<int>").alias("v")) \
        .mapInArrow(measure, f"id {id_type}, v array<int>, to_pivots array<double>")


def _assign(batch: pa.RecordBatch, centroids: np.ndarray, pivots: Pivots) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = _matrix(batch["v"], np.int64)
    return vectors, *nearest_centroids(vectors, _matrix(batch["to_pivots"], np.float64), centroids, pivots)[:2]


def _moved(stored: DataFrame, centroids: np.ndarray, pivots: Pivots) -> np.ndarray:
    """Each centroid replaced by the mean of its vectors, rounded down; one without vectors stays."""
    count, dimensions = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((count, dimensions + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                vectors, cluster, _ = _assign(batch, centroids, pivots)
                order = np.argsort(cluster, kind="stable")
                present, starts = np.unique(cluster[order], return_index=True)
                totals[present, :-1] += np.add.reduceat(vectors[order], starts)
                totals[present, -1] += np.diff([*starts, len(order)])
        number, position = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(number, pa.int32()), pa.array(position, pa.int32()), pa.array(totals[number, position])],
            ["cluster", "position", "total"])

    totals = np.zeros((count, dimensions + 1), np.int64)
    for row in stored.mapInArrow(sums, "cluster int, position int, total long") \
            .groupBy("cluster", "position").agg(F.sum("total").alias("total")).collect():
        totals[row.cluster, row.position] = row.total
    sizes = totals[:, -1:]
    return np.where(sizes > 0, totals[:, :-1] // np.maximum(sizes, 1), centroids)


def _shuffled_first(seed: int, id_: Column) -> Column:
    return F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_.cast("string"), F.lit(""))), 256)


def cluster_vectors(vectors: DataFrame, id_column: str = "vec_id", value_column: str = "embedding", *,
                    dimensions: int = 64, clusters: int = 40, rounds: int = 5, scale: int = 256,
                    seed: int = 2) -> DataFrame:
    """The cluster of each vector after ``rounds`` rounds of k-means on whole numbers.

    Components are multiplied by ``scale`` and rounded down (see
    :func:`whole_vectors` for vectors left out). The first centroids are the
    vectors with the smallest SHA-256 of ``<seed>:<id>``, in that order; of
    equal ids the smaller vector comes first, a null id counts as empty text.
    Equal distances go to the smaller cluster number, and a cluster that loses
    all its vectors keeps its centroid. With fewer vectors than ``clusters``,
    each is a first centroid.

    Returns the id column, ``cluster``, ``distance`` (squared, to the cluster's
    final centroid), ``cluster_inertia`` and ``inertia`` (distances summed over
    the cluster and over all) and ``centroid``. Other columns are left out.
    """
    whole = whole_vectors(vectors, id_column, value_column, dimensions, scale)
    first = whole.orderBy(_shuffled_first(seed, F.col("id")), "v").limit(clusters).collect()
    id_type = whole.schema["id"].dataType.simpleString()
    if not first:
        return vectors.sparkSession.createDataFrame(
            [], f"`{id_column}` {id_type}, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>")
    centroids = np.array([row.v for row in first], np.int64)
    pivots = Pivots.among(centroids)
    folder = work_root(vectors.sparkSession)
    _with_pivot_distances(whole, pivots).write.parquet(f"{folder}/vectors")
    stored = vectors.sparkSession.read.parquet(f"{folder}/vectors")
    for _ in range(rounds):
        centroids = _moved(stored, centroids, pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, cluster, distance = _assign(batch, centroids, pivots)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], pa.array(cluster, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    stored.mapInArrow(assign, f"id {id_type}, cluster int, distance long").write.parquet(f"{folder}/clusters")
    assigned = vectors.sparkSession.read.parquet(f"{folder}/clusters")
    sums = {row.cluster: row.total for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    summary = vectors.sparkSession.createDataFrame(
        [(number, total, sum(sums.values()), centroids[number].tolist()) for number, total in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    # One row per cluster, however many vectors there are.
    return assigned.join(F.broadcast(summary), "cluster").select(
        F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
