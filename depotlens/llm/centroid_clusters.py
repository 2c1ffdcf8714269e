"""Clusters of vectors around centroids, each found by the threshold algorithm.

For every dimension the centroids are sorted by their value there. A vector walks
these lists outward from its own value, all dimensions at a time, and measures
its whole distance to each centroid that it meets. No centroid still unmet can be
nearer than the sum of the distances at which the walks stand; when that sum
exceeds the best distance, the search ends. Vectors are integers, so distances,
ties and centroids are exact whatever the order of the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGEST = 1 << 27  # components are held within it, so that squared distances fit 64 bits
BLOCK_CELLS = 1 << 18


class NearestCentroid:
    """The nearest of some centroids for blocks of integer vectors."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable")
        beyond = np.full((1, centroids.shape[1]), 4 * LARGEST)
        # each list has an end on both sides that is farther than any centroid
        self.lists = np.vstack([-beyond, np.take_along_axis(centroids, self.order, axis=0), beyond])

    def find(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest centroid; of equally near ones, the smallest number."""
        n, width = vectors.shape
        k, dims = len(self.centroids), np.arange(width)
        best, nearest = np.full(n, np.iinfo(np.int64).max), np.full(n, k)
        above = np.column_stack([np.searchsorted(self.lists[:, d], vectors[:, d]) for d in dims])
        below = above - 1
        met = np.zeros((n, k), bool)
        rows = np.arange(n)  # vectors that still search
        while len(rows):
            x = vectors[rows]
            down, up = x - self.lists[below[rows], dims], self.lists[above[rows], dims] - x
            frontier = np.minimum(down, up)
            on = (frontier * frontier).sum(axis=1) <= best[rows]
            rows, down, up = rows[on], down[on], up[on]
            lower = down <= up
            place = np.where(lower, below[rows], above[rows])
            below[rows] -= lower
            above[rows] += ~lower
            new = np.zeros((len(rows), k), bool)
            new[np.arange(len(rows))[:, None], self.order[place - 1, dims]] = True
            new &= ~met[rows]
            met[rows] |= new
            for centroid in np.flatnonzero(new.any(axis=0)):
                own = rows[new[:, centroid]]
                apart = vectors[own] - self.centroids[centroid]
                distance = (apart * apart).sum(axis=1)
                closer = (distance < best[own]) | ((distance == best[own]) & (centroid < nearest[own]))
                best[own[closer]], nearest[own[closer]] = distance[closer], centroid
            rows = rows[~met[rows].all(axis=1)]
        return nearest, best


def _searched(centroids: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, vectors, nearest centroids and distances, in blocks of bounded size."""
    search, width = NearestCentroid(centroids), centroids.shape[1]
    step = max(1, BLOCK_CELLS // width)
    for batch in batches:
        for start in range(0, batch.num_rows, step):
            part = batch.slice(start, step)
            vectors = part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            yield part.column(0), vectors, *search.find(vectors)


def _summed(centroids: np.ndarray) -> Callable:
    """Rows, distance and sum of vectors for each cluster of a task."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, inertia = np.zeros(len(centroids), np.int64), np.zeros(len(centroids), np.int64)
        sums = np.zeros(centroids.shape, np.int64)
        for _, vectors, nearest, distance in _searched(centroids, batches):
            rows += np.bincount(nearest, minlength=len(rows))
            np.add.at(inertia, nearest, distance)
            np.add.at(sums, nearest, vectors)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(rows))), pa.array(rows), pa.array(inertia), pa.array(sums.tolist())],
                                         names=["cluster", "rows", "inertia", "sums"])
    return add_up


def _assigned(centroids: np.ndarray) -> Callable:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, nearest, distance in _searched(centroids, batches):
            yield pa.RecordBatch.from_arrays([ids, pa.array(nearest, pa.int32()), pa.array(distance)], names=["id", "cluster", "distance"])
    return assign


def _totals(vectors: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, inertia and vector sums of all clusters: one number for each centroid and dimension."""
    k, width = centroids.shape
    parts = vectors.mapInArrow(_summed(centroids), "cluster long, rows long, inertia long, sums array<long>")
    summed = parts.groupBy("cluster").agg(F.sum("rows"), F.sum("inertia"), *(F.sum(F.col("sums")[d]) for d in range(width))).collect()
    table = np.zeros((k, width + 2), np.int64)
    for cluster, *values in summed:
        table[cluster] = values
    return table[:, 0], table[:, 1], table[:, 2:]


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, steps: int = 256, seed: int = 2,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Return id, cluster, distance, cluster_inertia, inertia and centroid_sha256 for every usable vector.

    Usable vectors have ``dimensions`` components, none of them null or
    non-finite; others have no row. A component x counts as floor(steps * x),
    held within 2^27. The first centroids are the vectors whose ids and ``seed``
    have the smallest hashes; ``rounds`` times, each becomes the mean of its
    vectors, rounded down, and stays where it has none. With fewer vectors there
    are fewer clusters. Repeated rows count as often as they occur, and an empty
    table gives an empty result.
    """
    spark = vectors.sparkSession
    whole = F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.floor(
        F.least(F.greatest(x * steps, F.lit(-float(LARGEST))), F.lit(float(LARGEST)))))
    fit = (F.size(vector_col) == dimensions) & F.forall(
        vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    usable = vectors.where(fit).select(F.col(id_col).alias("id"), whole.alias("vector"))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = usable.orderBy(drawn, "vector").limit(clusters).collect()
    result = "id {}, cluster int, distance long".format(usable.schema["id"].dataType.simpleString())
    if not first:
        return (spark.createDataFrame([], result).withColumnRenamed("id", id_col)
                .selectExpr("*", "0L cluster_inertia", "0L inertia", "'' centroid_sha256"))
    centroids = np.array([r["vector"] for r in first], np.int64)
    for _ in range(rounds):
        rows, _, sums = _totals(usable, centroids)
        centroids = np.where(rows[:, None] > 0, sums // np.maximum(rows, 1)[:, None], centroids)
    _, inertia, _ = _totals(usable, centroids)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    of_cluster = F.col("cluster")
    return usable.mapInArrow(_assigned(centroids), result).select(
        F.col("id").alias(id_col), "cluster", "distance",
        F.array(*(F.lit(int(i)) for i in inertia)).cast("array<bigint>")[of_cluster].alias("cluster_inertia"),
        F.lit(int(inertia.sum())).cast("long").alias("inertia"), F.array(*map(F.lit, digests))[of_cluster].alias("centroid_sha256"))
