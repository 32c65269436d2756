"""Group vectors around centroids, finding each vector's nearest one by the threshold algorithm.

For each dimension the centroids lie in a sorted list. A vector enters every list at
its own value and walks outward, one centroid a step, always to the nearer side. Each
centroid it meets is compared exactly. The squared distances of the last centroids met,
summed over all dimensions, bound from below how far any centroid not met yet can be. Once that
sum exceeds the best distance, no other can win or tie, and the search stops.

Spark cuts the vectors into tasks; what leaves a task in a round is a sum for
each centroid and dimension, however many vectors there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import shared_folder

DIMENSIONS, CLUSTERS, ROUNDS, SCALE, SEED = 64, 16, 3, 64, 1
#: Whole numbers beyond this count as this, so that every distance fits 64 bits.
LARGEST = 1 << 20
#: Cells of a vector-by-centroid table that a task fills at once.
CELLS = 1 << 20


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each vector's nearest centroid (of several, the smallest) and its squared distance, in whole numbers."""
    n, k = len(vectors), len(centroids)
    dims = np.arange(centroids.shape[1])
    order = np.argsort(centroids, axis=0, kind="stable")
    # A far value at both ends stops a walk that has passed all centroids on one side.
    far = np.full((1, len(dims)), 1 << 40)
    lists = np.concatenate([-far, np.take_along_axis(centroids, order, 0), far])
    order = np.concatenate([order[:1], order, order[-1:]])
    above = np.stack([np.searchsorted(lists[:, d], vectors[:, d]) for d in dims], axis=1) if n else np.zeros((0, len(dims)), int)
    below = above - 1
    best, which = np.full(n, np.iinfo(np.int64).max), np.zeros(n, int)
    met, left = np.zeros((n, k), bool), np.arange(n)
    for _ in range(k):
        x, low, high = vectors[left], below[left], above[left]
        down, up = x - lists[low, dims], lists[high, dims] - x
        lower = down <= up
        found = order[np.where(lower, low, high), dims]
        below[left], above[left] = low - lower, high + ~lower
        new = np.zeros((len(left), k), bool)
        new[np.arange(len(left))[:, None], found] = True
        new &= ~met[left]
        met[left] |= new
        for c in np.flatnonzero(new.any(axis=0)):
            rows = left[new[:, c]]
            distance = ((vectors[rows] - centroids[c]) ** 2).sum(axis=1)
            wins = (distance < best[rows]) | ((distance == best[rows]) & (c < which[rows]))
            best[rows[wins]], which[rows[wins]] = distance[wins], c
        frontier = (np.minimum(down, up) ** 2).sum(axis=1)
        left = left[frontier <= best[left]]
        if not len(left):
            break
    return which, best


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``whole``, the vector in whole numbers: each component times ``scale``, rounded down.

    Vectors that are null, of another length, or hold a null or non-finite component are
    left out. Rows that repeat an id, or have none, all count. Other columns are left out.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    near = F.transform(x, lambda v: F.greatest(F.least(F.floor(v.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)))
    return vectors.filter((F.size(x) == dimensions) & finite).select("vec_id", near.alias("whole"))


def matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), np.int64).reshape(len(column), -1)


def chunks(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Parts of the batches with their vectors, nearest centroids and distances."""
    size = max(1, CELLS // max(centroids.shape))
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            part = batch.slice(start, size)
            vectors = matrix(part["whole"])
            yield part, vectors, *nearest_centroids(vectors, centroids)


def first_centroids(whole: DataFrame, clusters: int = CLUSTERS, seed: int = SEED) -> np.ndarray:
    """The vectors whose ids have the smallest digests; those without an id come last."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = whole.orderBy(digest.asc_nulls_last(), "whole").limit(clusters).collect()
    return np.array([r["whole"] for r in rows], np.int64)


def moved_centroids(whole: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the mean of its vectors, rounded down; one without vectors stays."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for _, vectors, which, _ in chunks(batches, centroids):
            for c in np.unique(which):
                mine = vectors[which == c]
                sums[c] += mine.sum(axis=0)
                counts[c] += len(mine)
        c, d = np.indices(sums.shape).reshape(2, -1)
        columns = (c, d, sums.ravel(), np.repeat(counts, sums.shape[1]))
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["c", "d", "total", "n"])

    parts = whole.select("whole").mapInArrow(add, "c long, d long, total long, n long").filter("n > 0")
    moved = centroids.copy()
    # As many rows as there are centroids and dimensions.
    for row in parts.groupBy("c", "d").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        moved[row["c"], row["d"]] = row["total"] // row["n"]
    return moved


def assign(whole: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster`` and the squared ``distance`` to its centroid."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, which, best in chunks(batches, centroids):
            yield pa.RecordBatch.from_arrays([part["vec_id"], pa.array(which, pa.int32()), pa.array(best)], ["vec_id", "cluster", "distance"])

    return whole.mapInArrow(find, f"vec_id {whole.schema['vec_id'].dataType.simpleString()}, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, scale: int = SCALE, seed: int = SEED) -> DataFrame:
    """One row per vector: ``vec_id``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256``.

    ``vectors`` has ``vec_id`` and ``embedding``; see :func:`whole_vectors` for those that
    count. Fewer vectors than ``clusters`` give as many centroids as there are vectors, and none an
    empty result. ``centroid_sha256`` is taken over the components of the cluster's last centroid, joined by
    commas. Inertias are sums of distances, over the cluster and over all; one beyond 64 bits gives the largest number.
    """
    spark, whole = vectors.sparkSession, whole_vectors(vectors, dimensions, scale)
    centroids = first_centroids(whole, clusters, seed)
    sums = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    if not len(centroids):
        return assign(whole, np.zeros((1, dimensions), np.int64)).join(spark.createDataFrame([], sums), "cluster")
    for _ in range(rounds):
        centroids = moved_centroids(whole, centroids)
    shared_folder(spark)
    assigned = assign(whole, centroids).checkpoint()
    found = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()
    each, largest = {r["cluster"]: int(r["inertia"]) for r in found}, np.iinfo(np.int64).max
    rows = [
        (c, min(own, largest), min(sum(each.values()), largest), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
        for c, own in each.items()
    ]
    # One row for each centroid.
    return assigned.join(F.broadcast(spark.createDataFrame([(int(c), int(a), int(b), d) for c, a, b, d in rows], sums)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
