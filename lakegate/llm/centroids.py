"""Clustering vectors around centroids with exact whole-number arithmetic.

A table of pivots saves most of the work: each vector's distance to a few fixed
points is worked out once and stored beside it.  By the triangle inequality a
centroid is at least as far from a vector as their distances to any pivot
differ.  In each round a vector is compared with the centroid of the smallest
such bound, and then only with those whose bound is not above that distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakegate.llm.stored import corpus, stored

#: Whole numbers that a component of 1 is turned into, and the greatest size of
#: one, at which squared distances of 64 components still fit 64 bits.
UNIT, GREATEST = 256, 1 << 27
PIVOTS = 8
#: Vectors compared with all centroids at once.
BLOCK = 1024


def whole_vectors(vectors: DataFrame, size: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id`` and ``vector``, the components as whole 256ths, rounded down.

    Vectors of another size and those with a null or non-finite component are
    left out.  Components beyond 2**19 count as 2**19.
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    whole = F.transform(vector, lambda x: F.greatest(F.lit(-GREATEST), F.least(
        F.lit(GREATEST), F.floor(F.greatest(F.lit(-1e9), F.least(F.lit(1e9), x.cast("double"))) * UNIT))).cast("int"))
    return (vectors.where((F.size(vector) == size) & finite)
            .select(F.col(id_col).cast("long").alias("id"), whole.alias("vector")))


def first_centroids(vectors: DataFrame, k: int, seed: str) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest hashes, in that order (equal
    ids: by their components); fewer if there are no more."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    rows = vectors.select("vector", order.alias("hash")).orderBy("hash", "vector").limit(k).collect()
    return np.array([r.vector for r in rows], np.int64)


def spread_out(points: np.ndarray, n: int) -> np.ndarray:
    """``n`` of some points, each as far as possible from those chosen before."""
    chosen = [0]
    nearest = squared(points, points[:1])[:, 0]
    while len(chosen) < min(n, len(points)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, squared(points, points[chosen[-1:]])[:, 0])
    return points[chosen]


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distance of every row of ``a`` to every row of ``b``."""
    return np.stack([np.square(a - row).sum(axis=1) for row in b], axis=1)


def matrix(column: pa.Array, kind: type) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(kind)
    return flat.reshape(len(column), -1)


def add_pivots(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add ``far``, each vector's distance to every pivot."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = np.sqrt(squared(matrix(batch.column("vector"), np.int64), pivots))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.FixedSizeListArray.from_arrays(pa.array(far.reshape(-1)), len(pivots))
                 .cast(pa.list_(pa.float64()))], ["id", "vector", "far"])

    return vectors.mapInArrow(measured, "id long, vector array<int>, far array<double>")


def nearest(vectors: np.ndarray, far: np.ndarray, centroids: np.ndarray,
            centroid_far: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Each vector's nearest centroid (the first of equally near ones), their
    squared distance, and how many distances that took."""
    least = np.zeros((len(vectors), len(centroids)))
    for p in range(far.shape[1]):
        np.maximum(least, np.abs(far[:, p:p + 1] - centroid_far[:, p]), out=least)
    # Roots are rounded; this much slack keeps every bound below the true distance.
    least -= 1e-12 * (far.max(axis=1, keepdims=True) + centroid_far.max(axis=1)) + 1e-9
    guess = least.argmin(axis=1)
    distance = np.square(vectors - centroids[guess]).sum(axis=1)
    near = least <= np.sqrt(distance)[:, None] * (1 + 1e-12)
    near[np.arange(len(vectors)), guess] = False
    row, centroid = np.nonzero(near)
    exact = np.full(least.shape, np.iinfo(np.int64).max)
    exact[np.arange(len(vectors)), guess] = distance
    exact[row, centroid] = np.square(vectors[row] - centroids[centroid]).sum(axis=1)
    best = exact.argmin(axis=1)
    return best, exact[np.arange(len(vectors)), best], len(vectors) + len(row)


def assigned(batch: pa.RecordBatch, centroids: np.ndarray,
             centroid_far: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """The rows of a batch in blocks: first row, vectors, clusters, distances."""
    vectors, far = matrix(batch.column("vector"), np.int64), matrix(batch.column("far"), np.float64)
    for lo in range(0, len(vectors), BLOCK):
        block = vectors[lo:lo + BLOCK]
        yield lo, block, *nearest(block, far[lo:lo + BLOCK], centroids, centroid_far)[:2]


def moved(vectors: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the mean of the vectors nearest to it, rounded
    down; one without vectors stays.  Every task sends one row per cluster and
    component at most."""
    centroid_far = np.sqrt(squared(centroids, pivots))
    k, size = centroids.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((k, size), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            for _, block, cluster, _ in assigned(batch, centroids, centroid_far):
                order = np.argsort(cluster, kind="stable")
                found, first, n = np.unique(cluster[order], return_index=True, return_counts=True)
                total[found] += np.add.reduceat(block[order], first)
                count[found] += n
        cluster, component = np.nonzero(np.broadcast_to(count[:, None] > 0, total.shape))
        yield pa.RecordBatch.from_pydict({"cluster": cluster, "component": component,
                                          "total": total[cluster, component], "n": count[cluster]})

    rows = (vectors.mapInArrow(summed, "cluster long, component long, total long, n long")
            .groupBy("cluster", "component")
            .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).collect())
    centroids = centroids.copy()
    for r in rows:
        centroids[r.cluster, r.component] = int(r.total) // r.n
    return centroids


def cluster_vectors(vectors: DataFrame, k: int, rounds: int, size: int, seed: str = "",
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id``, ``cluster`` and squared ``distance`` of every vector of ``size``
    finite components, after ``rounds`` rounds around ``k`` centroids, with the
    cluster's ``centroid``; distances are in 256ths of a component.

    Ties go to the smaller cluster number.  Rows that share an id, null
    included, are separate vectors.  With fewer than ``k`` vectors each starts a
    cluster; without any the result is empty.  Other columns are dropped.
    """
    schema = "id long, cluster int, distance long"
    vectors = whole_vectors(vectors, size, id_col, vector_col)
    centroids = first_centroids(vectors, k, seed)
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], f"{schema}, centroid array<int>")
    pivots = spread_out(centroids, PIVOTS)
    table = stored(add_pivots(vectors, pivots), "pivot-distances")
    for _ in range(rounds):
        centroids = moved(table, centroids, pivots)
    centroid_far = np.sqrt(squared(centroids, pivots))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, block, cluster, distance in assigned(batch, centroids, centroid_far):
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(lo, len(block)), pa.array(cluster, pa.int32()),
                                                  pa.array(distance)], ["id", "cluster", "distance"])

    known = vectors.sparkSession.createDataFrame(list(enumerate(centroids.tolist())), "cluster int, centroid array<int>")
    return table.mapInArrow(placed, schema).join(F.broadcast(known), "cluster").select("id", "cluster", "distance", "centroid")


def cluster_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings in 40 clusters, with how closely each cluster and all of
    them together hold their vectors (null if beyond 64 bits)."""
    found = stored(cluster_vectors(corpus(spark, root, "embeddings"), k=40, rounds=5, size=64, seed="2"), "clusters")
    each = found.groupBy("cluster", "centroid").agg(F.try_sum("distance").alias("cluster_inertia"))
    total = F.try_sum("cluster_inertia").over(Window.partitionBy())  # over a row per cluster
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    clusters = each.select("cluster", "cluster_inertia", total.alias("inertia"), digest.alias("centroid_sha256"))
    return (found.join(F.broadcast(clusters), "cluster")
            .select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
