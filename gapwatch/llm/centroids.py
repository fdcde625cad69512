"""Centroid clustering with Orchard's search for the nearest centroid.

Each centroid lists all others from near to far.  A vector starts at any centroid and walks
along its list; when it meets a closer one, it goes on with that one's list.  It stops where
the list leaves twice its present distance, since nothing beyond can be closer.

Vectors and centroids are whole numbers, so that sums, means and ties don't depend on how
Spark deals the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapwatch.session import fresh_dir

#: Vectors that walk side by side.
BATCH = 4096


def is_usable(vector: Column, size: int) -> Column:
    """Whether a vector has exactly ``size`` components, none null or infinite or not a number."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce((F.size(vector) == size) & ~F.exists(vector, odd), F.lit(False))


def neighbours(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each centroid's list of all centroids, near ones first, and their squared distances."""
    apart = ((centroids[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
    order = np.argsort(apart, axis=1, kind="stable")
    return order, np.take_along_axis(apart, order, axis=1)


def nearest(vectors: np.ndarray, centroids: np.ndarray, lists: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest centroid of each vector (ties: the smallest number), its squared distance,
    and how many distances were computed in all."""
    order, apart = lists
    rows = np.arange(len(vectors))
    own = np.zeros(len(vectors), np.int64)
    distance = ((vectors - centroids[0]) ** 2).sum(axis=1)
    visited = np.zeros((len(vectors), len(centroids)), bool)
    visited[:, 0] = True
    place, computed = np.zeros(len(vectors), np.int64), len(vectors)
    while len(rows):
        # Distances are squared, so twice as far is four times as much.
        rows = rows[(place[rows] < len(centroids))]
        rows = rows[apart[own[rows], place[rows]] <= 4 * distance[rows]]
        met = order[own[rows], place[rows]]
        place[rows] += 1
        new = ~visited[rows, met]
        some, met = rows[new], met[new]
        visited[some, met] = True
        far = ((vectors[some] - centroids[met]) ** 2).sum(axis=1)
        computed += len(some)
        closer = (far < distance[some]) | ((far == distance[some]) & (met < own[some]))
        some, met = some[closer], met[closer]
        own[some], distance[some], place[some] = met, far[closer], 0
    return own, distance, computed


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def seeds(vectors: DataFrame, k: int, seed: str) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest hashes with ``seed``, in that order."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.select(digest.alias("digest"), "vector").orderBy("digest").limit(k).collect()
    return np.array([r["vector"] for r in rows], np.int64)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: each is the mean of its vectors, rounded down."""
    lists = neighbours(centroids)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                own = _matrix(batch.column(0).slice(at, BATCH))
                cluster = nearest(own, centroids, lists)[0]
                np.add.at(total, cluster, own)
                counts += np.bincount(cluster, minlength=len(centroids))
        cluster, place = np.divmod(np.arange(total.size), centroids.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place), pa.array(total.ravel()), pa.array(counts[cluster])],
                                         ["cluster", "place", "total", "n"])

    parts = vectors.select("vector").mapInArrow(sums, "cluster bigint, place bigint, total bigint, n bigint")
    result = centroids.copy()
    for row in parts.groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").collect():
        result[row["cluster"], row["place"]] = row["total"] // row["n"]
    return result


def cluster(vectors: DataFrame, k: int, rounds: int, seed: str = "", vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """Cluster all vectors in ``rounds`` rounds from ``k`` of them, then assign them once more.

    ``vector`` has whole numbers, as many in every row, whose squared distances fit 64 bits.
    Returns ``vec_id``, ``cluster`` (from 0), ``distance`` (squared), ``cluster_inertia``,
    ``inertia`` (distances summed over the cluster and over all) and ``centroid_sha256``
    (of the final centroid's numbers, joined by commas).  A centroid that loses all vectors
    stays where it is; with fewer vectors than ``k`` each one is a seed.  Rows with equal ids
    are all kept.  No rows give none.

    The vectors are written once and read in every round; only ``k`` centroids pass through
    the driver.
    """
    spark, folder = vectors.sparkSession, fresh_dir(vectors.sparkSession, "clusters")
    vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<bigint>").alias("vector")).write.parquet(f"{folder}/vectors")
    vectors = spark.read.schema("vec_id bigint, vector array<bigint>").parquet(f"{folder}/vectors")
    centroids = seeds(vectors, k, seed)
    for _ in range(rounds if len(centroids) else 0):
        now = moved(vectors, centroids)
        if (now == centroids).all():  # further rounds would change nothing
            break
        centroids = now
    lists = neighbours(centroids) if len(centroids) else None

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                some = batch.slice(at, BATCH)
                own, distance, _ = nearest(_matrix(some.column(1)), centroids, lists)
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(own.astype(np.int32)), pa.array(distance)],
                                                 ["vec_id", "cluster", "distance"])

    vectors.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint").write.parquet(f"{folder}/assigned")
    assigned = spark.read.schema("vec_id bigint, cluster int, distance bigint").parquet(f"{folder}/assigned")
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = inertia.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy(F.lit(0))))  # k rows
    about = inertia.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
