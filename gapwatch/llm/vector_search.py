"""Exact top-k search by inner product, through vector approximations.

Besides its exact form, each vector has an approximation: the number of a coarse cell for
every component.  A search scans the approximations for bounds on the scores, then reads
exact vectors from the best bound down, and stops when no vector left can reach the kth
score.  Its results are those of a full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Cells of each component; vectors of a block of the base, and queries held against it at a time.
CELLS, BASE_BLOCK, QUERY_BLOCK = 64, 8192, 256
#: Components of the queries that a pass over the base takes along.
PASS_NUMBERS = 8 << 20


def is_complete(vector: Column) -> Column:
    """Whether a vector is there and has only finite components."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & ~F.exists(vector, odd)


def cell_limits(base: np.ndarray) -> np.ndarray:
    """Limits of :data:`CELLS` cells, a row for each component, with about as many vectors in each."""
    return np.sort(base, axis=0)[np.linspace(0, len(base) - 1, CELLS + 1).astype(int)].T


def cells_of(base: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """The approximations: each component's cell."""
    found = [np.searchsorted(own, column, "right") - 1 for own, column in zip(limits, base.T)]
    return np.clip(np.stack(found, axis=1), 0, CELLS - 1).astype(np.uint8)


def upper_bounds(queries: np.ndarray, limits: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """The highest score that each query can have with a vector of the given cells."""
    dims = np.arange(len(limits))
    low, high = limits[dims, cells].astype(float), limits[dims, cells + 1].astype(float)
    return np.maximum(queries, 0.0) @ high.T + np.minimum(queries, 0.0) @ low.T


class Best:
    """The highest scores of each query so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.query_ids, self.vectors, self.k = ids, vectors, k
        self.ids: list[np.ndarray] = [np.zeros(0, np.int64)] * len(ids)
        self.scores: list[np.ndarray] = [np.zeros(0, np.int64)] * len(ids)

    def read(self, q: int, ids: np.ndarray, base: np.ndarray) -> None:
        """Take in exact vectors for query ``q``; equal scores go to smaller ids."""
        other = ids != self.query_ids[q]
        ids = np.concatenate([self.ids[q], ids[other]])
        scores = np.concatenate([self.scores[q], base[other] @ self.vectors[q]])
        order = np.lexsort((ids, -scores))[:self.k]
        self.ids[q], self.scores[q] = ids[order], scores[order]

    def search(self, ids: np.ndarray, base: np.ndarray) -> None:
        """Hold all queries against a block of the base."""
        limits = cell_limits(base)
        cells = cells_of(base, limits)
        for at in range(0, len(self.query_ids), QUERY_BLOCK):
            upper = upper_bounds(self.vectors[at:at + QUERY_BLOCK], limits, cells)
            for q, bound in enumerate(upper, at):
                least = self.scores[q][-1] if len(self.scores[q]) == self.k else -np.inf
                able = np.flatnonzero(bound >= least)
                read = 4 * self.k
                while len(able):
                    if len(able) > read:  # the vectors with the highest bounds come first
                        split = np.argpartition(-bound[able], read)
                        now, able = able[split[:read]], able[split[read:]]
                    else:
                        now, able = able, able[:0]
                    self.read(q, ids[now], base[now])
                    if len(self.scores[q]) == self.k:
                        able = able[bound[able] >= self.scores[q][-1]]
                    read *= 2


def _rows(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of a batch, one pair for each length that its vectors have."""
    ids, lists = batch.column(0).to_numpy(), batch.column(1)
    sizes, flat = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes):
        own = sizes == size
        yield ids[own], flat[starts[own][:, None] + np.arange(size)]


def nearest(base: DataFrame, queries: DataFrame, k: int, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The ``k`` highest inner products of each query with all rows of ``base`` but its own id.

    Vectors are arrays of whole numbers.  Returns query_id, rank (from 1), vec_id and score;
    equal scores go to smaller ids, and a base of fewer rows than ``k`` gives all.  Rows with
    a null id, vector or component take no part, and only vectors of equal length meet.

    Queries go to the tasks in groups of bounded size, with a pass over the base for each
    group.  A task holds a block of the base and sends on ``k`` rows a query.
    """
    columns = [F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<bigint>").alias("vector")]
    complete = F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    base, queries = base.select(*columns).where(complete), queries.select(*columns).where(complete)

    def one_pass(asked: dict[int, tuple[np.ndarray, np.ndarray]]) -> DataFrame:
        sent = base.sparkSession.sparkContext.broadcast(asked)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = {size: Best(*own, k) for size, own in sent.value.items()}
            for batch in batches:
                for at in range(0, len(batch), BASE_BLOCK):
                    for ids, vectors in _rows(batch.slice(at, BASE_BLOCK)):
                        if vectors.shape[1] in best:
                            best[vectors.shape[1]].search(ids, vectors)
            for found in best.values():
                counts = [len(i) for i in found.ids]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(found.query_ids, counts)), pa.array(np.concatenate(found.ids)),
                     pa.array(np.concatenate(found.scores))], ["query_id", "vec_id", "score"])

        return base.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")

    found = base.sparkSession.createDataFrame([], "query_id bigint, vec_id bigint, score bigint")
    group: dict[int, list[tuple[int, list[int]]]] = {}
    room = PASS_NUMBERS
    packed = lambda: {size: (np.array([r[0] for r in own]), np.array([r[1] for r in own], np.int64).reshape(len(own), size))
                      for size, own in group.items()}
    for row in queries.toLocalIterator():
        group.setdefault(len(row["vector"]), []).append(tuple(row))
        room -= len(row["vector"]) + 1
        if room <= 0:
            found = found.union(one_pass(packed()))
            group, room = {}, PASS_NUMBERS
    if group:
        found = found.union(one_pass(packed()))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
