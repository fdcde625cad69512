"""Ranked lexical search over an inverted index: Block-Max MaxScore.

A query's posting lists have bounds on what they can add to a score.  Lists that can't bring
a text among the best even together aren't essential: candidates come from the others alone.
What non-essential lists could add to a candidate is known from the maxima of their blocks,
so most candidates fall before any of those blocks is unpacked.  Every task keeps the best
texts of each query over all its shards, and these are merged in the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapwatch.llm.decontamination import words_of
from gapwatch.llm.lexical_index import BLOCK, HEAD, unpack
from gapwatch.session import small_side

#: Different terms of the queries that are searched together; more queries go in several groups.
GROUP_TERMS = 1 << 16


class Postings:
    """A term's list in a shard: bounds of its blocks, and the postings of those asked for."""

    def __init__(self, heads: bytes, data: bytes, lengths: np.ndarray, gain):
        self.heads, self.data = np.frombuffer(heads, HEAD), np.frombuffer(data, np.uint8)
        self.gain, self.norms = gain, lengths
        self.bounds = gain(self.heads["most"].astype(np.int64), self.heads["least"].astype(np.int64))
        self.bound = int(self.bounds.max())
        self.whole: tuple[np.ndarray, np.ndarray] | None = None

    def block_of(self, texts: np.ndarray) -> np.ndarray:
        """The block in which each text would be; -1 before the first."""
        return np.searchsorted(self.heads["first"], texts, "right") - 1

    def read(self, blocks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Texts, and what the term adds to each, of the given blocks or of all."""
        if self.whole is not None:
            return self.whole
        every = blocks is None or 2 * len(blocks) > len(self.heads)
        if every:
            blocks, data = np.arange(len(self.heads)), self.data
        else:
            ends = np.append(self.heads["at"][1:], len(self.data))
            data = np.concatenate([self.data[self.heads["at"][b]:ends[b]] for b in blocks])
        numbers = unpack(data)
        gaps, counts = numbers[::2], numbers[1::2]
        new = np.arange(len(blocks)) * BLOCK  # only a list's last block is shorter than the others
        far = np.cumsum(gaps)
        texts = far + np.repeat(self.heads["first"][blocks] - far[new], np.diff(new, append=len(gaps)))
        found = texts, self.gain(counts, self.norms[texts])
        if every:
            self.whole = found
        return found


class Best:
    """The best texts of each query so far; equal scores go to smaller ids."""

    def __init__(self, k: int):
        self.k = k
        self.held: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def least(self, query: int) -> int:
        """The score that a text needs to get in."""
        scores = self.held[query][1] if query in self.held else ()
        return int(scores[-1]) if len(scores) == self.k else 1

    def add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        if query in self.held:
            ids, scores = np.concatenate([self.held[query][0], ids]), np.concatenate([self.held[query][1], scores])
        order = np.lexsort((ids, -scores))[:self.k]
        self.held[query] = ids[order], scores[order]


def search_shard(best: Best, query: int, lists: list[tuple[int, Postings]], ids: np.ndarray) -> int:
    """Take a shard's best texts for a query in; returns how many blocks stayed packed.

    ``lists`` has a weight for each posting list.
    """
    least = best.least(query)
    lists = sorted(lists, key=lambda x: x[0] * x[1].bound)
    reach = np.cumsum([weight * own.bound for weight, own in lists])
    if not len(reach) or reach[-1] < least:
        return sum(len(own.heads) for _, own in lists)
    essential = int(np.searchsorted(reach, least))
    scores = np.zeros(len(ids), np.int64)
    for weight, own in lists[essential:]:
        texts, gains = own.read()
        scores[texts] += weight * gains
    able, packed = np.flatnonzero(scores), 0
    others = lists[:essential][::-1]
    blocks = [own.block_of(able) for _, own in others]
    more = [np.where(at >= 0, weight * own.bounds[at], 0) for (weight, own), at in zip(others, blocks)]
    rest = sum(more, np.zeros(len(able), np.int64))
    for i, (weight, own) in enumerate(others):
        keep = scores[able] + rest >= least
        able, rest = able[keep], rest[keep]
        blocks[i:], more[i:] = [b[keep] for b in blocks[i:]], [m[keep] for m in more[i:]]
        needed = np.unique(blocks[i][blocks[i] >= 0])
        packed += len(own.heads) - len(needed)
        if len(needed):
            texts, gains = own.read(needed)
            scores[texts] += weight * gains
        rest = rest - more[i]
    able = able[scores[able] >= least]
    best.add(query, ids[able], scores[able])
    return packed


def search(index: DataFrame, queries: DataFrame, k: int, query_id: str = "item_id", text: str = "text") -> DataFrame:
    """The ``k`` best texts of an index for each query: the query's id, ``rank``, ``doc_id``, ``score``.

    A term's weight is ``floor(1000 ln((2N+2)/(2df+1)))`` for ``df`` of ``N`` texts.  It adds
    its weight times ``10^9 tf / (1000 tf + 12 m)``, where ``m`` is 75 and 25 times the text's
    length over the mean length, all in whole numbers.  A query's repeated terms count as
    often.  Texts need a score above 0; equal ones rank by id, smaller first.

    Queries that are equal in id and text are one.  A null or empty one finds nothing.
    """
    texts = index.where(F.col("term") == F.lit(b""))
    n, total = (int(x or 0) for x in texts.agg(F.sum("texts"), F.sum("occurrences")).first())
    queries = queries.select(F.col(query_id).alias("_id"), F.col(text).alias("_text")).distinct()
    queries = queries.withColumn("query", F.xxhash64("_id", "_text"))
    asked = queries.select("query", F.explode(words_of(F.col("_text"))).alias("word")).groupBy("query", "word").agg(F.count("*").alias("times"))
    asked = asked.select("query", F.col("word").cast("binary").alias("term"), "times")
    groups = (asked.count() // GROUP_TERMS) + 1
    asked = asked.withColumn("part", F.pmod("query", F.lit(groups)).cast("int"))

    found = index.join(small_side(asked.select("term").distinct()), "term", "left_semi")
    weight = F.floor(1000 * F.log((2 * F.lit(n) + 2).cast("double") / (2 * F.sum("texts") + 1))).cast("long")
    weights = found.groupBy("term").agg(weight.alias("weight")).where("weight > 0")
    wanted = asked.join(weights, "term").groupBy("part", "term").agg(
        F.collect_list("query").alias("queries"), F.collect_list(F.col("times") * F.col("weight")).alias("weights"))
    lists = index.join(small_side(wanted), "term").select("shard", "part", "term", "heads", "postings", "queries", "weights")
    none = F.array().cast("array<bigint>")
    headers = texts.select("shard", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"), "term", "heads", "postings",
                           none.alias("queries"), none.alias("weights"))

    def gain_of(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return 1_000_000_000 * counts // (1000 * counts + 12 * (75 + 25 * lengths * n // total))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, ids, lengths = Best(k), np.zeros(0, np.int64), np.zeros(0, np.int64)
        held: dict[int, list[tuple[int, Postings]]] = {}

        def finish() -> None:
            for query, lists in held.items():
                search_shard(best, query, lists, ids)
            held.clear()

        for batch in batches:
            for _, _, term, heads, data, own, weights in zip(*(c.to_pylist() for c in batch.columns)):
                if term:
                    postings = Postings(heads, data, lengths, gain_of)
                    for query, weight in zip(own, weights):
                        held.setdefault(query, []).append((weight, postings))
                else:  # the next shard begins
                    finish()
                    ids, lengths = np.frombuffer(data, "<i8"), np.frombuffer(heads, "<i8")
        finish()
        for query, (ids, scores) in best.held.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), query)), pa.array(ids), pa.array(scores)], ["query", "doc_id", "score"])

    keys = ["shard", "part"]
    heaps = (lists.unionByName(headers).repartition(*keys).sortWithinPartitions(*keys, "term")
             .mapInArrow(run, "query bigint, doc_id bigint, score bigint"))
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    ranked = heaps.withColumn("rank", place).where(F.col("rank") <= k)
    return ranked.join(queries.select("query", "_id"), "query").select(F.col("_id").alias(query_id), "rank", "doc_id", "score")
