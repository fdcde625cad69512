"""Groups of near-duplicate texts: an exact Jaccard join of word n-grams.

A text's set has its different runs of five words.  Under any fixed order of all runs, two
sets that are similar enough share some of their first runs.  Several orders are used, and
only texts that pass every one are compared in full:

1. by hash, over all texts: most have no first runs in common with another and end here;
2. rarest first, among the texts left: runs in common join them to families;
3. by local rarity and two more hashes, within blocks of a family, where pairs are verified.

Equal sets count once, and no list of all pairs is ever made: blocks return only links that
join groups which were apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwatch.llm.components import components
from gapwatch.session import fresh_dir, small_side

WORDS, PERCENT = 5, 80
#: Texts of a block; a larger family is compared block by block, in separate tasks.
BLOCK = 1024
_CHUNK = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256).astype(np.uint64)
_FACTORS = np.random.default_rng(12).integers(1, 1 << 63, 8).astype(np.uint64) | np.uint64(1)


def mix(h: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scrambles 64-bit numbers one to one."""
    h = h ^ np.uint64(salt)
    h = (h ^ h >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ h >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return h ^ h >> np.uint64(31)


_POWERS = np.multiply.accumulate(np.full(_CHUNK + 1, _ODD))
_INVERSE = np.multiply.accumulate(np.full(_CHUNK + 1, np.uint64(pow(int(_ODD), -1, 1 << 64))))


def word_hashes(text: str) -> np.ndarray:
    """A hash of each word, words being parted by ASCII white space and A-Z being a-z."""
    data, found, at = text.encode("utf-8", "replace").lower(), [], 0
    while at < len(data):
        part = np.frombuffer(data, np.uint8, min(_CHUNK, len(data) - at), at)
        space = _SPACE[part]
        if at + len(part) < len(data):
            gaps = np.flatnonzero(space)
            if len(gaps):
                part, space = part[:gaps[-1] + 1], space[:gaps[-1] + 1]
            else:  # a word longer than the chunk is hashed by itself
                end = next((i for i in range(at + _CHUNK, len(data)) if _SPACE[data[i]]), len(data))
                long = np.frombuffer(data, np.uint8, end - at, at)
                pieces = [_BYTES[long[i:i + _CHUNK]] * _POWERS[:len(long[i:i + _CHUNK])] for i in range(0, len(long), _CHUNK)]
                total = np.zeros(1, np.uint64)
                for piece in pieces:
                    total = mix(total + piece.sum(dtype=np.uint64))
                found.append(total)
                at = end
                continue
        edge = np.diff(np.concatenate([[True], space, [True]]).astype(np.int8))
        starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[part] * _POWERS[:len(part)], dtype=np.uint64)])
        found.append(mix((sums[ends] - sums[starts]) * _INVERSE[starts]))
        at += len(part)
    return np.concatenate([np.zeros(0, np.uint64), *found])


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted different hashes of all runs of ``words`` words; of the whole text if it has fewer."""
    hashes = word_hashes(text or "")
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    runs = np.zeros(len(hashes) - width + 1, np.uint64)
    for i in range(width):
        runs += hashes[i:len(hashes) - width + 1 + i] * _FACTORS[i % 8]
    return np.unique(mix(runs, width))


def least_common(n, percent: int = PERCENT):
    """Runs that a set of ``n`` at least shares with any set that is similar enough."""
    return -(-n * percent // 100)


def _first(n, percent: int):
    """How many first runs go in, and how many of them two similar sets share at least."""
    shared = np.maximum(1, n // 20)
    return n - least_common(n, percent) + shared, np.maximum(1, least_common(n, percent) // 20)


def _summaries(words: int, percent: int):
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                some = batch.slice(at, 512)
                sets = [shingles(t, words) for t in some.column(1).to_pylist()]
                first = [s[:int(_first(len(s), percent)[0])].view(np.int64) if len(s) else s.view(np.int64) for s in sets]
                key = lambda salt: pa.array(np.array([mix(s, salt).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64))
                offsets = np.cumsum([0, *map(len, first)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array([len(s) for s in sets], pa.int64()), key(1), key(2),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(first)))],
                    ["doc_id", "n", "key", "key2", "first"])

    return summarize


def _full_sets(words: int):
    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                some = batch.slice(at, 512)
                sets = [shingles(t, words).view(np.int64) for t in some.column(1).to_pylist()]
                offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(sets)))], ["id", "runs"])

    return full


def _prefix_sharers(order: np.ndarray, tokens: np.ndarray, starts: np.ndarray, sizes: np.ndarray, percent: int):
    """For a text's number, which texts share first runs with it when runs go by ``order``."""
    docs = np.repeat(np.arange(len(sizes)), sizes)
    by = np.lexsort((order[tokens], docs))
    place = np.arange(len(tokens)) - np.repeat(starts, sizes)
    first = place < np.repeat(sizes - least_common(sizes, percent) + 1, sizes)
    own_docs, own_tokens = docs[first], tokens[by][first]
    listed = np.argsort(own_tokens, kind="stable")
    ends = np.searchsorted(own_tokens[listed], np.arange(len(order) + 1))
    texts, begins = own_docs[listed], np.searchsorted(own_docs, np.arange(len(sizes) + 1))

    def sharers(x: int) -> np.ndarray:
        found = np.zeros(len(sizes), bool)
        for token in own_tokens[begins[x]:begins[x + 1]]:
            found[texts[ends[token]:ends[token + 1]]] = True
        return found

    return sharers


def link_block(ids: np.ndarray, sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that join all texts of a block which are connected by similar pairs.

    A pair is verified only if it shares first runs under each of three orders and isn't
    connected yet.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    starts = np.cumsum(sizes) - sizes
    _, tokens, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    hashes = mix(np.arange(len(counts)).astype(np.uint64), 5)
    rare = np.argsort(np.lexsort((hashes, counts)))
    orders = [rare, np.argsort(np.argsort(hashes)), np.argsort(np.argsort(mix(hashes, 9)))]
    filters = [_prefix_sharers(order, tokens, starts, sizes, percent) for order in orders]
    group, links, held = np.arange(len(sets)), [], np.zeros(len(counts), bool)
    for x in range(len(sets)):
        able = (group != group[x]) & (np.minimum(sizes, sizes[x]) * 100 >= np.maximum(sizes, sizes[x]) * percent)
        able[:x] = False
        for sharers in filters:
            if not able.any():
                break
            able &= sharers(x)
        others = np.flatnonzero(able)
        if not len(others):
            continue
        held[tokens[starts[x]:starts[x] + sizes[x]]] = True
        before = np.cumsum(sizes[others]) - sizes[others]
        places = np.arange(int(sizes[others].sum())) + np.repeat(starts[others] - before, sizes[others])
        common = np.add.reduceat(held[tokens[places]].astype(np.int64), before)
        held[tokens[starts[x]:starts[x] + sizes[x]]] = False
        for y in others[100 * common >= percent * (sizes[others] + sizes[x] - common)]:
            if group[y] != group[x]:
                links.append((int(ids[x]), int(ids[y])))
                group[group == group[y]] = group[x]
    return links


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For every document its id, ``n_shingles`` and ``component_id``.

    Two texts are linked when their sets share ``percent`` of all runs in either.  A
    component's id is the smallest document id that links lead to.  Null texts and texts
    without words have no runs and stand alone.  Ids must be unique and not null.
    """
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    docs.mapInArrow(_summaries(words, percent), "doc_id bigint, n bigint, key bigint, key2 bigint, first array<bigint>").write.parquet(f"{folder}/summaries")
    summaries = spark.read.parquet(f"{folder}/summaries")
    some = summaries.where("n > 0")
    classes = some.groupBy("key", "key2", "n").agg(F.min("doc_id").alias("id"))

    # Order 1, by hash: a text stays if enough of its first runs are first runs of another set.
    runs = some.select("key", F.explode("first").alias("run"))
    shared = runs.groupBy("run").agg(F.min("key").alias("least"), F.max("key").alias("most")).where("least < most").select("run")
    need = F.greatest(F.lit(1), F.floor(F.ceil(F.col("n") * percent / 100) / 20))
    (some.select("doc_id", "n", F.explode("first").alias("run")).join(shared, "run")
     .groupBy("doc_id", "n").count().where(F.col("count") >= need).select("doc_id").write.parquet(f"{folder}/able"))
    able = spark.read.parquet(f"{folder}/able").join(classes.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    (docs.join(small_side(able, 2_000_000), "doc_id", "left_semi").mapInArrow(_full_sets(words), "id bigint, runs array<bigint>")
     .write.parquet(f"{folder}/sets"))
    sets = spark.read.parquet(f"{folder}/sets")

    # Order 2, rarest first: texts that share a first run belong to one family.
    each = sets.select("id", F.size("runs").alias("n"), F.explode("runs").alias("run"))
    counts = each.groupBy("run").count().where("count > 1")
    common = each.join(counts, "run").groupBy("id", "n").agg(F.sort_array(F.collect_list(F.struct("count", "run"))).alias("runs"))
    # Runs that no other text has come first, and only count.
    first = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - (F.col("n") - F.size("runs"))
    (common.where(first > 0).select("id", F.explode(F.slice("runs", F.lit(1), first.cast("int"))).alias("run"))
     .select("id", "run.run").write.parquet(f"{folder}/firsts"))
    firsts = spark.read.parquet(f"{folder}/firsts")
    heads = firsts.groupBy("run").agg(F.min("id").alias("head"), F.max("id").alias("last")).where("head < last").select("run", "head")
    families = components(firsts.join(heads, "run").select(F.col("id").alias("a"), F.col("head").alias("b")))

    links = _links(sets.join(families.withColumnRenamed("node", "id"), "id"), percent)
    links.write.parquet(f"{folder}/links")
    groups = components(spark.read.schema("a bigint, b bigint").parquet(f"{folder}/links"))
    named = classes.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "key", "key2", "n", F.coalesce("component", "id").alias("component_id"))
    return summaries.drop("first").join(named, ["key", "key2", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def _links(members: DataFrame, percent: int) -> DataFrame:
    """Links within families: small families share tasks, blocks of large ones meet in pairs."""
    sizes = members.groupBy("component").agg(F.count("*").alias("size"))
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    placed = members.join(sizes, "component").select(
        "id", "runs", "component", blocks.alias("blocks"), F.pmod(F.xxhash64("id"), blocks).cast("int").alias("own"))
    pair = lambda i: F.struct(F.least(i, "own").alias("one"), F.greatest(i, "own").alias("two"))
    met = placed.select("id", "runs", "component", F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), pair)).alias("met"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sets, last = [], [], None

        def done() -> pa.RecordBatch:
            found = link_block(np.array(ids), sets, percent) if len(ids) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([a for a, _ in found], pa.int64()), pa.array([b for _, b in found], pa.int64())], ["a", "b"])

        for batch in batches:
            for *key, doc_id, runs in zip(*(c.to_pylist() for c in batch.columns[:4]), batch.column(4)):
                if key != last:
                    yield done()
                    ids, sets, last = [], [], key
                ids.append(doc_id)
                sets.append(runs.values.to_numpy().view(np.uint64))
        yield done()

    keys = ["component", "one", "two"]
    return (met.select("component", "met.one", "met.two", "id", "runs").repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(link, "a bigint, b bigint"))
