"""Token archives: the token ids of a corpus in compressed binary files, in document order.

An archive is a folder with

* ``staged/``: token ids as encoded, cut into blocks of bounded size (Parquet),
* ``frequencies/``: how often each token occurs in the corpus, the coder's shared table,
* ``blocks/``: binary files of compressed blocks, one after another,
* ``index/``: one row for each block with its file, offset, documents and token counts.

Blocks decode independently of each other, so any task can read any part.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapwatch.llm.ans import LANES, STEPS, Coder, scaled_frequencies
from gapwatch.llm.files import locate, new_file
from gapwatch.llm.pieces import library_table

#: Tokens of a block: 16 segments, which the coder handles side by side.
BLOCK_TOKENS = 16 * LANES * STEPS
_STAGED = "part int, block int, doc_ids array<bigint>, counts array<bigint>, continued boolean, ids binary"
_INDEX = ("part int, block int, doc_ids array<bigint>, counts array<bigint>, continued boolean, "
          "file string, offset bigint, length bigint")


def _cut_blocks(docs: Iterator[tuple[int | None, np.ndarray]]) -> Iterator[tuple]:
    """Rows of document ids, counts, whether the first one began before, and token bytes."""
    ids: list = []
    found: list[np.ndarray] = []
    room, continued = BLOCK_TOKENS, False
    for doc_id, tokens in docs:
        at = 0
        while True:
            part = tokens[at:at + room]
            ids.append((doc_id, len(part)))
            found.append(part)
            room, at = room - len(part), at + len(part)
            if room:
                break
            yield [i for i, _ in ids], [n for _, n in ids], continued, np.concatenate(found).astype("<u4").tobytes()
            ids, found, room, continued = [], [], BLOCK_TOKENS, at < len(tokens)
            if not continued:
                break
    if ids:
        yield [i for i, _ in ids], [n for _, n in ids], continued, np.concatenate(found).astype("<u4").tobytes()


def _rows(rows: Iterator[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    """One record batch for each row, so that no more than a block is held."""
    types = {"int": pa.int32(), "bigint": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary(), "string": pa.string(),
             "array<bigint>": pa.list_(pa.int64())}
    fields = pa.schema([(name, types[kind]) for name, kind in (x.split(" ") for x in schema.split(", "))])
    for row in rows:
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, fields)], schema=fields)


def write_archive(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                  doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode whole texts, end each with ``end_id`` and write them in ascending ``doc_id`` order.

    Null and empty texts have only the end id; rows with equal ids are all kept.  ``folder``
    must be new and reachable for all executors.
    """
    spark = docs.sparkSession

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each() -> Iterator[tuple[int | None, np.ndarray]]:
            table = library_table(tokenizer_path)
            for batch in batches:
                for at in range(0, len(batch), 256):
                    some = batch.slice(at, 256)
                    flat, counts = table.tokens([t or "" for t in some.column(1).to_pylist()])
                    for row, tokens in zip(some.column(0).to_pylist(), np.split(flat, np.cumsum(counts)[:-1])):
                        yield row, np.append(tokens, np.uint32(end_id))

        part = TaskContext.get().partitionId()
        yield from _rows(((part, k, *block) for k, block in enumerate(_cut_blocks(each()))), _STAGED)

    ordered = docs.select(F.col(doc_id).cast("long"), text).repartitionByRange(doc_id).sortWithinPartitions(doc_id)
    ordered.mapInArrow(tokenize, _STAGED).write.option("compression", "zstd").parquet(f"{folder}/staged")
    staged = spark.read.schema(_STAGED).parquet(f"{folder}/staged")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                own = np.bincount(np.frombuffer(ids.as_py(), "<u4"), minlength=len(total))
                own[:len(total)] += total
                total = own
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    (staged.select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
     .coalesce(1).write.parquet(f"{folder}/frequencies"))
    freq = _frequencies(spark, folder)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, name, out, part, at = Coder(freq.value), "", None, None, 0
        try:
            for row in (row for batch in batches for row in batch.to_pylist()):
                if row["part"] != part:
                    if out:
                        out.close()
                    name, store, path = new_file(f"{folder}/blocks", f"{row['part']:06d}-{row['block']:06d}")
                    out, part, at = store.open_output_stream(path), row["part"], 0
                block = coder.encode(np.frombuffer(row.pop("ids"), "<u4"))
                out.write(block)
                yield from _rows(iter([(*row.values(), name, at, len(block))]), _INDEX)
                at += len(block)
        finally:
            if out:
                out.close()

    staged.mapInArrow(encode, _INDEX).write.parquet(f"{folder}/index")


def _frequencies(spark: SparkSession, folder: str) -> Broadcast:
    """The coder's table: a number for each token of the vocabulary at most."""
    rows = spark.read.parquet(f"{folder}/frequencies").collect()
    counts = np.zeros(max((r["id"] for r in rows), default=-1) + 1, np.int64)
    for r in rows:
        counts[r["id"]] = r["n"]
    return spark.sparkContext.broadcast(scaled_frequencies(counts))


def read_blocks(blocks: Iterator[dict], folder: str, coder: Coder) -> Iterator[tuple[dict, np.ndarray]]:
    """Index rows with the ids decoded from their blocks; ValueError if a checksum fails."""
    store, path = locate(f"{folder}/blocks")
    name, file = "", None
    try:
        for row in blocks:
            if row["file"] != name:
                if file:
                    file.close()
                name, file = row["file"], store.open_input_file(f"{path}/{row['file']}")
            file.seek(row["offset"])
            yield row, coder.decode(file.read(row["length"]))
    finally:
        if file:
            file.close()


def read_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Decode an archive into a row for each document: ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it in the archive; the checksum is
    that of its ids as little-endian 32-bit integers.  An empty archive gives no rows.
    """
    index = spark.read.schema(_INDEX).parquet(f"{folder}/index")
    freq = _frequencies(spark, folder)
    size = F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n)
    parts = index.groupBy("part").agg(F.sum(size).alias("size"))
    # One row for each file of the archive, so one task can number them.
    offsets = parts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("offset"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        part, before, last, out = None, 0, None, []
        for row, ids in read_blocks(rows, folder, Coder(freq.value)):
            if row["part"] != part:
                out += [last] if last else []
                part, before, last = row["part"], 0, None
            data, at = memoryview(ids.astype("<u4").tobytes()), 0
            for k, (doc_id, n) in enumerate(zip(row["doc_ids"], row["counts"])):
                own = data[4 * at:4 * (at + n)]
                if k == 0 and row["continued"]:
                    last = (*last[:3], last[3] + n, zlib.crc32(own, last[4]))
                else:
                    out += [last] if last else []
                    last = (part, doc_id, before, n, zlib.crc32(own))
                at, before = at + n, before + n
            yield _digests(out)
            out = []
        yield _digests([last] if last else [])

    files = max(1, parts.count())
    found = (index.repartitionByRange(files, "part").sortWithinPartitions("part", "block")
             .mapInArrow(digest, "part int, doc_id bigint, before bigint, n_tokens bigint, ids_crc32 bigint"))
    return found.join(offsets, "part").select(
        "doc_id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    names = ["part", "doc_id", "before", "n_tokens", "ids_crc32"]
    types = [pa.int32(), *[pa.int64()] * 4]
    columns = list(zip(*rows)) or [()] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
