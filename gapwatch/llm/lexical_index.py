"""An inverted index of whole texts, in shards that are searched apart from each other.

A shard holds a bounded part of the corpus.  Its texts are numbered from the shortest to the
longest, so that the texts of a posting block are about equally long and the block's bound on
scores is close.  Postings are blocks of variable-length numbers: the distance to the next
text and the term's occurrences there.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts and bytes of text that close a shard, and postings of a block.
SHARD_TEXTS, SHARD_BYTES, BLOCK = 1 << 14, 1 << 24, 128
_CHUNK = 1 << 20
#: A-Z in lower case; every other ASCII character that is no letter or digit parts terms.
_FOLDED = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))
#: A row for each term of a shard.  The row without a term lists the shard's texts instead:
#: their lengths in terms (``heads``) and ids (``postings``).
INDEX = "shard bigint, term binary, texts bigint, occurrences bigint, heads binary, postings binary"
#: What is known of a posting block without reading it.
HEAD = np.dtype([("first", "<i4"), ("at", "<i4"), ("most", "<i4"), ("least", "<i4")])


def terms_of(text: str) -> Iterator[list[bytes]]:
    """The terms of a text, in lists of bounded size; a term longer than a chunk stays whole."""
    data, at = text.encode("utf-8", "replace").translate(_FOLDED), 0
    while at < len(data):
        end = len(data)
        if end - at > _CHUNK:
            end = data.rfind(b" ", at + 1, at + _CHUNK)
            end = end if end > 0 else data.find(b" ", at + _CHUNK)
            end = end if end > 0 else len(data)
        yield data[at:end].split()
        at = end


def pack(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers as bytes of seven bits, the last one of each below 128, and where each begins."""
    sizes = 1 + sum((numbers >= 1 << bits).astype(np.int64) for bits in (7, 14, 21, 28))
    starts = np.cumsum(sizes) - sizes
    data = np.zeros(int(sizes.sum()), np.uint8)
    for k in range(5):
        some = np.flatnonzero(sizes > k)
        data[starts[some] + k] = (numbers[some] >> 7 * k & 127) | np.where(sizes[some] > k + 1, 128, 0)
    return data, starts


def unpack(data: np.ndarray) -> np.ndarray:
    """The numbers of packed bytes."""
    ends = np.flatnonzero(data < 128)
    starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    numbers = (data[starts] & 127).astype(np.int64)
    for k in range(1, 5):
        some = np.flatnonzero(ends - starts >= k)
        if not len(some):
            break
        numbers[some] |= (data[starts[some] + k] & 127).astype(np.int64) << 7 * k
    return numbers


class Shard:
    """Texts of a shard that is being built."""

    def __init__(self):
        self.codes: dict[bytes, int] = defaultdict(itertools.count().__next__)
        self.ids: list[int] = []
        self.n_bytes = 0
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.pending: list[np.ndarray] = []
        self.waiting = 0

    def add(self, doc_id: int, text: str) -> None:
        """Take in a text; one without terms leaves no trace."""
        there = False
        for terms in terms_of(text):
            if terms:
                codes = np.fromiter(map(self.codes.__getitem__, terms), np.int64, len(terms))
                self.pending.append(codes << 20 | len(self.ids))
                self.waiting, there = self.waiting + len(terms), True
                if self.waiting > _CHUNK:
                    self._count()
        if there:
            self.ids.append(doc_id)
            self.n_bytes += len(text)

    def _count(self) -> None:
        if self.pending:
            self.parts.append(np.unique(np.concatenate(self.pending), return_counts=True))
            self.pending, self.waiting = [], 0

    def full(self) -> bool:
        return len(self.ids) >= SHARD_TEXTS or self.n_bytes >= SHARD_BYTES

    def rows(self, shard: int) -> Iterator[pa.RecordBatch]:
        """The shard's rows of the index."""
        self._count()
        if not self.ids:
            return
        keys = np.concatenate([k for k, _ in self.parts])
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], np.concatenate([c for _, c in self.parts])[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))  # a long text's counts come in parts
        keys, counts = keys[first], np.add.reduceat(counts, first)
        terms, texts = keys >> 20, keys & (1 << 20) - 1
        lengths = np.bincount(texts, counts, len(self.ids)).astype(np.int64)
        by_length = np.lexsort((self.ids, lengths))
        number = np.argsort(by_length)
        order = np.lexsort((number[texts], terms))
        terms, texts, counts = terms[order], number[texts[order]], counts[order]
        lengths = lengths[by_length]

        lists = np.flatnonzero(np.diff(terms, prepend=-1))
        sizes = np.diff(lists, append=len(terms))
        blocks = np.flatnonzero((np.arange(len(terms)) - np.repeat(lists, sizes)) % BLOCK == 0)
        gaps = np.diff(texts, prepend=0)
        gaps[blocks] = 0
        data, starts = pack(np.stack([gaps, counts], axis=1).ravel())
        per_list = -(-sizes // BLOCK)
        heads = np.zeros(len(blocks), HEAD)
        heads["first"], heads["most"] = texts[blocks], np.maximum.reduceat(counts, blocks)
        heads["least"] = lengths[texts[blocks]]  # texts go by length, so a block's first is its shortest
        heads["at"] = starts[2 * blocks] - np.repeat(starts[2 * lists], per_list)

        yield _batch(shard, [b""], [len(self.ids)], [int(lengths.sum())], [lengths.astype("<i8").tobytes()],
                     [np.array(self.ids, "<i8")[by_length].tobytes()])
        names = list(self.codes)
        ends = np.append(starts[2 * lists[1:]], len(data))
        head_ends = np.cumsum(per_list) * HEAD.itemsize
        total = np.add.reduceat(counts, lists)
        for at in range(0, len(lists), 1 << 14):
            to = min(at + (1 << 14), len(lists))
            yield _batch(shard, names[at:to], sizes[at:to], total[at:to],
                         _binary(heads.view(np.uint8), head_ends, at, to), _binary(data, ends, at, to))


def _binary(data: np.ndarray, ends: np.ndarray, at: int, to: int) -> pa.Array:
    """Values ``at`` to ``to`` of those that end at ``ends`` in ``data``."""
    begin = ends[at - 1] if at else 0
    offsets = np.concatenate([[0], ends[at:to] - begin]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), to - at, [None, pa.py_buffer(offsets), pa.py_buffer(data[begin:ends[to - 1]].tobytes())])


def _batch(shard: int, terms, texts, occurrences, heads, postings) -> pa.RecordBatch:
    columns = [pa.array(np.full(len(terms), shard, np.int64)), pa.array(terms, pa.binary()), pa.array(texts, pa.int64()),
               pa.array(occurrences, pa.int64()), *(x if isinstance(x, pa.Array) else pa.array(x, pa.binary()) for x in (heads, postings))]
    return pa.RecordBatch.from_arrays(columns, [x.split(" ")[0] for x in INDEX.split(", ")])


def write_index(docs: DataFrame, folder: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Index all texts in ``folder``, which must be new, and return the index.

    Null texts and texts without terms aren't in it, nor are rows with a null id.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = (TaskContext.get().partitionId() << 32 | k for k in itertools.count())
        shard = Shard()
        for batch in batches:
            for at in range(0, len(batch), 512):
                some = batch.slice(at, 512)
                for row in zip(some.column(0).to_pylist(), some.column(1).to_pylist()):
                    shard.add(*row)
                    if shard.full():
                        yield from shard.rows(next(names))
                        shard = Shard()
        yield from shard.rows(next(names))

    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).dropna()
    rows.mapInArrow(build, INDEX).write.option("compression", "zstd").parquet(folder)
    return docs.sparkSession.read.schema(INDEX).parquet(folder)
