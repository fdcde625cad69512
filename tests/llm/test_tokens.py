"""Token counts, byte-pair encoding and token archives against the tokenizers library."""

from __future__ import annotations

import os
import random
import sys
import uuid
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gapwatch.llm import bpe, pieces, token_archive, token_counts
from gapwatch.llm.ans import LANES, STEPS, Coder, scaled_frequencies
from gapwatch.session import fresh_dir

TEXTS = [
    None, "", " ", "Hello, World... it's 12é. <|endoftext|>x <|ENDOFTEXT|>", "a\x1cb c\td\r\n e", "ΑΣ ΑΣ. İ ǅ ẞ K",
    "é ́x _, %%%, a_. b", "x" * 3000, "word " * 3000, "".join(map(chr, range(1, 0x3000))),
    " ".join(f"a{chr(c)}b" for c in range(0x21, 0xD800, 7)), "same text", "same text",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def wanted(path):
    return [e.ids for e in Tokenizer.from_file(path).encode_batch([t or "" for t in TEXTS], add_special_tokens=False)]


@pytest.fixture(scope="module")
def docs(spark):
    # Ids in no order, one of them twice, and a column whose name a result also has.
    ids = [7, 3, 12, 1, 0, 5, 9, 8, 2, 11, 4, 6, 6]
    return spark.createDataFrame(list(zip(ids, TEXTS, range(13))), "doc_id long, text string, n_tokens int").repartition(3)


@pytest.mark.parametrize("table", [pieces.library_table, bpe.merge_table])
def test_tables_give_the_library_ids(table, path, wanted, monkeypatch):
    monkeypatch.setattr(pieces, "KEPT_PIECES", 50)  # the table is emptied again and again
    flat, counts = table(path).tokens([t or "" for t in TEXTS])
    assert [list(x) for x in np.split(flat, np.cumsum(counts)[:-1])] == wanted
    assert table(path).lengths([t or "" for t in TEXTS]).tolist() == list(map(len, wanted))


def test_long_texts_are_cut_at_spaces_only():
    text = "ab cd\nef " * 20 + "g" * 100 + " h"
    parts = [p for _, own in pieces.cut_texts([text, "", "i"], 25) for p in own]
    assert "".join(parts) == text + "i"
    assert all(p[0] in " \n" for p in parts[1:-1])


def test_token_counts(docs, path, wanted):
    got = token_counts.with_token_counts(docs, path, limit=100).select("text", "n_bytes", "n_tokens", "over_limit").collect()
    assert len(got) == len(TEXTS)
    assert {tuple(r) for r in got} == {(t, len((t or "").encode()), len(w), len(w) > 100) for t, w in zip(TEXTS, wanted)}


def test_round_trip(docs, path, wanted):
    whole = Tokenizer.from_file(path)
    got = docs.select("text", bpe.encode(F.col("text"), path).alias("ids")).select(
        "text", "ids", bpe.decode(F.col("ids"), path).alias("decoded")).collect()
    ids = dict(zip(TEXTS, wanted))
    assert len(got) == len(TEXTS)
    for row in got:
        assert row.ids == ids[row.text]
        assert row.decoded == whole.decode(row.ids, skip_special_tokens=False)


def test_decode_odd_ids(spark, path):
    rows = spark.createDataFrame([(0, None), (1, []), (2, [-1, 320, 10**6])], "k int, ids array<int>")
    got = rows.select("k", bpe.decode(F.col("ids"), path).alias("t")).orderBy("k").collect()
    assert [r.t for r in got] == [None, "", "a</w>"]


@pytest.mark.parametrize("size", [0, 1, LANES, LANES * STEPS, LANES * STEPS + 1, 3 * LANES * STEPS - 5])
def test_coder_round_trip(size):
    ids = np.random.default_rng(size).zipf(1.4, size).clip(max=500).astype(np.uint32)
    freq = scaled_frequencies(np.bincount(ids))
    block = Coder(freq).encode(ids)
    assert (Coder(freq).decode(block) == ids).all()
    assert (Coder(freq).decode(block, 1, 2) == ids[LANES * STEPS:2 * LANES * STEPS]).all()
    if size > 1000:
        spoiled = bytearray(block)
        spoiled[len(block) // 2] ^= 1  # a bit flipped on purpose
        with pytest.raises((ValueError, IndexError)):
            Coder(freq).decode(bytes(spoiled))


def test_archive_keeps_order_and_ids(spark, docs, path, wanted):
    got = _archive(spark, docs, path)
    start, want = 0, []
    for doc_id, ids in sorted(zip([7, 3, 12, 1, 0, 5, 9, 8, 2, 11, 4, 6, 6], wanted), key=lambda x: x[0]):
        want.append((doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 1], "<u4").tobytes())))
        start += len(ids) + 1
    assert got == want


def test_documents_longer_than_a_block(monkeypatch):
    monkeypatch.setattr(token_archive, "BLOCK_TOKENS", 4)
    docs = [(1, np.arange(3)), (2, np.arange(9)), (3, np.arange(4)), (4, np.arange(1))]
    blocks = list(token_archive._cut_blocks(iter(docs)))
    joined: dict[int, int] = {}
    for ids, counts, continued, data in blocks:
        assert len(data) == 4 * sum(counts) <= 16
        assert continued == (ids[0] in joined)
        for i, n in zip(ids, counts):
            joined[i] = joined.get(i, 0) + n
    assert joined == {1: 3, 2: 9, 3: 4, 4: 1}


def test_empty_archive(spark, docs, path):
    assert _archive(spark, docs.limit(0), path) == []


def _archive(spark, docs, path):
    folder = fresh_dir(spark, f"archive-{uuid.uuid4().hex}")
    token_archive.write_archive(docs, folder, path, end_id=1)
    return sorted(tuple(r) for r in token_archive.read_digests(spark, folder).collect())


def test_texts_without_spaces_leave_little_behind(path, monkeypatch):
    """Long pieces are encoded but not kept, so a worker's memory stays bounded."""
    monkeypatch.setattr(pieces, "BATCH_BYTES", 1000)
    table = pieces.PieceTable(pieces.LibraryEncoder(path))
    texts = ["".join(chr(0x4E00 + (i * j) % 3000) for j in range(400)) for i in range(1, 200)]
    wanted = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert table.lengths(texts).tolist() == wanted and len(table.ids) == 1 << 20
    assert table.n_ids == 0 and table.n_codes == 1 and len(table.known) == 1


def test_pieces_between_long_ones_keep_their_tokens(path):
    """Made-up words: long pieces come before, between and after short ones, and twice."""
    library = Tokenizer.from_file(path)
    table = pieces.PieceTable(pieces.LibraryEncoder(path))
    for texts in (["q" * 80 + " harbour " + "zx" * 50 + " lighthouse quay " + "q" * 80], ["vessel harbour moorings"],
                  ["quay lighthouse harbour vessel", "zx" * 50 + " moorings"]):
        ids, counts = table.tokens(texts)
        want = [library.encode(text, add_special_tokens=False).ids for text in texts]
        assert [len(w) for w in want] == counts.tolist()
        assert [i for w in want for i in w] == ids.tolist()


def made_up_words(count):
    """Made-up words of 1 to 45 letters, many of them with repeats, some with marks at the end."""
    rng = random.Random(5)
    letters = ["ab", "aehinorst", "abcdefghijklmnopqrstuvwxyz", "aeßéñç"]
    return ["".join(rng.choices(rng.choice(letters), k=rng.randint(1, 45))) + rng.choice(["", "", "", "!!", "$.", "'", "|>", "_"])
            for _ in range(count)]


def test_merges_give_the_library_ids(path):
    """Short and long words, special tokens and pieces without any word, in one call."""
    library = Tokenizer.from_file(path)
    words = [*made_up_words(3000), "\x1c", "", "x<|endoftext|>y!<|startoftext|>", "<|endoftext|>", "a\x00b", "'s't", "語言1½"]
    ids, counts = bpe.MergeEncoder(path)(words)
    want = [library.encode(word, add_special_tokens=False).ids for word in words]
    assert counts.tolist() == list(map(len, want)) and ids.tolist() == [i for w in want for i in w]
    assert [x.tolist() for x in bpe.MergeEncoder(path)([])] == [[], []]


def test_new_words_are_merged_together(path):
    """The Python calls for each new word are few, however many merges it takes."""
    encoder, words, calls = bpe.MergeEncoder(path), [w for w in made_up_words(6000) if len(w) < 16], 0

    def count(frame, event, arg):
        nonlocal calls
        calls += event in ("call", "c_call")

    sys.setprofile(count)
    try:
        encoder(words)
    finally:
        sys.setprofile(None)
    assert calls < 15 * len(words)
