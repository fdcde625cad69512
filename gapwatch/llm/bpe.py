"""Byte-pair encoding and decoding of whole texts.

A word's symbols form a doubly linked list.  A priority queue holds the possible merges by
rank and position.  Words of usual length go forward together: their lists and queues lie
in shared arrays, and each step takes the first merge out of every word's queue.
Decoding puts the vocabulary's strings together.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import json
import string
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gapwatch.llm.pieces import PieceTable, byte_letters, read_spec

#: Pieces that a worker keeps.  Later stages of a pipeline run beside workers that still hold them.
KEPT_PIECES = 250_000
#: Bytes of the longest word that goes forward with others; a longer one has a heap of its own.
SHARED_BYTES = 32

_NO_MERGE = np.iinfo(np.int64).max


class MergeEncoder:
    """Ids of text pieces by the merges of a tokenizer file."""

    def __init__(self, path: str):
        spec = read_spec(path)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self.suffix: str = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")" if self.special else r"((?!))")
        self.marks = "".join(set(string.punctuation) - set("".join(self.special)))
        splits = spec["pre_tokenizer"]["pretokenizers"][:1]  # without the step that shows bytes as letters
        self.words = regex.compile(splits[0]["pattern"]["Regex"])
        self.steps = Tokenizer.from_str(json.dumps(spec | {"pre_tokenizer": {"type": "Sequence", "pretokenizers": splits}}))
        self.letters = byte_letters()
        self._fill_arrays()

    def _fill_arrays(self) -> None:
        """The symbol of each byte, within a word and at its end, and all merges by their two symbols."""
        vocab = self.vocab
        self.none = max(*vocab.values(), *self.special.values()) + 1  # no symbol: between words, and where one was merged into another
        self.inner, self.last = np.array([(vocab[x], vocab[x + self.suffix]) for _, x in sorted(self.letters.items())]).T.copy()
        self.inner[ord(" ")] = self.none
        merges = sorted((self._pair(vocab[a], vocab[b]), rank) for (a, b), rank in self.ranks.items())
        self.pairs, self.pair_ranks = np.array([*merges, (_NO_MERGE, 0)]).T.copy()
        self.merged = np.zeros(max(self.ranks.values(), default=0) + 1, np.int64)
        for (a, b), rank in self.ranks.items():
            self.merged[rank] = vocab[a + b]

    def _pair(self, left, right):
        return left * (self.none + 1) + right

    def _offers(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Queue entries for pairs of symbols at positions: rank, then position."""
        pairs = self._pair(left, right)
        found = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[found] == pairs, self.pair_ranks[found] << 32 | at, _NO_MERGE)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words, one word after another, and the number of ids of each.

        A word has no white space, but for a line end before the id of a special token.
        """
        text = np.frombuffer(" ".join(["", *words, ""]).encode(), np.uint8)
        spaces = np.flatnonzero(text == ord(" ")) if words else np.zeros(1, np.int64)
        starts, ends = spaces[:-1] + 1, spaces[1:]
        symbols = self.inner[text]
        symbols[ends - 1] = self.last[text[ends - 1]]
        for n in np.flatnonzero((ends - starts > SHARED_BYTES) | (text[starts] == ord("\n"))):
            ids = [int(words[n])] if words[n][0] == "\n" else self.merge_long(words[n])
            symbols[starts[n]:ends[n]] = self.none
            symbols[starts[n]:starts[n] + len(ids)] = ids
        places = np.arange(len(symbols))
        before, after = places - 1, places + 1
        queue = np.append(self._offers(symbols[:-1], symbols[1:], places[:-1]), _NO_MERGE)
        going = starts
        while len(going):
            first = np.minimum.reduceat(queue, going)  # words between these have nothing left to merge
            more = first != _NO_MERGE
            going, first = going[more], first[more]
            i = first & 0xFFFFFFFF
            j, h = after[i], before[i]
            k = after[j]
            symbols[i], symbols[j] = merged, _ = self.merged[first >> 32], self.none
            after[i], before[k] = k, i
            queue[j] = _NO_MERGE
            queue[i] = self._offers(merged, symbols[k], i)
            queue[h] = self._offers(symbols[h], merged, h)
        kept = symbols != self.none
        upto = np.concatenate([[0], np.cumsum(kept)])
        return symbols[kept].astype(np.uint32), upto[ends] - upto[starts]

    def merge_long(self, word: str) -> list[int]:
        """Ids of one word of any length; a merge whose symbols have changed since is skipped when it comes up."""
        symbols = [*map(self.letters.__getitem__, word.encode()), ""]  # the last one ends the list
        symbols[-2] += self.suffix
        after, before = [*range(1, len(symbols)), 0], [*range(-1, len(symbols) - 1)]
        ranks = self.ranks.get
        queue = [(rank, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if (rank := ranks(pair)) is not None]
        heapq.heapify(queue)
        while queue:
            _, i, (left, right) = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != left or symbols[j] != right:
                continue  # stale: one of the two has been merged since
            symbols[i], symbols[j] = merged, _ = left + right, ""
            after[i] = k = after[j]
            before[k] = i
            if (rank := ranks((merged, symbols[k]))) is not None:
                heapq.heappush(queue, (rank, i, (merged, symbols[k])))
            h = before[i]
            if h >= 0 and (rank := ranks((symbols[h], merged))) is not None:
                heapq.heappush(queue, (rank, h, (symbols[h], merged)))
        return [self.vocab[s] for s in symbols if s]

    def split_piece(self, piece: str) -> list[str]:
        """The words of a piece, and a line end and the id for each special token between them."""
        word = piece.lower()
        letters = word if word.isalpha() else word.rstrip(self.marks)
        if letters.isalpha() and (letters.isascii() or max(letters) < "\u0250"):  # as most pieces are
            return [word] if letters is word else [letters, word[len(letters):]]
        words: list[str] = []
        for part in self.specials.split(piece):
            if part in self.special:
                words.append(f"\n{self.special[part]}")
            else:
                words += self.split(part)
        return words

    def split(self, part: str) -> list[str]:
        """The words of text without special tokens.

        Beyond Latin letters the tokenizers library splits, as its Unicode tables decide
        there what a letter is.
        """
        if part and max(part) >= "\u0250":
            text = self.steps.normalizer.normalize_str(part)
            return [word for word, _ in self.steps.pre_tokenizer.pre_tokenize_str(text)]
        return self.words.findall("".join(c.lower() for c in unicodedata.normalize("NFC", part)))

    def __call__(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        split = [self.split_piece(p) for p in pieces]
        ids, counts = self.merge(list(itertools.chain.from_iterable(split)))
        upto = np.concatenate([[0], np.cumsum(counts)])
        return ids, np.diff(upto[np.cumsum([0, *map(len, split)])])


@functools.cache
def merge_table(path: str) -> PieceTable:
    """This worker's table of pieces, filled by the merges of a tokenizer file."""
    return PieceTable(MergeEncoder(path), KEPT_PIECES)


@functools.cache
def token_strings(path: str) -> pa.Array:
    """The vocabulary's strings by id; null where no token has the id."""
    spec = read_spec(path)
    by_id = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    return pa.array([by_id.get(i) for i in range(max(by_id) + 1)], pa.string())


def encode(text: Column, tokenizer_path: str) -> Column:
    """Token ids of each text as an array of integers; null and empty texts have none."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        flat, counts = merge_table(tokenizer_path).tokens([t or "" for t in texts.to_pylist()])
        offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.astype(np.int32)))

    return ids(text)


def decode(ids: Column, tokenizer_path: str) -> Column:
    """The text of token ids: the tokens' strings, one space between them.

    Null ids give null, no ids an empty text, and ids outside the vocabulary nothing.
    """

    @F.arrow_udf("string")
    def texts(ids: pa.Array) -> pa.Array:
        strings = token_strings(tokenizer_path)
        flat = ids.flatten()
        known = pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(strings)))
        tokens = strings.take(pc.if_else(known, flat, None))
        kept = pc.is_valid(tokens).to_numpy(zero_copy_only=False)
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        before = np.concatenate([[0], np.cumsum(kept)])
        offsets = before[np.concatenate([[0], np.cumsum(sizes)])]
        lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), tokens.drop_null())
        return pc.if_else(pc.is_valid(ids), pc.binary_join(lists, " "), None)

    return texts(ids)
