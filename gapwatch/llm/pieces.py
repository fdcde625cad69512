"""Token ids of text pieces that lie between spaces, for tokenizers that drop white space.

Such a tokenizer never looks across a space, so a text's tokens are those of its pieces in
order.  Each worker keeps the pieces it has seen, and only new ones go through the
tokenizers library.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

#: Bytes of text (UTF-8) that are split and looked up at a time.
BATCH_BYTES = 1 << 19
#: Pieces and ids that a worker keeps before it forgets some, and the longest piece that it keeps, in characters.
KEPT_PIECES, KEPT_IDS, KEPT_CHARS = 600_000, 4_000_000, 64

_RUN_OF_MARKS = re.compile(r"[.,](?=[ \n])(?<=[^\w\s].|_.)")
_PLAIN_STEPS = ["NFC", "Replace", "Lowercase"]
_PLAIN_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def read_spec(path: str) -> dict:
    """The content of a tokenizer file, if it lowers the case and drops white space."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    steps = (spec.get("normalizer") or {}).get("normalizers", [])
    splits = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [{}])
    if ([x["type"] for x in steps] != _PLAIN_STEPS or splits[0].get("pattern") != {"Regex": _PLAIN_SPLIT}
            or not spec["model"].get("end_of_word_suffix")):
        raise ValueError(f"{path}: not a lower-case tokenizer that drops white space")
    return spec


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def cut_texts(texts: Iterable[str], most: int = BATCH_BYTES) -> Iterator[tuple[list[int], list[str]]]:
    """Batches of about ``most`` bytes: the row of each part, and the parts.

    A text longer than the limit is cut before a space or line end, into several parts; a
    run without either stays whole.
    """
    rows: list[int] = []
    parts: list[str] = []
    room = most
    for row, text in enumerate(texts):
        at, width = 0, 1 if text.isascii() else len(text.encode("utf-8", "replace")) / len(text)
        limit = max(1, int(most / width))
        while at < len(text):
            end = len(text)
            if end - at > limit:
                end = max(text.rfind(" ", at + 1, at + limit), text.rfind("\n", at + 1, at + limit))
                if end < 0:
                    after = [x for x in (text.find(" ", at + limit), text.find("\n", at + limit)) if x >= 0]
                    end = min(after, default=len(text))
            rows.append(row)
            parts.append(text[at:end])
            room -= (end - at) * width
            at = end
            if room <= 0:
                yield rows, parts
                rows, parts, room = [], [], most
    if rows:
        yield rows, parts


def simplify(part: str) -> str:
    """The part in lower case with a space before a word's comma or full stop.

    That leaves far fewer different pieces.  It changes no token, as the tokenizer lowers
    the case and parts words from marks itself; parts where it could (runs of marks,
    decomposed letters, special tokens) stay as they are.
    """
    if "<|" in part or not unicodedata.is_normalized("NFC", part):
        return part
    part = part.replace("Σ", "σ").lower()
    if _RUN_OF_MARKS.search(part):
        return part
    return part.replace(", ", " , ").replace(". ", " . ").replace(".\n", " .\n")


def split_parts(parts: list[str]) -> tuple[list[str], np.ndarray]:
    """The pieces between spaces and line ends of all parts, and how many each part has."""
    parts = [simplify(p) for p in parts]
    counts = np.fromiter((p.count(" ") + p.count("\n") + 1 for p in parts), np.int64, len(parts))
    return " ".join(parts).replace("\n", " ").split(" "), counts


class LibraryEncoder:
    """Ids of pieces from the tokenizers library.

    Plain words go through the file's model in one call for thousands of them; only pieces
    that need the file's text steps (digits, marks, rare letters) take the longer way.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker for each core
        spec = read_spec(path)
        self.whole = Tokenizer.from_str(json.dumps(spec))
        self.whole.no_truncation()
        self.whole.no_padding()
        self.model = Tokenizer.from_str(
            json.dumps(spec | {"normalizer": None, "pre_tokenizer": None, "added_tokens": []}))
        self.model.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        vocab = self.whole.get_vocab(with_added_tokens=True)
        self.ends = np.zeros(max(vocab.values()) + 1, bool)
        self.ends[[i for t, i in vocab.items() if t.endswith(spec["model"]["end_of_word_suffix"])]] = True
        self.letters = byte_letters()

    def _as_words(self, piece: str) -> str | None:
        """The piece as one or two words of the bare model; None if it needs all text steps."""
        word, mark = (piece, "") if piece.isalpha() else (piece[:-1], piece[-1])
        if mark and (mark not in ".,;:!?" or not word.isalpha()):
            return None
        if word.isascii():
            word = word.lower()
        elif unicodedata.is_normalized("NFC", word):
            lower = word.replace("Σ", "σ").lower()
            if not lower.isalpha():  # a lower-case form with a combining mark is split again
                return None
            word = "".join(map(self.letters.__getitem__, lower.encode()))
        else:
            return None
        return f"{word} {mark}" if mark else word

    def __call__(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        forms = [p if p.isascii() and p.isalpha() and p.islower() else self._as_words(p) for p in pieces]
        plain = [i for i, f in enumerate(forms) if f is not None]
        other = [i for i, f in enumerate(forms) if f is None]
        counts = np.zeros(len(pieces), np.int64)
        found = [np.zeros(0, np.uint32)]
        for at in range(0, len(plain), 4096):
            some = plain[at:at + 4096]
            words = " ".join([forms[i] for i in some])
            ids = np.array(self.model.encode_batch_fast([words], add_special_tokens=False)[0].ids, np.uint32)
            words = np.fromiter((1 + (" " in forms[i]) for i in some), np.int64, len(some))
            counts[some] = np.diff(np.flatnonzero(self.ends[ids])[np.cumsum(words) - 1], prepend=-1)
            found.append(ids)
        for i, e in zip(other, self.whole.encode_batch_fast([pieces[i] for i in other], add_special_tokens=False)):
            counts[i] = len(e.ids)
            found.append(np.array(e.ids, np.uint32))
        order = np.array(plain + other, np.int64)
        starts = np.zeros(len(pieces), np.int64)
        starts[order] = np.cumsum(counts[order]) - counts[order]
        return np.concatenate(found)[spans(starts, counts)], counts


class _Codes(dict):
    """Codes of pieces in the order they came up; a new piece gets the next one when asked for."""

    def __missing__(self, piece: str) -> int:
        code = self[piece] = len(self)
        return code


class PieceTable:
    """Token ids of the pieces seen so far; ``encode`` makes those of new ones.

    ``encode`` takes a list of pieces and returns all their ids, one piece after another,
    and the number of ids of each.  ``kept`` pieces at most are kept (:data:`KEPT_PIECES`).
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], kept: int | None = None):
        self.encode, self.kept = encode, kept
        self.known = _Codes({"": 0})
        self.ids = np.zeros(1 << 20, np.uint32)
        self.starts = np.zeros(1 << 19, np.int64)
        self.counts = np.zeros(1 << 19, np.int64)
        self.n_ids, self.n_codes = 0, 1

    def forget(self) -> None:
        """Keep only the pieces that were seen first: a corpus's common words are among them."""
        kept = min((self.kept or KEPT_PIECES) // 2, int(np.searchsorted(self.starts[:self.n_codes], KEPT_IDS // 2)))
        self.known = _Codes((piece, code) for piece, code in self.known.items() if code < kept)
        self.n_ids, self.n_codes = int(self.starts[kept]), kept

    def look_up(self, words: list[str]) -> np.ndarray:
        """A code for each piece, for ``starts`` and ``counts``, learning new pieces.

        Codes hold until the next call, which writes over the ids of pieces too long to keep.
        """
        if self.n_codes > (self.kept or KEPT_PIECES) or self.n_ids > KEPT_IDS:
            self.forget()
        first = self.n_codes
        codes = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        new = list(itertools.islice(reversed(self.known), len(self.known) - first))[::-1]
        long = np.fromiter(map(len, new), np.int64, len(new)) > KEPT_CHARS
        short = len(new) - int(long.sum())
        if short < len(new):  # long ones come last and are not kept
            order = np.argsort(long, kind="stable")
            learned = codes >= first
            codes[learned] = first + np.argsort(order)[codes[learned] - first]
            for piece in new:
                del self.known[piece]
            new = [new[i] for i in order]
            self.known.update(zip(new[:short], itertools.count(first)))
        ids, counts = self.encode(new)
        end = first + len(new)
        self.ids = _room(self.ids, self.n_ids + len(ids))
        self.starts, self.counts = _room(self.starts, end), _room(self.counts, end)
        self.ids[self.n_ids:self.n_ids + len(ids)] = ids
        self.starts[first:end] = self.n_ids + np.cumsum(counts) - counts
        self.counts[first:end] = counts
        self.n_ids, self.n_codes = self.n_ids + int(counts[:short].sum()), len(self.known)
        return codes

    def _batches(self, texts: list[str], total: np.ndarray) -> Iterator[np.ndarray]:
        for rows, parts in cut_texts(texts):
            words, counts = split_parts(parts)
            codes = self.look_up(words)
            np.add.at(total, rows, np.add.reduceat(self.counts[codes], np.cumsum(counts) - counts))
            yield codes

    def lengths(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text."""
        total = np.zeros(len(texts), np.int64)
        for _ in self._batches(texts, total):
            pass
        return total

    def tokens(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and each text's number of tokens."""
        total = np.zeros(len(texts), np.int64)
        found = [self.ids[spans(self.starts[c], self.counts[c])] for c in self._batches(texts, total)]
        return np.concatenate([np.zeros(0, np.uint32), *found]), total


def spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions ``start, start + 1, ...`` of each span, one span after another."""
    before = np.cumsum(counts) - counts
    return np.arange(int(counts.sum())) + np.repeat(starts - before, counts)


def _room(values: np.ndarray, size: int) -> np.ndarray:
    return values if size <= len(values) else np.concatenate([values, np.zeros(max(size - len(values), len(values)), values.dtype)])


@functools.cache
def library_table(path: str) -> PieceTable:
    """This worker's table of pieces for a tokenizer file."""
    return PieceTable(LibraryEncoder(path))
