"""Range asymmetric numeral systems over a shared, static frequency table.

A block of symbols is cut into segments of ``LANES * STEPS`` symbols.  Every segment is a
stream of its own with ``LANES`` interleaved coder states, and the states kept at its start
are a checkpoint from which it decodes without the segments before it.  All segments of a
block run side by side in the same array operations.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

LANES, STEPS, SCALE = 256, 256, 20
LOW, WORD = np.uint64(1 << 31), np.uint64(32)
_HEAD = struct.Struct("<4sIIII")  # mark, symbols, their checksum, segments, words


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Frequencies that sum to ``2 ** SCALE``; a symbol that occurs has 1 at least."""
    total = int(counts.sum())
    if not total:
        return np.zeros(0, np.uint64)
    size = 1 << SCALE
    if np.count_nonzero(counts) > size:
        raise ValueError(f"over {size} different symbols")
    freq = np.where(counts > 0, np.maximum(1, counts.astype(float) * size / total), 0).astype(np.int64)
    rest = size - int(freq.sum())
    if rest >= 0:
        freq[np.argmax(freq)] += rest
    while rest < 0:  # take what is over from the most frequent symbols, by their share
        over = np.minimum(freq - (freq > 0), np.ceil(freq * (-rest / size)).astype(np.int64))
        order = np.argsort(-freq, kind="stable")
        taken = np.minimum(over[order], np.maximum(0, -rest - (np.cumsum(over[order]) - over[order])))
        freq[order] -= taken
        rest = size - int(freq.sum())
    return freq.astype(np.uint64)


class Coder:
    """Encodes and decodes blocks with one frequency table."""

    def __init__(self, freq: np.ndarray):
        self.freq = freq.astype(np.uint64)
        self.below = np.cumsum(self.freq) - self.freq
        self.symbols = np.repeat(np.arange(len(freq), dtype=np.uint32), freq.astype(np.int64))
        self.filler = int(np.argmax(freq)) if len(freq) else 0

    def encode(self, ids: np.ndarray) -> bytes:
        """One block: header, checkpoints (positions and states) and words."""
        ids = ids.astype("<u4")
        steps = -(-len(ids) // LANES)
        segments = -(-steps // STEPS)
        padded = np.full((segments * STEPS, LANES), self.filler, np.uint32)
        padded.reshape(-1)[:len(ids)] = ids
        padded = padded.reshape(segments, STEPS, LANES)
        states = np.full((segments, LANES), LOW, np.uint64)
        words, owners = [], []
        for t in reversed(range(min(steps, STEPS))):
            k = segments if t < steps - (segments - 1) * STEPS else segments - 1
            symbols, x = padded[:k, t], states[:k]
            f = self.freq[symbols]
            full = x >= f << np.uint64(63 - SCALE)
            words.append(x[full].astype("<u4"))
            owners.append(np.nonzero(full)[0])
            x = np.where(full, x >> WORD, x)
            high = x // f
            states[:k] = (high << np.uint64(SCALE)) + (x - high * f) + self.below[symbols]
        owner = np.concatenate([np.zeros(0, np.int64), *owners[::-1]])
        stream = np.concatenate([np.zeros(0, "<u4"), *words[::-1]])[np.argsort(owner, kind="stable")]
        starts = np.searchsorted(np.sort(owner), np.arange(segments)).astype("<u4")
        head = _HEAD.pack(b"RANS", len(ids), zlib.crc32(ids.tobytes()), segments, len(stream))
        return head + starts.tobytes() + states.astype("<u8").tobytes() + stream.tobytes()

    def decode(self, block: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
        """Symbols of the segments from ``first`` up to ``last`` (all by default).

        A whole block is held against its checksum; ValueError if it doesn't match.
        """
        mark, n, check, segments, n_words = _HEAD.unpack_from(block)
        if mark != b"RANS":
            raise ValueError("not a block of symbols")
        last = segments if last is None else min(last, segments)
        first = min(first, last)
        at = _HEAD.size
        position = np.frombuffer(block, "<u4", segments, at)[first:last].astype(np.int64)
        states = np.frombuffer(block, "<u8", segments * LANES, at + 4 * segments).reshape(segments, LANES)[first:last].copy()
        stream = np.frombuffer(block, "<u4", n_words, at + (4 + 8 * LANES) * segments).astype(np.uint64)
        steps = -(-n // LANES)
        out = np.zeros((last - first, STEPS, LANES), np.uint32)
        mask = np.uint64((1 << SCALE) - 1)
        for t in range(min(steps, STEPS)):
            k = last - first - (last == segments and t >= steps - (segments - 1) * STEPS)
            if not k:
                break
            x = states[:k]
            slot = x & mask
            symbols = self.symbols[slot]
            out[:k, t] = symbols
            x = self.freq[symbols] * (x >> np.uint64(SCALE)) + slot - self.below[symbols]
            low = x < LOW
            taken = np.cumsum(low, axis=1)
            x[low] = x[low] << WORD | stream[(position[:k, None] + taken - 1)[low]]
            position[:k] += taken[:, -1]
            states[:k] = x
        ids = out.reshape(-1)[:max(0, n - first * STEPS * LANES)]
        if first == 0 and last == segments and zlib.crc32(ids.astype("<u4").tobytes()) != check:
            raise ValueError("checksum of a block doesn't match")
        return ids
