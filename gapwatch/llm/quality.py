"""Text quality from document statistics: random Fourier features, ridge, isotonic calibration.

A dozen and a half statistics of a whole text (letters, marks, word lengths, repeated lines)
go through random cosines, whose products approximate a Gaussian kernel.  A ridge regression
on them needs only sums over all labelled texts, which every partition adds up for itself.
Its scores become chances by isotonic calibration on texts that the regression hasn't seen.

Features are whole numbers, so the sums, and with them the model, are the same however Spark
deals the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwatch.session import fresh_dir

#: Random cosines, the kernel's width in standard deviations, the ridge penalty for each text.
FEATURES, WIDTH, PENALTY = 256, 4.0, 1e-3
#: A feature's value for a cosine of 1, and the bins that calibration sorts scores into.
UNIT, BINS = 1 << 10, 1000
_CHUNK = 1 << 20
_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_MARKS = [b for b in range(33, 127) if not chr(b).isalnum()]
STATISTICS = ["bytes", "letters", "capitals", "digits", "beyond_ascii", "stops", "marks", "commonest_mark", "different_marks",
              "line_ends", "word_length", "short_words", "long_words", "lone_marks", "marked_words", "repeated_lines", "entropy"]


def statistics(text: str | None) -> np.ndarray:
    """The values of :data:`STATISTICS` for a whole text; all 0 for null and empty texts."""
    data = (text or "").encode("utf-8", "replace")
    found = np.zeros(len(STATISTICS))
    if not data:
        return found
    seen, words, short, long, lone, marked, last = np.zeros(256, np.int64), 0, 0, 0, 0, 0, -1
    for at in range(0, len(data), _CHUNK):
        part = np.frombuffer(data, np.uint8, min(_CHUNK, len(data) - at), at)
        seen += np.bincount(part, minlength=256)
        ends = np.flatnonzero(_SPACES[part]) + at
        if at + _CHUNK >= len(data):
            ends = np.append(ends, len(data))
        sizes = np.diff(ends, prepend=last) - 1
        ends, sizes = ends[sizes > 0], sizes[sizes > 0]
        last = ends[-1] if len(ends) else last
        final = np.frombuffer(data, np.uint8)[ends - 1]
        mark = (final < 128) & ~_ALNUM[final] & (final != 44) & (final != 46)
        words += len(sizes)
        short += int((sizes <= 3).sum())
        long += int((sizes > 14).sum())
        lone += int((mark & (sizes == 1)).sum())
        marked += int((mark & (sizes > 1)).sum())
    size, marks = len(data), seen[_MARKS]
    letters = seen[65:91].sum() + seen[97:123].sum() + seen[128:].sum()
    share = seen[seen > 0] / size
    lines = text.split("\n")
    own = max(1, words)
    return np.array([
        np.log2(size) / 20, letters / size, seen[65:91].sum() / max(1, letters), seen[48:58].sum() / size, seen[128:].sum() / size,
        (seen[44] + seen[46]) / own, (marks.sum() - seen[44] - seen[46]) / own, np.delete(marks, _STOPS).max() / own,
        (marks > 0).sum() / 32, (len(lines) - 1) / own, min(size / own, 40) / 10, short / own, long / own, lone / own, marked / own,
        1 - len(set(lines)) / len(lines), -(share * np.log2(share)).sum() / 8])


_ALNUM = np.array([chr(b).isalnum() for b in range(256)])
_STOPS = [_MARKS.index(44), _MARKS.index(46)]


@dataclass
class Model:
    """Scales of the statistics, weights of their features, and chances by score."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    scores: np.ndarray
    chances: np.ndarray

    def raw(self, values: np.ndarray) -> np.ndarray:
        """The regression's scores for rows of statistics."""
        return cosines(values, self.mean, self.spread) @ self.weights / UNIT

    def chance(self, values: np.ndarray) -> np.ndarray:
        """Chances from 0 to 1 that texts with these statistics have label 1."""
        return np.interp(self.raw(values), self.scores, self.chances)


def cosines(values: np.ndarray, mean: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Random Fourier features as whole numbers up to :data:`UNIT`; the last one is constant."""
    draw = np.random.default_rng(17)
    slopes = draw.normal(0, 1 / WIDTH, (len(mean), FEATURES - 1))
    shifts = draw.uniform(0, 2 * np.pi, FEATURES - 1)
    scaled = np.clip((values - mean) / spread, -8, 8)
    return np.column_stack([np.round(np.cos(scaled @ slopes + shifts) * UNIT), np.full(len(values), float(UNIT))])


def isotonic(scores: np.ndarray, counts: np.ndarray, positive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean labels by ascending score that never fall: neighbours that would are pooled."""
    pools: list[list[float]] = []
    for score, n, ones in zip(scores, counts, positive):
        pools.append([score * n, n, ones])
        while len(pools) > 1 and pools[-2][2] * pools[-1][1] >= pools[-1][2] * pools[-2][1]:
            pools[-2:] = [[a + b for a, b in zip(*pools[-2:])]]
    return np.array([p[0] / p[1] for p in pools]), np.array([(p[2] + 0.5) / (p[1] + 1) for p in pools])


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), len(STATISTICS))


def fit(texts: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "label") -> Model | None:
    """Learn from all rows with label 0 or 1; None if there are none.

    A quarter of them, by a hash of ``doc_id``, is left for calibration.
    """
    schema = "calibrates boolean, label int, x array<double>"

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                some = batch.slice(at, 512)
                x = pa.array([statistics(t) for t in some.column(2).to_pylist()], pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([some.column(0), some.column(1), x], ["calibrates", "label", "x"])

    folder = fresh_dir(texts.sparkSession, "quality")
    (texts.where(F.col(label).isin(0, 1)).select((F.pmod(F.xxhash64(doc_id), F.lit(4)) == 0).alias("calibrates"), F.col(label).cast("int"), text)
     .mapInArrow(describe, schema).write.parquet(folder))
    rows = texts.sparkSession.read.schema(schema).parquet(folder)
    each = rows.select(F.posexplode("x").alias("place", "value")).groupBy("place").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("spread"))
    scales = np.array([(r["mean"], r["spread"]) for r in each.orderBy("place").collect()])
    if not len(scales):
        return None
    mean, spread = np.round(scales.T, 6)  # free of the order in which Spark adds
    spread = np.maximum(spread, 1e-3)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The partition's part of the normal equations, the labels as one more column."""
        total = np.zeros((FEATURES, FEATURES + 1), np.int64)
        for batch in batches:
            z = cosines(_vectors(batch.column(1)), mean, spread)
            total += (z.T @ np.column_stack([z, batch.column(0).to_numpy() * float(UNIT)])).astype(np.int64)
        row, place = np.divmod(np.arange(total.size), FEATURES + 1)
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(place), pa.array(total.ravel())], ["row", "place", "total"])

    learned = rows.where("not calibrates").select("label", "x").mapInArrow(sums, "row bigint, place bigint, total bigint")
    equations = np.zeros((FEATURES, FEATURES + 1))
    for r in learned.groupBy("row", "place").agg(F.sum("total").alias("total")).toArrow().to_batches():
        equations[r.column(0).to_numpy(), r.column(1).to_numpy()] = r.column(2).to_numpy() / UNIT ** 2
    penalty = PENALTY * max(1.0, equations[-1, -2]) * np.eye(FEATURES)  # the constant's square sums to the number of texts
    model = Model(mean, spread, np.linalg.solve(equations[:, :-1] + penalty, equations[:, -1]), np.zeros(1), np.zeros(1))

    @F.arrow_udf("int")
    def binned(x: pa.Array) -> pa.Array:
        return pa.array(np.clip((model.raw(_vectors(x)) + 0.5) * BINS / 2, 0, BINS - 1).astype(np.int32))

    bins = rows.where("calibrates").select(binned("x").alias("bin"), "label").groupBy("bin").agg(
        F.count("*").alias("n"), F.sum("label").alias("ones")).orderBy("bin").collect()
    if bins:
        table = np.array([tuple(r) for r in bins], float)
        model.scores, model.chances = isotonic((table[:, 0] + 0.5) * 2 / BINS - 0.5, table[:, 1], table[:, 2])
    else:  # too few texts to calibrate with
        model.scores, model.chances = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return model


def score(text: Column, model: Model | None) -> Column:
    """The chance, from 0 to 1, that a whole text has label 1; one half without a model."""

    @F.arrow_udf("double")
    def chances(texts: pa.Array) -> pa.Array:
        if model is None or not len(texts):
            return pa.array(np.full(len(texts), 0.5))
        found = [model.chance(np.stack([statistics(t) for t in texts.slice(at, 512).to_pylist()])) for at in range(0, len(texts), 512)]
        return pa.array(np.concatenate(found))

    return chances(text)
