"""Language identification in two steps: the family, then the language within it.

Languages of one family look alike, so they are told apart by linear support vector
machines that each compare two of them and look at nothing else.  Features are counts of
letter sequences of a whole text.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapwatch.session import small_side

#: Families by language code; a language that isn't here is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca", "gl"],
    "slavic": ["ru", "uk", "be", "bg", "sr", "hr", "sl", "cs", "sk", "pl"],
}
UNKNOWN = "und"
FEATURES = 1 << 13
#: Texts that the model learns from: of each language, and in all.
TEXTS_PER_LANGUAGE, TEXTS = 600, 6000
_LETTER = regex.compile(r"\p{L}")
_CHUNK = 1 << 20
#: Lower case for ASCII letters; all other ASCII characters part words.
_FOLDED = np.array([b if b >= 128 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256)], np.uint32)


def features(text: str) -> np.ndarray:
    """Counts of two and three bytes in a row, hashed, as a vector of length 1."""
    data, total = text.encode("utf-8", "replace"), np.zeros(FEATURES)
    for at in range(0, len(data), _CHUNK):
        b = _FOLDED[np.frombuffer(data[max(0, at - 2):at + _CHUNK], np.uint8)]
        b = np.concatenate([[32], b, [32]]).astype(np.uint32)
        two = b[:-1] << 8 | b[1:]
        three = two[:-1] << 8 | b[2:]
        for codes, salt in ((two, 0x9E3779B1), (three, 0x85EBCA77)):
            total += np.bincount((codes * np.uint32(salt)) >> np.uint32(19), minlength=FEATURES)
    total = np.sqrt(total)
    return (total / max(np.linalg.norm(total), 1e-9)).astype(np.float32)


def fit_machine(x: np.ndarray, positive: np.ndarray, rounds: int = 60, penalty: float = 1e-4) -> np.ndarray:
    """Weights of a linear support vector machine; both sides weigh the same.

    Stochastic subgradient steps in a fixed random order, averaged over the second half.
    """
    y = np.where(positive, 1.0, -1.0)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())) * len(y)
    random = np.random.default_rng(7)
    w, mean, kept, step = np.zeros(x.shape[1]), np.zeros(x.shape[1]), 0, 0
    for turn in range(rounds):
        for rows in np.array_split(random.permutation(len(y)), max(1, len(y) // 64)):
            step += 1
            rate = 1 / (penalty * (step + 1000))
            wrong = rows[y[rows] * (x[rows] @ w) < 1]
            w = (1 - rate * penalty) * w + rate / len(rows) * ((share[wrong] * y[wrong]) @ x[wrong])
            if turn * 2 >= rounds:
                mean, kept = mean + w, kept + 1
    return mean / max(1, kept)


@dataclass
class Model:
    """Machines for families, and for each two languages of a family."""

    families: list[list[str]]
    family_weights: np.ndarray
    pairs: dict[tuple[str, str], np.ndarray]

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and score from 0 to 1; texts without letters are unknown with score 0."""
        if not text or not _LETTER.search(text) or not self.families:
            return UNKNOWN, 0.0
        x = np.append(features(text), 1.0)
        margins = self.family_weights @ x
        best = int(np.argmax(margins))
        score = 1.0 if len(margins) == 1 else _chance(margins[best] - np.delete(margins, best).max())
        family = self.families[best]
        if len(family) == 1:
            return family[0], score
        votes: dict[str, list[float]] = defaultdict(list)
        for a, b in itertools.combinations(family, 2):
            chance = _chance(2 * float(self.pairs[a, b] @ x))
            votes[a].append(chance)
            votes[b].append(1 - chance)
        language = max(family, key=lambda name: (sum(v > 0.5 for v in votes[name]), sum(votes[name])))
        return language, score * min(votes[language])


def _chance(margin: float) -> float:
    return float(1 / (1 + np.exp(-2 * np.clip(margin, -20, 20))))


def fit(texts: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
        per_language: int = TEXTS_PER_LANGUAGE, most: int = TEXTS) -> Model:
    """Learn from at most ``per_language`` texts of each language and ``most`` in all.

    Which ones is up to a hash of ``doc_id``.  Rows without a language or letters are left
    out; without any, every text is unknown.
    """
    labelled = texts.where(F.col(lang).isNotNull()).select(
        F.col(doc_id).alias("id"), F.col(lang).alias("lang"), F.xxhash64(doc_id).alias("draw"))
    # Of a frequent language, only low draws are ranked: about twice as many as can be chosen.
    sizes = small_side(labelled.groupBy("lang").agg(F.count("*").alias("size")))
    low = (F.col("draw") / F.lit(2.0 ** 64) + 0.5) * F.col("size") <= 2 * per_language + 50
    labelled = labelled.join(sizes, "lang").where(low).drop("size")
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "id"))
    chosen = labelled.withColumn("place", place).where(F.col("place") <= per_language).orderBy("place", "draw").limit(most)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(name, features(t).astype(np.float16).tobytes()) for name, t in zip(*(c.to_pylist() for c in batch.columns))
                    if t and _LETTER.search(t)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.binary())], ["lang", "x"])

    sample = (texts.select(F.col(doc_id).alias("id"), F.col(text).alias("t"))
              .join(F.broadcast(chosen.select("id", "lang")), "id").select("lang", "t"))
    rows = sample.mapInArrow(vectors, "lang string, x binary").toArrow().combine_chunks()
    names = np.array(rows["lang"].to_pylist(), object)
    sent = np.frombuffer(b"".join(rows["x"].to_pylist()), np.float16).reshape(len(names), FEATURES)
    order = np.lexsort((*sent[:, :8].T, names))  # the same, however tasks return the rows
    x = np.ones((len(names), FEATURES + 1), np.float32)  # the last column is for the bias
    x[:, :-1], names = sent[order], names[order]
    del rows, sent
    languages = sorted(set(names))
    family_of = {code: name for name, codes in FAMILIES.items() for code in codes}
    families: dict[str, list[str]] = defaultdict(list)
    for language in languages:
        families[family_of.get(language, language)].append(language)
    groups = list(families.values())
    weights = [fit_machine(x, np.isin(names, group)) for group in groups]
    pairs = {}
    for group in groups:
        for a, b in itertools.combinations(group, 2):
            own = np.isin(names, [a, b])
            pairs[a, b] = fit_machine(x[own], names[own] == a)
    return Model(groups, np.array(weights), pairs)


def predict(text: Column, model: Model) -> Column:
    """``lang_pred`` and ``score`` of each whole text."""

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def identify(texts: pa.Array) -> pa.Array:
        found = [model.predict(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
            ["lang_pred", "score"])

    return identify(text)


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by their id, that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def with_language(docs: DataFrame) -> DataFrame:
    """Add ``held_out``, ``lang_pred`` and ``score`` to documents, learning from the others' languages.

    Columns of these names are replaced.
    """
    model = fit(docs.where(~F.coalesce(held_out(F.col("doc_id")), F.lit(True))))
    found = docs.withColumns({"held_out": held_out(F.col("doc_id")), "lang_pred": predict(F.col("text"), model)})
    return found.withColumns({"score": F.col("lang_pred.score"), "lang_pred": F.col("lang_pred.lang_pred")})
