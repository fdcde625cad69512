"""Ranked search, clustering and text quality against brute force and held-out labels."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from gapwatch.llm import centroids, lexical_index, lexical_search, quality
from gapwatch.session import fresh_dir

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def ranked(docs: list, items: list, k: int) -> list[tuple]:
    """Every text scored for every query."""
    counted = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n, total = len(counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    rows = []
    for item, text in set(items):
        scores = []
        for i, c in counted:
            m = 75 + 25 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in terms(text) if c[t])
            if score > 0:
                scores.append((-score, i))
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("shard", [5, 1 << 14])
def test_search_matches_full_scoring(spark, monkeypatch, shard):
    monkeypatch.setattr(lexical_index, "SHARD_TEXTS", shard)  # many shards: later ones start with a threshold
    draw = random.Random(4)
    words = [f"w{int(draw.paretovariate(0.7)) % 400}" for _ in range(40_000)]
    docs = [(i, " ".join(words[at:at + draw.choice([3, 20, 300])])) for i, at in enumerate(range(0, 39_000, 130))]
    docs += [(900, None), (901, ""), (902, "?!"), (903, docs[7][1]), (904, docs[7][1].upper()), (905, "É2é w1"), (906, "w3 " * 5000)]
    items = [("a", docs[7][1]), ("b", "W1, w1; w2"), ("c", None), ("d", "nowhere"), ("e", "É2é"), ("b", "W1, w1; w2"), ("f", docs[40][1])]
    index = lexical_index.write_index(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), fresh_dir(spark, "index"))
    found = lexical_search.search(index, spark.createDataFrame(items, "item_id string, text string"), 6)
    assert sorted(tuple(r) for r in found.collect()) == ranked(docs, items, 6)


def test_search_of_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([("a", "b")], "item_id string, text string")
    assert lexical_search.search(lexical_index.write_index(empty, fresh_dir(spark, "index")), items, 3).count() == 0


def test_blocks_stay_packed_when_their_bounds_are_low():
    """One text holds the rare term; the common term's blocks without it aren't read."""
    shard = lexical_index.Shard()
    for i in range(2000):
        shard.add(i, "common " * (1 + i % 3) + ("rare " * 9 if i == 1500 else "") + "x" * (i % 7))
    rows = [row for batch in shard.rows(0) for row in batch.to_pylist()]
    ids, lengths = np.frombuffer(rows[0]["postings"], "<i8"), np.frombuffer(rows[0]["heads"], "<i8")
    gain = lambda counts, lengths: 10**9 * counts // (1000 * counts + 12 * (75 + 5 * lengths))
    lists = {r["term"]: lexical_search.Postings(r["heads"], r["postings"], lengths, gain) for r in rows[1:]}
    best = lexical_search.Best(1)
    best.add(1, np.array([-1]), np.array([40 * lists[b"common"].bound]))
    packed = lexical_search.search_shard(best, 1, [(30, lists[b"common"]), (5000, lists[b"rare"])], ids)
    assert best.held[1][0].tolist() == [1500] and packed == 15


def test_terms_and_numbers_are_cut_safely(monkeypatch):
    monkeypatch.setattr(lexical_index, "_CHUNK", 16)
    text = "Ab c,d " * 9 + "x" * 50 + " y"
    assert [t.decode() for part in lexical_index.terms_of(text) for t in part] == terms(text)
    numbers = np.array([0, 127, 128, 16383, 16384, 2**28, 2**31 - 1, 1])
    assert lexical_index.unpack(lexical_index.pack(numbers)[0]).tolist() == numbers.tolist()


def clustered(rows: list, k: int, rounds: int) -> list[tuple]:
    """Every vector held against every centroid in each round."""
    x = np.array([v for _, v in rows])
    chosen = sorted(range(len(rows)), key=lambda j: hashlib.sha256(f"s:{rows[j][0]}".encode()).hexdigest())[:k]
    c = x[chosen]
    apart = lambda: ((x[:, None] - c[None]) ** 2).sum(axis=2)
    for _ in range(rounds):
        own = apart().argmin(axis=1)
        c = np.array([x[own == j].sum(axis=0) // (own == j).sum() if (own == j).any() else c[j] for j in range(len(c))])
    own, least = apart().argmin(axis=1), apart().min(axis=1)
    return sorted((rows[j][0], int(own[j]), int(least[j]), int(least[own == own[j]].sum()), int(least.sum()),
                   hashlib.sha256(",".join(map(str, c[own[j]])).encode()).hexdigest()) for j in range(len(rows)))


@pytest.mark.parametrize("span, k", [(1, 6), (40, 6), (40, 500)])
def test_clusters_match_full_comparison(spark, span, k):
    """A span of 1 gives many equal vectors and ties; a large k has each vector as a seed."""
    draw = np.random.default_rng(span)
    rows = [(i, v) for i, v in enumerate(draw.integers(-span, span + 1, (300, 3)).tolist())]
    found = centroids.cluster(spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(5), k, 4, "s")
    assert sorted(tuple(r) for r in found.collect()) == clustered(rows, k, 4)


def test_orchard_search_skips_far_centroids():
    middles = np.array([[0, 0], [1000, 0], [1010, 0], [0, 1000]])
    own, distance, computed = centroids.nearest(np.array([[1, 1]] * 5), middles, centroids.neighbours(middles))
    assert set(own) == {0} and set(distance) == {2} and computed == 5


def test_clusters_of_nothing_and_unusable_vectors(spark):
    rows = [(1, [1.0, float("nan")]), (2, None), (3, [1.0]), (4, [None, 1.0]), (5, [1.0, float("inf")]), (6, [0.5, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, v array<double>")
    assert [r.vec_id for r in table.where(centroids.is_usable(table.v, 2)).collect()] == [6]
    assert centroids.cluster(spark.createDataFrame([], "vec_id long, vector array<long>"), 3, 2).count() == 0


def test_quality_is_learned(spark):
    # Made-up texts: sentences against capitals, marks behind each word and lists.
    draw = random.Random(8)
    word = lambda: "".join(draw.choices("aeinorst", k=draw.randint(1, 9)))
    spoiled = [str.upper, lambda w: w + "!!", lambda w: w + " |"]
    rows = []
    for i in range(600):
        good, spoil = i % 4 > 0, draw.choice(spoiled)
        text = " ".join(word() if good else spoil(word()) for _ in range(draw.randint(20, 90))) + "."
        rows.append((i, text, int(good) if i % 5 else None))
    rows += [(600, None, 1), (601, "", None), (602, "x" * 3_000_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int").repartition(3)
    model = quality.fit(docs)
    again = quality.fit(docs.repartition(7))
    assert (model.weights == again.weights).all()
    got = {r.doc_id: r.score for r in docs.select("doc_id", quality.score(docs.text, model).alias("score")).collect()}
    tested = [(got[i] >= 0.7) == (i % 4 > 0) for i, _, label in rows[:600] if label is None]
    assert sum(tested) > 0.95 * len(tested) and all(0 <= s <= 1 for s in got.values()) and len(got) == len(rows)


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, "a", None)], "doc_id long, text string, label int")
    assert quality.fit(docs) is None
    assert docs.select(quality.score(docs.text, None).alias("s")).first().s == 0.5


def test_isotonic_chances_never_fall():
    scores, chances = quality.isotonic(np.arange(5.0), np.array([10, 10, 10, 10, 10]), np.array([1, 4, 3, 9, 8]))
    assert len(scores) == 3 and (np.diff(chances) > 0).all()
