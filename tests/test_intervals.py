"""Interval algebra against brute force on sets of whole seconds."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from gapwatch.operators import intervals as iv
from gapwatch.operators import overlap
from gapwatch.operators.overlap import overlap_join, overlap_semi
from helpers import canonical, cells, rows_by_key, t

SCHEMA = "collection_id string, start_ts timestamp_ntz, end_ts timestamp_ntz"


def _random_sets(seed: int, keys: int = 12, n: int = 25, span: int = 400_000):
    rng = random.Random(seed)
    out = []
    for k in range(keys):
        for _ in range(rng.randint(0, n)):
            s = rng.randint(0, span)
            length = rng.choice([1, 2, 5, 60, 3_600, 86_400, 200_000])
            out.append((f"c{k}", s, s + rng.randint(1, length)))
        if k % 3 == 0:  # repeated rows and touching rows
            out.extend(out[-3:])
            if out:
                out.append((f"c{k}", out[-1][2], out[-1][2] + 10))
    return out


def _df(spark, rows):
    return spark.createDataFrame([(k, t(s), t(e)) for k, s, e in rows], SCHEMA)


def _by_key(rows):
    d: dict[str, list[tuple[int, int]]] = {}
    for k, s, e in rows:
        d.setdefault(k, []).append((s, e))
    return d


def test_merge_subtract_union_match_brute_force(spark):
    left, right = _random_sets(1), _random_sets(2)
    L, R = _by_key(left), _by_key(right)
    keys = sorted(set(L) | set(R))
    got_m = rows_by_key(iv.merge_intervals(_df(spark, left)).collect())
    got_s = rows_by_key(iv.subtract_intervals(_df(spark, left), _df(spark, right)).collect())
    got_u = rows_by_key(iv.union_intervals(_df(spark, left), _df(spark, right)).collect())
    got_i = rows_by_key(iv.intersect_intervals(_df(spark, left), _df(spark, right)).collect())
    sides = iv.difference_sides(_df(spark, left), _df(spark, right), "l", "r").collect()
    for k in keys:
        lc, rc = cells(L.get(k, [])), cells(R.get(k, []))
        assert got_m.get(k, []) == canonical(lc), k
        assert got_s.get(k, []) == canonical(lc - rc), k
        assert got_u.get(k, []) == canonical(lc | rc), k
        assert got_i.get(k, []) == canonical(lc & rc), k
        lo = rows_by_key([r for r in sides if r.side == "l"]).get(k, [])
        ro = rows_by_key([r for r in sides if r.side == "r"]).get(k, [])
        assert lo == canonical(lc - rc) and ro == canonical(rc - lc), k


def test_small_buckets_give_same_answer(spark):
    left = _random_sets(3)
    a = sorted(iv.merge_intervals(_df(spark, left), bucket_micros=7_000_000).collect())
    b = sorted(iv.merge_intervals(_df(spark, left), bucket_micros=10**15).collect())
    assert a == b


@pytest.mark.parametrize("bin_rows", [100_000, 2])
def test_overlap_join_matches_all_pairs(spark, monkeypatch, bin_rows):
    monkeypatch.setattr(overlap, "BIN_ROWS", bin_rows)  # small bins are dealt over several tasks
    left, right = _random_sets(4), _random_sets(5)
    # One very long interval per side, as an open-ended gap would be.
    left.append(("c0", 10, 9_000_000_000))
    right.append(("c1", 5, 7_000_000_000))
    ldf = _df(spark, left).withColumn("lid", F.monotonically_increasing_id())
    rdf = _df(spark, right).select("collection_id", F.col("start_ts").alias("r_start"),
                                   F.col("end_ts").alias("r_end"))
    for touching in (False, True):
        got = sorted(
            (r.collection_id, r.start_ts, r.end_ts, r.r_start, r.r_end)
            for r in overlap_join(ldf.drop("lid"), rdf, ["collection_id"], touching=touching).collect()
        )
        want = sorted(
            (k, t(s), t(e), t(rs), t(re_))
            for (k, s, e) in left for (k2, rs, re_) in right
            if k == k2 and ((s <= re_ and rs <= e) if touching else (s < re_ and rs < e))
        )
        assert got == want, touching
        hits = overlap_semi(ldf, _df(spark, right), ["collection_id"], ["lid"], touching=touching)
        rest = overlap_semi(ldf, _df(spark, right), ["collection_id"], ["lid"], touching=touching, anti=True)
        assert sorted({(k, s, e) for k, s, e, *_ in want}) == sorted({(r.collection_id, r.start_ts, r.end_ts) for r in hits.collect()})
        assert hits.count() + rest.count() == len(left)


def test_find_overlaps_matches_self_join(spark):
    rows = _random_sets(6, n=15)
    got = sorted((r.collection_id, r.start_ts, r.end_ts) for r in iv.find_overlaps(_df(spark, rows)).collect())
    want = sorted(
        (k, t(s), t(e)) for i, (k, s, e) in enumerate(rows)
        if any(j != i and k == k2 and s < e2 and s2 < e for j, (k2, s2, e2) in enumerate(rows))
    )
    assert got == want


def test_row_positions(spark):
    rows = _random_sets(7)
    df = _df(spark, rows)
    got = iv.row_positions(df, ["collection_id"], ["start_ts", "end_ts"],
                           F.floor(F.second("start_ts") / 7).cast("long") + F.minute("start_ts") * 10
                           + F.hour("start_ts") * 1000 + F.dayofyear("start_ts") * 100000).collect()
    # positions are a permutation 1..n per key, consistent with the order
    by: dict[str, list] = {}
    for r in got:
        by.setdefault(r.collection_id, []).append((r.position, r.start_ts, r.end_ts))
    for k, v in by.items():
        v.sort()
        assert [p for p, _, _ in v] == list(range(1, len(v) + 1))
        assert [(s, e) for _, s, e in v] == sorted((s, e) for _, s, e in v)
