"""Reason requests accepted in arrival order, and the approximate queries' error bounds."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
import tempfile

from pyspark.sql import functions as F
from gapwatch.operators.query import close_open_rows
from gapwatch.plans import analytics, reads
from gapwatch.schemas import COLLECTIONS, REASON_REQUESTS, REASONS, TABLES
from gapwatch.session import read_table
from helpers import t


def _body(*items):
    return json.dumps({"reasons": [
        {"shortname": n, "version": v, "start_ts": s, "end_ts": e, "reason": r} for n, v, s, e, r in items]})


def test_reason_requests_apply_in_order(spark):
    # Made-up registry, stored reason and request log exercising every acceptance rule.
    folder = tempfile.mkdtemp(prefix="gapwatch-reasons-")
    t0 = dt.datetime(2026, 1, 1)
    spark.createDataFrame([("A___1", t0, None), ("B___1", t0, None)], COLLECTIONS).write.parquet(
        f"{folder}/collections.parquet")
    spark.createDataFrame([("A___1", dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 1, 1), "stored")], REASONS
                          ).write.parquet(f"{folder}/reasons.parquet")
    day = "2020-01-01T"
    requests = [
        (1, _body(("A", "1", day + "00:30:00Z", day + "02:00:00Z", "overlaps stored"))),
        (2, _body(("A", "1", day + "02:00:00Z", day + "03:00:00Z", "fine"),
                  ("B", "1", day + "00:00:00Z", day + "00:00:00.5Z", "too short"))),
        (3, _body(("A", "1", day + "02:30:00Z", day + "04:00:00Z", "overlaps only a refused request"))),
        (4, _body(("A", "1", day + "03:00:00Z", day + "05:00:00Z", "overlaps accepted request 3"))),
        (5, _body(("B", "1", day + "01:00:00Z", day + "02:00:00Z", "x"),
                  ("B", "1", day + "01:30:00Z", day + "03:00:00Z", "overlaps its own request"))),
        (6, '{"reasons": [ {"shortname": "A"'),
        (7, _body(("C", "1", day + "00:00:00Z", day + "01:00:00Z", "unregistered"))),
        (8, _body(("A", "1", day + "05:00:00+01:00", day + "07:00:00+01:00", "touches 3 after UTC"))),
        (9, _body(("A", "1", "2020-01-02", "2020-01-03", "date only"), ("A", "1", "March 9", "2020-01-04", "bad"))),
    ]
    rows = [(rid, t0 + dt.timedelta(hours=rid), body) for rid, body in requests]
    spark.createDataFrame(rows, REASON_REQUESTS).write.parquet(f"{folder}/reason_requests.parquet")

    out = reads.add_known_gaps(spark, folder, out_dir=f"{folder}/out")
    decided = {(r.request_id, r.item_index): r.accepted for r in out.collect()}
    accepted = sorted({rid for (rid, _), ok in decided.items() if ok})
    assert accepted == [3, 8]
    assert 6 not in {rid for rid, _ in decided}
    eight = out.filter("request_id = 8").first()
    assert (eight.start_ts, eight.end_ts) == (dt.datetime(2020, 1, 1, 4), dt.datetime(2020, 1, 1, 6))


def _within(values, v, q):
    n = len(values)
    k = math.ceil(q * n)
    below = sum(1 for x in values if x < v)
    upto = sum(1 for x in values if x <= v)
    return below <= k + 0.01 * n and upto >= k - 0.01 * n and min(values) <= v <= max(values)


def test_approx_gap_length_quantiles_bounds(spark, tables_dir):
    gaps = read_table(spark, tables_dir, "gaps").collect()
    as_of = dt.datetime(2027, 1, 1)
    lengths: dict[str, list[float]] = {}
    for g in gaps:
        end = as_of if g.end_ts.year == 9999 else g.end_ts
        lengths.setdefault(g.collection_id, []).append(max((end - g.start_ts) / dt.timedelta(microseconds=1) / 1e6, 0.0))
    for r in analytics.approx_gap_length_quantiles(spark, tables_dir).collect():
        vals = lengths[r.collection_id]
        assert r.gaps == len(vals)
        for q, v in ((0.5, r.p50_seconds), (0.9, r.p90_seconds), (0.99, r.p99_seconds)):
            assert _within(vals, v, q)


def test_schemas_cover_every_table():
    assert set(TABLES) >= {"collections", "gaps", "reasons", "granule_messages", "granule_pages"}


def test_only_the_last_row_closes(spark):
    """An open row that another one follows stays open in the main read."""
    rows = spark.createDataFrame(
        [("a", "2020-01-01", "9999-12-31 23:59:59", "r"), ("a", "2021-01-01", "2021-02-01", "r"),
         ("b", "2020-01-01", "2020-02-01", "r"), ("b", "2021-01-01", "9999-12-31 23:59:59", "r")],
        "collection_id string, start_ts string, end_ts string, reason string").withColumns(
        {c: F.col(c).cast("timestamp_ntz") for c in ("start_ts", "end_ts")})
    ends = lambda last_row: {(r.collection_id, r.start_ts.year): (r.end_ts.year, r.reason)
                             for r in close_open_rows(rows, "2027-01-01", last_row=last_row).collect()}
    assert ends(True) == {("a", 2020): (9999, "r"), ("a", 2021): (2021, "r"), ("b", 2020): (2020, "r"), ("b", 2021): (2027, None)}
    assert ends(False)["a", 2020] == (2027, None)


ITEMS = "request_id long, received_at timestamp_ntz, collection_id string, start_ts timestamp_ntz, end_ts timestamp_ntz, rule string"
