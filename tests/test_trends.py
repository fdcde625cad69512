"""Refused requests, report differences and the monthly trend against plainer ways."""

from __future__ import annotations

import datetime as dt
import json
import random

from helpers import canonical, cells, t
from pyspark.sql import functions as F

from gapwatch.operators.maintain import missing_time_at, replay_events
from gapwatch.plans import maintenance, reads
from gapwatch.plans.common import registered
from gapwatch.schemas import TABLES
from gapwatch.session import read_table
from gapwatch.sources.notifications import classify_events, decode_notifications, route_events, valid_events


def test_refused_reasons_name_the_first_item_at_fault(spark, tmp_path):
    # Made-up requests; times are hours of one day.
    def item(start, end, reason="r", name="A", **other):
        at = lambda h: f"2026-01-01T{h:02d}:00:00Z"
        return {"shortname": name, "version": "1", "start_ts": at(start), "end_ts": at(end), "reason": reason} | other

    bodies = [
        [item(1, 2), item(3, 4)],                   # accepted
        [item(5, 6), item(3, 5)],                   # second overlaps the accepted request
        [item(1, 2), item(5, 6, name="B")],         # first overlaps it, before the unknown name
        [item(5, 7), item(6, 8)],                   # second overlaps the first
        [item(5, 6), item(10, 12)],                 # second overlaps a stored reason
        [item(5, 6, reason=None)], [item(6, 6)], [item(5, 6, "x" * 256)], [item(5, 6, start_ts="soon")],
        [item(5, 6)],                               # accepted: all others at that time were refused
    ]
    day = dt.datetime(2026, 1, 1)
    requests = [(i, day + dt.timedelta(minutes=i), json.dumps({"reasons": b})) for i, b in enumerate(bodies)] + [(99, day, "{")]
    calls = [(1, day, "POST", '{"collections": [{"short_name": "A", "version": "1"}, {"short_name": "A"}]}'),
             (2, day, "GET", '{"collections": []}'), (3, day, "GET", "{}"), (4, day, "POST", '{"collections": []}')]
    tables = {"collections": [("A___1", day, None)], "reasons": [("A___1", day.replace(hour=11), day.replace(hour=13), "old")],
              "reason_requests": requests, "registration_requests": calls}
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLES[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    got = {tuple(r) for r in reads.refused_requests(spark, str(tmp_path)).collect()}
    assert got == {
        ("registration", 1, 1, "missing_field"), ("registration", 2, None, "bad_method"), ("registration", 3, None, "bad_body"),
        ("reason", 1, 1, "overlap"), ("reason", 2, 0, "overlap"), ("reason", 3, 1, "overlap"), ("reason", 4, 1, "overlap"),
        ("reason", 5, 0, "missing_field"), ("reason", 6, 0, "too_short"), ("reason", 7, 0, "too_long"),
        ("reason", 8, 0, "bad_time"), ("reason", 99, None, "bad_body")}


def test_refused_reasons_are_those_not_accepted(spark, tables_dir, tmp_path):
    items = reads.add_known_gaps(spark, tables_dir, str(tmp_path))
    refused = reads.refused_requests(spark, tables_dir).where("request_kind = 'reason' and cause <> 'bad_body'")
    assert {r.request_id for r in refused.collect()} == {r.request_id for r in items.where("not accepted").collect()}


def test_monthly_trend_equals_a_replay_of_each_month(spark, tables_dir):
    trend = maintenance.monthly_gap_trend(spark, tables_dir).collect()
    ids = {r.collection_id for r in read_table(spark, tables_dir, "collections").collect()}
    assert len(trend) == 12 * len(ids)
    for month, end in ((3, dt.datetime(2026, 4, 1)), (12, dt.datetime(2027, 1, 1))):
        messages = read_table(spark, tables_dir, "granule_messages").where(F.col("sent_at") < F.lit(end).cast("timestamp_ntz"))
        events = valid_events(classify_events(route_events(decode_notifications(messages)), registered(spark, tables_dir)))
        want = {i: [0, 0.0] for i in ids}
        for r in replay_events(read_table(spark, tables_dir, "gaps"), events.checkpoint()).collect():
            if r.start_ts < end:
                want[r.collection_id][0] += 1
                want[r.collection_id][1] += (min(r.end_ts, end) - r.start_ts).total_seconds()
        got = {r.collection_id: [r.gaps, r.gap_seconds] for r in trend if r.month.month == month}
        assert {i: [n, round(s, 3)] for i, (n, s) in got.items()} == {i: [n, round(s, 3)] for i, (n, s) in want.items()}


def test_missing_time_equals_one_replay_second_by_second(spark):
    """Made-up gaps and events that often touch, repeat and cross the moments asked for."""
    rng = random.Random(5)
    span = lambda: sorted(rng.sample(range(60), 2))
    gaps = [(c, *span()) for c in "AB" for _ in range(3)]
    events = [(c, seq, rng.choice(["ingest", "delete"]), *span(), rng.randrange(60)) for seq, c in enumerate("AAABBBC" * 6)]
    interval = "collection_id string, start_ts timestamp_ntz, end_ts timestamp_ntz"
    found = missing_time_at(
        spark.createDataFrame([(c, t(s), t(e)) for c, s, e in gaps], interval),
        spark.createDataFrame([(c, t(s), t(e), n, op, t(sent)) for c, n, op, s, e, sent in events],
                              interval + ", seq long, op string, sent_at timestamp_ntz"), [t(0), t(20), t(45), t(90)])
    got = {(r.collection_id, r.moment): (r.gaps, r.gap_seconds) for r in found.collect()}
    want = {}
    for c in "ABC":
        for end in (0, 20, 45, 90):
            state = cells((s, e) for k, s, e in gaps if k == c)
            for k, _, op, s, e, sent in events:
                if k == c and sent < end:
                    state = state | set(range(s, e)) if op == "delete" else state - set(range(s, e))
            before = {x for x in state if x < end}
            want[c, t(end)] = (len(canonical(before)), float(len(before)))
    assert got == want
