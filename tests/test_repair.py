"""Repair jobs against plain Python over the same decoded rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from gapwatch.operators.maintain import apply_ingest
from gapwatch.plans import maintenance, repair
from gapwatch.plans.common import applicable_events
from gapwatch.session import read_table
from gapwatch.sources.catalog import catalog_granules
from gapwatch.sources.notifications import decode_notifications, operation


def by_collection(df) -> dict[str, list]:
    found = defaultdict(list)
    for r in df.collect():
        found[r.collection_id].append(r)
    return found


def covers(rows: list, at: dt.datetime) -> bool:
    return any(r.start_ts <= at < r.end_ts for r in rows)


@pytest.fixture(scope="module")
def plain(spark, tables_dir):
    read = lambda name: read_table(spark, tables_dir, name)
    return {"gaps": by_collection(read("gaps")), "events": by_collection(applicable_events(spark, tables_dir)),
            "granules": by_collection(catalog_granules(read("granule_pages"))),
            "collections": {r.collection_id: r for r in read("collections").collect()}}


def test_causes_match_instant_by_instant(spark, tables_dir, plain):
    decoded = decode_notifications(read_table(spark, tables_dir, "granule_messages")).where("status = 'failed' and event <> 'Delete'")
    failed = by_collection(decoded.where(operation().isNull() & decoded.execution.rlike("IngestGranule|ReprocessGranule")))
    got = by_collection(repair.diagnose_gaps(spark, tables_dir))
    seen = set()
    for name, gaps in plain["gaps"].items():
        length = lambda rows: sum(((r.end_ts - r.start_ts) for r in rows), dt.timedelta())
        assert length(got[name]) == length(gaps)
        for r in got[name]:
            for at in (r.start_ts, r.start_ts + (r.end_ts - r.start_ts) / 2, r.end_ts - dt.timedelta(microseconds=1)):
                events = [e for e in plain["events"][name] if e.start_ts <= at < e.end_ts]
                last = max(events, key=lambda e: e.seq, default=None)
                lost = [f for f in failed[name] if f.start_ts and f.end_ts and f.start_ts <= at
                        < f.end_ts.replace(microsecond=0) + dt.timedelta(seconds=1)]
                want = ("deleted" if last and last.op == "delete" else "not_applied" if last or covers(plain["granules"][name], at)
                        else "ingest_failed" if lost else "no_data")
                assert covers(gaps, at) and r.cause == want
                seen.add(want)
    assert len(seen) >= 3


def test_targeted_backfill_is_enough(spark, tables_dir, tmp_path, plain):
    found = repair.targeted_backfill(spark, tables_dir, str(tmp_path)).cache()
    want = set()
    for name in plain["collections"]:
        for g in plain["granules"][name]:
            inside = sum(((min(g.end_ts, r.end_ts) - max(g.start_ts, r.start_ts)) for r in plain["gaps"][name]
                          if r.start_ts < g.end_ts and g.start_ts < r.end_ts), dt.timedelta())
            if inside:
                want.add((name, g.granule_id, g.start_ts, g.end_ts, inside.total_seconds()))
    assert {tuple(r) for r in found.collect()} == want and found.count() == len(want) > 0
    gaps = apply_ingest(read_table(spark, tables_dir, "gaps"), found)
    assert sorted(gaps.collect()) == sorted(maintenance.forced_backfill(spark, tables_dir).collect())
    assert spark.read.json(f"{tmp_path}/messages").count() >= len(want)
