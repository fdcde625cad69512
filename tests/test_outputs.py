"""What registration, list and report jobs write besides their result, and shared outages."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from gapwatch.plans import analytics, catalog, reads
from gapwatch.session import read_table
from gapwatch.sources.store import latest_version


def written(spark, folder, name):
    return spark.read.parquet(latest_version(spark, f"{folder}/{name}"))


def rows(df):
    return sorted(map(str, df.collect()))


def test_suggested_tolerances(spark, tables_dir):
    cadence = {r.collection_id: r.cadence_seconds for r in catalog.estimate_granule_cadence(spark, tables_dir).collect()}
    stored = {r.collection_id: r.tolerance_s for r in reads.gaps_meeting_tolerance(spark, tables_dir).collect()}
    registered = {r.collection_id for r in read_table(spark, tables_dir, "collections").collect()}
    found = catalog.tolerance_suggestions(spark, tables_dir).collect()
    assert {r.collection_id for r in found} == registered & set(cadence)
    for r in found:
        assert r.suggested_tolerance == int(cadence[r.collection_id])
        assert r.stored_tolerance == stored.get(r.collection_id, r.stored_tolerance)


def test_shared_outages_match_counts_at_every_cut(spark, tables_dir):
    as_of = dt.datetime(2027, 1, 1)
    spans = {r.collection_id: (r.temporal_extent_start, as_of if r.temporal_extent_end.year == 9999 else r.temporal_extent_end)
             for r in read_table(spark, tables_dir, "collections").where(F.col("temporal_extent_end").isNotNull()).collect()}
    gaps = {}
    for r in read_table(spark, tables_dir, "gaps").collect():
        gaps.setdefault(r.collection_id, []).append((r.start_ts, r.end_ts))

    def counts(at):
        active = [c for c, (start, end) in spans.items() if start <= at < end]
        return len(active), sum(any(s <= at < e for s, e in gaps.get(c, [])) for c in active)

    cuts = sorted({t for span in spans.values() for t in span} | {t for own in gaps.values() for span in own for t in span})
    want = []
    for start, end in zip(cuts, cuts[1:]):
        active, missing = counts(start)
        if want and want[-1][1] == start and want[-1][2:] == (active, missing):
            want[-1] = (want[-1][0], end, active, missing)
        elif active:
            want.append((start, end, active, missing))
    assert sorted(map(tuple, analytics.shared_outage_timeline(spark, tables_dir).collect())) == want
