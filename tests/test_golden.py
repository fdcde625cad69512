"""Golden maintenance and query cases with hand-checked expected gaps."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gapwatch.functions.times import normalize_end
from gapwatch.operators import maintain as mt
from gapwatch.operators import query as q

GAPS = "collection_id string, start_ts timestamp_ntz, end_ts timestamp_ntz"
EVENTS = "collection_id string, seq long, op string, start_ts timestamp_ntz, end_ts timestamp_ntz"


BUOY, GLACIER = "BUOY_SALINITY___3_4", "GLACIER_EDGE___0_9"


def h(hour: int) -> dt.datetime:
    """An hour of a week in 2019."""
    return dt.datetime(2019, 11, 4) + dt.timedelta(hours=hour)


def last(hour: int) -> dt.datetime:
    """The last second before an hour, where a granule that reaches up to it ends."""
    return h(hour) - dt.timedelta(seconds=1)


def _gaps(spark, rows, cid=BUOY):
    return spark.createDataFrame([(cid, s, e) for s, e in rows], GAPS)


def _granules(spark, rows, cid=BUOY):
    raw = spark.createDataFrame([(cid, s, e) for s, e in rows], GAPS)
    return raw.withColumn("end_ts", normalize_end("end_ts"))


def _rows(df, cid=BUOY):
    return sorted((r.start_ts, r.end_ts) for r in df.collect() if r.collection_id == cid)


# Gaps before, closed granule times, gaps after.
INGEST_CASES = {
    "front_trimmed": ([(h(10), h(20))], [(h(4), last(13))], [(h(13), h(20))]),
    "tail_trimmed": ([(h(10), h(20))], [(h(17), last(31))], [(h(10), h(17))]),
    "beside": ([(h(10), h(20))], [(h(2), last(10)), (h(20), last(22))], [(h(10), h(20))]),
    "hourly_granules": ([(h(0), h(9))], [(h(k), last(k + 1)) for k in (2, 3, 4, 7)], [(h(0), h(2)), (h(5), h(7)), (h(8), h(9))]),
    "one_gap_of_three": ([(h(0), h(1)), (h(5), h(6)), (h(8), h(9))], [(h(5), last(6))], [(h(0), h(1)), (h(8), h(9))]),
}

DELETE_CASES = {
    "bridge": ([(h(1), h(3)), (h(7), h(9))], [(h(3), last(7))], [(h(1), h(9))]),
    "within_a_gap": ([(h(1), h(30))], [(h(11), last(12))], [(h(1), h(30))]),
    "same_granule_twice": ([(h(40), h(41))], [(h(2), last(5)), (h(2), last(5))], [(h(2), h(5)), (h(40), h(41))]),
}


@pytest.mark.parametrize("name", sorted(INGEST_CASES))
def test_ingest_goldens(spark, name):
    before, granules, after = INGEST_CASES[name]
    out = mt.apply_ingest(_gaps(spark, before), _granules(spark, granules))
    assert _rows(out) == after


@pytest.mark.parametrize("name", sorted(DELETE_CASES))
def test_delete_goldens(spark, name):
    before, granules, after = DELETE_CASES[name]
    out = mt.apply_deletes(_gaps(spark, before), _granules(spark, granules))
    assert _rows(out) == after


def test_ingest_isolation_and_idempotence(spark):
    before = [(h(0), h(48))]
    gaps = _gaps(spark, before).unionByName(_gaps(spark, before, GLACIER))
    granules = _granules(spark, [(h(12), last(15))])
    once = mt.apply_ingest(gaps, granules)
    twice = mt.apply_ingest(once, granules.unionByName(granules))
    assert _rows(once, GLACIER) == before
    assert sorted(once.collect()) == sorted(twice.collect())


def test_deletion_overlap_warning(spark):
    gaps = _gaps(spark, [(h(20), h(26))])
    deleted = spark.createDataFrame([(BUOY, h(25), last(29)), (BUOY, h(26), last(27))], GAPS).select(
        "collection_id", F.col("start_ts").alias("granule_start"), F.col("end_ts").alias("granule_end"),
        "start_ts", normalize_end("end_ts").alias("end_ts"))
    rows = mt.deletion_overlaps(gaps, deleted).collect()
    assert [(r.granule_start, r.granule_end, r.gap_start) for r in rows] == [(h(25), last(29), h(20))]


def s(x: float) -> dt.datetime:
    return dt.datetime(2000, 1, 1) + dt.timedelta(seconds=x)


# Each case starts from the single gap [0, 60) seconds; events are closed ranges in order.
REPLAY_CASES = {
    "fractions": ([("ingest", 10.25, 19.999)], [(0, 10.25), (20, 60)]),
    "instant": ([("ingest", 10, 10)], [(0, 10), (11, 60)]),
    "nested": ([("ingest", 5, 49), ("ingest", 10, 14), ("ingest", 20, 24)], [(0, 5), (50, 60)]),
    "back_to_back": ([("ingest", 10, 19), ("ingest", 20, 29)], [(0, 10), (30, 60)]),
    "still_covered": ([("ingest", 10, 29), ("ingest", 20, 39), ("delete", 10, 29)], [(0, 30), (40, 60)]),
    "outside_extent": ([("delete", 70, 79)], [(0, 60), (70, 80)]),
    "ingest_first": ([("ingest", 10, 29), ("delete", 10, 29)], [(0, 60)]),
    "delete_first": ([("delete", 10, 29), ("ingest", 10, 29)], [(0, 10), (30, 60)]),
}


@pytest.mark.parametrize("name", sorted(REPLAY_CASES))
def test_replay_cases(spark, name):
    events, after = REPLAY_CASES[name]
    ev = spark.createDataFrame(
        [("C___1", i, op, s(a), s(b)) for i, (op, a, b) in enumerate(events)], EVENTS
    ).withColumn("end_ts", normalize_end("end_ts"))
    out = mt.replay_events(_gaps(spark, [(s(0), s(60))], "C___1"), ev)
    assert _rows(out, "C___1") == [(s(a), s(b)) for a, b in after]


def j(month, day, h=0, m=0, sec=0):
    return dt.datetime(2024, month, day, h, m, sec)


OPEN = dt.datetime(9999, 12, 31, 23, 59, 59, 999999)
QGAPS = [(1, j(1, 1), j(1, 5)), (2, j(1, 7), j(1, 7, 0, 0, 30)), (3, j(1, 10), j(1, 14)), (4, j(1, 20), OPEN)]
QREASONS = [(j(1, 2), j(1, 3), "maintenance"), (j(1, 5), j(1, 6), "touching"), (j(1, 9), j(1, 11), "outage"),
            (j(1, 13, 23, 59, 50), j(1, 15), "calibration")]
A = (j(1, 2), j(1, 3), "maintenance")
B = (j(1, 7), j(1, 7, 0, 0, 30), None)
C = (j(1, 10), j(1, 11), "outage")
D = (j(1, 13, 23, 59, 50), j(1, 14), "calibration")
E = (j(1, 20), j(2, 1), None)

QUERY_CASES = {
    "all": ({}, [A, B, C, D, E]),
    "unknown_only": ({"unknown_only": True}, [B, E]),
    "tolerance_30": ({"tol": 30}, [A, B, C, E]),
    "tolerance_31": ({"tol": 31}, [A, C, E]),
    "tolerance_two_days": ({"tol": 172800}, [E]),
    "window": ({"start": "2024-01-04", "end": "2024-01-08"}, [(j(1, 1), j(1, 5), None), B]),
    "instant_window": ({"start": "2024-01-12", "end": "2024-01-12"}, [(j(1, 10), j(1, 14), None)]),
}


@pytest.mark.parametrize("name", sorted(QUERY_CASES))
def test_query_cases(spark, name):
    args, want = QUERY_CASES[name]
    gaps = spark.createDataFrame([(i, "Q___1", a, b) for i, a, b in QGAPS],
                                 "gap_id long, collection_id string, start_ts timestamp_ntz, end_ts timestamp_ntz")
    reasons = spark.createDataFrame([("Q___1", a, b, r) for a, b, r in QREASONS],
                                    "collection_id string, start_ts timestamp_ntz, end_ts timestamp_ntz, reason string")
    tol = spark.createDataFrame([("Q___1", args.get("tol", 0))], "collection_id string, tolerance_s long")
    out = q.query_gaps(gaps, reasons, tol, args.get("start"), args.get("end"), j(2, 1),
                       args.get("unknown_only", False))
    got = sorted(((r.start_ts, r.end_ts, r.reason) for r in out.collect()), key=str)
    assert got == sorted(want, key=str)


def test_reason_lookup(spark):
    reasons = spark.createDataFrame([("Q___1", a, b, r) for a, b, r in QREASONS],
                                    "collection_id string, start_ts timestamp_ntz, end_ts timestamp_ntz, reason string")
    assert [r.reason for r in q.get_reasons(reasons, "2024-01-03", "2024-01-06").collect()] == ["touching"]
    assert q.get_reasons(reasons, "2024-01-10", "2024-01-10").count() == 0
    with pytest.raises(ValueError):
        q.get_reasons(reasons, "2024-02-01", "2024-01-01")
