"""Column functions: zone-free time arithmetic, ISO parsing, formatting and ids.

The test session runs in America/New_York, so daylight-saving days are exercised.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gapwatch.functions.ids import collection_id_from_parts, report_name, split_collection_id
from gapwatch.functions.times import (
    format_gap_time,
    format_iso_time,
    from_micros,
    micros,
    normalize_end,
    parse_iso_utc,
    parse_iso_wall,
)

EPOCH = dt.datetime(1970, 1, 1)


def _one(spark, text):
    return spark.createDataFrame([(text,)], "s string").select(F.col("s").cast("timestamp_ntz").alias("t"))


def test_micros_round_trip_across_dst_and_extremes(spark):
    values = ["2024-03-10 02:30:00", "2024-03-10 03:30:00", "2024-11-03 01:30:00.5",
              "1000-01-01 00:00:00", "9999-12-31 23:59:59.999999", "1969-12-31 23:59:59.000001"]
    for v in values:
        row = _one(spark, v).select(micros("t").alias("us"), from_micros(micros("t")).cast("string").alias("back")).first()
        want = dt.datetime.fromisoformat(v) - EPOCH
        assert row.us == want.days * 86_400_000_000 + want.seconds * 1_000_000 + want.microseconds
        assert row.back == v.rstrip("0").rstrip(".") if "." in v else row.back == v


def test_normalize_end_floors_then_adds_a_second(spark):
    cases = {"2000-01-01 00:00:10": "2000-01-01 00:00:11", "2000-01-01 00:00:10.999": "2000-01-01 00:00:11",
             "2024-03-10 02:59:59.5": "2024-03-10 03:00:00"}
    for raw, want in cases.items():
        assert _one(spark, raw).select(normalize_end("t").cast("string")).first()[0] == want


def test_parse_iso_wall_and_utc(spark):
    texts = ["2020-01-02T03:04:05Z", "2020-01-02 03:04:05.123", "2020-01-02T03:04:05.123456+05:30",
             "2020-01-02", "2020-02-30T00:00:00Z", "", None, "March 9rd", "2020-01-02T03:04:05.1234567Z"]
    df = spark.createDataFrame([(x,) for x in texts], "s string")
    rows = df.select(parse_iso_wall("s").alias("w"), parse_iso_utc("s").alias("u")).collect()
    w = [r.w for r in rows]
    u = [r.u for r in rows]
    assert w == [dt.datetime(2020, 1, 2, 3, 4, 5), dt.datetime(2020, 1, 2, 3, 4, 5, 123000),
                 dt.datetime(2020, 1, 2, 3, 4, 5, 123456), None, None, None, None, None, None]
    assert u == [dt.datetime(2020, 1, 2, 3, 4, 5), dt.datetime(2020, 1, 2, 3, 4, 5, 123000),
                 dt.datetime(2020, 1, 1, 21, 34, 5, 123456), dt.datetime(2020, 1, 2), None, None, None, None, None]


def test_format_times(spark):
    df = spark.createDataFrame([("2024-03-10 02:30:00.12",), ("2024-01-01 00:00:00",), ("9999-12-31 23:59:59.999999",)],
                               "s string").select(F.col("s").cast("timestamp_ntz").alias("t"))
    rows = df.select(format_gap_time("t").alias("a"), format_iso_time("t").alias("b")).collect()
    assert [r.a for r in rows] == ["2024-03-10 02:30:00.120000", "2024-01-01 00:00:00", "9999-12-31 23:59:59.999999"]
    assert rows[0].b == "2024-03-10T02:30:00.120000"


def test_collection_ids(spark):
    df = spark.createDataFrame([("MODIS_AQUA_L2", "2.1.3"), ("test", "1.0.1"), ("X", None)], "n string, v string")
    ids = [r[0] for r in df.select(collection_id_from_parts("n", "v")).collect()]
    assert ids == ["MODIS_AQUA_L2___2_1_3", "test___1_0_1", None]
    parsed = spark.createDataFrame([("MODIS_AQUA_L2___2_1_3",), ("INVALID_FORMAT",), ("A___B___1_0",)], "c string")
    valid, short, version = split_collection_id("c")
    rows = parsed.select(valid.alias("ok"), short.alias("s"), version.alias("v"),
                         report_name(short, version).alias("r")).collect()
    assert [(r.ok, r.s, r.v) for r in rows] == [(True, "MODIS_AQUA_L2", "2.1.3"), (False, None, None),
                                                (True, "A___B", "1.0")]
    assert rows[0].r == "MODIS_AQUA_L2_2_1_3_filtered_time_gaps.csv"
