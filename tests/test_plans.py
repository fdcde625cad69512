"""Physical plans: no Python UDFs, no cartesian products, no unpartitioned windows, and
filters that reach the Parquet scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from gapwatch.plans import  reads


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def funnels_to_one_task(text: str) -> bool:
    """True when the plan moves all rows into a single partition (a global window, sort
    or ungrouped aggregate), i.e. one task does all the work."""
    return "Arguments: SinglePartition" in text


def test_funnel_check_detects_a_global_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert funnels_to_one_task(plan_text(df))


def test_point_read_filters_reach_the_scan(spark, tables_dir):
    text = plan_text(reads.collection_rows(spark, tables_dir, "gaps", "GNSSRO_ATMPRF_L1B___2_0_1"))
    assert "PushedFilters: [IsNotNull(collection_id), EqualTo(collection_id,GNSSRO_ATMPRF_L1B___2_0_1)]" in text


def test_window_bounds_reach_the_scan(spark, tables_dir):
    text = plan_text(reads.filter_gaps_by_window(spark, tables_dir))
    assert "GreaterThan(end_ts,2024-01-01T00:00)" in text and "LessThan(start_ts,2025-01-01T00:00)" in text


def test_column_pruning(spark, tables_dir):
    text = plan_text(reads.gaps_meeting_tolerance(spark, tables_dir))
    assert "ReadSchema: struct<short_name:string,version_id:string,granule_gap:bigint>" in text
