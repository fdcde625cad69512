"""Interval algebra on keyed half-open intervals ``[start_ts, end_ts)``.

Tables of gaps, reasons and granules are sets of keyed time intervals.  These operators
treat them as sets of *instants* (row-level set operations would be wrong) and return
canonical form: per key, non-empty maximal intervals that neither overlap nor touch, so
equal time sets give equal rows.  All of them run as one endpoint sweep
(:mod:`gapwatch.operators.sweep`), with no per-key window and no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwatch.functions.times import micros, micros_between, to_ntz
from gapwatch.operators.sweep import DEFAULT_BUCKET_MICROS, label_runs, ordered_scan, runs, time_bucket

KEY = ("collection_id",)


def endpoints(
    df: DataFrame, keys: Sequence[str], delta: str, others: Sequence[str] = (),
    start: str = "start_ts", end: str = "end_ts",
) -> DataFrame:
    """+1 at each non-empty interval's start and -1 at its end, in column ``delta``;
    the ``others`` delta columns are 0."""
    zeros = [F.lit(0).alias(o) for o in others]
    return df.filter(F.col(start) < F.col(end)).select(
        *keys,
        F.explode(F.array(
            F.struct(F.col(start).alias("ts"), F.lit(1).alias(delta), *zeros),
            F.struct(F.col(end).alias("ts"), F.lit(-1).alias(delta), *zeros),
        )).alias("_p"),
    ).select(*keys, "_p.*")


def _two_sets(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    return endpoints(left, keys, "l", ["r"]).unionByName(
        endpoints(right, keys, "r", ["l"]).select(*keys, "ts", "l", "r")
    )


def merge_intervals(df: DataFrame, keys: Sequence[str] = KEY,
                    bucket_micros: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """Coalesce overlapping **and touching** intervals into maximal ones; empty ones vanish."""
    return runs(endpoints(df, keys, "d"), keys, ["d"], lambda c: c["d"] > 0, bucket_micros)


def union_intervals(left: DataFrame, right: DataFrame, keys: Sequence[str] = KEY,
                    bucket_micros: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """Temporal union of two interval sets, canonical."""
    return runs(_two_sets(left, right, keys), keys, ["l", "r"],
                lambda c: (c["l"] > 0) | (c["r"] > 0), bucket_micros)


def subtract_intervals(left: DataFrame, right: DataFrame, keys: Sequence[str] = KEY,
                       bucket_micros: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """Temporal difference: time in ``left`` that no ``right`` interval of the key covers.

    A left interval may be kept, trimmed, split or removed; touching left intervals that
    survive are merged.
    """
    return runs(_two_sets(left, right, keys), keys, ["l", "r"],
                lambda c: (c["l"] > 0) & (c["r"] <= 0), bucket_micros)


def intersect_intervals(left: DataFrame, right: DataFrame, keys: Sequence[str] = KEY,
                        bucket_micros: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """Temporal intersection: time covered by both sets, canonical."""
    return runs(_two_sets(left, right, keys), keys, ["l", "r"],
                lambda c: (c["l"] > 0) & (c["r"] > 0), bucket_micros)


def difference_sides(left: DataFrame, right: DataFrame, left_label: str, right_label: str,
                     keys: Sequence[str] = KEY, label_col: str = "side",
                     bucket_micros: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """Symmetric difference with the side named: maximal intervals in exactly one set,
    labelled ``left_label`` or ``right_label`` in ``label_col``."""
    res = label_runs(
        _two_sets(left, right, keys), keys, ["l", "r"],
        lambda c: F.when((c["l"] > 0) & (c["r"] <= 0), F.lit(left_label))
                   .when((c["r"] > 0) & (c["l"] <= 0), F.lit(right_label)),
        bucket_micros,
    )
    return res.withColumnRenamed("label", label_col)


def filter_window(df: DataFrame, start=None, end=None, start_col: str = "start_ts",
                  end_col: str = "end_ts") -> DataFrame:
    """Rows overlapping ``[start, end)``: ``end_col > start`` and ``start_col < end``.

    Either bound may be None (unbounded).  Rows are selected, not clipped; touching the
    window is not overlap.  With ``start == end`` the rows strictly containing that
    instant are kept.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(end_col) > to_ntz(start))
    if end is not None:
        cond = cond & (F.col(start_col) < to_ntz(end))
    return df.filter(cond)


def clip(df: DataFrame, lo: Column, hi: Column, start_col: str = "start_ts",
         end_col: str = "end_ts") -> DataFrame:
    """Cut each row's interval to ``[lo, hi)``; rows left empty are dropped."""
    return (df.withColumn(start_col, F.greatest(F.col(start_col), lo))
              .withColumn(end_col, F.least(F.col(end_col), hi))
              .filter(F.col(start_col) < F.col(end_col)))


def find_overlaps(df: DataFrame, keys: Sequence[str] = KEY, start: str = "start_ts",
                  end: str = "end_ts", bucket_micros: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """Rows that overlap another row of the same key (``a.start < b.end and b.start <
    a.end``); touching is legal and identical rows conflict with each other.

    In ``(start, end)`` order a row conflicts exactly when an earlier row ends after its
    start or the next row starts before its end, so one ordered scan finds every
    conflict without a self join.
    """
    scanned = ordered_scan(
        df, keys, [start, end], time_bucket(start, bucket_micros),
        running=[("_max_end_before", "max", F.col(end))],
        following=[("_next_start", F.col(start))],
    )
    conflict = F.coalesce(F.col(start) < F.col("_max_end_before"), F.lit(False)) | F.coalesce(
        F.col("_next_start") < F.col(end), F.lit(False)
    )
    return scanned.filter(conflict).drop("_max_end_before", "_next_start")


def row_positions(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                  name: str = "position") -> DataFrame:
    """1-based position of each row within its key in ``order``, without a per-key window."""
    scanned = ordered_scan(df, keys, order, bucket, running=[("_before", "count", F.lit(1))])
    return scanned.withColumn(name, (F.col("_before") + 1).cast("int")).drop("_before")


def time_inside(spans: DataFrame, intervals: DataFrame, keys: Sequence[str] = KEY, name: str = "micros_inside",
                bucket_micros: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """Distinct ``spans`` with the microseconds that ``intervals`` of the key cover inside each.

    One ordered scan gives the covered time before any instant, and a span takes the difference
    of its two ends, so no span meets an interval as a pair.
    """
    keys = list(keys)
    merged = merge_intervals(intervals, keys, bucket_micros)
    span = F.struct(*spans.columns).alias("_span")
    no_span = F.lit(None).cast(spans.select(span).schema["_span"].dataType).alias("_span")
    zero = F.lit(0).cast("long")
    point = lambda ts, side, done, opened, step: F.struct(
        F.col(ts).alias("ts"), F.lit(side).alias("side"), done.alias("done"), opened.alias("opened"), F.lit(step).alias("step"))
    asked = spans.select(*keys, span, F.explode(F.array(
        point("start_ts", -1, zero, F.lit(None).cast("long"), 0), point("end_ts", 1, zero, F.lit(None).cast("long"), 0))).alias("_p"))
    marks = merged.select(*keys, no_span, F.explode(F.array(
        point("start_ts", 0, zero, micros("start_ts"), 1),
        point("end_ts", 0, micros_between("start_ts", "end_ts"), F.lit(None).cast("long"), -1))).alias("_p"))
    points = asked.unionByName(marks).select(*keys, "_span", "_p.*").withColumn("_asks", F.abs("side"))
    scanned = ordered_scan(points, keys, ["ts", "_asks"], time_bucket("ts", bucket_micros), running=[
        ("_done", "sum", F.col("done")), ("_since", "max", F.col("opened")), ("_open", "sum", F.col("step"))])
    before = F.col("_done") + F.when(F.col("_open") > 0, micros("ts") - F.col("_since")).otherwise(0)
    return scanned.filter("side <> 0").groupBy("_span").agg((F.sum(F.col("side") * before) / F.count_if(F.col("side") == 1)).cast(
        "long").alias(name)).select("_span.*", name)
