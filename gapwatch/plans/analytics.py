"""Coverage analytics over the stored gap and reason tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.functions.times import from_micros, is_open_end, micros, micros_between, seconds_between, to_ntz
from gapwatch.operators import query as q
from gapwatch.operators.intervals import KEY, endpoints, intersect_intervals, merge_intervals
from gapwatch.operators.sweep import label_runs
from gapwatch.plans.common import REPORT_AS_OF
from gapwatch.session import read_table, small_side


def coverage_summary(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Per registered collection with a known extent end: extent length, number and total
    length of (clipped) gaps, the longest gap and the covered fraction.  An open extent
    ends at ``as_of``; gaps are clipped to the extent and touching gaps count separately.
    """
    c = read_table(spark, tables_dir, "collections").filter(F.col("temporal_extent_end").isNotNull())
    span_end = F.when(is_open_end("temporal_extent_end"), to_ntz(as_of)).otherwise(F.col("temporal_extent_end"))
    spans = c.select("collection_id", F.col("temporal_extent_start").alias("_s"), span_end.alias("_e"))
    g = read_table(spark, tables_dir, "gaps").join(small_side(spans), "collection_id")
    clipped = g.select("collection_id", F.greatest("start_ts", "_s").alias("cs"), F.least("end_ts", "_e").alias("ce")
                       ).filter(F.col("cs") < F.col("ce")).withColumn("len", seconds_between("cs", "ce"))
    stats = clipped.groupBy("collection_id").agg(
        F.count(F.lit(1)).alias("gap_count"), F.sum("len").alias("gap_seconds"), F.max("len").alias("longest_gap_seconds"))
    d = spans.join(stats, "collection_id", "left")
    extent = seconds_between("_s", "_e")
    gap_s = F.coalesce(F.col("gap_seconds"), F.lit(0.0))
    return d.select(
        "collection_id", extent.alias("extent_seconds"),
        F.coalesce(F.col("gap_count"), F.lit(0)).cast("long").alias("gap_count"), gap_s.alias("gap_seconds"),
        F.coalesce(F.col("longest_gap_seconds"), F.lit(0.0)).alias("longest_gap_seconds"),
        (F.lit(1.0) - F.try_divide(gap_s, extent)).alias("covered_fraction"))


def daily_gap_seconds(spark: SparkSession, tables_dir: str, year: int = 2026) -> DataFrame:
    """Per collection and calendar day of ``year`` (stored wall time), the seconds of
    stored gap time in that day; each instant counts once even where gaps touch."""
    lo, hi = dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)
    gaps = read_table(spark, tables_dir, "gaps").filter(
        (F.col("end_ts") > to_ntz(lo)) & (F.col("start_ts") < to_ntz(hi)))
    merged = merge_intervals(gaps)
    clipped = merged.select("collection_id", F.greatest("start_ts", to_ntz(lo)).alias("s"),
                            F.least("end_ts", to_ntz(hi)).alias("e")).filter(F.col("s") < F.col("e"))
    last = from_micros(micros("e") - F.lit(1))
    days = clipped.withColumn("gap_day", F.explode(F.sequence(F.to_date("s"), F.to_date(last), F.expr("interval 1 day"))))
    day_start = F.col("gap_day").cast("timestamp_ntz")
    day_end = F.date_add("gap_day", 1).cast("timestamp_ntz")
    part = days.select("collection_id", "gap_day",
                       micros_between(F.greatest("s", day_start), F.least("e", day_end)).alias("us"))
    return part.groupBy("collection_id", "gap_day").agg((F.sum("us") / F.lit(1e6)).alias("gap_seconds")).filter(
        F.col("gap_seconds") > 0)


def unexplained_gap_time(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Per collection with stored gaps: total gap time, the part recorded reasons explain
    and the unexplained remainder (which the main read hides).  Open ends count to
    ``as_of``; each instant counts once.  One endpoint sweep labels explained and
    unexplained gap time together."""
    gaps = read_table(spark, tables_dir, "gaps")
    closed = gaps.withColumn("end_ts", F.when(is_open_end("end_ts"), to_ntz(as_of)).otherwise(F.col("end_ts")))
    reasons = read_table(spark, tables_dir, "reasons")
    ev = endpoints(closed, KEY, "g", ["r"]).unionByName(endpoints(reasons, KEY, "r", ["g"]).select("collection_id", "ts", "g", "r"))
    runs = label_runs(ev, KEY, ["g", "r"], lambda c: F.when((c["g"] > 0) & (c["r"] > 0), F.lit("explained"))
                      .when(c["g"] > 0, F.lit("unexplained")))
    sums = runs.groupBy("collection_id").agg(
        F.sum(F.when(F.col("label") == "explained", micros_between("start_ts", "end_ts")).otherwise(0)).alias("_e"),
        F.sum(F.when(F.col("label") == "unexplained", micros_between("start_ts", "end_ts")).otherwise(0)).alias("_u"))
    ids = gaps.select("collection_id").distinct()
    d = ids.join(sums, "collection_id", "left").na.fill(0, ["_e", "_u"])
    return d.select("collection_id", ((F.col("_e") + F.col("_u")) / F.lit(1e6)).alias("gap_seconds"),
                    (F.col("_e") / F.lit(1e6)).alias("explained_seconds"),
                    (F.col("_u") / F.lit(1e6)).alias("unexplained_seconds"))


def gap_time_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total explained gap time per kind of reason across collections, reason texts
    compared after trimming white space and lower-casing."""
    pieces = q.annotate_gaps(read_table(spark, tables_dir, "gaps"), read_table(spark, tables_dir, "reasons")).filter(
        F.col("reason").isNotNull())
    key = F.lower(F.regexp_replace("reason", r"(?U)^\s+|\s+$", ""))
    return pieces.withColumn("reason_key", key).groupBy("reason_key").agg(
        (F.sum(micros_between("start_ts", "end_ts")) / F.lit(1e6)).alias("explained_seconds"),
        F.count_distinct("gap_id").alias("gaps"), F.count_distinct("collection_id").alias("collections"))


def approx_gap_length_quantiles(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Approximate median, 90th and 99th percentile of stored gap lengths per collection
    (open ends count to ``as_of``), from mergeable quantile sketches."""
    g = read_table(spark, tables_dir, "gaps")
    end = F.when(is_open_end("end_ts"), to_ntz(as_of)).otherwise(F.col("end_ts"))
    length = F.greatest(seconds_between(F.col("start_ts"), end), F.lit(0.0))
    qs = F.percentile_approx(length, [0.5, 0.9, 0.99], 10_000)
    return g.groupBy("collection_id").agg(F.count(F.lit(1)).alias("gaps"), qs.alias("_q")).select(
        "collection_id", "gaps", F.col("_q")[0].alias("p50_seconds"), F.col("_q")[1].alias("p90_seconds"),
        F.col("_q")[2].alias("p99_seconds"))


def yearly_coverage(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Per registered collection and calendar year of its extent: seconds of extent in the
    year, seconds of stored gap time in it (gaps merged, clipped to the extent, each
    instant once) and the covered fraction.  An open extent ends at ``as_of``; a null end
    gives no rows.  Years are wall-clock calendar years.
    """
    c = read_table(spark, tables_dir, "collections").filter(F.col("temporal_extent_end").isNotNull())
    span_end = F.when(is_open_end("temporal_extent_end"), to_ntz(as_of)).otherwise(F.col("temporal_extent_end"))
    spans = small_side(c.select("collection_id", F.col("temporal_extent_start").alias("_s"), span_end.alias("_e"))
                       .filter(F.col("_s") < F.col("_e")))
    gaps = merge_intervals(read_table(spark, tables_dir, "gaps")).join(spans, "collection_id")
    clipped = gaps.select("collection_id", F.greatest("start_ts", "_s").alias("s"), F.least("end_ts", "_e").alias("e")
                          ).filter(F.col("s") < F.col("e"))

    def by_year(df: DataFrame, s: str, e: str, out: str) -> DataFrame:
        last = from_micros(micros(e) - F.lit(1))
        d = df.withColumn("year", F.explode(F.sequence(F.year(s), F.year(last))))
        y0 = F.make_timestamp_ntz(F.col("year"), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
        y1 = F.make_timestamp_ntz(F.col("year") + 1, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
        part = micros_between(F.greatest(F.col(s), y0), F.least(F.col(e), y1))
        return d.groupBy("collection_id", "year").agg((F.sum(part) / F.lit(1e6)).alias(out))

    extent = by_year(spans, "_s", "_e", "extent_seconds")
    gap = by_year(clipped, "s", "e", "gap_seconds")
    d = extent.join(gap, ["collection_id", "year"], "left").withColumn(
        "gap_seconds", F.coalesce(F.col("gap_seconds"), F.lit(0.0)))
    return d.select("collection_id", F.col("year").cast("int").alias("year"), "extent_seconds", "gap_seconds",
                    (F.lit(1.0) - F.col("gap_seconds") / F.col("extent_seconds")).alias("covered_fraction"))


def shared_outage_timeline(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Outages that many collections share: for every period, how many collections should
    have data and how many of them lack it.

    A collection is active over its extent, an open one up to ``as_of``; without an extent
    end it is left out.  Returns ``start_ts, end_ts, active_collections,
    missing_collections``, one row for each maximal period in which both counts stay the
    same and some collection is active.
    """
    end = F.when(is_open_end("temporal_extent_end"), to_ntz(as_of)).otherwise(F.col("temporal_extent_end"))
    active = read_table(spark, tables_dir, "collections").select(
        "collection_id", F.col("temporal_extent_start").alias("start_ts"), end.alias("end_ts"))
    missing = intersect_intervals(read_table(spark, tables_dir, "gaps"), active)
    points = endpoints(active, KEY, "a", ["m"]).unionByName(endpoints(missing, KEY, "m", ["a"]))
    # All collections form one timeline; it is swept a day at a time, like that of a single one.
    points = points.groupBy("ts").agg(F.sum("a").alias("a"), F.sum("m").alias("m")).withColumn("all", F.lit(0))
    periods = label_runs(points, ["all"], ["a", "m"], lambda c: F.when(c["a"] > 0, F.concat_ws(" ", c["a"], c["m"])))
    count = lambda n: F.split_part("label", F.lit(" "), F.lit(n)).cast("long")
    return periods.select("start_ts", "end_ts", count(1).alias("active_collections"), count(2).alias("missing_collections"))
