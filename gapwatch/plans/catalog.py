"""Jobs over catalog exports: granule pages, coverage, cadence, extents and messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.functions.times import micros_between
from gapwatch.operators.intervals import KEY, endpoints
from gapwatch.operators.sweep import label_runs, ordered_scan
from gapwatch.plans.common import registered, tolerances_by_collection
from gapwatch.session import fresh_dir, read_table, stage
from gapwatch.sources.catalog import (
    collection_extents,
    encode_messages,
    flatten_pages,
    normalize_granules as normalize,
    page_entries,
)


def flatten_granule_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported catalog search pages as one typed row per distinct granule entry."""
    return flatten_pages(read_table(spark, tables_dir, "granule_pages"))


def normalize_granules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogued granules' closed ranges as half-open ranges ending one second after the
    floored end, with ``valid`` false for rows to quarantine."""
    return normalize(flatten_pages(read_table(spark, tables_dir, "granule_pages")))


def granule_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection, the maximal intervals its valid catalogued granules cover
    (overlapping and touching ones merged) and how many distinct granules lie in each.

    One endpoint sweep does both: coverage counts find the runs, and a +1 at each distinct
    granule's start, carried through the sweep, counts the granules inside each run.
    """
    # Ends that differ within a second are the same once normalized.
    g = stage(normalize(flatten_pages(read_table(spark, tables_dir, "granule_pages"))).filter("valid").distinct())
    ev = endpoints(g, KEY, "d", ["n"]).unionByName(
        g.select("collection_id", F.col("start_ts").alias("ts"), F.lit(0).alias("d"), F.lit(1).alias("n")))
    res = label_runs(ev, KEY, ["d", "n"], lambda c: F.when(c["d"] > 0, F.lit("covered")), carry=["n"])
    return res.select("collection_id", "start_ts", "end_ts",
                      (F.col("n_at_end") - F.col("n_at_start")).cast("long").alias("granules"))


def estimate_granule_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection, the lower median spacing of consecutive distinct granule starts
    (seconds), to choose a sensible gap tolerance.

    Spacings are counted per distinct value first (cadences are regular, so this is
    small), then the median is found with a bucket-parallel running count, never by
    sorting a whole collection in one task.
    """
    g = normalize(flatten_pages(read_table(spark, tables_dir, "granule_pages"))).filter("valid")
    starts = stage(g.select("collection_id", "start_ts").distinct())
    from gapwatch.operators.sweep import time_bucket

    nxt = ordered_scan(starts, KEY, ["start_ts"], time_bucket("start_ts"),
                       following=[("_next", F.col("start_ts"))])
    diffs = nxt.filter(F.col("_next").isNotNull()).select(
        "collection_id", micros_between("start_ts", "_next").alias("diff"))
    counts = diffs.groupBy("collection_id", "diff").agg(F.count(F.lit(1)).alias("n"))
    totals = starts.groupBy("collection_id").agg(F.count(F.lit(1)).alias("granules"))
    # log-scale buckets keep the scan parallel even when spacings are irregular
    bucket = F.floor(F.log2(F.col("diff").cast("double") + 2.0) * 64).cast("long")
    cum = ordered_scan(counts, KEY, ["diff"], bucket, running=[("_before", "sum", F.col("n"))])
    k = totals.withColumn("_target", F.ceil((F.col("granules") - 1) / 2).cast("long"))
    pick = cum.join(k, "collection_id").filter(
        (F.col("_before") < F.col("_target")) & (F.col("_before") + F.col("n") >= F.col("_target")))
    return pick.select("collection_id", "granules", (F.col("diff") / F.lit(1e6)).alias("cadence_seconds"))


def tolerance_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tolerance that each registered collection's cadence suggests, next to the stored
    one: with it, a gap as long as one missing granule is still reported."""
    return estimate_granule_cadence(spark, tables_dir).join(
        tolerances_by_collection(spark, tables_dir), "collection_id").select(
        "collection_id", "cadence_seconds", F.floor("cadence_seconds").alias("suggested_tolerance"),
        F.col("tolerance_s").alias("stored_tolerance"))


def read_collection_extents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each collection's temporal extent from its newest parsable metadata document."""
    return collection_extents(read_table(spark, tables_dir, "collection_docs")).select(
        "collection_id", "found", "extent_start", "extent_end")


def extent_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered collections whose stored extent differs from their newest catalog
    extent (registration never refreshes extents)."""
    ext = collection_extents(read_table(spark, tables_dir, "collection_docs")).filter("found")
    reg = read_table(spark, tables_dir, "collections")
    d = reg.join(ext, "collection_id")
    differs = (~F.col("temporal_extent_start").eqNullSafe(F.col("extent_start"))) | F.col(
        "temporal_extent_end").isNull() | (~F.col("temporal_extent_end").eqNullSafe(F.col("extent_end")))
    return d.filter(differs).select(
        "collection_id", F.col("temporal_extent_start").alias("registered_start"),
        F.col("temporal_extent_end").alias("registered_end"),
        F.col("extent_start").alias("catalog_start"), F.col("extent_end").alias("catalog_end"))


def encode_backfill_messages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Catalogued granules of registered collections as queue messages of the event
    format, written as JSON lines (to ``out_dir`` or a fresh shared folder) and read back."""
    entries = page_entries(read_table(spark, tables_dir, "granule_pages")).join(
        registered(spark, tables_dir).select("collection_id"), "collection_id", "left_semi")
    path = out_dir or fresh_dir(spark, "backfill-messages")
    encode_messages(entries).write.mode("errorifexists").json(path)
    return spark.read.schema("id string, message_body string").json(path)
