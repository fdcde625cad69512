"""Gap maintenance jobs: backfills, event batches, replays, rebuilds and reconciliations."""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.operators import maintain as mt
from gapwatch.operators.intervals import difference_sides, subtract_intervals
from gapwatch.operators.registry import seed_gaps, split_extents
from gapwatch.plans.common import (
    REPORT_AS_OF,
    applicable_events,
    classified_events,
    registered,
    repeated_events,
    routed_events,
)
from gapwatch.sources.notifications import classify_events, decode_notifications, route_events, valid_events
from gapwatch.functions.times import seconds_between
from gapwatch.schemas import GAPS
from gapwatch.session import fresh_dir, many_folders, read_table, small_side, stage
from gapwatch.sources.catalog import (
    catalog_granules,
    flatten_entries,
    normalize_granules,
    page_entries,
    skipped_entries,
)
from gapwatch.sources.store import committed_versions, load_partitioned, save_partitioned, save_state, save_version
from gapwatch.sources.tables import Change, Tables

INTERVAL_SCHEMA = "collection_id string, start_ts timestamp_ntz, end_ts timestamp_ntz"
_INTERVAL = ["collection_id", "start_ts", "end_ts"]


def _read_intervals(spark: SparkSession, path: str) -> DataFrame:
    with many_folders(spark):
        return spark.read.schema(INTERVAL_SCHEMA).parquet(path).select(*_INTERVAL)


def _registered_granules(spark: SparkSession, tables_dir: str) -> DataFrame:
    reg_ids = registered(spark, tables_dir).select("collection_id")
    return stage(catalog_granules(read_table(spark, tables_dir, "granule_pages")).join(reg_ids, "collection_id", "left_semi"))


def backfill_gaps(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every registered collection's gaps from scratch: its extent minus the union of its
    catalogued granules, stored as a new version of the gap table.

    Collections with a null extent end give no rows; granules of unregistered collections
    are ignored.  Skipped catalogue entries are counted per collection and cause in
    ``<out_dir>/skipped``.
    """
    entries = stage(page_entries(read_table(spark, tables_dir, "granule_pages")))
    return _backfill_from(spark, tables_dir, entries, out_dir or fresh_dir(spark, "backfill"))


def _backfill_from(spark: SparkSession, tables_dir: str, entries: DataFrame, root: str) -> DataFrame:
    reg_ids = registered(spark, tables_dir).select("collection_id")
    granules = normalize_granules(flatten_entries(entries)).filter("valid").drop("valid").join(
        reg_ids, "collection_id", "left_semi")
    seeds = seed_gaps(read_table(spark, tables_dir, "collections"))
    path = save_version(mt.backfill(seeds, granules), f"{root}/gaps", folders=True)
    save_version(skipped_entries(entries), f"{root}/skipped", partition_col=None)
    return _read_intervals(spark, path)


def forced_backfill(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Re-apply every catalogued granule to the stored gaps of registered collections
    without resetting them; time outside the stored gaps is never added.

    Only collections with granules are written anew, to the tables under ``out_dir``.
    """
    tables = Tables(spark, out_dir or fresh_dir(spark, "forced-backfill"), tables_dir)
    granules = _registered_granules(spark, tables_dir)
    gaps, ids = mt.touched(tables.read("gaps"), granules)
    tables.commit("forced backfill", {"gaps": Change(mt.apply_ingest(gaps, granules), ids)})
    return mt.canonical(tables.read("gaps").join(registered(spark, tables_dir), "collection_id", "left_semi"))


def staged_backfill(spark: SparkSession, tables_dir: str, n: int = 4, as_of=REPORT_AS_OF,
                    out_dir: str | None = None) -> DataFrame:
    """Backfill slice by slice, storing the gap state after each slice so a stopped run
    resumes from the last completed slice without re-applying it.

    Step ``i`` subtracts the granules starting in slice ``i`` of their collection; the last
    step also takes granules starting outside every slice.  The final state equals
    :func:`backfill_gaps` whatever the slice boundaries.  Each state is a committed
    version named for its step and attempt under ``out_dir``; calling again with the same ``out_dir``
    continues after the newest one.
    """
    root = (out_dir or fresh_dir(spark, "staged-backfill")).rstrip("/")
    collections = read_table(spark, tables_dir, "collections")
    slices = small_side(split_extents(collections, n, as_of).withColumnRenamed("collection_id", "_sc"))
    granules = _registered_granules(spark, tables_dir)
    # A granule belongs to the slice holding its start, or to the last step when none does.
    inside = ((F.col("collection_id") == F.col("_sc")) & (F.col("start_ts") >= F.col("slice_start"))
              & (F.col("start_ts") < F.col("slice_end")))
    step = stage(granules.join(slices, inside, "left").select(
        *_INTERVAL, F.coalesce(F.col("slice_no"), F.lit(n - 1)).alias("step")))
    done = {p.rsplit("v=", 1)[1].split(".")[0]: p for p in committed_versions(spark, f"{root}/states")}
    state_path = None
    for i in range(n):
        name = f"step-{i:04d}"
        if name in done:
            state_path = done[name]
            continue
        state = seed_gaps(collections) if state_path is None else _read_intervals(spark, state_path)
        batch = step.filter(F.col("step") == i).select(*_INTERVAL)
        state_path = save_state(mt.apply_ingest(state, batch), f"{root}/states", version=f"{name}.{uuid.uuid4().hex[:8]}")
    return _read_intervals(spark, state_path)


def _batch(spark: SparkSession, tables_dir: str, op: str, classified: DataFrame | None = None) -> DataFrame:
    events = valid_events(classified) if classified is not None else applicable_events(spark, tables_dir)
    return events.filter(F.col("op") == op)


def apply_ingest_batch(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored gaps minus the union of one batch of valid ingest notifications' granules.

    Only collections with batch granules are computed and written, to the tables under
    ``out_dir``; the others keep their rows and files (touching gaps are merged in the
    result).  Left-out ingest messages (unregistered collection or bad times) are written
    with their ``message_id`` and cause to ``<out_dir>/left_out``.
    """
    root = out_dir or fresh_dir(spark, "ingest")
    classified = classified_events(spark, tables_dir)
    ev = classified.filter(F.col("op") == "ingest")
    left_out = ev.filter(F.col("error").isNotNull()).select("sequence_number", "message_id", "collection_id", "error")
    save_version(left_out, f"{root}/left_out", partition_col=None)
    tables, batch = Tables(spark, root, tables_dir), _batch(spark, tables_dir, "ingest", classified)
    gaps, ids = mt.touched(tables.read("gaps"), batch)
    tables.commit("ingest", {"gaps": Change(mt.apply_ingest(gaps, batch), ids)})
    return mt.canonical(tables.read("gaps"))


def apply_delete_batch(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored gaps united with the whole time of one batch of deleted granules, merged with
    neighbouring gaps; the audit warnings of the batch go to ``<out_dir>/warnings``.

    Only collections with deletes are computed and written, as in :func:`apply_ingest_batch`.
    """
    root = out_dir or fresh_dir(spark, "delete")
    tables, batch = Tables(spark, root, tables_dir), _batch(spark, tables_dir, "delete")
    gaps, ids = mt.touched(tables.read("gaps"), batch)
    save_version(mt.deletion_overlaps(gaps, batch), f"{root}/warnings", partition_col=None)
    tables.commit("delete", {"gaps": Change(mt.apply_deletes(gaps, batch), ids)})
    return mt.canonical(tables.read("gaps"))


def deletion_overlap_warnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deleted granules whose normalized range was already partly a gap, with that gap."""
    return mt.deletion_overlaps(read_table(spark, tables_dir, "gaps"), _batch(spark, tables_dir, "delete"))


def affected_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored gaps a batch touches: overlapped by an ingest, overlapped or touched by a delete."""
    return mt.affected_gaps(read_table(spark, tables_dir, "gaps"), applicable_events(spark, tables_dir))


def replay_granule_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net effect of the whole mixed event log on the stored gaps: per instant the event
    with the largest sequence number covering it wins."""
    return mt.replay_events(read_table(spark, tables_dir, "gaps"), repeated_events(spark, tables_dir))


def rebuild_live_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True gaps from live granules only: catalogue entries updated by the event log.

    A granule is ``(collection_id, granule_id)``; its latest valid event decides (a delete
    removes it, an ingest makes it live with the event's times); granules without events
    are live with every distinct catalogued entry.  Each collection with a non-null
    extent end gets its extent minus the union of its live granules, so a delete never
    re-opens time another granule still covers.
    """
    events = applicable_events(spark, tables_dir)
    latest = events.groupBy("collection_id", "granule_id").agg(
        F.max_by(F.struct("op", "start_ts", "end_ts"), F.col("seq")).alias("_l"))
    live_events = latest.filter(F.col("_l.op") == "ingest").select(
        "collection_id", F.col("_l.start_ts").alias("start_ts"), F.col("_l.end_ts").alias("end_ts"))
    catalog = stage(catalog_granules(read_table(spark, tables_dir, "granule_pages")))
    untouched = catalog.join(latest.select("collection_id", "granule_id"), ["collection_id", "granule_id"], "left_anti")
    live = untouched.select(*_INTERVAL).unionByName(live_events)
    seeds = seed_gaps(read_table(spark, tables_dir, "collections"))
    return subtract_intervals(seeds, live)


def reconcile_gap_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift between the stored gap table and gaps rebuilt from the catalogue: maximal
    intervals that are a gap on one side only (``stored_only`` or ``rebuilt_only``)."""
    seeds = seed_gaps(read_table(spark, tables_dir, "collections"))
    rebuilt = mt.backfill(seeds, _registered_granules(spark, tables_dir))
    stored = read_table(spark, tables_dir, "gaps").select(*_INTERVAL)
    return difference_sides(stored, rebuilt, "stored_only", "rebuilt_only").select(
        "collection_id", "side", "start_ts", "end_ts")


def gap_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the notification stream changed: maximal intervals that became gaps
    (``opened``) or became covered (``closed``), per collection."""
    stored = read_table(spark, tables_dir, "gaps").select(*_INTERVAL)
    new = stage(mt.replay_events(stored, repeated_events(spark, tables_dir)))
    return difference_sides(new, stored, "opened", "closed", label_col="change").select(
        "collection_id", "change", "start_ts", "end_ts")


def save_and_load_gap_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Persist the gap table partitioned by collection and read it back unchanged with an
    explicit schema (ids that look like numbers or contain dots keep their text)."""
    path = out_dir or fresh_dir(spark, "gap-table")
    save_partitioned(read_table(spark, tables_dir, "gaps"), path)
    return load_partitioned(spark, path, GAPS)


def backfill_throughput_metrics(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Backfill progress and rate per registered collection.

    Does what :func:`backfill_gaps` does and reports, per collection, pages and entries read,
    granules applied, entries skipped, resulting gaps, and rates over the measured
    wall-clock time of the run: ``granules_per_second`` (entries read) and
    ``applied_per_second``.
    """
    t0 = time.perf_counter()
    read = stage(page_entries(read_table(spark, tables_dir, "granule_pages")))
    gaps = _backfill_from(spark, tables_dir, read, out_dir or fresh_dir(spark, "backfill"))  # writes the gap table
    elapsed = max(time.perf_counter() - t0, 1e-6)
    gc = gaps.groupBy("collection_id").agg(F.count(F.lit(1)).alias("gaps"))
    reg_ids = registered(spark, tables_dir).select("collection_id")
    entries = read.join(reg_ids, "collection_id", "left_semi").groupBy("collection_id").agg(
        F.count_distinct("short_name", "version", "page_num").alias("pages"), F.count(F.lit(1)).alias("entries_read"))
    applied = normalize_granules(flatten_entries(read)).filter("valid").join(reg_ids, "collection_id", "left_semi").groupBy("collection_id").agg(
        F.count(F.lit(1)).alias("granules_applied"))
    d = reg_ids.join(entries, "collection_id", "left").join(applied, "collection_id", "left").join(gc, "collection_id", "left")
    d = d.na.fill(0, ["pages", "entries_read", "granules_applied", "gaps"])
    return d.select(
        "collection_id", "pages", "entries_read", "granules_applied",
        (F.col("entries_read") - F.col("granules_applied")).alias("entries_skipped"), "gaps",
        F.lit(elapsed).alias("elapsed_seconds"),
        (F.col("entries_read") / F.lit(elapsed)).alias("granules_per_second"),
        (F.col("granules_applied") / F.lit(elapsed)).alias("applied_per_second"))



def stale_open_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered collections whose stored open gap (the latest-starting gap ending in year
    9999) starts before the end of their newest valid ingest granule: notifications have
    covered time that the stored state still shows as open, a sign that updates stopped
    being applied.  Columns ``collection_id, open_gap_start, newest_ingest_end,
    lag_seconds`` (newest normalized ingest end minus the open gap's start)."""
    gaps = read_table(spark, tables_dir, "gaps").join(
        registered(spark, tables_dir).select("collection_id"), "collection_id", "left_semi")
    last = gaps.groupBy("collection_id").agg(F.max_by(F.struct("start_ts", "end_ts"), F.col("start_ts")).alias("_g"))
    open_gap = last.filter(F.year("_g.end_ts") == 9999).select("collection_id", F.col("_g.start_ts").alias("open_gap_start"))
    events = valid_events(classify_events(routed_events(spark, tables_dir), registered(spark, tables_dir)))
    newest = events.filter(F.col("op") == "ingest").groupBy("collection_id").agg(
        F.max("end_ts").alias("newest_ingest_end"))
    d = open_gap.join(newest, "collection_id").filter(F.col("newest_ingest_end") > F.col("open_gap_start"))
    return d.select("collection_id", "open_gap_start", "newest_ingest_end",
                    seconds_between("open_gap_start", "newest_ingest_end").alias("lag_seconds"))


def monthly_gap_trend(spark: SparkSession, tables_dir: str, year: int = 2026) -> DataFrame:
    """Each collection's missing time at the end of every month, as known by then.

    A month's state is the stored gaps after replaying the notifications sent before its
    end; only time before that end counts.  Columns ``collection_id, month, gaps,
    gap_seconds``, also for collections without gaps.
    """
    routed = route_events(decode_notifications(read_table(spark, tables_dir, "granule_messages"), dedupe=False), dedupe=False)
    valid = classify_events(routed, registered(spark, tables_dir)).filter(F.col("error").isNull())
    sent = valid.groupBy("collection_id", F.col("sequence_number").alias("seq"), "op", "start_ts",
                         F.col("norm_end").alias("end_ts")).agg(F.min("sent_at").alias("sent_at"))
    ends = [dt.datetime(year + month // 12, month % 12 + 1, 1) for month in range(1, 13)]
    state = mt.missing_time_at(read_table(spark, tables_dir, "gaps"), sent, ends).withColumn(
        "month", F.add_months("moment", -1))
    first = F.make_date(F.lit(year), F.lit(1), F.lit(1))
    months = F.explode(F.transform(F.sequence(F.lit(0), F.lit(11)), lambda n: F.add_months(first, n))).alias("month")
    every = read_table(spark, tables_dir, "collections").select("collection_id", months)
    return every.join(state, ["collection_id", "month"], "left").select(
        "collection_id", "month", F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"),
        F.coalesce("gap_seconds", F.lit(0.0)).alias("gap_seconds"))
