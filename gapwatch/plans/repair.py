"""Jobs that find out why time is missing and mend it: causes of gaps, redelivery of failed
notifications, backfills of what is still missing, and extents that the catalog has changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.functions.times import normalize_end, parse_iso_wall
from gapwatch.operators import maintain as mt
from gapwatch.operators.intervals import KEY, endpoints, time_inside
from gapwatch.operators.sweep import label_runs, runs
from gapwatch.plans.common import registered
from gapwatch.session import fresh_dir, read_table, small_side, stage
from gapwatch.sources.catalog import catalog_granules, collection_extents, encode_messages, page_entries
from gapwatch.sources.notifications import classify_events, decode_notifications, operation, route_events, valid_events
from gapwatch.sources.requests import registration_items
from gapwatch.sources.store import save_version
from gapwatch.sources.tables import Change, Tables

#: Deliveries of a notification, and days from one to the next.
DELIVERIES, DAYS_BETWEEN = 3, 7


def _marked(sets: dict[str, DataFrame]) -> DataFrame:
    """Endpoints of several interval sets, each counted in the column of its name."""
    marks = None
    for name, rows in sets.items():
        others = [n for n in sets if n != name]
        own = endpoints(rows.select(*KEY, "start_ts", "end_ts"), KEY, name, others).select(*KEY, "ts", *sets)
        marks = own if marks is None else marks.unionByName(own)
    return marks


def diagnose_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why time is missing: the stored gap time of registered collections, by cause.

    The first that applies to an instant: ``deleted`` (the latest event that covers it is a
    delete), ``not_applied`` (an ingest or a catalogued granule covers it, so the gap should
    be closed), ``ingest_failed`` (only a failed ingest does), ``no_data``.  Columns
    ``collection_id, start_ts, end_ts, cause``; touching gaps count as one.
    """
    ids = registered(spark, tables_dir)
    decoded = stage(decode_notifications(read_table(spark, tables_dir, "granule_messages"), dedupe=False)
                    .filter("status in ('completed', 'failed')").dropDuplicates(["sequence_number"]))

    def valid(status: str) -> DataFrame:
        rows = decoded.filter(F.col("status") == status).withColumn("status", F.lit("completed"))
        return valid_events(classify_events(route_events(rows, dedupe=False), ids))

    winners = mt.event_winners(valid("completed"))
    catalogued = catalog_granules(read_table(spark, tables_dir, "granule_pages")).join(ids, "collection_id", "left_semi")
    present = winners.filter("op = 'ingest'").select(*KEY, "start_ts", "end_ts").unionByName(catalogued.select(*KEY, "start_ts", "end_ts"))
    marks = _marked({
        "gap": read_table(spark, tables_dir, "gaps").join(ids, "collection_id", "left_semi"),
        "deleted": winners.filter("op = 'delete'"), "present": present, "failed": valid("failed").filter("op = 'ingest'")})
    cause = lambda c: F.when(c["gap"] > 0, F.when(c["deleted"] > 0, "deleted").when(c["present"] > 0, "not_applied")
                             .when(c["failed"] > 0, "ingest_failed").otherwise("no_data"))
    return label_runs(marks, KEY, ["gap", "deleted", "present", "failed"], cause).select(
        "collection_id", "start_ts", "end_ts", F.col("label").alias("cause"))


def redeliver_failed_messages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deliver failed notifications again, a week apart and three times at most.

    A collection counts as registered from the first request that names it, or always if none
    does.  So a notification that came before its collection succeeds later, while one that
    can't be decoded or has bad times stays dead.  Successful ones change the stored gaps: at
    every instant the latest delivery decides, then the largest sequence number.  The gaps go
    to the tables under ``out_dir``, hopeless notifications to ``<out_dir>/dead``.

    Returns those whose first delivery fails: ``sequence_number, message_id, collection_id,
    deliveries, outcome`` (``applied`` or ``dead``) and ``error``, the cause of the last failure.
    """
    root = out_dir or fresh_dir(spark, "redelivery")
    items, _ = registration_items(read_table(spark, tables_dir, "registration_requests"))
    since = items.groupBy("collection_id").agg(F.min("received_at").alias("since"))
    known = small_side(read_table(spark, tables_dir, "collections").select("collection_id").distinct().join(
        since, "collection_id", "left").withColumn("registered", F.lit(True)))

    decoded = decode_notifications(read_table(spark, tables_dir, "granule_messages"), dedupe=False)
    columns = ["sent_at", "message_id", "decoded", "collection_id", "granule_id", "start_ts", "end_ts", "op"]
    once = decoded.withColumn("op", operation()).groupBy("sequence_number").agg(F.min(F.struct(*columns)).alias("_m")).select(
        "sequence_number", "_m.*").filter("not decoded or op is not null")
    end = normalize_end(F.col("end_ts"))
    sent = once.join(known, "collection_id", "left").select(
        "*", end.alias("norm_end"), F.coalesce(F.col("start_ts") < end, F.lit(False)).alias("time_ok"))
    at = lambda n: F.col("sent_at") + F.make_dt_interval(F.lit(DAYS_BETWEEN * (n - 1)))
    there = lambda n: F.coalesce(F.col("registered") & (F.col("since").isNull() | (F.col("since") <= at(n))), F.lit(False))
    success = F.coalesce(*[F.when(F.col("decoded") & F.col("time_ok") & there(n), n) for n in range(1, DELIVERIES + 1)])
    error = (F.when(~F.col("decoded"), "undecodable").when(success.isNotNull() | ~there(DELIVERIES), "unregistered").otherwise("bad_time"))
    told = stage(sent.select("*", success.alias("success"), error.alias("error")))

    delivered = F.col("sent_at") + F.make_dt_interval(days=(F.col("success") - 1) * DAYS_BETWEEN)
    events = told.filter("success is not null").select(
        "collection_id", "op", F.struct(delivered.alias("at"), "sequence_number").alias("seq"), "start_ts", F.col("norm_end").alias("end_ts"))
    tables = Tables(spark, root, tables_dir)
    gaps, ids = mt.touched(tables.read("gaps"), events)
    tables.commit("redelivery", {"gaps": Change(mt.replay_events(gaps, events), ids)})

    failed = told.filter("success is null or success > 1").select(
        "sequence_number", "message_id", "collection_id", F.coalesce("success", F.lit(DELIVERIES)).alias("deliveries"),
        F.when(F.col("success").isNull(), "dead").otherwise("applied").alias("outcome"), "error")
    save_version(failed.filter("outcome = 'dead'"), f"{root}/dead", partition_col=None)
    return failed


def targeted_backfill(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Catalogued granules of registered collections whose time is still partly a stored gap,
    with the ``gap_seconds`` inside each.

    Only they need to be sent again: their queue messages go to ``<out_dir>/messages``.  Taking
    their time out of the gaps gives what a forced backfill of everything would.
    """
    entries = stage(page_entries(read_table(spark, tables_dir, "granule_pages")).join(
        registered(spark, tables_dir), "collection_id", "left_semi").select(
        "collection_id", F.col("entry_id").alias("granule_id"), parse_iso_wall("time_start").alias("start_ts"),
        normalize_end(parse_iso_wall("time_end")).alias("end_ts"), "short_name", "version", "entry_id", "time_start", "time_end"
    ).filter("start_ts < end_ts").distinct())
    granule = ["collection_id", "granule_id", "start_ts", "end_ts"]
    inside = time_inside(entries.select(*granule).distinct(), read_table(spark, tables_dir, "gaps"))
    found = stage(inside.filter("micros_inside > 0"))
    same = [entries[c].eqNullSafe(found[c]) for c in granule]
    encode_messages(entries.join(found, same, "left_semi")).write.json(f"{out_dir or fresh_dir(spark, 'targeted-backfill')}/messages")
    return found.select(*granule, (F.col("micros_inside") / F.lit(1e6)).alias("gap_seconds"))


def refresh_collection_extents(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring registered extents in line with the catalog, and the gaps with the extents.

    Time that an extent gains is a gap unless a catalogued granule covers it, time that it
    loses is none, and the rest keeps its state.  Registry and gaps of the collections that
    change are committed together to the tables under ``out_dir``.  Returns the gaps of all
    registered collections afterwards.
    """
    tables = Tables(spark, out_dir or fresh_dir(spark, "extents"), tables_dir)
    collections, gaps = tables.read("collections"), tables.read("gaps")
    found = collection_extents(read_table(spark, tables_dir, "collection_docs")).filter("found and extent_start < extent_end")
    newest = found.groupBy("collection_id").agg(F.max(F.struct("extent_end", "extent_start")).alias("_x")).select(
        "collection_id", F.col("_x.extent_start").alias("new_start"), F.col("_x.extent_end").alias("new_end"))
    same = F.col("temporal_extent_start").eqNullSafe(F.col("new_start")) & F.col("temporal_extent_end").eqNullSafe(F.col("new_end"))
    changed = stage(collections.join(newest, "collection_id").filter(~same))
    ids = small_side(changed.select("collection_id"))
    span = lambda start, end: changed.select("collection_id", F.col(start).alias("start_ts"), F.col(end).alias("end_ts"))
    marks = _marked({
        "gap": gaps.join(ids, "collection_id", "left_semi"), "old": span("temporal_extent_start", "temporal_extent_end"),
        "new": span("new_start", "new_end"),
        "present": catalog_granules(read_table(spark, tables_dir, "granule_pages")).join(ids, "collection_id", "left_semi")})
    missing = lambda c: (c["new"] > 0) & F.when(c["old"] > 0, c["gap"] > 0).otherwise(c["present"] <= 0)
    registry = changed.select("collection_id", F.col("new_start").alias("temporal_extent_start"), F.col("new_end").alias("temporal_extent_end"))
    tables.commit("extents", {"collections": Change(registry, ids),
                              "gaps": Change(runs(marks, KEY, ["gap", "old", "new", "present"], missing), ids)})
    return mt.canonical(tables.read("gaps").join(registered(spark, tables), "collection_id", "left_semi"))
