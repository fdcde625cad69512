"""Granule notifications: decode the two JSON layers, route, validate, dead-letter.

A delivered notification's ``body`` is JSON whose ``Message`` is itself a JSON string
``{"event": ..., "record": {...}}``.  Every step works the same on a batch table or a
stream, since it is row-wise apart from de-duplication.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwatch.constants import DEFAULT_INGEST_PREFIXES
from gapwatch.functions.ids import sanitize_dots
from gapwatch.functions.times import normalize_end, parse_iso_wall
from gapwatch.schemas import NOTIFICATION_BODY, NOTIFICATION_MESSAGE
from gapwatch.session import spread, with_parsed

DECODED_COLUMNS = [
    "message_id", "receive_count", "sequence_number", "decoded", "event", "status", "execution",
    "granule_id", "raw_collection_id", "collection_id", "start_ts", "end_ts",
]


def decode_notifications(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Unwrap ``body`` -> ``Message`` -> ``record`` into typed granule event columns.

    ``decoded`` is true when both layers parse and ``record`` is a JSON object; otherwise
    every decoded column is null.  ``collection_id`` is ``collectionId`` with every ``.``
    turned into ``_`` (case and white space kept); times are ISO wall times with any zone
    suffix ignored, and ``end_ts`` is the raw inclusive end.  With ``dedupe`` each
    ``(message_id, receive_count)`` (one delivery) appears once; de-duplication runs
    after decoding, so the shuffle carries decoded columns, not raw bodies.
    """
    d = with_parsed(spread(raw), "_b", F.from_json("body", NOTIFICATION_BODY))
    d = with_parsed(d, "_m", F.from_json(F.col("_b.Message"), NOTIFICATION_MESSAGE))
    d = d.withColumn("_r", F.col("_m.record"))
    decoded = (
        F.col("_b").isNotNull() & F.col("_b._corrupt_record").isNull() & F.col("_b.Message").isNotNull()
        & F.col("_m").isNotNull() & F.col("_m._corrupt_record").isNull() & F.col("_m.record").isNotNull()
    )
    d = d.withColumn("decoded", F.coalesce(decoded, F.lit(False)))

    def keep(c):
        return F.when(F.col("decoded"), c)

    raw_id = keep(F.col("_r.collectionId"))
    d = with_parsed(d, "_t", F.struct(parse_iso_wall(keep(F.col("_r.beginningDateTime"))).alias("start_ts"),
                                      parse_iso_wall(keep(F.col("_r.endingDateTime"))).alias("end_ts")))
    out = d.select(
        "message_id", "receive_count", "sequence_number", "sent_at", "decoded",
        keep(F.col("_m.event")).alias("event"),
        keep(F.col("_r.status")).alias("status"),
        keep(F.col("_r.execution")).alias("execution"),
        keep(F.col("_r.granuleId")).alias("granule_id"),
        raw_id.alias("raw_collection_id"),
        sanitize_dots(raw_id).alias("collection_id"),
        "_t.start_ts", "_t.end_ts",
    )
    return out.dropDuplicates(["message_id", "receive_count"]) if dedupe else out


def operation(prefixes: Sequence[str] = DEFAULT_INGEST_PREFIXES):
    """``'delete'``, ``'ingest'`` or null for a decoded row.

    Completed ``Delete`` events are deletes; other completed events with a non-null event
    are ingests when the execution starts with one of ``prefixes``.  Comparisons are exact.
    """
    completed = F.col("status") == "completed"
    prefix_ok = reduce(lambda a, b: a | b, [F.col("execution").startswith(p) for p in prefixes])
    return (
        F.when(completed & (F.col("event") == "Delete"), F.lit("delete"))
        .when(completed & F.col("event").isNotNull() & (F.col("event") != "Delete") & prefix_ok, F.lit("ingest"))
    )


def route_events(decoded: DataFrame, prefixes: Sequence[str] = DEFAULT_INGEST_PREFIXES,
                 dedupe: bool = True) -> DataFrame:
    """Keep decoded rows routed as ingest or delete, adding ``op``; with ``dedupe`` each
    ``sequence_number`` (one publication; redeliveries share it) appears once."""
    routed = decoded.withColumn("op", operation(prefixes)).filter(F.col("op").isNotNull())
    return routed.dropDuplicates(["sequence_number"]) if dedupe else routed


def registry_ids(collections: DataFrame) -> DataFrame:
    """Distinct registered ids with a ``registered`` flag, ready for a left lookup."""
    return collections.select("collection_id").distinct().withColumn("registered", F.lit(True))


def classify_events(routed: DataFrame, registered: DataFrame) -> DataFrame:
    """Add ``registered``, the normalized exclusive end ``norm_end`` and ``error``:
    ``'unregistered'``, else ``'bad_time'`` (a time missing or the start not before the
    normalized end), else null.  ``registered`` is :func:`registry_ids` output."""
    d = routed.join(registered, "collection_id", "left").withColumn(
        "registered", F.coalesce(F.col("registered"), F.lit(False))
    )
    norm = normalize_end(F.col("end_ts"))
    time_ok = F.coalesce(F.col("start_ts") < norm, F.lit(False))
    return d.withColumn("norm_end", norm).withColumn(
        "error",
        F.when(~F.col("registered"), F.lit("unregistered")).when(~time_ok, F.lit("bad_time")),
    )


def valid_events(classified: DataFrame) -> DataFrame:
    """Events that can be applied: registered, both times present, start before the
    normalized end.  Columns ``collection_id, op, seq, start_ts, end_ts`` (exclusive end)
    plus the raw ``granule_start, granule_end`` and ``granule_id``."""
    return classified.filter(F.col("error").isNull()).select(
        "collection_id", "op", F.col("sequence_number").alias("seq"), "granule_id",
        F.col("start_ts").alias("granule_start"), F.col("end_ts").alias("granule_end"),
        "start_ts", F.col("norm_end").alias("end_ts"),
    )


def told_events(decoded: DataFrame, registered: DataFrame, prefixes: Sequence[str] = DEFAULT_INGEST_PREFIXES) -> DataFrame:
    """Notifications that change gaps or fail, as :func:`classify_events` gives them; those that
    can't be decoded have the error ``'undecodable'``."""
    told = classify_events(decoded.withColumn("op", operation(prefixes)).filter(~F.col("decoded") | F.col("op").isNotNull()), registered)
    return told.withColumn("error", F.when(~F.col("decoded"), F.lit("undecodable")).otherwise(F.col("error")))


def dead_letters(decoded: DataFrame, registered: DataFrame,
                 prefixes: Sequence[str] = DEFAULT_INGEST_PREFIXES, dedupe: bool = True) -> DataFrame:
    """Failed notifications, one row per ``sequence_number``, ready to be fed again:
    ``sequence_number, message_id, collection_id, error`` with error ``'undecodable'``,
    ``'unregistered'`` or ``'bad_time'`` (first matching cause).  Dropped rows and rows
    with no cause give nothing."""
    base = decoded.dropDuplicates(["sequence_number"]) if dedupe else decoded
    return told_events(base, registered, prefixes).select("sequence_number", "message_id", "collection_id", "error").filter(
        F.col("error").isNotNull())
