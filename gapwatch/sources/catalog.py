"""Catalog exports: granule search pages, collection metadata documents, backfill messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwatch.constants import ID_SEPARATOR
from gapwatch.functions.ids import collection_id_from_parts
from gapwatch.functions.times import normalize_end, open_end, parse_iso_wall
from gapwatch.schemas import COLLECTION_DOC_BODY, GRANULE_PAGE_BODY
from gapwatch.session import spread, with_parsed


def page_entries(pages: DataFrame) -> DataFrame:
    """One row per entry of ``feed.entry`` of every parsable page body, repeats kept.

    Columns: ``short_name, version`` (raw), ``page_num, fetched_at, collection_id``,
    ``entry_id`` and the entry's ``time_start``/``time_end`` text.  Unparsable bodies and
    empty entry lists give nothing.
    """
    parsed = with_parsed(spread(pages), "_j", F.from_json("body", GRANULE_PAGE_BODY)).filter(
        F.col("_j").isNotNull() & F.col("_j._corrupt_record").isNull()
    )
    return parsed.select(
        "short_name", "version", "page_num", "fetched_at",
        collection_id_from_parts("short_name", "version").alias("collection_id"),
        F.explode("_j.feed.entry").alias("_e"),
    ).select(
        "short_name", "version", "page_num", "fetched_at", "collection_id",
        F.col("_e.id").alias("entry_id"), F.col("_e.time_start").alias("time_start"),
        F.col("_e.time_end").alias("time_end"),
    )


def flatten_pages(pages: DataFrame) -> DataFrame:
    """Distinct typed granule entries: ``collection_id, granule_id, start_ts, end_ts``.

    Times are ISO wall times (zone suffix ignored), null when missing or unparsable;
    ``end_ts`` is the inclusive catalogued end.  Repeated entries and refetched pages
    collapse.
    """
    return flatten_entries(page_entries(pages))


def flatten_entries(entries: DataFrame) -> DataFrame:
    """:func:`flatten_pages` from already exploded :func:`page_entries` rows."""
    return with_times(entries).select("collection_id", F.col("entry_id").alias("granule_id"), "start_ts", "end_ts").distinct()


def with_times(entries: DataFrame) -> DataFrame:
    """:func:`page_entries` rows with ``start_ts`` and ``end_ts``, parsed once a row."""
    times = F.struct(parse_iso_wall("time_start").alias("start_ts"), parse_iso_wall("time_end").alias("end_ts"))
    return with_parsed(entries, "_t", times).select(*entries.columns, "_t.*")


def normalize_granules(granules: DataFrame) -> DataFrame:
    """Closed ``[start, end]`` -> half-open ``[start, floor_to_second(end) + 1 s)``.

    Rows with a null time are dropped; ``valid`` is false when the start is not before the
    normalized end, so such rows can be quarantined.
    """
    return granules.filter(F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull()).select(
        *[c for c in granules.columns if c != "end_ts"],
        normalize_end("end_ts").alias("end_ts"),
    ).withColumn("valid", F.col("start_ts") < F.col("end_ts"))


def catalog_granules(pages: DataFrame) -> DataFrame:
    """Valid normalized granules of every catalogued collection (``collection_id,
    granule_id, start_ts, end_ts``), the input of backfills."""
    return normalize_granules(flatten_pages(pages)).filter("valid").drop("valid")


def skipped_entries(entries: DataFrame) -> DataFrame:
    """Per collection, how many catalogue entries (:func:`page_entries` rows) a backfill
    skips and why (``missing_time``, ``bad_time``, ``start_after_end``)."""
    cause = (
        F.when(F.col("time_start").isNull() | F.col("time_end").isNull(), F.lit("missing_time"))
        .when(F.col("start_ts").isNull() | F.col("end_ts").isNull(), F.lit("bad_time"))
        .when(F.col("start_ts") >= normalize_end("end_ts"), F.lit("start_after_end"))
    )
    return with_times(entries).withColumn("cause", cause).filter(F.col("cause").isNotNull()).groupBy(
        "collection_id", "cause").agg(F.count(F.lit(1)).alias("entries"))


def collection_extents(docs: DataFrame) -> DataFrame:
    """Each collection's extent from its newest parsable metadata document.

    The newest row per ``(short_name, version)`` is the latest ``fetched_at`` (ties: the
    greatest body).  ``found`` is true when ``items[0].umm.TemporalExtents[0]`` has a first
    ``RangeDateTimes`` element; its ``BeginningDateTime`` and ``EndingDateTime`` are parsed
    as ISO wall times, a missing end meaning the open end.  Columns: ``collection_id,
    short_name, version, found, extent_start, extent_end``.
    """
    parsed = with_parsed(spread(docs), "_j", F.from_json("body", COLLECTION_DOC_BODY)).filter(
        F.col("_j").isNotNull() & F.col("_j._corrupt_record").isNull()
    )
    newest = parsed.groupBy("short_name", "version").agg(
        F.max_by(F.col("_j"), F.struct("fetched_at", "body")).alias("_j")
    )
    item = F.try_element_at(F.col("_j.items"), F.lit(1))
    extent = F.try_element_at(item.getField("umm").getField("TemporalExtents"), F.lit(1))
    rng = F.try_element_at(extent.getField("RangeDateTimes"), F.lit(1))
    found = F.coalesce(rng.isNotNull(), F.lit(False))
    end_text = rng.getField("EndingDateTime")
    return newest.select(
        collection_id_from_parts("short_name", "version").alias("collection_id"),
        "short_name", "version", found.alias("found"),
        F.when(found, parse_iso_wall(rng.getField("BeginningDateTime"))).alias("extent_start"),
        F.when(found, F.when(end_text.isNull(), open_end()).otherwise(parse_iso_wall(end_text))).alias("extent_end"),
    )


def encode_messages(entries: DataFrame) -> DataFrame:
    """Queue messages of the event format for catalogue entries (inverse of decoding).

    ``id`` is the entry id (``''`` when absent); ``message_body`` is ``{"Message": M}`` where
    ``M`` is the JSON text of ``{"record": {"beginningDateTime", "endingDateTime",
    "collectionId"}}``, times copied as text (``''`` when missing) and the collection id
    built from the short name and the *raw* version.
    """
    record = F.struct(
        F.coalesce(F.col("time_start"), F.lit("")).alias("beginningDateTime"),
        F.coalesce(F.col("time_end"), F.lit("")).alias("endingDateTime"),
        F.concat(F.col("short_name"), F.lit(ID_SEPARATOR), F.col("version")).alias("collectionId"),
    )
    message = F.to_json(F.struct(record.alias("record")))
    return entries.select(
        F.coalesce(F.col("entry_id"), F.lit("")).alias("id"),
        F.to_json(F.struct(message.alias("Message"))).alias("message_body"),
    )
