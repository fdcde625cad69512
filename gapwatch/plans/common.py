"""Shared loading steps of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapwatch.constants import DEFAULT_INGEST_PREFIXES
from gapwatch.operators.registry import collection_tolerances
from gapwatch.session import read_table, small_side, stage
from gapwatch.sources.notifications import classify_events, decode_notifications, registry_ids, route_events, valid_events

# Instant at which open gaps are closed and open extents end in reports.
REPORT_AS_OF = "2027-01-01 00:00:00"


def registered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct registered ids (flag column ``registered``), broadcast when small."""
    return small_side(registry_ids(read_table(spark, tables_dir, "collections")))


def routed_events(spark: SparkSession, tables_dir: str, prefixes=DEFAULT_INGEST_PREFIXES) -> DataFrame:
    """Decoded notifications routed as ingest or delete, one per sequence number.

    Redeliveries share a sequence number, so the one de-duplication by sequence number
    after routing also covers repeated deliveries."""
    return route_events(decode_notifications(read_table(spark, tables_dir, "granule_messages"), dedupe=False),
                        prefixes)


def classified_events(spark: SparkSession, tables_dir: str, prefixes=DEFAULT_INGEST_PREFIXES) -> DataFrame:
    """Routed events with ``registered``, ``norm_end`` and ``error``, decoded once and
    materialized, since jobs read them in several branches."""
    return stage(classify_events(routed_events(spark, tables_dir, prefixes), registered(spark, tables_dir)))


def applicable_events(spark: SparkSession, tables_dir: str, prefixes=DEFAULT_INGEST_PREFIXES) -> DataFrame:
    """Valid routed events of registered collections (normalized intervals with ``seq``)."""
    return valid_events(classified_events(spark, tables_dir, prefixes))


def repeated_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`applicable_events` as delivered, so once or more each, and not materialized.

    For jobs where repeated events change nothing: no notification is shuffled to find them."""
    routed = route_events(decode_notifications(read_table(spark, tables_dir, "granule_messages"), dedupe=False), dedupe=False)
    return valid_events(classify_events(routed, registered(spark, tables_dir)))


def tolerances_by_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``collection_id, tolerance_s`` of every registered collection, broadcast when small."""
    return small_side(collection_tolerances(read_table(spark, tables_dir, "collections"),
                                            read_table(spark, tables_dir, "tolerances")))
