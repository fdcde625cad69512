"""Work that must not be repeated, and files that must not multiply, as tables grow."""

from __future__ import annotations

import os
import tempfile

from gapwatch.plans import common
from gapwatch.session import read_table
from gapwatch.sources.catalog import catalog_granules
from gapwatch.sources.notifications import classify_events, decode_notifications, registry_ids, route_events, valid_events


def _time_parsers(df) -> int:
    """How many times a plan's row reads one of its two times."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract(")


def test_event_times_are_parsed_once(spark, tables_dir):
    decoded = decode_notifications(read_table(spark, tables_dir, "granule_messages"), dedupe=False)
    ids = registry_ids(read_table(spark, tables_dir, "collections"))
    assert _time_parsers(valid_events(classify_events(route_events(decoded, dedupe=False), ids))) == 2


def test_catalogued_times_are_parsed_once(spark, tables_dir):
    assert _time_parsers(catalog_granules(read_table(spark, tables_dir, "granule_pages"))) == 2


def test_replayed_events_are_not_shuffled_before(spark, tables_dir):
    plan = common.repeated_events(spark, tables_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan.replace("Aggregate [collection_id", "")  # only the registered ids are made distinct
