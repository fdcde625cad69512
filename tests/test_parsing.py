"""Bodies are parsed once a row, however many conditions later steps put on them."""

from __future__ import annotations

import pytest

from gapwatch.plans.common import routed_events
from gapwatch.plans.maintenance import stale_open_gaps
from gapwatch.session import read_table
from gapwatch.sources.catalog import collection_extents, page_entries


def _conditions(df) -> list[str]:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return [line for line in plan.splitlines() if line.lstrip(" :+-").startswith("Filter")]


@pytest.mark.parametrize("rows", [
    lambda spark, t: routed_events(spark, t),
    lambda spark, t: page_entries(read_table(spark, t, "granule_pages")).filter("entry_id is not null"),
    lambda spark, t: collection_extents(read_table(spark, t, "collection_docs")).filter("found"),
], ids=["notifications", "pages", "documents"])
def test_no_condition_parses_bodies_again(spark, tables_dir, rows):
    found = _conditions(rows(spark, tables_dir))
    assert found and not [line for line in found if "from_json" in line]


def test_stale_gaps_read_notifications_in_one_go(spark, tables_dir):
    """Events that only give a maximum aren't written to the checkpoint folder first."""
    plan = stale_open_gaps(spark, tables_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json" in plan and "LogicalRDD" not in plan
