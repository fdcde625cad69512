"""Tables that change key by key, and jobs that write only what a batch concerns."""

from __future__ import annotations

import os

import pytest

from gapwatch.plans import maintenance

SCHEMAS = {"t": "collection_id string, x int", "u": "collection_id string, x int"}


def files(folder) -> dict[str, float]:
    return {p: os.path.getmtime(p) for d, _, names in os.walk(folder) for p in (os.path.join(d, n) for n in names)}


def rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.select("collection_id", "x").collect())


@pytest.mark.parametrize("job, op", [(maintenance.apply_ingest_batch, "ingest"), (maintenance.apply_delete_batch, "delete")])
def test_batches_write_only_their_collections(spark, tables_dir, tmp_path, job, op):
    result = job(spark, tables_dir, str(tmp_path))
    batch = {r.collection_id for r in maintenance._batch(spark, tables_dir, op).select("collection_id").distinct().collect()}
    written = {r.collection_id for r in spark.read.option("recursiveFileLookup", "true").parquet(f"{tmp_path}/gaps").collect()}
    every = {r.collection_id for r in result.select("collection_id").distinct().collect()}
    assert written == batch and every - batch
