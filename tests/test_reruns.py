"""Jobs that run again, resume after a stop, or read tables of many files."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from gapwatch import session
from gapwatch.operators import maintain as mt
from gapwatch.operators.registry import register_collections
from gapwatch.plans import maintenance, reads
from gapwatch.sources.store import latest_version


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("job, side", [
    (maintenance.backfill_gaps, "skipped"), (maintenance.apply_ingest_batch, "left_out"),
    (maintenance.apply_delete_batch, "warnings"), (reads.add_known_gaps, "refused")])
def test_jobs_run_twice_into_one_folder(spark, tables_dir, tmp_path, job, side):
    first, again = (rows(job(spark, tables_dir, str(tmp_path))) for _ in range(2))
    assert first == again
    assert latest_version(spark, f"{tmp_path}/{side}")


def test_every_refused_reason_has_a_rule(spark, data_root, tmp_path):
    refused = reads.add_known_gaps(spark, f"{data_root}/sf0.1", str(tmp_path)).where("not accepted")
    written = spark.read.parquet(latest_version(spark, f"{tmp_path}/refused"))
    assert written.where("rule is null").count() == 0
    assert written.where("item_index is not null").count() == refused.count() > 0


def test_staged_backfill_resumes_from_a_half_written_step(spark, tables_dir, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/states/v=step-0000")  # a stop before the commit leaves this
    assert rows(maintenance.staged_backfill(spark, tables_dir, out_dir=str(tmp_path))) == rows(
        maintenance.backfill_gaps(spark, tables_dir))


def test_winners_match_brute_force_and_stay_small(spark):
    draw = random.Random(2)
    events = [("c", draw.randrange(60), draw.randrange(60), seq, draw.choice(["ingest", "delete"])) for seq in range(80)]
    events += [("d", 0, 1, 900, "ingest"), ("d", 0, 1, 901, "delete"), ("e", 5, 5, 902, "delete")]
    want = {}
    for key, start, end, seq, op in events:
        want |= {(key, at): (seq, op) for at in range(start, end)}
    second = lambda c: F.expr(f"timestampadd(SECOND, {c}, timestamp_ntz'2020-01-01')")
    rows_in = spark.createDataFrame(events, "collection_id string, s int, e int, seq long, op string").select(
        "collection_id", second("s").alias("start_ts"), second("e").alias("end_ts"), "seq", "op")
    base = spark.createDataFrame([(0,)], "x int").select(second("x").alias("ts")).first().ts
    got = {}
    for r in mt.event_winners(rows_in.checkpoint()).collect():
        span = range(int((r.start_ts - base).total_seconds()), int((r.end_ts - base).total_seconds()))
        assert not {(r.collection_id, at) for at in span} & set(got)
        got |= {(r.collection_id, at): (r.seq, r.op) for at in span}
    assert got == want


def test_first_item_with_an_extent_is_new(spark):
    # Two spellings of one id; the catalog knows only the second.
    items = spark.createDataFrame(
        [(1, 0, k, "A", v, "A___2_0", None, None) for k, v in enumerate(["2_0", "2.0", "2_0"])],
        "received_at int, request_id int, item_index int, short_name string, version string, collection_id string, "
        "tolerance long, backfill string")
    extents = spark.createDataFrame([("A", "2.0", True, 1, None)],
                                    "short_name string, version string, found boolean, extent_start int, extent_end int")
    labels = register_collections(items, extents, spark.createDataFrame([], "collection_id string"))
    assert [r.status for r in labels.orderBy("item_index").collect()] == ["not_found", "new", "skip"]


def test_a_cluster_needs_a_shared_folder():
    class Conf:
        def get(self, key, default=None):
            return {"spark.master": "spark://host:7077"}.get(key, default)

    class Context:
        def getCheckpointDir(self):
            return None

    class Session:
        conf, sparkContext = Conf(), Context()

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.checkpoint_dir(Session())
