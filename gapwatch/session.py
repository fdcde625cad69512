"""Session helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest dimension table, in rows, that is broadcast to every task.
BROADCAST_MAX_ROWS = 200_000
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder the cluster names for checkpoints, shared by all executors.

    It comes from ``spark.checkpoint.dir`` or the context's checkpoint folder.  Only when
    neither is set is a private folder created and registered, and only in a local session:
    the executors of a cluster could not read each other's files there.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if configured:
        if not current:  # set on the session only: let Dataset.checkpoint() use it too
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="gapwatch-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared checkpoint folder for one job's output."""
    return f"{checkpoint_dir(spark)}/gapwatch/{label}-{uuid.uuid4().hex}"


def read_table(spark: SparkSession, tables_dir, name: str) -> DataFrame:
    """Read one of the service's tables with its explicit schema: from a folder of Parquet
    tables, or from :class:`gapwatch.sources.tables.Tables` as last committed."""
    from gapwatch.schemas import TABLES

    if not isinstance(tables_dir, str):
        return tables_dir.read(name)
    return spark.read.schema(TABLES[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


@contextmanager
def many_folders(spark: SparkSession) -> Iterator[None]:
    """Open a table with a folder for each collection inside this block.

    Spark lists such folders in up to 10,000 tasks, mostly one for each, which take far
    longer to start than to run.  Here a few tasks for each core share them.
    """
    before = spark.conf.get(_LISTING_TASKS)
    spark.conf.set(_LISTING_TASKS, min(int(before), 4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(_LISTING_TASKS, before)


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows, else leave it to shuffle.

    The row count is measured (a bounded ``limit().count()``), so a broadcast never
    grows unchecked with the data; above the bound the join falls back to a shuffle.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` once in the shared checkpoint folder and continue from there.

    Used where an intermediate result feeds several branches of the next step (both
    sides of an interval join, event winners): the upstream work (JSON decoding, sweeps)
    then runs once instead of once per branch, the plan the optimizer sees stays small,
    and lineage is cut, so a lost executor recomputes from the checkpoint files rather
    than from the raw tables.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame) -> DataFrame:
    """Spread a small input over all cores before CPU-heavy row work (JSON decoding).

    A table stored as a few large row groups is scanned by as few tasks, which would
    parse every document on one or two cores.  Only when the scan yields fewer tasks than
    the default parallelism is the input redistributed round-robin; large inputs already
    have enough splits and are left as they are (no extra shuffle).  A stream is always
    spread, since one of its micro-batches often holds a single file.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming:
        return df.repartition(cores)
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def with_parsed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add the column ``name`` with a costly ``value``, such as parsed JSON, computed once a row.

    Spark moves later filters below a plain column and computes its value anew for every
    mention in them, before the rows are spread.  It never moves them below an exploded one.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))
