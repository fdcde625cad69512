"""Versioned, partitioned tables (gap table, reason table, registry, reports).

A table is a folder of *versions*: each write creates a new sub-folder named
``v=<sortable id>`` and never touches older ones.  Only after the data write has
succeeded is a one-row marker added to the table's commit log (``<root>/commits``), so
readers take the newest committed version and always see a complete state.
Gap and reason tables are clustered by ``collection_id``, so a one-collection read skips
nearly all files by their Parquet statistics.  A folder for each collection is made only
where other tools look for it, as its cost grows with the number of collections.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gapwatch.session import many_folders


def new_version_id() -> str:
    """Sortable, unique version folder name."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def save_partitioned(df: DataFrame, path: str, partition_col: str = "collection_id",
                     sort_cols: tuple[str, ...] = ("start_ts",), folders: bool = True) -> None:
    """Write ``df`` to ``path`` partitioned by ``partition_col``, files sorted by
    ``sort_cols`` so Parquet statistics skip row groups by time.  Without ``folders``, files
    hold ranges of ``partition_col`` instead of one value each.

    Range partitioning spreads a hot collection over several writers instead of one.
    """
    writer = (df.repartitionByRange(partition_col, *sort_cols)
              .sortWithinPartitions(partition_col, *sort_cols).write.mode("errorifexists"))
    (writer.partitionBy(partition_col) if folders else writer).parquet(path)


def load_partitioned(spark: SparkSession, path: str, schema: StructType,
                     collection_id: str | None = None) -> DataFrame:
    """Read a partitioned table with its explicit schema (partition values stay text);
    with ``collection_id`` only that partition is read."""
    with many_folders(spark):
        df = spark.read.schema(schema).parquet(path)
    if collection_id is not None:
        df = df.filter(F.col("collection_id") == collection_id)
    return df.select(*schema.fieldNames())


def commit_version(spark: SparkSession, root: str, version: str) -> None:
    """Record ``version`` of the table at ``root`` as complete (call after its data write)."""
    (spark.createDataFrame([(version,)], "version string").coalesce(1)
     .write.mode("errorifexists").parquet(f"{root.rstrip('/')}/commits/{version}"))


def save_version(df: DataFrame, root: str, partition_col: str | None = "collection_id",
                 sort_cols: tuple[str, ...] = ("start_ts",), version: str | None = None, folders: bool = False) -> str:
    """Write and commit a new version of the table under ``root``, clustered by
    ``partition_col`` or with ``folders`` for its values; returns the version's folder."""
    version = version or new_version_id()
    path = f"{root.rstrip('/')}/v={version}"
    if partition_col:
        save_partitioned(df, path, partition_col, sort_cols, folders)
    else:
        df.write.mode("errorifexists").parquet(path)
    commit_version(df.sparkSession, root, version)
    return path


def save_state(df: DataFrame, root: str, version: str, key: str = "collection_id",
               sort_cols: tuple[str, ...] = ("start_ts",)) -> str:
    """Write and commit an internal step state (read back whole by the next step):
    unpartitioned, rows clustered by ``key`` and sorted by ``sort_cols`` within files."""
    path = f"{root.rstrip('/')}/v={version}"
    df.sortWithinPartitions(key, *sort_cols).write.mode("errorifexists").parquet(path)
    commit_version(df.sparkSession, root, version)
    return path


def _commit_log(spark: SparkSession, root: str) -> DataFrame:
    log = spark.read.schema("version string").option("recursiveFileLookup", "true")
    try:
        return log.parquet(f"{root.rstrip('/')}/commits")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "version string")  # nothing committed yet


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Folders of all committed versions under ``root``, oldest first.  For jobs that write a
    fixed number of them; otherwise ask for the latest one."""
    return [f"{root.rstrip('/')}/v={r.version}" for r in _commit_log(spark, root).distinct().orderBy("version").collect()]


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Newest committed version folder under ``root``, or None."""
    version = _commit_log(spark, root).agg(F.max("version")).first()[0]
    return None if version is None else f"{root.rstrip('/')}/v={version}"
