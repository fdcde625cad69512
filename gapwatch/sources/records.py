"""Tab-separated granule records ``collection_id TAB start TAB end``, as staged for updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.functions.times import parse_iso_wall
from gapwatch.schemas import GRANULE_RECORDS


def read_granule_records(spark: SparkSession, path: str) -> DataFrame:
    """Bulk-load granule records with an explicit schema: ``collection_id`` as written,
    ``start_ts``/``end_ts`` parsed as ISO wall times (null when empty or unparsable).
    Quoting is off, so every tab-separated field is taken literally."""
    raw = (
        spark.read.schema(GRANULE_RECORDS)
        .option("sep", "\t").option("quote", "\u0000").option("escape", "\u0000")
        .option("header", "false").option("mode", "PERMISSIVE")
        .csv(path)
    )
    return raw.select(
        "collection_id", parse_iso_wall("start_text").alias("start_ts"), parse_iso_wall("end_text").alias("end_ts")
    )


def write_granule_records(records: DataFrame, path: str) -> None:
    """Write ``collection_id, start_text, end_text`` rows as tab-separated lines; a null
    field is written empty."""
    (records.select("collection_id", "start_text", "end_text")
     .write.mode("errorifexists").option("sep", "\t").option("quote", "\u0000")
     .option("escape", "\u0000").option("nullValue", "").option("emptyValue", "").csv(path))
