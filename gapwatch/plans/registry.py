"""Registry jobs: seeding, id parsing, slicing, registration, tolerances, lists, drops, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.functions.ids import collection_id_from_parts, report_name, split_collection_id
from gapwatch.operators import registry as reg
from gapwatch.operators.maintain import backfill
from gapwatch.plans.common import REPORT_AS_OF
from gapwatch.schemas import COLLECTIONS, TOLERANCES
from gapwatch.session import fresh_dir, read_table, stage
from gapwatch.sources.catalog import catalog_granules, collection_extents, normalize_granules, page_entries, with_times
from gapwatch.sources.store import save_version


def seed_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One initial gap spanning each registered collection's extent."""
    return reg.seed_gaps(read_table(spark, tables_dir, "collections"))


def parse_collection_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered ids split into short name and dotted version, with the report file name."""
    c = read_table(spark, tables_dir, "collections")
    valid, short, version = split_collection_id("collection_id")
    return c.select("collection_id", valid.alias("valid"), short.alias("short_name"), version.alias("version"),
                    F.when(valid, report_name(short, version)).alias("report_name"))


def split_extents(spark: SparkSession, tables_dir: str, n: int = 4, as_of=REPORT_AS_OF) -> DataFrame:
    """Each extent cut into ``n`` equal contiguous slices for staged backfills."""
    return reg.split_extents(read_table(spark, tables_dir, "collections"), n, as_of)


def _labels(spark: SparkSession, tables_dir: str, items: DataFrame) -> DataFrame:
    extents = collection_extents(read_table(spark, tables_dir, "collection_docs"))
    return stage(reg.register_collections(items, extents, read_table(spark, tables_dir, "collections")))


def catalog_granules_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid normalized catalogue granules keyed by the raw ``(short_name, version)``."""
    e = with_times(page_entries(read_table(spark, tables_dir, "granule_pages"))).select(
        "short_name", "version", "collection_id", F.col("entry_id").alias("granule_id"), "start_ts", "end_ts")
    return normalize_granules(e).filter("valid").drop("valid")


def new_collection_gaps(labels: DataFrame, granules: DataFrame) -> DataFrame:
    """Gaps of newly registered collections: their catalog extent minus their granules,
    which are matched by short name and version as sent."""
    new = labels.filter(F.col("status") == "new")
    seeds = new.select("collection_id", F.col("extent_start").alias("start_ts"), F.col("extent_end").alias("end_ts"))
    names = ["short_name", "version", "collection_id"]
    return backfill(seeds, granules.join(new.select(*names), names, "left_semi"))


def drop_collections(spark: SparkSession, tables_dir: str, prefix: str = "OCNSST",
                     out_dir: str | None = None) -> DataFrame:
    """Remove every collection whose short name starts with ``prefix`` from the registry
    together with its gaps (reasons stay); writes both tables as new versions and returns
    the remaining registry."""
    c = read_table(spark, tables_dir, "collections")
    _, short, _ = split_collection_id("collection_id")
    ids = c.filter(F.coalesce(short.startswith(prefix), F.lit(False))).select("collection_id")
    kept, gaps = reg.drop_collections(c, read_table(spark, tables_dir, "gaps"), ids)
    root = out_dir or fresh_dir(spark, "drop")
    cpath = save_version(kept, f"{root}/collections", partition_col=None)
    save_version(gaps, f"{root}/gaps")
    return spark.read.schema(COLLECTIONS).parquet(cpath)


def audit_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registry, gap and reason row that breaks a stored-table rule, with the rule."""
    return reg.audit_constraints(read_table(spark, tables_dir, "collections"),
                                 read_table(spark, tables_dir, "gaps"), read_table(spark, tables_dir, "reasons"))


def collections_without_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered collections that have no stored gap at all."""
    return read_table(spark, tables_dir, "collections").join(
        read_table(spark, tables_dir, "gaps").select("collection_id").distinct(), "collection_id", "left_anti")


def orphan_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded reasons whose collection is not (or no longer) registered."""
    return read_table(spark, tables_dir, "reasons").join(
        read_table(spark, tables_dir, "collections").select("collection_id"), "collection_id", "left_anti")


