"""Registry operators: seeding, tolerances, registration labels, splits and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwatch.constants import MAX_TEXT_LENGTH, MIN_REASON_MICROS
from gapwatch.functions.ids import split_collection_id
from gapwatch.functions.times import from_micros, is_open_end, micros, micros_between, to_ntz


def seed_gaps(collections: DataFrame) -> DataFrame:
    """One gap spanning each collection's whole extent, as registration creates it.

    A null extent end cannot be stored, so such collections get no seed; the open-end
    value is kept as it is.
    """
    return collections.filter(F.col("temporal_extent_end").isNotNull()).select(
        "collection_id", F.col("temporal_extent_start").alias("start_ts"),
        F.col("temporal_extent_end").alias("end_ts"),
    )


def tolerance_table(tolerances: DataFrame) -> DataFrame:
    """The key-value tolerance table without repeated copies of a key."""
    return tolerances.dropDuplicates(["short_name", "version_id"])


def with_tolerance(df: DataFrame, tolerances: DataFrame) -> DataFrame:
    """Add ``tolerance_s``: the collection's minimum reported gap length in seconds.

    The id is split at the rightmost ``___`` and ``_`` in the version turned into ``.``,
    then ``(short_name, version_id)`` is matched exactly; no match or no separator gives 0.
    So a version with a real ``_`` finds no tolerance.
    """
    _, short, version = split_collection_id("collection_id")
    keyed = df.withColumn("_sn", short).withColumn("_vn", version)
    tol = tolerance_table(tolerances).select(
        F.col("short_name").alias("_sn"), F.col("version_id").alias("_vn"),
        F.col("granule_gap").cast("long").alias("_tol"),
    )
    return keyed.join(tol, ["_sn", "_vn"], "left").withColumn(
        "tolerance_s", F.coalesce(F.col("_tol"), F.lit(0)).cast("long")
    ).drop("_sn", "_vn", "_tol")


def collection_tolerances(collections: DataFrame, tolerances: DataFrame) -> DataFrame:
    """``collection_id, tolerance_s`` for every registered collection."""
    return with_tolerance(collections.select("collection_id").distinct(), tolerances)


def drop_collections(collections: DataFrame, gaps: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove ``ids`` from the registry and their gaps; reasons have no link and stay."""
    drop = ids.select("collection_id").distinct()
    return (collections.join(drop, "collection_id", "left_anti"),
            gaps.join(drop, "collection_id", "left_anti"))


def split_extents(collections: DataFrame, n: int, as_of) -> DataFrame:
    """Cut each extent into ``n`` equal contiguous slices for staged backfills.

    An open extent (end in year 9999) ends at ``as_of``; a null end gives no slices.
    Slice ``i`` is ``[start + floor(i*L/n), start + floor((i+1)*L/n))`` in microseconds, so
    the last slice ends exactly at the extent end.
    """
    end = F.when(is_open_end("temporal_extent_end"), to_ntz(as_of)).otherwise(F.col("temporal_extent_end"))
    c = collections.filter(F.col("temporal_extent_end").isNotNull()).select(
        "collection_id", F.col("temporal_extent_start").alias("_s"), end.alias("_e"))
    c = c.withColumn("_len", micros_between("_s", "_e")).withColumn("slice_no", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))

    def cut(i):
        x = i.cast("long") * F.col("_len")
        return from_micros(micros("_s") + (x - F.pmod(x, F.lit(n))) / F.lit(n))

    start = cut(F.col("slice_no"))
    stop = F.when(F.col("slice_no") == n - 1, F.col("_e")).otherwise(cut(F.col("slice_no") + 1))
    return c.select("collection_id", F.col("slice_no").cast("int").alias("slice_no"),
                    start.alias("slice_start"), stop.alias("slice_end"))


def register_collections(items: DataFrame, extents: DataFrame, collections: DataFrame) -> DataFrame:
    """Label each accepted registration item ``new``, ``force``, ``skip`` or ``not_found``.

    An item is ``new`` when its id is neither registered nor labelled ``new`` by an earlier
    item (order: ``received_at, request_id, item_index``) and the catalog has an extent
    for it; a new id without an extent is ``not_found``.  Known ids are ``force`` when the
    body's ``backfill`` is ``force`` in any case, else ``skip``.  ``extent_start`` and
    ``extent_end`` are filled for ``new`` only.  An existing extent is never refreshed.
    """
    ext = extents.filter("found and (extent_start is not null or extent_end is not null)").select(
        "short_name", "version", "extent_start", "extent_end")
    known = collections.select("collection_id").distinct().withColumn("_known", F.lit(True))
    order = F.struct("received_at", "request_id", "item_index")
    first = items.join(ext, ["short_name", "version"]).groupBy("collection_id").agg(F.min(order).alias("_first"))
    d = (items.join(known, "collection_id", "left").join(ext, ["short_name", "version"], "left")
         .join(first, "collection_id", "left"))
    is_known = F.coalesce(F.col("_known"), order > F.col("_first"), F.lit(False))
    is_first = order == F.col("_first")
    force = F.coalesce(F.lower(F.col("backfill")) == "force", F.lit(False))
    status = (
        F.when(~is_known & F.coalesce(is_first, F.lit(False)), F.lit("new"))
        .when(~is_known, F.lit("not_found"))
        .when(force, F.lit("force"))
        .otherwise(F.lit("skip"))
    )
    d = d.withColumn("status", status)
    return d.select(
        "request_id", "item_index", "collection_id", "status",
        F.when(F.col("status") == "new", F.col("extent_start")).alias("extent_start"),
        F.when(F.col("status") == "new", F.col("extent_end")).alias("extent_end"),
        "short_name", "version", "tolerance", "backfill", "received_at",
    )


def new_registry_rows(labels: DataFrame) -> DataFrame:
    """Registry rows of the ``new`` items."""
    return labels.filter(F.col("status") == "new").select(
        "collection_id", F.col("extent_start").alias("temporal_extent_start"),
        F.col("extent_end").alias("temporal_extent_end"),
    )


def upsert_tolerances(tolerances: DataFrame, items: DataFrame) -> DataFrame:
    """Tolerance table after applying registration items; the last write per key wins.

    Keys are ``(short_name, raw version)`` exactly as sent.  Items apply in order of
    ``received_at, request_id, item_index``; a null tolerance changes nothing, 0 is
    written.  Stored keys not touched keep their value.
    """
    order = F.struct("received_at", "request_id", "item_index")
    writes = items.filter(F.col("tolerance").isNotNull()).groupBy("short_name", "version").agg(
        F.max_by("tolerance", order).alias("_new")
    ).withColumnRenamed("version", "version_id")
    stored = tolerance_table(tolerances)
    merged = stored.join(writes, ["short_name", "version_id"], "full_outer")
    return merged.select(
        "short_name", "version_id",
        F.coalesce(F.col("_new"), F.col("granule_gap")).cast("long").alias("granule_gap"),
    )


def audit_constraints(collections: DataFrame, gaps: DataFrame, reasons: DataFrame) -> DataFrame:
    """Every stored row that breaks a table rule, with the rule: ``table_name,
    collection_id, start_ts, end_ts, rule``.

    collections: ``start_before_end`` (a non-null end not after the start), ``id_too_long``.
    gaps: ``start_before_end``, ``unregistered``, ``duplicate``.  reasons:
    ``start_before_end``, ``min_length`` (under 1 s), ``reason_too_long``, ``duplicate``.
    Duplicated rows each give a row.  Overlaps are :func:`find_overlaps`' job.
    """
    from pyspark.sql import Window

    def rules(df, table, checks):
        arr = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
        return df.select(F.lit(table).alias("table_name"), "collection_id", "start_ts", "end_ts",
                         F.explode(arr).alias("rule"))

    c = collections.select("collection_id", F.col("temporal_extent_start").alias("start_ts"),
                           F.col("temporal_extent_end").alias("end_ts"))
    crules = rules(c, "collections", [
        ("start_before_end", F.col("end_ts").isNotNull() & ~(F.col("end_ts") > F.col("start_ts"))),
        ("id_too_long", F.length("collection_id") > MAX_TEXT_LENGTH),
    ])
    dup = Window.partitionBy("collection_id", "start_ts", "end_ts")
    ids = collections.select("collection_id").distinct().withColumn("_reg", F.lit(True))
    g = gaps.join(ids, "collection_id", "left").withColumn("_n", F.count(F.lit(1)).over(dup))
    grules = rules(g, "gaps", [
        ("start_before_end", F.coalesce(F.col("start_ts") >= F.col("end_ts"), F.lit(False))),
        ("unregistered", F.col("_reg").isNull()),
        ("duplicate", F.col("_n") > 1),
    ])
    r = reasons.withColumn("_n", F.count(F.lit(1)).over(dup))
    rrules = rules(r, "reasons", [
        ("start_before_end", F.coalesce(F.col("start_ts") >= F.col("end_ts"), F.lit(False))),
        ("min_length", F.coalesce(micros_between("start_ts", "end_ts") < MIN_REASON_MICROS, F.lit(False))),
        ("reason_too_long", F.coalesce(F.length("reason") > MAX_TEXT_LENGTH, F.lit(False))),
        ("duplicate", F.col("_n") > 1),
    ])
    return crules.unionByName(grules).unionByName(rrules)
