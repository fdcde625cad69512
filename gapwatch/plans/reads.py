"""Gap and reason reads: the main query, its variants, and the reason table jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.constants import MAX_TEXT_LENGTH, MIN_REASON_MICROS
from gapwatch.functions.ids import collection_id_from_parts
from gapwatch.functions.times import micros_between
from gapwatch.operators import query as q
from gapwatch.operators.acceptance import accept_in_order
from gapwatch.operators.intervals import KEY, filter_window, find_overlaps
from gapwatch.operators.overlap import overlap_join, overlap_semi
from gapwatch.operators.registry import tolerance_table, with_tolerance
from gapwatch.plans.common import REPORT_AS_OF, registered, tolerances_by_collection
from gapwatch.schemas import REASONS
from gapwatch.session import fresh_dir, read_table
from gapwatch.sources.requests import reason_items, registration_refusals
from gapwatch.sources.store import save_version

QUERY_START = "2000-01-01"
QUERY_END = "2027-01-01"


def _registered_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "gaps").join(
        registered(spark, tables_dir).select("collection_id"), "collection_id", "left_semi")


def query_time_gaps(spark: SparkSession, tables_dir: str, start=QUERY_START, end=QUERY_END,
                    as_of=REPORT_AS_OF, tolerance: bool = True) -> DataFrame:
    """The main read for every registered collection: gaps cut to the reasons that explain
    them, selected by window, filtered by tolerance, open gap closed at ``as_of``.
    The unexplained remainder of a partly explained gap is not returned."""
    tol = tolerances_by_collection(spark, tables_dir)
    if not tolerance:
        tol = tol.withColumn("tolerance_s", F.lit(0).cast("long"))
    return q.query_gaps(_registered_gaps(spark, tables_dir), read_table(spark, tables_dir, "reasons"),
                        tol, start, end, as_of, close_last_row=True)


def unknown_time_gaps(spark: SparkSession, tables_dir: str, start=QUERY_START, end=QUERY_END,
                      as_of=REPORT_AS_OF) -> DataFrame:
    """The main read with known gaps excluded: whole gaps no window-selected reason
    overlaps, filtered by tolerance, open gap closed at ``as_of``."""
    return q.query_gaps(_registered_gaps(spark, tables_dir), read_table(spark, tables_dir, "reasons"),
                        tolerances_by_collection(spark, tables_dir), start, end, as_of, unknown_only=True
                        ).select("collection_id", "start_ts", "end_ts", "reason")


def query_collection_gaps(spark: SparkSession, tables_dir: str, short_name: str = "GNSSRO_ATMPRF_L1B",
                          version: str = "2.0.1", as_of=REPORT_AS_OF, start=None, end=None,
                          unknown_only: bool = False) -> DataFrame:
    """Point read of one collection's gaps with reasons, as a user asks for a single short
    name and version.  Raises ``LookupError('not found')`` for an unregistered collection.

    The read touches only that collection: the id filter reaches the Parquet scans.
    """
    cid_df = spark.range(1).select(collection_id_from_parts(F.lit(short_name), F.lit(version)).alias("collection_id"))
    cid = cid_df.first().collection_id
    collections = read_table(spark, tables_dir, "collections").filter(F.col("collection_id") == cid)
    if collections.limit(1).count() == 0:
        raise LookupError("not found")
    tol = tolerance_table(read_table(spark, tables_dir, "tolerances")).filter(
        (F.col("short_name") == short_name) & (F.col("version_id") == version)).select(
        F.lit(cid).alias("collection_id"), F.col("granule_gap").cast("long").alias("tolerance_s"))
    gaps = collection_rows(spark, tables_dir, "gaps", cid)
    reasons = collection_rows(spark, tables_dir, "reasons", cid)
    return q.query_gaps(gaps, reasons, tol, start, end, as_of, unknown_only).select("start_ts", "end_ts", "reason")


def collection_rows(spark: SparkSession, tables_dir: str, table: str, collection_id: str) -> DataFrame:
    """One collection's rows of a table; the id filter is pushed into the Parquet scan
    (and prunes the partition of a table partitioned by collection)."""
    return read_table(spark, tables_dir, table).filter(F.col("collection_id") == collection_id)


def annotate_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored gap paired with each overlapping reason, cut to the intersection;
    unexplained gaps whole with a null reason."""
    return q.annotate_gaps(read_table(spark, tables_dir, "gaps"), read_table(spark, tables_dir, "reasons"))


def unknown_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored gaps that no recorded reason overlaps at all."""
    return q.unknown_gaps(read_table(spark, tables_dir, "gaps"), read_table(spark, tables_dir, "reasons"))


def filter_gaps_by_window(spark: SparkSession, tables_dir: str, start="2024-01-01", end="2025-01-01") -> DataFrame:
    """Stored gaps overlapping ``[start, end)``, unclipped; the bounds reach the scan."""
    return filter_window(read_table(spark, tables_dir, "gaps"), start, end)


def gaps_meeting_tolerance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored gaps at least as long as their collection's tolerance (looked up per id)."""
    g = with_tolerance(read_table(spark, tables_dir, "gaps"), read_table(spark, tables_dir, "tolerances"))
    return q.long_enough(g).select("gap_id", "collection_id", "start_ts", "end_ts", "tolerance_s")


def close_open_gaps(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Stored gaps with each collection's last open end replaced by ``as_of``."""
    return q.close_last_open_gap(read_table(spark, tables_dir, "gaps"), as_of).select(
        "gap_id", "collection_id", "start_ts", "end_ts")


def find_overlapping_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored gap and reason that overlaps another row of its table and collection."""
    cols = ["collection_id", "start_ts", "end_ts"]
    g = find_overlaps(read_table(spark, tables_dir, "gaps").select(*cols)).select(F.lit("gaps").alias("table_name"), *cols)
    r = find_overlaps(read_table(spark, tables_dir, "reasons").select(*cols)).select(
        F.lit("reasons").alias("table_name"), *cols)
    return g.unionByName(r)


def get_known_gaps(spark: SparkSession, tables_dir: str, start="2020-01-01", end="2021-01-01") -> DataFrame:
    """Recorded reasons overlapping ``[start, end)``, unclipped, for every collection."""
    return q.get_reasons(read_table(spark, tables_dir, "reasons"), start, end)


def reasons_without_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reasons of registered collections that overlap no stored gap."""
    reasons = read_table(spark, tables_dir, "reasons").join(
        registered(spark, tables_dir).select("collection_id"), "collection_id", "left_semi")
    return overlap_semi(reasons, read_table(spark, tables_dir, "gaps"), KEY,
                        ["collection_id", "start_ts", "end_ts"], anti=True).select(
        "collection_id", "start_ts", "end_ts", "reason")


def decode_reason_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reason request bodies as typed reason rows with collection ids and UTC times."""
    items, _ = reason_items(read_table(spark, tables_dir, "reason_requests"))
    return items.select("request_id", "item_index", "collection_id", "start_ts", "end_ts", "reason")


def _static_rules(items: DataFrame, reasons: DataFrame, reg: DataFrame) -> DataFrame:
    """Per item, the first broken rule that does not depend on other requests."""
    it = items.join(reg, "collection_id", "left")
    base = (
        F.when(~F.col("complete") | F.col("collection_id").isNull(), F.lit("missing_field"))
        .when(F.col("registered").isNull(), F.lit("unregistered"))
        .when(F.col("start_ts").isNull() | F.col("end_ts").isNull(), F.lit("bad_time"))
        .when(micros_between("start_ts", "end_ts") < MIN_REASON_MICROS, F.lit("min_length"))
        .when(F.length("reason") > MAX_TEXT_LENGTH, F.lit("reason_too_long"))
    )
    it = it.withColumn("rule", base).drop("registered")
    shaped = it.filter(F.col("rule").isNull()).select("request_id", "item_index", *KEY, "start_ts", "end_ts")
    stored = overlap_semi(shaped, reasons, KEY, ["request_id", "item_index"]).select(
        "request_id", "item_index", F.lit("overlaps_stored").alias("_r1"))
    other = shaped.select("request_id", F.col("item_index").alias("_oi"), *KEY,
                          F.col("start_ts").alias("_os"), F.col("end_ts").alias("_oe"))
    same_body = overlap_join(shaped, other, [*KEY, "request_id"], ("start_ts", "end_ts"), ("_os", "_oe")).filter(
        F.col("item_index") != F.col("_oi")).select("request_id", "item_index").distinct().withColumn(
        "_r2", F.lit("overlaps_same_request"))
    return it.join(stored, ["request_id", "item_index"], "left").join(same_body, ["request_id", "item_index"], "left"
                                                                      ).withColumn("rule", F.coalesce("rule", "_r1", "_r2")
                                                                                   ).drop("_r1", "_r2")


def add_known_gaps(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append reasons from reason requests, refusing whole requests that break a rule.

    An item is valid when all fields exist, its collection is registered, both times are
    ISO-8601, it lasts at least 1 s, its text has at most 255 characters and its interval
    overlaps (touching is fine) no stored reason, no other item of its request and no item
    of an earlier accepted request of that collection.  Requests apply by arrival time,
    then id; a request is accepted only if every item is valid.  The new reason table is
    written as a version under ``out_dir``; refused items, and bodies that can't be read,
    go with the broken rule to a version of ``<out_dir>/refused``.  Returns one row per item with ``accepted``.
    """
    root = out_dir or fresh_dir(spark, "reasons")
    out = decided_reasons(spark, tables_dir, root)
    new_rows = out.filter("accepted").select(*REASONS.fieldNames())
    save_version(read_table(spark, tables_dir, "reasons").unionByName(new_rows), f"{root}/reasons")
    return out


def decided_reasons(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Every item of the reason requests with ``accepted``, as :func:`add_known_gaps` decides;
    what is refused goes to ``<root>/refused``."""
    items, bad_bodies = reason_items(read_table(spark, tables_dir, "reason_requests"))
    reasons = read_table(spark, tables_dir, "reasons")
    ruled = _static_rules(items, reasons, registered(spark, tables_dir)).checkpoint()
    decisions = accept_in_order(ruled)
    out = ruled.join(decisions, "request_id", "left").withColumn("accepted", F.coalesce("accepted", F.lit(False)))
    out = out.checkpoint()
    # An item that breaks no rule by itself is refused with its request, or because of one before it.
    broken = ruled.groupBy("request_id").agg(F.max(F.col("rule").isNotNull()).alias("_own"))
    why = F.coalesce("rule", F.when(F.col("_own"), "other_item_refused").otherwise("overlaps_earlier_request"))
    refused = out.filter(~F.col("accepted")).join(broken, "request_id").select("request_id", "item_index", why.alias("rule"))
    bodies = bad_bodies.select("request_id", F.lit(None).cast("int").alias("item_index"), F.col("error").alias("rule"))
    save_version(refused.unionByName(bodies), f"{root}/refused", partition_col=None)
    return out.select("request_id", "item_index", "collection_id", "start_ts", "end_ts", "reason", "accepted")


#: Causes told to callers, for the rules that an item breaks by itself.
_CAUSES = {"missing_field": "missing_field", "unregistered": "unregistered", "bad_time": "bad_time",
           "min_length": "too_short", "reason_too_long": "too_long"}


def refused_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every refused registration and reason request, with the first item at fault and why.

    Requests are decided as in :func:`add_known_gaps`.  An item is at fault for an ``overlap``
    with a stored reason, an item of an earlier accepted request or an earlier item of its own.
    Columns ``request_kind, request_id, item_index, cause``; no item is named for a bad body.
    """
    items, bad_bodies = reason_items(read_table(spark, tables_dir, "reason_requests"))
    ruled = _static_rules(items, read_table(spark, tables_dir, "reasons"), registered(spark, tables_dir)).checkpoint()
    own = F.create_map(*[F.lit(x) for pair in _CAUSES.items() for x in pair])[F.col("rule")]
    faults = ruled.select("request_id", "item_index", own.alias("cause")).filter(F.col("cause").isNotNull())
    stored = ruled.filter(F.col("rule") == "overlaps_stored").select("request_id", "item_index")

    shaped = ruled.filter(own.isNull()).select("request_id", "received_at", "item_index", *KEY, "start_ts", "end_ts")
    accepted = accept_in_order(ruled).filter("accepted").select("request_id")
    before = shaped.select("request_id", F.col("received_at").alias("_bt"), F.col("item_index").alias("_bi"), *KEY,
                           F.col("start_ts").alias("_bs"), F.col("end_ts").alias("_be"))
    bounds = ("start_ts", "end_ts"), ("_bs", "_be")
    same = overlap_join(shaped, before.drop("_bt"), [*KEY, "request_id"], *bounds).filter("_bi < item_index")
    taken = before.join(accepted, "request_id", "left_semi").drop("_bi").withColumnRenamed("request_id", "_br")
    earlier = overlap_join(shaped, taken, KEY, *bounds).filter(
        (F.col("_bt") < F.col("received_at")) | ((F.col("_bt") == F.col("received_at")) & (F.col("_br") < F.col("request_id"))))
    overlaps = stored.unionByName(same.select(*stored.columns)).unionByName(earlier.select(*stored.columns))
    first = faults.unionByName(overlaps.withColumn("cause", F.lit("overlap"))).groupBy("request_id").agg(
        F.min(F.struct("item_index", "cause")).alias("_f")).select("request_id", "_f.item_index", "_f.cause")
    bodies = bad_bodies.select("request_id", F.lit(None).cast("int").alias("item_index"), F.lit("bad_body").alias("cause"))
    calls = registration_refusals(read_table(spark, tables_dir, "registration_requests"))
    columns = ["request_id", "item_index", "cause"]
    return calls.select(F.lit("registration").alias("request_kind"), *columns).unionByName(
        first.unionByName(bodies).select(F.lit("reason").alias("request_kind"), *columns))
