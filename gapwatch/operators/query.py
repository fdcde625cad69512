"""Gap queries: reasons joined to gaps, tolerance and window filters, open-gap closing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwatch.functions.times import is_open_end, micros_between, to_ntz
from gapwatch.operators.intervals import KEY, filter_window
from gapwatch.operators.overlap import overlap_join, overlap_semi
from gapwatch.session import stage


def annotate_gaps(gaps: DataFrame, reasons: DataFrame, gap_id: str = "gap_id") -> DataFrame:
    """Each gap cut to every reason of its collection that overlaps it.

    One row per overlapping reason (touching does not count) with ``start_ts`` the later
    start, ``end_ts`` the earlier end and the reason text; a gap no reason overlaps comes
    back whole with a null reason.  **The unexplained remainder of a partly explained gap
    is not returned.**  Identical rows appear once.  ``gap_id`` identifies a gap row.
    """
    g = gaps.select(gap_id, "collection_id", "start_ts", "end_ts")
    r = reasons.select("collection_id", F.col("start_ts").alias("_rs"), F.col("end_ts").alias("_re"), "reason")
    pairs = stage(overlap_join(g, r, KEY, ("start_ts", "end_ts"), ("_rs", "_re")).select(
        gap_id, "collection_id", F.greatest("start_ts", "_rs").alias("start_ts"),
        F.least("end_ts", "_re").alias("end_ts"), "reason"))
    alone = g.join(pairs.select(gap_id).distinct(), gap_id, "left_anti").withColumn(
        "reason", F.lit(None).cast("string"))
    return pairs.unionByName(alone.select(*pairs.columns)).distinct()


def unknown_gaps(gaps: DataFrame, reasons: DataFrame, gap_id: str = "gap_id") -> DataFrame:
    """Gaps that no reason of the collection overlaps at all (any overlap, however short,
    excludes the whole gap; touching does not count)."""
    return overlap_semi(gaps, reasons, KEY, [gap_id], anti=True).select(*gaps.columns)


def close_last_open_gap(gaps: DataFrame, as_of) -> DataFrame:
    """Replace the open end of each collection's last gap by ``as_of``.

    The last gap is the one with the latest ``start_ts``; if its ``end_ts`` is in year
    9999 it becomes ``as_of``, even when that is before its start.  Any other year-9999
    end is unchanged.
    """
    last = gaps.groupBy(*KEY).agg(F.max("start_ts").alias("_last"))
    d = gaps.join(last, list(KEY), "left")
    close = (F.col("start_ts") == F.col("_last")) & is_open_end("end_ts")
    return d.withColumn("end_ts", F.when(close, to_ntz(as_of)).otherwise(F.col("end_ts"))).drop("_last")


def close_open_rows(rows: DataFrame, as_of, clear: tuple[str, ...] = ("reason",), last_row: bool = False) -> DataFrame:
    """Per collection, the latest-starting row whose end is in year 9999 ends at ``as_of``
    and loses the ``clear`` columns; then identical rows collapse.

    With ``last_row`` that row must be the collection's last one (latest start, then latest
    end): an open row that another one follows stays open.
    """
    able = rows if last_row else rows.filter(is_open_end("end_ts"))
    last = able.groupBy(*KEY).agg(F.max(F.struct("start_ts", "end_ts")).alias("_open"))
    d = rows.join(last, list(KEY), "left")
    here = F.col("start_ts") == F.col("_open.start_ts")
    here = here & (F.col("end_ts") == F.col("_open.end_ts")) if last_row else here
    hit = F.coalesce(here & is_open_end("end_ts"), F.lit(False))
    changed = {c: F.when(hit, F.lit(None).cast(rows.schema[c].dataType)).otherwise(F.col(c)) for c in clear}
    changed["end_ts"] = F.when(hit, to_ntz(as_of)).otherwise(F.col("end_ts"))
    d = d.withColumns(changed)  # all at once: what is hit depends on the ends as they were
    return d.drop("_open").distinct()


def long_enough(df: DataFrame, tol_col: str = "tolerance_s") -> DataFrame:
    """Rows at least ``tol_col`` seconds long (microsecond lengths, equality passes)."""
    return df.filter(micros_between("start_ts", "end_ts") >= F.col(tol_col).cast("long") * F.lit(1_000_000))


def query_gaps(
    gaps: DataFrame,
    reasons: DataFrame,
    tolerances: DataFrame,
    start=None,
    end=None,
    as_of=None,
    unknown_only: bool = False,
    close_last_row: bool = False,
) -> DataFrame:
    """The main gap read for every collection of ``gaps``.

    ``tolerances`` is ``collection_id, tolerance_s`` (0 when absent; pass zeros to turn
    tolerance off).  In order: the window ``[start, end)`` selects gaps **and** reasons
    without clipping (so a gap explained only outside the window looks unknown); gaps
    shorter than the tolerance go; each gap is cut to its overlapping reasons, or kept
    whole with a null reason (``unknown_only`` keeps only gaps no reason overlaps, with a
    null reason); identical rows collapse and pieces shorter than the tolerance go; finally
    the latest-starting row ending in year 9999 ends at ``as_of`` with a null reason, so an
    open gap passes any tolerance.  With ``close_last_row`` only a collection's very last row
    can end so.  Columns ``collection_id, start_ts, end_ts, reason``.
    """
    if start is not None and end is not None and to_ntz_value(start) > to_ntz_value(end):
        raise ValueError("start is after end")
    g = filter_window(gaps, start, end).select("gap_id", "collection_id", "start_ts", "end_ts")
    r = filter_window(reasons, start, end)
    g = g.join(tolerances.select("collection_id", "tolerance_s"), "collection_id", "left").withColumn(
        "tolerance_s", F.coalesce(F.col("tolerance_s"), F.lit(0)))
    g = stage(long_enough(g))
    if unknown_only:
        pieces = unknown_gaps(g, r).withColumn("reason", F.lit(None).cast("string"))
    else:
        pieces = annotate_gaps(g.drop("tolerance_s"), r).join(
            g.select("gap_id", "tolerance_s"), "gap_id")
    pieces = pieces.select("collection_id", "start_ts", "end_ts", "reason", "tolerance_s").distinct()
    pieces = long_enough(pieces).drop("tolerance_s")
    if as_of is not None:
        pieces = close_open_rows(pieces, as_of, last_row=close_last_row)
    return pieces


def to_ntz_value(value):
    """Python value of a window bound, for argument checks."""
    import datetime as dt

    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = str(value)
    return dt.datetime.fromisoformat(text if len(text) > 10 else text + " 00:00:00")


def get_reasons(reasons: DataFrame, start=None, end=None) -> DataFrame:
    """Reasons overlapping ``[start, end)``, unclipped: ``collection_id, start_time,
    end_time, reason`` as stored.  A null bound is unbounded; ``start == end`` gives
    nothing and ``start > end`` is an error."""
    if start is not None and end is not None:
        if to_ntz_value(start) > to_ntz_value(end):
            raise ValueError("start is after end")
        if to_ntz_value(start) == to_ntz_value(end):
            return reasons.filter(F.lit(False)).select("collection_id", F.col("start_ts").alias("start_time"),
                                           F.col("end_ts").alias("end_time"), "reason")
    return filter_window(reasons, start, end).select(
        "collection_id", F.col("start_ts").alias("start_time"), F.col("end_ts").alias("end_time"), "reason")
