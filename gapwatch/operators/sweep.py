"""Bucket-parallel sweeps over ordered rows of a key.

A plain ``Window.partitionBy(key).orderBy(ts)`` puts every row of one key in one task,
so one hot collection would serialize the job.  These sweeps split each key into time
buckets instead: rows are hash-partitioned by ``(key, bucket)``, each bucket is swept in
its own task, and a small per-bucket summary (one row per non-empty bucket) carries
running state from earlier buckets and the first row of later ones.  The data crosses
the network once; only the summaries are windowed per key.

Buckets exist only where rows exist, so a far-away end such as year 9999 adds one
bucket, not millions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapwatch.constants import MICROS_PER_DAY
from gapwatch.functions.times import micros

# Width of a sweep bucket.  A bucket is the unit of work of one task, and the per-key
# summary holds one row per non-empty bucket, so a day keeps both small for granules
# from seconds to hours long.
DEFAULT_BUCKET_MICROS = MICROS_PER_DAY


def time_bucket(ts: Column | str, bucket_micros: int = DEFAULT_BUCKET_MICROS) -> Column:
    """Index of the fixed-width bucket holding ``ts`` (floor division, exact in longs)."""
    if bucket_micros == MICROS_PER_DAY:  # the number of the day, far cheaper than exact microseconds
        return F.unix_date((F.col(ts) if isinstance(ts, str) else ts).cast("date")).cast("long")
    us = micros(ts)
    w = F.lit(bucket_micros)
    return F.round((us - F.pmod(us, w)) / w).cast("long")


_AGGS = {"sum": F.sum, "max": F.max, "min": F.min, "count": F.count}


def _not_null(cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def _combine(kind: str, prior: Column, within: Column) -> Column:
    if kind in ("sum", "count"):
        return F.coalesce(prior, F.lit(0)) + F.coalesce(within, F.lit(0))
    if kind == "max":
        return F.greatest(prior, within)
    return F.least(prior, within)


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    running: Sequence[tuple[str, str, Column]] = (),
    following: Sequence[tuple[str, Column]] = (),
) -> DataFrame:
    """Add running aggregates over the *preceding* rows of each key and values of the
    *next* row, in ``order``, without a per-key window.

    ``bucket`` must be non-decreasing along ``order`` within a key (for example
    :func:`time_bucket` of the first order column).  ``running`` holds
    ``(alias, "sum"|"max"|"min"|"count", column)``: the aggregate over all earlier rows of the
    key (null or 0 when there are none).  ``following`` holds ``(alias, column)``: the
    column's value at the next row of the key (null after the last row).
    """
    keys = list(keys)
    kb = [*keys, "_b"]
    # Rows with a null key never join their bucket summary; dropping them up front keeps
    # both consumers of the shuffle identical, so it runs once.
    tagged = df.withColumn("_b", bucket).filter(_not_null(kb))
    data = tagged.repartition(*kb)
    per_bucket = [_AGGS[kind](col).alias(f"_ba_{alias}") for alias, kind, col in running]
    ordkey = F.struct(*[F.col(c) for c in order])
    nxt = F.struct(*[col.alias(alias) for alias, col in following]) if following else None
    if nxt is not None:
        per_bucket.append(F.min_by(nxt, ordkey).alias("_bfirst"))
    if not per_bucket:
        per_bucket.append(F.count(F.lit(1)).alias("_bn"))
    # Aggregated from the rows before the shuffle: partial aggregation sends one small row
    # per (key, bucket) and map task, not the data a second time.
    summary = tagged.groupBy(*kb).agg(*per_bucket)
    wk = Window.partitionBy(*keys).orderBy("_b")
    earlier = wk.rowsBetween(Window.unboundedPreceding, -1)
    cols = [*kb]
    for alias, kind, _ in running:
        agg = F.sum if kind == "count" else _AGGS[kind]
        cols.append(agg(f"_ba_{alias}").over(earlier).alias(f"_pr_{alias}"))
    if nxt is not None:
        cols.append(F.lead("_bfirst").over(wk).alias("_nb"))
    summary = summary.select(*cols)
    joined = data.join(summary, kb)
    w = Window.partitionBy(*kb).orderBy(*order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    out = [F.col(c) for c in df.columns]
    for alias, kind, col in running:
        out.append(_combine(kind, F.col(f"_pr_{alias}"), _AGGS[kind](col).over(before)).alias(alias))
    if nxt is not None:
        out.append(F.coalesce(F.lead(nxt).over(w), F.col("_nb")).alias("_next"))
    res = joined.select(*out)
    if nxt is not None:
        res = res.select(*[F.col(c) for c in res.columns if c != "_next"],
                         *[F.col(f"_next.{alias}").alias(alias) for alias, _ in following])
    return res


def label_runs(
    events: DataFrame,
    keys: Sequence[str],
    deltas: Sequence[str],
    label: Callable[[dict[str, Column]], Column],
    bucket_micros: int = DEFAULT_BUCKET_MICROS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Maximal runs of time over which a label of running endpoint counts is constant.

    ``events`` has ``keys``, ``ts`` and integer ``deltas`` (for example +1 at an interval's
    start and -1 at its end, one column per input set).  After all events up to and
    including an instant, ``label`` maps the running sums to a string, or null outside
    every run.  Returns ``keys, label, start_ts, end_ts``: half-open maximal intervals with
    one non-null label; runs of one label never overlap or touch.  For each ``carry``
    delta column the running sum strictly before the run's start and before its end are
    added as ``<name>_at_start`` and ``<name>_at_end`` (their difference counts the
    column's events inside the run).
    """
    keys = list(keys)
    kb = [*keys, "_b"]
    nonzero = reduce(lambda a, b: a | b, [F.col(d) != 0 for d in deltas])
    tagged = (
        events.select(*keys, "ts", *deltas)
        .withColumn("_b", time_bucket("ts", bucket_micros))
        .filter(_not_null([*kb, "ts"]))
    )
    points = (
        tagged.repartition(*kb)
        .groupBy(*kb, "ts").agg(*[F.sum(d).alias(d) for d in deltas])
        .filter(nonzero)
    )
    # Bucket totals straight from the rows before the shuffle, with map-side partial sums.
    totals = tagged.groupBy(*kb).agg(*[F.sum(d).alias(f"_t{i}") for i, d in enumerate(deltas)])
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *kb, *[F.coalesce(F.sum(f"_t{i}").over(earlier), F.lit(0)).alias(f"_o{i}") for i in range(len(deltas))]
    )
    w = Window.partitionBy(*kb).orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = points.join(offsets, kb).select(
        *kb, "ts", *deltas,
        *[(F.col(f"_o{i}") + F.sum(d).over(w)).alias(f"_c{i}") for i, d in enumerate(deltas)],
    )
    idx = {d: i for i, d in enumerate(deltas)}
    now = label({d: F.col(f"_c{i}") for i, d in enumerate(deltas)})
    was = label({d: F.col(f"_c{i}") - F.col(d) for i, d in enumerate(deltas)})
    carried = [(F.col(f"_c{idx[c]}") - F.col(c)).alias(c) for c in carry]
    changes = swept.select(*kb, "ts", now.alias("_now"), was.alias("_was"), *carried).filter(
        ~F.col("_now").eqNullSafe(F.col("_was"))
    )
    # At a change the old run (if any) stops, then the new one (if any) starts.
    bounds = (
        changes.select(*kb, "ts", *carry, F.explode(F.array(
            F.when(F.col("_was").isNotNull(), F.struct(F.lit(0).alias("kind"), F.col("_was").alias("label"))),
            F.when(F.col("_now").isNotNull(), F.struct(F.lit(1).alias("kind"), F.col("_now").alias("label"))),
        )).alias("_e"))
        .filter(F.col("_e").isNotNull())
        .select(*kb, "ts", *carry, F.col("_e.kind").alias("kind"), F.col("_e.label").alias("label"))
    )
    point = F.struct(F.col("ts").alias("ts"), *[F.col(c).alias(c) for c in carry])
    wb = Window.partitionBy(*kb).orderBy("ts", "kind")
    bounds = bounds.withColumn("_pt", point).withColumn("_next", F.lead("_pt").over(wb))
    # Starts and stops alternate, so a run that is still open at the end of its bucket
    # stops at the first boundary of the next bucket that has one.
    firsts = bounds.groupBy(*kb).agg(F.min_by("_pt", F.struct("ts", "kind")).alias("_first"))
    later = firsts.select(*kb, F.lead("_first").over(Window.partitionBy(*keys).orderBy("_b")).alias("_later"))
    starts = bounds.filter(F.col("kind") == 1).join(later, kb).withColumn(
        "_stop", F.coalesce("_next", "_later"))
    return starts.select(
        *keys, "label", F.col("ts").alias("start_ts"), F.col("_stop.ts").alias("end_ts"),
        *[F.col(c).alias(f"{c}_at_start") for c in carry],
        *[F.col(f"_stop.{c}").alias(f"{c}_at_end") for c in carry],
    )


def runs(
    events: DataFrame,
    keys: Sequence[str],
    deltas: Sequence[str],
    inside: Callable[[dict[str, Column]], Column],
    bucket_micros: int = DEFAULT_BUCKET_MICROS,
) -> DataFrame:
    """Maximal half-open intervals where ``inside`` of the running counts holds: ``keys,
    start_ts, end_ts``, canonical (non-empty, neither overlapping nor touching)."""
    res = label_runs(events, keys, deltas, lambda c: F.when(inside(c), F.lit("in")), bucket_micros)
    return res.drop("label")
