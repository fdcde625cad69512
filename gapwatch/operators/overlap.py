"""Interval joins: pairs of rows of one key whose intervals overlap.

Spark has no range join; an equi join on the key alone compares every pair of a key in
one task, which is quadratic for a hot collection.  Here each interval is placed in
time bins of a width matched to its length (level ``k`` bins are ``2^(26+k)`` µs wide,
so an interval covers at most two or three bins of its own level), and the join key is
``(key, level, bin)``:

* a pair whose longer member has level ``k`` meets in level ``k``, where the shorter
  member is *projected* (re-binned at level ``k``; at most two or three bins again);
* each pair is kept only in the bin holding the later of the two starts, so it is
  emitted exactly once;
* intervals are clamped to the range of the other side's endpoints for binning, so an
  open end in year 9999 does not put one interval at the top level with everything.

Projection only targets levels that the other side really uses for that key, so a
short interval is replicated a handful of times at most, and work per bin follows the
output size.  Bins where very many short intervals lie under a few long ones are dealt over
several tasks, each with all of the long ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwatch.functions.times import micros
from gapwatch.operators.sweep import ordered_scan, time_bucket
from gapwatch.session import small_side, stage

BASE_SHIFT = 26  # level-0 bins are 2^26 µs (about 67 s) wide
MAX_LEVEL = 36   # 2^62 µs bins hold any timestamp range
BIN_ROWS = 100_000  # short intervals of one bin that a task takes


def _prepare(df: DataFrame, keys: list[str], start: str, end: str, other: DataFrame,
             ostart: str, oend: str, touching: bool, tag: str) -> DataFrame:
    """Binning range (clamped to the other side's span) and native level of each row."""
    span = other.groupBy(*keys).agg(F.min(ostart).alias(f"_lo{tag}"), F.max(oend).alias(f"_hi{tag}"))
    first = F.greatest(micros(F.col(start)), micros(F.col(f"_lo{tag}")))
    last = F.least(micros(F.col(end)), micros(F.col(f"_hi{tag}")))
    if not touching:
        last = last - F.lit(1)
    d = df.join(span, keys).select(
        *df.columns, first.alias(f"_f{tag}"), last.alias(f"_l{tag}")
    ).filter(F.col(f"_f{tag}") <= F.col(f"_l{tag}")).drop(f"_lo{tag}", f"_hi{tag}")
    length = (F.col(f"_l{tag}") - F.col(f"_f{tag}") + 1).cast("double")
    level = F.least(F.greatest(F.ceil(F.log2(length)) - BASE_SHIFT, F.lit(0)), F.lit(MAX_LEVEL)).cast("int")
    return d.withColumn(f"_k{tag}", level)


def _bins(first: str, last: str, level: str):
    """Bin indexes from ``first`` to ``last`` (µs) at ``level``; arithmetic shifts floor."""
    return F.sequence(
        F.expr(f"shiftright(`{first}`, `{level}` + {BASE_SHIFT})"),
        F.expr(f"shiftright(`{last}`, `{level}` + {BASE_SHIFT})"),
    )


def _native(d: DataFrame, tag: str) -> DataFrame:
    return d.withColumn("_lev", F.col(f"_k{tag}")).withColumn(
        "_bin", F.explode(_bins(f"_f{tag}", f"_l{tag}", "_lev"))
    )


def _projected(d: DataFrame, keys: list[str], levels: DataFrame, tag: str) -> DataFrame:
    """Rows re-binned at every level above their own that the other side uses."""
    p = d.join(levels, keys).withColumn(
        "_lev", F.explode(F.filter("_levels", lambda k: k > F.col(f"_k{tag}")))
    ).drop("_levels")
    return p.withColumn("_bin", F.explode(_bins(f"_f{tag}", f"_l{tag}", "_lev")))


def _meet(long: DataFrame, short: DataFrame, on: list[str]) -> DataFrame:
    """Join long intervals with the equally long or shorter ones of their bins."""
    full = short.groupBy(*on).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > BIN_ROWS).select(
        *on, F.ceil(F.col("_n") / BIN_ROWS).cast("int").alias("_slices"))
    if full.isEmpty():
        return long.join(short, on)
    full, slices = small_side(full), F.coalesce("_slices", F.lit(1))
    long = long.join(full, on, "left").withColumn("_slice", F.explode(F.sequence(F.lit(0), slices - 1))).drop("_slices")
    short = short.join(full, on, "left").withColumn("_slice", F.pmod(F.xxhash64(*short.columns), slices).cast("int")).drop("_slices")
    return long.join(short, [*on, "_slice"])


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_bounds: tuple[str, str] = ("start_ts", "end_ts"),
    right_bounds: tuple[str, str] = ("r_start", "r_end"),
    touching: bool = False,
) -> DataFrame:
    """Inner join of rows with equal ``keys`` whose intervals overlap.

    Overlap is ``l.start < r.end and r.start < l.end``; with ``touching`` it is ``<=`` on
    both sides, so intervals that only meet at an instant also pair.  Non-key column
    names of the two sides must differ.  Rows whose start is not before their end (or,
    with ``touching``, after it) never pair.  Returns the keys and all other columns of
    both sides, one row per overlapping pair.
    """
    keys = list(keys)
    ls, le = left_bounds
    rs, re = right_bounds
    lcols = [c for c in left.columns if c not in keys]
    rcols = [c for c in right.columns if c not in keys]
    valid_l = (F.col(ls) <= F.col(le)) if touching else (F.col(ls) < F.col(le))
    valid_r = (F.col(rs) <= F.col(re)) if touching else (F.col(rs) < F.col(re))
    # The prepared sides feed the level tables, native and projected rows: materialize
    # each once.  (Each raw side is read twice: for its own rows and for the other
    # side's per-key span, a small partial aggregate.)
    left_v, right_v = left.filter(valid_l), right.filter(valid_r)
    lp = stage(_prepare(left_v, keys, ls, le, right_v, rs, re, touching, "L"))
    rp = stage(_prepare(right_v, keys, rs, re, left_v, ls, le, touching, "R"))
    l_levels = lp.select(*keys, F.col("_kL").alias("_k")).distinct().groupBy(*keys).agg(
        F.collect_set("_k").alias("_levels"))
    r_levels = rp.select(*keys, F.col("_kR").alias("_k")).distinct().groupBy(*keys).agg(
        F.collect_set("_k").alias("_levels"))
    ln, rn = _native(lp, "L"), _native(rp, "R")
    lproj, rproj = _projected(lp, keys, r_levels, "L"), _projected(rp, keys, l_levels, "R")
    if touching:
        cond = (F.col(ls) <= F.col(re)) & (F.col(rs) <= F.col(le))
    else:
        cond = (F.col(ls) < F.col(re)) & (F.col(rs) < F.col(le))
    meet = F.expr(f"shiftright(greatest(`_fL`, `_fR`), `_lev` + {BASE_SHIFT})")
    on = [*keys, "_lev", "_bin"]
    rsel = [*on, *rcols, "_fR"]
    lsel = [*on, *lcols, "_fL"]
    # Longer (or equal) member on the left: left natives meet right natives and projections.
    j1 = _meet(ln.select(*lsel), rn.select(*rsel).unionByName(rproj.select(*rsel)), on).filter(cond & (F.col("_bin") == meet))
    # Strictly longer member on the right: left projections meet right natives.
    j2 = _meet(rn.select(*rsel), lproj.select(*lsel), on).filter(cond & (F.col("_bin") == meet))
    return j1.unionByName(j2).select(*keys, *lcols, *rcols)


def overlap_semi(left: DataFrame, right: DataFrame, keys: Sequence[str], left_id: Sequence[str],
                 left_bounds: tuple[str, str] = ("start_ts", "end_ts"),
                 right_bounds: tuple[str, str] = ("start_ts", "end_ts"),
                 touching: bool = False, anti: bool = False) -> DataFrame:
    """Rows of ``left`` that some ``right`` row of the key overlaps (``anti``: that none does).

    ``left_id`` must identify a left row (together with ``keys``).  No pairs are built: one
    ordered scan counts the right intervals that start before a left one ends, and those that
    end by its start.  If the first number is larger, one of them overlaps it.
    """
    keys = list(keys)
    ids = [c for c in left_id if c not in keys]
    (ls, le), (rs, re) = left_bounds, right_bounds
    valid = (lambda s, e: F.col(s) <= F.col(e)) if touching else (lambda s, e: F.col(s) < F.col(e))
    # Touching intervals overlap if starts at a left end, and ends at a left start, count.
    start_rank, end_rank = (0, 2) if touching else (2, 0)
    point = lambda ts, rank, step, side: F.struct(
        F.col(ts).alias("ts"), F.lit(rank).alias("rank"), F.lit(step).alias("step"), F.lit(side).alias("side"))
    asked = left.filter(valid(ls, le)).select(
        *keys, F.struct(*[F.col(c) for c in ids]).alias("_id") if ids else F.struct(ls, le).alias("_id"),
        F.explode(F.array(point(ls, 1, 0, -1), point(le, 1, 0, 1))).alias("_p"))
    marks = right.filter(valid(rs, re)).select(
        *keys, F.lit(None).cast(asked.schema["_id"].dataType).alias("_id"),
        F.explode(F.array(point(rs, start_rank, 1, 0), point(re, end_rank, -1, 0))).alias("_p"))
    points = asked.unionByName(marks).select(*keys, "_id", "_p.*")
    scanned = ordered_scan(points, keys, ["ts", "rank"], time_bucket("ts"), running=[
        ("_starts", "sum", F.when(F.col("step") == 1, 1).otherwise(0)), ("_ends", "sum", F.when(F.col("step") == -1, 1).otherwise(0))])
    more = F.when(F.col("side") == 1, F.col("_starts")).otherwise(-F.col("_ends"))
    hits = scanned.filter("side <> 0").groupBy(*keys, "_id").agg(F.sum(more).alias("_n")).filter("_n > 0")
    named = ids or [ls, le]
    return left.join(hits.select(*keys, *[F.col(f"_id.{c}").alias(c) for c in named]), [*keys, *named], "left_anti" if anti else "left_semi")
