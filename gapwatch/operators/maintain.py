"""Gap maintenance: ingest, delete, backfill and replay of mixed granule events.

Gap tables are half-open ``[start_ts, end_ts)`` per ``collection_id``; granules come in
already normalized (``end_ts`` exclusive, see :func:`gapwatch.functions.normalize_end`).
Every result is canonical, so applying a batch twice, in any order or split in parts,
gives the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwatch.constants import MICROS_PER_DAY
from gapwatch.functions.times import from_micros, micros, micros_between
from gapwatch.operators.intervals import KEY, endpoints, merge_intervals, subtract_intervals, union_intervals
from gapwatch.operators.overlap import overlap_join, overlap_semi
from gapwatch.operators.sweep import ordered_scan, runs, time_bucket
from gapwatch.session import small_side, stage

_INTERVAL = ["collection_id", "start_ts", "end_ts"]


def apply_ingest(gaps: DataFrame, granules: DataFrame) -> DataFrame:
    """Remove newly covered time: per collection, gaps minus the union of its granules.

    Collections without granules keep their gaps (touching ones merged).
    """
    return subtract_intervals(gaps.select(*_INTERVAL), granules.select(*_INTERVAL))


def apply_deletes(gaps: DataFrame, granules: DataFrame) -> DataFrame:
    """Re-open the whole time of deleted granules and merge it with neighbouring gaps.

    Granules are not stored, so a deleted range re-opens even where another granule still
    covers it, and even outside the collection's extent.
    """
    return union_intervals(gaps.select(*_INTERVAL), granules.select(*_INTERVAL))


def backfill(seeds: DataFrame, granules: DataFrame) -> DataFrame:
    """Gaps from scratch: each seed extent minus the union of the collection's granules."""
    return subtract_intervals(seeds.select(*_INTERVAL), granules.select(*_INTERVAL))


def touched(gaps: DataFrame, granules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The gaps of the collections that a batch concerns, and the ids of these collections.

    Only they need to be computed and written anew.
    """
    ids = small_side(granules.select("collection_id").distinct())
    return gaps.join(ids, "collection_id", "left_semi"), ids


def canonical(gaps: DataFrame) -> DataFrame:
    """Gaps with touching ones merged.  Collections without any, which are most, pass as they are."""
    rows = gaps.select(*_INTERVAL)
    ends = rows.select("collection_id", F.col("end_ts").alias("start_ts"))
    uneven = small_side(rows.join(ends, ["collection_id", "start_ts"], "left_semi").select("collection_id").distinct())
    return rows.join(uneven, "collection_id", "left_anti").unionByName(
        merge_intervals(rows.join(uneven, "collection_id", "left_semi")))


def deletion_overlaps(gaps: DataFrame, deleted: DataFrame) -> DataFrame:
    """Deleted granules whose normalized range was already partly a gap (an audit warning
    that never blocks the delete).

    ``deleted`` has ``collection_id, granule_start, granule_end`` (raw times) and
    ``start_ts, end_ts`` (normalized).  One row per distinct (granule, gap) pair that
    overlaps (touching is not overlap): ``collection_id, granule_start, granule_end,
    gap_start, gap_end``.
    """
    g = gaps.select("collection_id", F.col("start_ts").alias("gap_start"), F.col("end_ts").alias("gap_end"))
    d = deleted.select("collection_id", "granule_start", "granule_end",
                       F.col("start_ts").alias("_ns"), F.col("end_ts").alias("_ne")).distinct()
    pairs = overlap_join(d, g, KEY, ("_ns", "_ne"), ("gap_start", "gap_end"))
    return pairs.select("collection_id", "granule_start", "granule_end", "gap_start", "gap_end").distinct()


def affected_gaps(gaps: DataFrame, events: DataFrame) -> DataFrame:
    """Stored gaps a batch touches, once per operation: ``'ingest'`` when an ingest interval
    overlaps the gap, ``'delete'`` when a delete interval overlaps or touches it."""
    g = gaps.select("gap_id", *_INTERVAL)
    hit = lambda op: overlap_semi(g, events.filter(F.col("op") == op), KEY, ["gap_id"], touching=op == "delete").select(
        "gap_id", F.lit(op).alias("op"), *_INTERVAL)
    return hit("ingest").unionByName(hit("delete")).distinct()


def latest_covering(rows: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Per instant, the largest of each value among the intervals that cover it.

    Segments between cut points are numbered.  An interval covers a range of numbers, which
    splits into at most two aligned blocks of each power of two; a segment looks up the
    largest values of the one block of each size that holds it.  So n intervals that all
    overlap make n log n rows, not n squared.

    ``rows`` has ``collection_id, start_ts, end_ts`` and what ``values`` need, and is read
    once.  Returns disjoint pieces of covered time with the values.
    """
    largest = [F.max(name).alias(name) for name in values]
    ev = stage(rows.filter(F.col("start_ts") < F.col("end_ts")).groupBy(*_INTERVAL).agg(
        *[F.max(value).alias(name) for name, value in values.items()]))
    points = endpoints(ev, KEY, "d").groupBy("collection_id", "ts").agg(F.sum("d").alias("d"))
    numbers = stage(ordered_scan(points, KEY, ["ts"], time_bucket("ts"),
                                 running=[("_before", "sum", F.col("d")), ("_n", "count", F.lit(1))],
                                 following=[("_next", F.col("ts"))]))
    at = lambda ts, name: numbers.select("collection_id", F.col("ts").alias(ts), F.col("_n").alias(name))
    ranges = ev.join(at("start_ts", "_i"), ["collection_id", "start_ts"]).join(at("end_ts", "_j"), ["collection_id", "end_ts"])
    # A range has no block longer than itself.
    every = F.explode(F.sequence(F.lit(0), F.log2(F.col("_j") - F.col("_i")).cast("int") + 1)).alias("_level")
    first = F.expr("shiftright(_i + shiftleft(1L, _level) - 1, _level)")
    end = F.expr("shiftright(_j, _level)")
    inside = F.array(F.when(first % 2 == 1, first), F.when(end % 2 == 1, end - 1))
    blocks = stage(ranges.select("collection_id", "_i", "_j", *values, every).filter(first < end)
              .select("collection_id", "_level", F.explode(F.array_compact(inside)).alias("_block"), *values)
              .groupBy("collection_id", "_level", "_block").agg(*largest))
    covered = ((F.col("_before") + F.col("d")) > 0) & F.col("_next").isNotNull()
    # Most collections have blocks of few sizes, and their segments look up only these.
    sizes = small_side(blocks.groupBy("collection_id").agg(F.collect_set("_level").alias("_levels")))
    segments = numbers.filter(covered).join(sizes, "collection_id").select(
        "collection_id", F.col("ts").alias("start_ts"), F.col("_next").alias("end_ts"), "_n", F.explode("_levels").alias("_level"))
    held = segments.withColumn("_block", F.expr("shiftright(_n, _level)")).join(blocks, ["collection_id", "_level", "_block"])
    return held.groupBy(*_INTERVAL).agg(*largest)


def event_winners(events: DataFrame) -> DataFrame:
    """Per instant, the event with the largest ``seq`` covering it.

    ``events`` has ``collection_id, seq, op, start_ts, end_ts``; repeated ones change
    nothing.  Returns disjoint pieces
    ``collection_id, start_ts, end_ts, seq, op`` of constant winner; the pieces can be fed
    back with new events, since "largest seq wins" composes.
    """
    return stage(latest_covering(events, {"_w": F.struct("seq", "op")}).select(
        *_INTERVAL, F.col("_w.seq").alias("seq"), F.col("_w.op").alias("op")))


#: What a held winner is found by: its collection, and a cell of time.
CELL = ["collection_id", "level", "cell"]


def in_cells(events: DataFrame) -> DataFrame:
    """Events cut at the borders of cells: days, or spans of 32, 32² or 32³ days for long ones.

    So an event of any length lies in few cells, and new events concern few of those held.
    """
    length = micros_between("start_ts", "end_ts")
    level = F.lit(3)
    for n in (2, 1, 0):
        level = F.when(length <= MICROS_PER_DAY * 32 ** (n + 1), n).otherwise(level)
    d = events.filter(F.col("start_ts") < F.col("end_ts")).select(
        "collection_id", level.alias("level"), micros("start_ts").alias("_s"), micros("end_ts").alias("_e"), "seq", "op")
    d = d.withColumn("_w", F.expr(f"shiftleft({MICROS_PER_DAY}L, 5 * level)"))
    cells = F.sequence(F.expr("(_s - pmod(_s, _w)) div _w"), F.expr("(_e - 1 - pmod(_e - 1, _w)) div _w"))
    begin, end = F.col("cell") * F.col("_w"), (F.col("cell") + 1) * F.col("_w")
    return d.withColumn("cell", F.explode(cells)).select(
        *CELL, from_micros(F.greatest("_s", begin)).alias("start_ts"), from_micros(F.least("_e", end)).alias("end_ts"), "seq", "op")


def update_winners(held: DataFrame, events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Winners of the cells that new events concern, and these cells.

    ``held`` has the winners so far, by cell.  The work depends on the events and on what is
    held of their cells, not on all that came before.
    """
    new = stage(in_cells(events))
    cells = small_side(new.select(*CELL).distinct())
    place = F.concat_ws("|", "level", "cell", "collection_id").alias("collection_id")
    both = held.join(cells, CELL, "left_semi").select(*new.columns).unionByName(new)
    part = F.split("collection_id", "[|]", 3)
    won = event_winners(both.select(place, "start_ts", "end_ts", "seq", "op"))
    return won.select(part[2].alias("collection_id"), part[0].cast("int").alias("level"), part[1].cast("long").alias("cell"),
                      "start_ts", "end_ts", "seq", "op"), cells


def winners_of_cells(held: DataFrame) -> DataFrame:
    """Winners by instant from winners by cell: where long events have cells of their own,
    they are held against the short ones."""
    mixed = small_side(held.filter("level > 0").select("collection_id").distinct())
    columns = ["collection_id", "start_ts", "end_ts", "seq", "op"]
    return held.join(mixed, "collection_id", "left_anti").select(*columns).unionByName(
        event_winners(held.join(mixed, "collection_id", "left_semi").select(*columns)).select(*columns))


def apply_winners(gaps: DataFrame, winners: DataFrame) -> DataFrame:
    """Gaps after the winning events: delete-won time is a gap, ingest-won time is covered,
    time no event touched keeps its stored state."""
    base = endpoints(gaps.select(*_INTERVAL), KEY, "b", ["d", "i"]).select("collection_id", "ts", "b", "d", "i")
    dels = endpoints(winners.filter(F.col("op") == "delete"), KEY, "d", ["b", "i"]).select("collection_id", "ts", "b", "d", "i")
    ings = endpoints(winners.filter(F.col("op") == "ingest"), KEY, "i", ["b", "d"]).select("collection_id", "ts", "b", "d", "i")
    return runs(base.unionByName(dels).unionByName(ings), KEY, ["b", "d", "i"],
                lambda c: (c["d"] > 0) | ((c["b"] > 0) & (c["i"] <= 0)))


def replay_events(gaps: DataFrame, events: DataFrame) -> DataFrame:
    """Net effect of a log of mixed ingests and deletes: at every instant the event with
    the largest ``seq`` covering it decides (ingest covers, delete opens); elsewhere the
    stored gaps hold."""
    return apply_winners(gaps, event_winners(events))


def missing_time_at(gaps: DataFrame, events: DataFrame, moments: list[dt.datetime]) -> DataFrame:
    """Number and length of the gaps before each of a few moments, as known at that moment.

    A moment's state is what :func:`replay_events` makes of the events with ``sent_at``
    before it.  Events are read once for all moments: each piece of time carries the latest
    event for every moment.  Columns ``collection_id, moment, gaps, gap_seconds``; collections
    without gaps or events have no rows.
    """
    stored = gaps.select(*_INTERVAL, F.lit(True).alias("stored"))
    rows = events.select(*_INTERVAL, "seq", "op", "sent_at", F.lit(False).alias("stored")).unionByName(
        stored, allowMissingColumns=True)
    ends = [F.lit(m.isoformat()).cast("timestamp_ntz") for m in moments]
    latest = {f"_w{i}": F.when(F.col("sent_at") < end, F.struct("seq", "op")) for i, end in enumerate(ends)}
    missing = F.array(*[F.coalesce(F.col(f"{w}.op") == "delete", F.col("_stored")) for w in latest])
    pieces = stage(latest_covering(rows, {"_stored": F.col("stored")} | latest).select(*_INTERVAL, missing.alias("missing")))
    scan = ordered_scan(pieces, KEY, ["start_ts"], time_bucket("start_ts"),
                        following=[("_start", F.col("start_ts")), ("_missing", F.col("missing"))])
    found = []
    for i, end in enumerate(ends):
        counts = F.col("missing")[i] & (F.col("start_ts") < end)
        goes_on = F.col("_missing")[i] & (F.col("_start") == F.col("end_ts")) & (F.col("_start") < end)
        length = F.sum(F.when(counts, micros_between("start_ts", F.least("end_ts", end))))
        found.append(F.struct(end.alias("moment"), F.count_if(counts & ~F.coalesce(goes_on, F.lit(False))).alias("gaps"),
                              (F.coalesce(length, F.lit(0)) / 1_000_000).alias("gap_seconds")))
    return scan.groupBy("collection_id").agg(F.array(*found).alias("_found")).select("collection_id", F.inline("_found"))
