"""Brute-force references for interval tests: time sets as sets of whole seconds."""

from __future__ import annotations

import datetime as dt

BASE = dt.datetime(2000, 1, 1)


def t(sec: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=sec)


def cells(intervals) -> set[int]:
    out: set[int] = set()
    for s, e in intervals:
        out.update(range(int(s), int(e)))
    return out


def canonical(cell_set: set[int]) -> list[tuple[int, int]]:
    """Maximal runs of consecutive cells."""
    res, run = [], None
    for c in sorted(cell_set):
        if run and c == run[1]:
            run[1] = c + 1
        else:
            if run:
                res.append(tuple(run))
            run = [c, c + 1]
    if run:
        res.append(tuple(run))
    return res


def secs(ts: dt.datetime) -> float:
    return (ts - BASE).total_seconds()


def rows_by_key(rows, key="collection_id", s="start_ts", e="end_ts"):
    out: dict[str, list[tuple[float, float]]] = {}
    for r in rows:
        out.setdefault(r[key], []).append((secs(r[s]), secs(r[e])))
    return {k: sorted(v) for k, v in out.items()}
