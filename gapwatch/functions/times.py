"""Timestamp expressions on ``timestamp_ntz`` columns.

Everything here is wall-clock arithmetic in microseconds, so no result depends on the
session time zone (``date_trunc`` and ``date_format`` do, and are avoided).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from gapwatch.constants import MICROS_PER_SECOND, OPEN_END_TEXT


def to_ntz(value: str | dt.datetime | Column | None) -> Column:
    """A ``timestamp_ntz`` literal from text (``YYYY-MM-DD[ HH:MM:SS[.f]]``) or a datetime."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


_MICROSECOND = "INTERVAL '0.000001' SECOND"


def epoch() -> Column:
    """1970-01-01 00:00:00 as ``timestamp_ntz``."""
    return to_ntz("1970-01-01 00:00:00")


def open_end() -> Column:
    """The stored open end, 9999-12-31 23:59:59.999999."""
    return to_ntz(OPEN_END_TEXT)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a wall time (negative before it).

    Built from the date and time-of-day fields, which are read straight from the
    ``timestamp_ntz`` value; ``timestamp_diff`` would convert through the session zone
    and lose or gain an hour on daylight-saving days.
    """
    t = _col(ts)
    day = F.unix_date(t.cast("date")).cast("long")
    seconds = F.date_part(F.lit("SECOND"), t)  # decimal(8,6): seconds with the fraction
    return (day * F.lit(86_400_000_000) + F.hour(t).cast("long") * F.lit(3_600_000_000)
            + F.minute(t).cast("long") * F.lit(60_000_000) + (seconds * F.lit(1_000_000)).cast("long"))


def from_micros(us: Column) -> Column:
    """Inverse of :func:`micros`: 1970-01-01 plus a day-time interval, which is exact
    wall-clock arithmetic on ``timestamp_ntz``."""
    return epoch() + F.expr(_MICROSECOND) * us


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Exact length of ``[start, end)`` in microseconds."""
    return micros(end) - micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Length of ``[start, end)`` in seconds, as microseconds / 1,000,000."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_SECOND))


def is_open_end(ts: Column | str) -> Column:
    """True when a stored end is in year 9999, the open-end convention."""
    return F.year(F.col(ts) if isinstance(ts, str) else ts) == 9999


def normalize_end(end: Column | str) -> Column:
    """Closed granule end -> exclusive end: floor to the whole second, then add one second.

    So ``:10.000`` and ``:10.999`` both give ``:11``, and an instant granule covers to the
    end of its second.
    """
    t = _col(end)
    fraction = (F.date_part(F.lit("SECOND"), t) * F.lit(MICROS_PER_SECOND)).cast("long") % F.lit(MICROS_PER_SECOND)
    return t + F.expr(_MICROSECOND) * (F.lit(MICROS_PER_SECOND) - fraction)


# ISO text with a time of day: date, 'T' or space, HH:MM:SS, optional 1-6 fraction digits,
# optional zone ('Z' or +HH:MM / -HH:MM).
_ISO_WALL = r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(?:Z|[+-]\d{2}:\d{2})?$"
_ZONE = r"(Z|[+-]\d{2}:\d{2})$"
# ISO text that may be a date alone; a zone is only allowed after a time of day.
_ISO_UTC = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?$"


def parse_iso_wall(text: Column | str) -> Column:
    """ISO-8601 text -> ``timestamp_ntz`` keeping the wall time; a zone suffix is ignored.

    Accepts ``YYYY-MM-DD``, ``T`` or a space, ``HH:MM:SS``, an optional fraction of 1 to 6
    digits and an optional ``Z`` or ``+HH:MM``/``-HH:MM``.  Anything else (including empty
    text, impossible dates and null) gives null.
    """
    # What stands before the zone; the cast to timestamp_ntz is zone-free and try_cast turns
    # other text and impossible dates into null.
    return F.regexp_extract(_col(text), _ISO_WALL, 1).try_cast("timestamp_ntz")


def parse_iso_utc(text: Column | str) -> Column:
    """ISO-8601 text -> UTC ``timestamp_ntz``: a date alone is midnight, a ``Z`` or offset is
    converted to UTC, and no zone is taken as UTC.  Anything else gives null."""
    t = F.col(text) if isinstance(text, str) else text
    wall = F.when(t.rlike(_ISO_UTC), F.translate(F.regexp_replace(t, _ZONE, ""), "T", " ").try_cast("timestamp_ntz"))
    zone = F.regexp_extract(t, _ISO_UTC, 4)
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_min = F.when(
        zone.rlike(r"^[+-]\d{2}:\d{2}$"),
        sign * (F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 5, 2).cast("int")),
    ).otherwise(F.lit(0))
    return from_micros(micros(wall) - offset_min.cast("long") * F.lit(60_000_000))


def format_gap_time(ts: Column | str) -> Column:
    """``YYYY-MM-DD HH:MM:SS``, plus ``.`` and exactly six digits only when the fraction is not
    zero.  The stored wall time is written; no zone applies."""
    # The cast leaves out zeros at the end of a fraction.
    text = _col(ts).cast("string")
    return F.when(F.length(text) > 19, F.rpad(text, 26, "0")).otherwise(text)


def format_iso_time(ts: Column | str) -> Column:
    """:func:`format_gap_time` with ``T`` between date and time, the reason output style."""
    return F.regexp_replace(format_gap_time(ts), " ", "T")
