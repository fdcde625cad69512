"""Column expressions shared by all operators."""

from gapwatch.functions.ids import (
    collection_id_from_parts,
    report_name,
    sanitize_dots,
    split_collection_id,
)
from gapwatch.functions.times import (
    epoch,
    open_end,
    format_gap_time,
    format_iso_time,
    from_micros,
    is_open_end,
    micros,
    micros_between,
    normalize_end,
    parse_iso_utc,
    parse_iso_wall,
    seconds_between,
    to_ntz,
)

__all__ = [
    "epoch", "open_end", "collection_id_from_parts", "format_gap_time", "format_iso_time",
    "from_micros", "is_open_end", "micros", "micros_between", "normalize_end", "parse_iso_utc",
    "parse_iso_wall", "report_name", "sanitize_dots", "seconds_between", "split_collection_id",
    "to_ntz",
]
