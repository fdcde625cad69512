"""Values that the stored data and the service's formats fix."""

from __future__ import annotations

# Stored stand-in for an open (still growing) extent or gap end.
OPEN_END_TEXT = "9999-12-31 23:59:59.999999"

# Separator between short name and sanitized version in a collection id.
ID_SEPARATOR = "___"

# Suffix of the per-collection report file name.
REPORT_SUFFIX = "_filtered_time_gaps.csv"

# Workflow execution prefixes whose completed, non-delete events count as ingests.
DEFAULT_INGEST_PREFIXES = (
    "arn:cloud:states:region-1:000000000000:execution:IngestGranule",
    "arn:cloud:states:region-1:000000000000:execution:ReprocessGranule",
)

# First fields that mark a header line in a hand-made collection list.
LIST_HEADER_NAMES = ("short_name", "shortname", "name")

# Longest text a registry or reason column may hold.
MAX_TEXT_LENGTH = 255

# Shortest recorded reason, in microseconds.
MIN_REASON_MICROS = 1_000_000

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
