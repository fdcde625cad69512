"""Explicit schemas of every table and document the service reads.

Readers always pass one of these, so nothing is inferred: timestamps stay
``timestamp_ntz`` and collection ids that look like numbers stay strings.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, TS, B = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampNTZType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


COLLECTIONS = _struct(("collection_id", S), ("temporal_extent_start", TS), ("temporal_extent_end", TS))
GAPS = _struct(("gap_id", L), ("collection_id", S), ("start_ts", TS), ("end_ts", TS))
REASONS = _struct(("collection_id", S), ("start_ts", TS), ("end_ts", TS), ("reason", S))
TOLERANCES = _struct(("short_name", S), ("version_id", S), ("granule_gap", L))
GRANULE_MESSAGES = _struct(
    ("message_id", S), ("source_arn", S), ("sent_at", TS), ("receive_count", I),
    ("sequence_number", L), ("body", S),
)
GRANULE_PAGES = _struct(("short_name", S), ("version", S), ("page_num", I), ("fetched_at", TS), ("body", S))
COLLECTION_DOCS = _struct(("short_name", S), ("version", S), ("fetched_at", TS), ("body", S))
REGISTRATION_REQUESTS = _struct(("request_id", L), ("received_at", TS), ("http_method", S), ("body", S))
REASON_REQUESTS = _struct(("request_id", L), ("received_at", TS), ("body", S))
COLLECTION_LISTS = _struct(("file_name", S), ("line_no", I), ("line", S))

TABLES: dict[str, T.StructType] = {
    "collections": COLLECTIONS,
    "gaps": GAPS,
    "reasons": REASONS,
    "tolerances": TOLERANCES,
    "granule_messages": GRANULE_MESSAGES,
    "granule_pages": GRANULE_PAGES,
    "collection_docs": COLLECTION_DOCS,
    "registration_requests": REGISTRATION_REQUESTS,
    "reason_requests": REASON_REQUESTS,
    "collection_lists": COLLECTION_LISTS,
}

# Notification body: {"Type", "MessageId", "TopicArn", "Message", "Timestamp"}; Message is a JSON string.
NOTIFICATION_BODY = _struct(("Message", S), ("_corrupt_record", S))
# Message: {"event": ..., "record": {...}}.  A record that is not an object makes the message
# corrupt, so one parse both decodes it and checks its shape.
NOTIFICATION_RECORD = _struct(
    ("beginningDateTime", S), ("endingDateTime", S), ("collectionId", S), ("granuleId", S),
    ("status", S), ("execution", S),
)
NOTIFICATION_MESSAGE = T.StructType([
    T.StructField("event", S), T.StructField("record", NOTIFICATION_RECORD), T.StructField("_corrupt_record", S),
])

# Catalog search page: {"feed": {"entry": [{"id", "title", "time_start", "time_end"}]}}.
PAGE_ENTRY = _struct(("id", S), ("title", S), ("time_start", S), ("time_end", S))
GRANULE_PAGE_BODY = T.StructType([
    T.StructField("feed", T.StructType([T.StructField("entry", T.ArrayType(PAGE_ENTRY))])),
    T.StructField("_corrupt_record", S),
])

# Collection metadata document: items[].umm.TemporalExtents[].RangeDateTimes[].
_RANGE = _struct(("BeginningDateTime", S), ("EndingDateTime", S))
_EXTENT = T.StructType([T.StructField("RangeDateTimes", T.ArrayType(_RANGE))])
_UMM = T.StructType([T.StructField("TemporalExtents", T.ArrayType(_EXTENT))])
COLLECTION_DOC_BODY = T.StructType([
    T.StructField("items", T.ArrayType(T.StructType([T.StructField("umm", _UMM)]))),
    T.StructField("_corrupt_record", S),
])

# Registration call: {"collections": [{"short_name", "version", "tolerance"}], "backfill"}.
# tolerance is read as text so integers and digit strings both survive.
REGISTRATION_ITEM = _struct(("short_name", S), ("version", S), ("tolerance", S))
REGISTRATION_BODY = T.StructType([
    T.StructField("collections", T.ArrayType(REGISTRATION_ITEM)),
    T.StructField("backfill", S),
    T.StructField("_corrupt_record", S),
])

# Reason call: {"reasons": [{"shortname", "version", "start_ts", "end_ts", "reason"}]}.
REASON_ITEM = _struct(("shortname", S), ("version", S), ("start_ts", S), ("end_ts", S), ("reason", S))
REASON_BODY = T.StructType([
    T.StructField("reasons", T.ArrayType(REASON_ITEM)),
    T.StructField("_corrupt_record", S),
])

# Tab-separated granule records staged by the update step.
GRANULE_RECORDS = _struct(("collection_id", S), ("start_text", S), ("end_text", S))

# Stored per-collection report lines.
REPORT_LINES = _struct(("gap_begin", S), ("gap_end", S))
