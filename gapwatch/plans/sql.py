"""Reference SQL (DuckDB dialect) stating what several jobs return, over the service's
tables registered as views under their names.  The statements use a different
formulation from the Spark jobs (gaps-and-islands with window functions, explicit
segment tables) so that a match is evidence, not repetition.  Tests compare each job
with its statement."""

from __future__ import annotations

AS_OF = "TIMESTAMP '2027-01-01 00:00:00'"
OPEN_YEAR = 9999

# ISO wall time with the zone suffix ignored: date, 'T' or space, HH:MM:SS, 1-6 fraction digits.
_ISO = r"'^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$'"


def _wall(x: str) -> str:
    return (f"(CASE WHEN regexp_matches({x}, {_ISO}) THEN TRY_CAST(replace(regexp_replace({x}, "
            f"'(Z|[+-]\\d{{2}}:\\d{{2}})$', ''), 'T', ' ') AS TIMESTAMP) END)")


def _norm(x: str) -> str:
    return f"(date_trunc('second', {x}) + INTERVAL 1 SECOND)"


_DECODED = f"""
dm0 AS (
  SELECT DISTINCT ON (message_id, receive_count) * FROM granule_messages
), dm1 AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS b FROM dm0
), dm2 AS (
  SELECT *, CASE WHEN json_type(b) = 'OBJECT' AND json_type(b, '$.Message') = 'VARCHAR' THEN b ->> '$.Message' END AS m0
  FROM dm1
), dm3 AS (
  SELECT *, CASE WHEN json_valid(m0) THEN m0 END AS m FROM dm2
), dm4 AS (
  SELECT *, coalesce(m IS NOT NULL AND json_type(m) = 'OBJECT' AND json_type(m, '$.record') = 'OBJECT', FALSE) AS decoded
  FROM dm3
), decoded AS (
  SELECT message_id, receive_count, sequence_number, sent_at, decoded,
    CASE WHEN decoded THEN m ->> '$.event' END AS event,
    CASE WHEN decoded THEN m ->> '$.record.status' END AS status,
    CASE WHEN decoded THEN m ->> '$.record.execution' END AS execution,
    CASE WHEN decoded THEN m ->> '$.record.granuleId' END AS granule_id,
    CASE WHEN decoded THEN m ->> '$.record.collectionId' END AS raw_collection_id,
    CASE WHEN decoded THEN replace(m ->> '$.record.collectionId', '.', '_') END AS collection_id,
    CASE WHEN decoded THEN {_wall("(m ->> '$.record.beginningDateTime')")} END AS start_ts,
    CASE WHEN decoded THEN {_wall("(m ->> '$.record.endingDateTime')")} END AS end_ts
  FROM dm4
)"""

_ROUTED = _DECODED + """, routed0 AS (
  SELECT *, CASE
      WHEN status = 'completed' AND event = 'Delete' THEN 'delete'
      WHEN status = 'completed' AND event IS NOT NULL AND event <> 'Delete'
           AND (starts_with(execution, 'arn:cloud:states:region-1:000000000000:execution:IngestGranule')
                OR starts_with(execution, 'arn:cloud:states:region-1:000000000000:execution:ReprocessGranule'))
        THEN 'ingest' END AS op
  FROM decoded
), routed AS (
  SELECT DISTINCT ON (sequence_number) * FROM routed0 WHERE op IS NOT NULL ORDER BY sequence_number
), reg AS (
  SELECT DISTINCT collection_id FROM collections
), classified AS (
  SELECT r.*, (g.collection_id IS NOT NULL) AS registered,
    CASE WHEN g.collection_id IS NULL THEN 'unregistered'
         WHEN r.start_ts IS NULL OR r.end_ts IS NULL OR NOT (r.start_ts < """ + _norm("r.end_ts") + """) THEN 'bad_time'
    END AS error
  FROM routed r LEFT JOIN reg g ON r.collection_id = g.collection_id
), applicable AS (
  SELECT collection_id, op, sequence_number AS seq, granule_id, start_ts AS granule_start, end_ts AS granule_end,
         start_ts, """ + _norm("end_ts") + """ AS end_ts
  FROM classified WHERE error IS NULL
)"""

_PAGES = f"""
pg AS (
  SELECT short_name, version, CASE WHEN json_valid(body) THEN body END AS b FROM granule_pages
), entries AS (
  SELECT short_name, version, short_name || '___' || replace(version, '.', '_') AS collection_id, e
  FROM (SELECT short_name, version, unnest(from_json(b -> '$.feed.entry', '["JSON"]')) AS e
        FROM pg WHERE b IS NOT NULL AND json_type(b, '$.feed.entry') = 'ARRAY')
), flat AS (
  SELECT DISTINCT collection_id, e ->> '$.id' AS granule_id, {_wall("(e ->> '$.time_start')")} AS start_ts,
         {_wall("(e ->> '$.time_end')")} AS end_ts
  FROM entries
), normalized AS (
  SELECT collection_id, granule_id, start_ts, {_norm("end_ts")} AS end_ts,
         start_ts < {_norm("end_ts")} AS valid
  FROM flat WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL
)"""

# Canonical merge of a relation `src(collection_id, s, e)` by gaps and islands.
_ISLANDS = """
{name}_o AS (
  SELECT {part}, s, e,
         max(e) OVER (PARTITION BY {part} ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
  FROM {src} WHERE s < e
), {name}_f AS (
  SELECT *, sum(CASE WHEN pm IS NULL OR s > pm THEN 1 ELSE 0 END)
            OVER (PARTITION BY {part} ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS grp
  FROM {name}_o
), {name} AS (
  SELECT {part}, min(s) AS s, max(e) AS e FROM {name}_f GROUP BY {part}, grp
)"""


def _islands(name: str, src: str, part: str = "collection_id") -> str:
    return _ISLANDS.format(name=name, src=src, part=part)


# Elementary segments of `pts(collection_id, t)` (all cut points of a collection).
def _segments(name: str, pts: str) -> str:
    return f"""
{name}_p AS (SELECT DISTINCT collection_id, t FROM {pts}
), {name} AS (
  SELECT collection_id, t AS s, lead(t) OVER (PARTITION BY collection_id ORDER BY t) AS e FROM {name}_p
)"""


DECODE_GRANULE_MESSAGES_SQL = "WITH " + _DECODED + """
SELECT message_id, receive_count, sequence_number, decoded, event, status, execution, granule_id,
       raw_collection_id, collection_id, start_ts, end_ts FROM decoded"""

ROUTE_GRANULE_EVENTS_SQL = "WITH " + _ROUTED + """
SELECT sequence_number, message_id, op, collection_id, start_ts, end_ts FROM routed"""

SPLIT_REGISTERED_EVENTS_SQL = "WITH " + _ROUTED + """
SELECT sequence_number, collection_id, op, registered FROM classified"""

DEAD_LETTER_MESSAGES_SQL = "WITH " + _ROUTED + """, bad AS (
  SELECT DISTINCT ON (sequence_number) sequence_number, message_id FROM decoded WHERE NOT decoded ORDER BY sequence_number
), decodable AS (
  SELECT DISTINCT sequence_number FROM decoded WHERE decoded
)
SELECT sequence_number, message_id, CAST(NULL AS VARCHAR) AS collection_id, 'undecodable' AS error FROM bad
WHERE sequence_number NOT IN (SELECT sequence_number FROM decodable)
UNION ALL
SELECT sequence_number, message_id, collection_id, error FROM classified WHERE error IS NOT NULL"""

EVENT_COUNTS_BY_COLLECTION_SQL = "WITH " + _ROUTED + """
SELECT collection_id, op, count(*) AS records, count(error) AS failures FROM classified GROUP BY ALL"""

TOP_EVENT_COLLECTIONS_SQL = "WITH " + _ROUTED + """, c AS (
  SELECT collection_id, count(*) AS events FROM routed WHERE collection_id IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY events DESC, collection_id) AS INTEGER) AS place, collection_id, events
FROM c ORDER BY events DESC, collection_id LIMIT 10"""

HOURLY_EVENT_VOLUME_SQL = "WITH " + _DECODED + """, one AS (
  SELECT DISTINCT ON (sequence_number) * FROM decoded ORDER BY sequence_number
)
SELECT date_trunc('hour', sent_at) AS sent_hour,
  CASE WHEN NOT decoded THEN 'undecodable'
       WHEN status = 'completed' AND event = 'Delete' THEN 'delete'
       WHEN status = 'completed' AND event IS NOT NULL AND event <> 'Delete'
            AND (starts_with(execution, 'arn:cloud:states:region-1:000000000000:execution:IngestGranule')
                 OR starts_with(execution, 'arn:cloud:states:region-1:000000000000:execution:ReprocessGranule'))
         THEN 'ingest'
       ELSE 'dropped' END AS category,
  count(*) AS notifications
FROM one GROUP BY ALL"""

FLATTEN_GRANULE_PAGES_SQL = "WITH " + _PAGES + """
SELECT collection_id, granule_id, start_ts, end_ts FROM flat"""

NORMALIZE_GRANULES_SQL = "WITH " + _PAGES + """
SELECT collection_id, granule_id, start_ts, end_ts, valid FROM normalized"""

SEED_GAPS_SQL = """
SELECT collection_id, temporal_extent_start AS start_ts, temporal_extent_end AS end_ts
FROM collections WHERE temporal_extent_end IS NOT NULL"""

_BACKFILL = _PAGES + """, breg AS (SELECT DISTINCT collection_id FROM collections
), ext AS (
  SELECT collection_id, temporal_extent_start AS es, temporal_extent_end AS ee FROM collections
  WHERE temporal_extent_end IS NOT NULL
), gr AS (
  SELECT n.collection_id, n.start_ts AS s, n.end_ts AS e FROM normalized n JOIN breg USING (collection_id) WHERE valid
), """ + _islands("isl", "gr") + """, c AS (
  SELECT i.collection_id, greatest(i.s, x.es) AS s, least(i.e, x.ee) AS e, x.es, x.ee
  FROM isl i JOIN ext x USING (collection_id) WHERE i.s < x.ee AND i.e > x.es
), b AS (
  SELECT *, lag(e) OVER (PARTITION BY collection_id ORDER BY s) AS pe FROM c
), tails AS (
  SELECT x.collection_id, coalesce(m.me, x.es) AS gs, x.ee AS ge
  FROM ext x LEFT JOIN (SELECT collection_id, max(e) AS me FROM c GROUP BY 1) m USING (collection_id)
), rebuilt AS (
  SELECT collection_id, gs AS start_ts, ge AS end_ts FROM (
    SELECT collection_id, coalesce(pe, es) AS gs, s AS ge FROM b UNION ALL SELECT * FROM tails
  ) WHERE gs < ge
)"""

BACKFILL_GAPS_SQL = "WITH " + _BACKFILL + "\nSELECT collection_id, start_ts, end_ts FROM rebuilt"

_TOL = """
tol AS (SELECT DISTINCT short_name, version_id, granule_gap FROM tolerances
), gt AS (
  SELECT g.*, coalesce(t.granule_gap, 0) AS tol FROM {gaps} g
  LEFT JOIN tol t ON strpos(g.collection_id, '___') > 0
   AND t.short_name = regexp_extract(g.collection_id, '^(.*)___(.*)$', 1)
   AND t.version_id = replace(regexp_extract(g.collection_id, '^(.*)___(.*)$', 2), '_', '.')
)"""


def _main_read(start: str | None, end: str | None, unknown_only: bool) -> str:
    wg = " AND ".join(x for x in [f"end_ts > TIMESTAMP '{start}'" if start else "",
                                  f"start_ts < TIMESTAMP '{end}'" if end else ""] if x) or "TRUE"
    pieces = """
pieces AS (
  SELECT g.collection_id, g.start_ts AS s, g.end_ts AS e, CAST(NULL AS VARCHAR) AS reason, g.tol FROM g
  WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.collection_id = g.collection_id AND r.start_ts < g.end_ts AND g.start_ts < r.end_ts)
""" + ("" if unknown_only else """
  UNION ALL
  SELECT g.collection_id, greatest(g.start_ts, r.start_ts), least(g.end_ts, r.end_ts), r.reason, g.tol
  FROM g JOIN r ON r.collection_id = g.collection_id AND r.start_ts < g.end_ts AND g.start_ts < r.end_ts
""") + ")"
    return "WITH reg AS (SELECT DISTINCT collection_id FROM collections), rg AS (" \
        "SELECT gaps.* FROM gaps JOIN reg USING (collection_id)), " + _TOL.format(gaps="rg") + f""",
g AS (SELECT * FROM gt WHERE {wg} AND epoch_us(end_ts) - epoch_us(start_ts) >= tol * 1000000),
r AS (SELECT * FROM reasons WHERE {wg}),
""" + pieces + f""",
d AS (SELECT DISTINCT collection_id, s, e, reason FROM pieces WHERE epoch_us(e) - epoch_us(s) >= tol * 1000000),
op AS (SELECT collection_id, max(s) AS ms FROM d WHERE year(e) = {OPEN_YEAR} GROUP BY 1),
f AS (
  SELECT d.collection_id, d.s AS start_ts,
    CASE WHEN d.s = op.ms AND year(d.e) = {OPEN_YEAR} THEN {AS_OF} ELSE d.e END AS end_ts,
    CASE WHEN d.s = op.ms AND year(d.e) = {OPEN_YEAR} THEN NULL ELSE d.reason END AS reason
  FROM d LEFT JOIN op USING (collection_id)
)
SELECT DISTINCT collection_id, start_ts, end_ts, reason FROM f"""


QUERY_TIME_GAPS_SQL = _main_read("2000-01-01", "2027-01-01", False)
UNKNOWN_TIME_GAPS_SQL = _main_read("2000-01-01", "2027-01-01", True)
WEEKLY_GAP_REPORT_SQL = "WITH q AS (" + _main_read(None, None, False) + """)
SELECT DISTINCT collection_id,
  strftime(start_ts, '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(start_ts) % 1000000 = 0 THEN ''
       ELSE '.' || lpad(CAST(microsecond(start_ts) % 1000000 AS VARCHAR), 6, '0') END AS gap_begin,
  strftime(end_ts, '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(end_ts) % 1000000 = 0 THEN ''
       ELSE '.' || lpad(CAST(microsecond(end_ts) % 1000000 AS VARCHAR), 6, '0') END AS gap_end
FROM q"""

ANNOTATE_GAPS_SQL = """
SELECT DISTINCT g.gap_id, g.collection_id, greatest(g.start_ts, r.start_ts) AS start_ts,
       least(g.end_ts, r.end_ts) AS end_ts, r.reason
FROM gaps g JOIN reasons r ON r.collection_id = g.collection_id AND r.start_ts < g.end_ts AND g.start_ts < r.end_ts
UNION
SELECT g.gap_id, g.collection_id, g.start_ts, g.end_ts, NULL FROM gaps g
WHERE NOT EXISTS (SELECT 1 FROM reasons r WHERE r.collection_id = g.collection_id
                  AND r.start_ts < g.end_ts AND g.start_ts < r.end_ts)"""

UNKNOWN_GAPS_SQL = """
SELECT g.gap_id, g.collection_id, g.start_ts, g.end_ts FROM gaps g
WHERE NOT EXISTS (SELECT 1 FROM reasons r WHERE r.collection_id = g.collection_id
                  AND r.start_ts < g.end_ts AND g.start_ts < r.end_ts)"""

REASONS_WITHOUT_GAPS_SQL = """
SELECT r.collection_id, r.start_ts, r.end_ts, r.reason FROM reasons r
WHERE r.collection_id IN (SELECT collection_id FROM collections)
  AND NOT EXISTS (SELECT 1 FROM gaps g WHERE r.collection_id = g.collection_id
                  AND r.start_ts < g.end_ts AND g.start_ts < r.end_ts)"""

FILTER_GAPS_BY_WINDOW_SQL = """
SELECT gap_id, collection_id, start_ts, end_ts FROM gaps
WHERE end_ts > TIMESTAMP '2024-01-01' AND start_ts < TIMESTAMP '2025-01-01'"""

GAPS_MEETING_TOLERANCE_SQL = "WITH " + _TOL.format(gaps="gaps") + """
SELECT gap_id, collection_id, start_ts, end_ts, tol AS tolerance_s FROM gt
WHERE epoch_us(end_ts) - epoch_us(start_ts) >= tol * 1000000"""

CLOSE_OPEN_GAPS_SQL = f"""
WITH last AS (SELECT collection_id, max(start_ts) AS ms FROM gaps GROUP BY 1)
SELECT gap_id, g.collection_id, start_ts,
  CASE WHEN start_ts = ms AND year(end_ts) = {OPEN_YEAR} THEN {AS_OF} ELSE end_ts END AS end_ts
FROM gaps g JOIN last USING (collection_id)"""

GET_KNOWN_GAPS_SQL = """
SELECT collection_id, start_ts AS start_time, end_ts AS end_time, reason FROM reasons
WHERE end_ts > TIMESTAMP '2020-01-01' AND start_ts < TIMESTAMP '2021-01-01'"""

FIND_OVERLAPPING_INTERVALS_SQL = """
WITH g AS (SELECT row_number() OVER () AS i, collection_id, start_ts, end_ts FROM gaps),
r AS (SELECT row_number() OVER () AS i, collection_id, start_ts, end_ts FROM reasons)
SELECT 'gaps' AS table_name, a.collection_id, a.start_ts, a.end_ts FROM g a
WHERE EXISTS (SELECT 1 FROM g b WHERE b.i <> a.i AND b.collection_id = a.collection_id
              AND a.start_ts < b.end_ts AND b.start_ts < a.end_ts)
UNION ALL
SELECT 'reasons', a.collection_id, a.start_ts, a.end_ts FROM r a
WHERE EXISTS (SELECT 1 FROM r b WHERE b.i <> a.i AND b.collection_id = a.collection_id
              AND a.start_ts < b.end_ts AND b.start_ts < a.end_ts)"""

COLLECTIONS_WITHOUT_GAPS_SQL = """
SELECT * FROM collections WHERE collection_id NOT IN (SELECT collection_id FROM gaps)"""

ORPHAN_REASONS_SQL = """
SELECT * FROM reasons r WHERE NOT EXISTS (SELECT 1 FROM collections c WHERE c.collection_id = r.collection_id)"""

PARSE_COLLECTION_IDS_SQL = """
SELECT collection_id, strpos(collection_id, '___') > 0 AS valid,
  CASE WHEN strpos(collection_id, '___') > 0 THEN regexp_extract(collection_id, '^(.*)___(.*)$', 1) END AS short_name,
  CASE WHEN strpos(collection_id, '___') > 0 THEN replace(regexp_extract(collection_id, '^(.*)___(.*)$', 2), '_', '.') END AS version,
  CASE WHEN strpos(collection_id, '___') > 0 THEN regexp_extract(collection_id, '^(.*)___(.*)$', 1) || '_'
       || regexp_extract(collection_id, '^(.*)___(.*)$', 2) || '_filtered_time_gaps.csv' END AS report_name
FROM collections"""

COVERAGE_SUMMARY_SQL = f"""
WITH sp AS (
  SELECT collection_id, temporal_extent_start AS s,
         CASE WHEN year(temporal_extent_end) = {OPEN_YEAR} THEN {AS_OF} ELSE temporal_extent_end END AS e
  FROM collections WHERE temporal_extent_end IS NOT NULL
), cl AS (
  SELECT sp.collection_id, greatest(g.start_ts, sp.s) AS cs, least(g.end_ts, sp.e) AS ce
  FROM gaps g JOIN sp USING (collection_id)
), st AS (
  SELECT collection_id, count(*) AS n, sum(epoch_us(ce) - epoch_us(cs)) / 1e6 AS gs,
         max(epoch_us(ce) - epoch_us(cs)) / 1e6 AS lg
  FROM cl WHERE cs < ce GROUP BY 1
)
SELECT sp.collection_id, (epoch_us(e) - epoch_us(s)) / 1e6 AS extent_seconds, coalesce(n, 0) AS gap_count,
  coalesce(gs, 0.0) AS gap_seconds, coalesce(lg, 0.0) AS longest_gap_seconds,
  1 - coalesce(gs, 0.0) / ((epoch_us(e) - epoch_us(s)) / 1e6) AS covered_fraction
FROM sp LEFT JOIN st USING (collection_id)"""

SPLIT_EXTENTS_SQL = f"""
WITH c AS (
  SELECT collection_id, temporal_extent_start AS s,
         CASE WHEN year(temporal_extent_end) = {OPEN_YEAR} THEN {AS_OF} ELSE temporal_extent_end END AS e
  FROM collections WHERE temporal_extent_end IS NOT NULL
), k AS (SELECT *, epoch_us(e) - epoch_us(s) AS l, unnest(range(4)) AS i FROM c)
SELECT collection_id, CAST(i AS INTEGER) AS slice_no,
  make_timestamp(epoch_us(s) + CAST(floor(i * l / 4) AS BIGINT)) AS slice_start,
  CASE WHEN i = 3 THEN e ELSE make_timestamp(epoch_us(s) + CAST(floor((i + 1) * l / 4) AS BIGINT)) END AS slice_end
FROM k"""

FORMAT_GAP_TIMES_SQL = """
WITH f AS (
  SELECT gap_id,
    strftime(start_ts, '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(start_ts) % 1000000 = 0 THEN ''
       ELSE '.' || lpad(CAST(microsecond(start_ts) % 1000000 AS VARCHAR), 6, '0') END AS start_text,
    strftime(end_ts, '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(end_ts) % 1000000 = 0 THEN ''
       ELSE '.' || lpad(CAST(microsecond(end_ts) % 1000000 AS VARCHAR), 6, '0') END AS end_text
  FROM gaps
)
SELECT gap_id, start_text, end_text, replace(start_text, ' ', 'T') AS start_iso, replace(end_text, ' ', 'T') AS end_iso FROM f"""

DUPLICATE_DELIVERIES_SQL = """
WITH b AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.Message') = 'VARCHAR'
            THEN body ->> '$.Message' END AS m FROM granule_messages
)
SELECT min(sequence_number) AS first_sequence_number, count(*) AS deliveries, count(DISTINCT message_id) AS message_ids,
       count(DISTINCT sequence_number) AS sequence_numbers, max(receive_count) AS max_receive_count
FROM b WHERE m IS NOT NULL GROUP BY m HAVING count(*) > 1"""

def _one_side_runs(old: str, new: str, col: str, old_label: str, new_label: str) -> str:
    """Maximal intervals in exactly one of two canonical sets, labelled."""
    return f""", cuts2 AS (
  SELECT collection_id, start_ts AS t FROM {old} UNION ALL SELECT collection_id, end_ts FROM {old}
  UNION ALL SELECT collection_id, start_ts FROM {new} UNION ALL SELECT collection_id, end_ts FROM {new}
), """ + _segments("seg2", "cuts2") + f""", lab AS (
  SELECT s.collection_id, s.s, s.e,
    EXISTS (SELECT 1 FROM {old} o WHERE o.collection_id = s.collection_id AND o.start_ts <= s.s AND s.e <= o.end_ts) AS in_old,
    EXISTS (SELECT 1 FROM {new} n WHERE n.collection_id = s.collection_id AND n.start_ts <= s.s AND s.e <= n.end_ts) AS in_new
  FROM seg2 s WHERE s.e IS NOT NULL
), one AS (
  SELECT collection_id, CASE WHEN in_old THEN '{old_label}' ELSE '{new_label}' END AS {col}, s, e FROM lab WHERE in_old <> in_new
), """ + _islands("diffs", "one", f"collection_id, {col}") + f"""
SELECT collection_id, {col}, s AS start_ts, e AS end_ts FROM diffs"""


_REPLAY = _ROUTED + """, cuts AS (
  SELECT collection_id, start_ts AS t FROM applicable UNION ALL SELECT collection_id, end_ts FROM applicable
  UNION ALL SELECT collection_id, start_ts FROM gaps UNION ALL SELECT collection_id, end_ts FROM gaps
), """ + _segments("seg", "cuts") + """, won AS (
  SELECT s.collection_id, s.s, s.e, arg_max(a.op, a.seq) AS op
  FROM seg s JOIN applicable a ON a.collection_id = s.collection_id AND a.start_ts <= s.s AND s.e <= a.end_ts
  WHERE s.e IS NOT NULL GROUP BY ALL
), state AS (
  SELECT s.collection_id, s.s, s.e FROM seg s
  LEFT JOIN won w ON w.collection_id = s.collection_id AND w.s = s.s
  WHERE s.e IS NOT NULL AND (w.op = 'delete' OR (w.op IS NULL AND EXISTS (
    SELECT 1 FROM gaps g WHERE g.collection_id = s.collection_id AND g.start_ts <= s.s AND s.e <= g.end_ts)))
), """ + _islands("out", "state") + """, replayed AS (SELECT collection_id, s AS start_ts, e AS end_ts FROM out)"""

REPLAY_GRANULE_EVENTS_SQL = "WITH " + _REPLAY + "\nSELECT collection_id, start_ts, end_ts FROM replayed"

GAP_CHANGE_FEED_SQL = "WITH " + _REPLAY + ", gg AS (SELECT collection_id, start_ts AS s, end_ts AS e FROM gaps), " + _islands(
    "oldm", "gg") + ", oldg AS (SELECT collection_id, s AS start_ts, e AS end_ts FROM oldm)" + _one_side_runs(
    "oldg", "replayed", "change", "closed", "opened")

RECONCILE_GAP_STATE_SQL = "WITH " + _BACKFILL + ", gg AS (SELECT collection_id, start_ts AS s, end_ts AS e FROM gaps), " + _islands(
    "storedm", "gg") + ", stored AS (SELECT collection_id, s AS start_ts, e AS end_ts FROM storedm)" + _one_side_runs(
    "stored", "rebuilt", "side", "stored_only", "rebuilt_only")

REBUILD_LIVE_COVERAGE_GAPS_SQL = "WITH " + _ROUTED + ", " + _PAGES + """, latest AS (
  SELECT collection_id, granule_id, arg_max(op, seq) AS op, arg_max(start_ts, seq) AS s, arg_max(end_ts, seq) AS e
  FROM applicable GROUP BY 1, 2
), live AS (
  SELECT collection_id, s, e FROM latest WHERE op = 'ingest'
  UNION ALL
  SELECT n.collection_id, n.start_ts, n.end_ts FROM normalized n WHERE n.valid AND NOT EXISTS (
    SELECT 1 FROM latest l WHERE l.collection_id = n.collection_id AND l.granule_id = n.granule_id)
), ext AS (
  SELECT collection_id, temporal_extent_start AS es, temporal_extent_end AS ee FROM collections
  WHERE temporal_extent_end IS NOT NULL
), """ + _islands("isl", "live") + """, c AS (
  SELECT i.collection_id, greatest(i.s, x.es) AS s, least(i.e, x.ee) AS e, x.es, x.ee
  FROM isl i JOIN ext x USING (collection_id) WHERE i.s < x.ee AND i.e > x.es
), b AS (SELECT *, lag(e) OVER (PARTITION BY collection_id ORDER BY s) AS pe FROM c
), tails AS (
  SELECT x.collection_id, coalesce(m.me, x.es) AS gs, x.ee AS ge
  FROM ext x LEFT JOIN (SELECT collection_id, max(e) AS me FROM c GROUP BY 1) m USING (collection_id)
)
SELECT collection_id, gs AS start_ts, ge AS end_ts FROM (
  SELECT collection_id, coalesce(pe, es) AS gs, s AS ge FROM b UNION ALL SELECT * FROM tails
) WHERE gs < ge"""

FORCED_BACKFILL_SQL = "WITH " + _PAGES + """, freg AS (SELECT DISTINCT collection_id FROM collections
), u AS (SELECT n.collection_id, n.start_ts AS s, n.end_ts AS e FROM normalized n JOIN freg USING (collection_id) WHERE valid
), gg AS (SELECT collection_id, start_ts AS s, end_ts AS e FROM gaps JOIN freg USING (collection_id)
), """ + _islands("cov", "u") + ", " + _islands("gm", "gg") + """, cuts AS (
  SELECT collection_id, s AS t FROM cov UNION ALL SELECT collection_id, e FROM cov
  UNION ALL SELECT collection_id, s FROM gm UNION ALL SELECT collection_id, e FROM gm
), """ + _segments("seg", "cuts") + """, keep AS (
  SELECT s.collection_id, s.s, s.e FROM seg s WHERE s.e IS NOT NULL
   AND EXISTS (SELECT 1 FROM gm WHERE gm.collection_id = s.collection_id AND gm.s <= s.s AND s.e <= gm.e)
   AND NOT EXISTS (SELECT 1 FROM cov WHERE cov.collection_id = s.collection_id AND cov.s <= s.s AND s.e <= cov.e)
), """ + _islands("out", "keep") + """
SELECT collection_id, s AS start_ts, e AS end_ts FROM out"""

APPLY_INGEST_BATCH_SQL = "WITH " + _ROUTED + """, u AS (
  SELECT collection_id, start_ts AS s, end_ts AS e FROM applicable WHERE op = 'ingest'
), gg AS (SELECT collection_id, start_ts AS s, end_ts AS e FROM gaps
), """ + _islands("cov", "u") + ", " + _islands("gm", "gg") + """, cuts AS (
  SELECT collection_id, s AS t FROM cov UNION ALL SELECT collection_id, e FROM cov
  UNION ALL SELECT collection_id, s FROM gm UNION ALL SELECT collection_id, e FROM gm
), """ + _segments("seg", "cuts") + """, keep AS (
  SELECT s.collection_id, s.s, s.e FROM seg s WHERE s.e IS NOT NULL
   AND EXISTS (SELECT 1 FROM gm WHERE gm.collection_id = s.collection_id AND gm.s <= s.s AND s.e <= gm.e)
   AND NOT EXISTS (SELECT 1 FROM cov WHERE cov.collection_id = s.collection_id AND cov.s <= s.s AND s.e <= cov.e)
), """ + _islands("out", "keep") + """
SELECT collection_id, s AS start_ts, e AS end_ts FROM out"""

APPLY_DELETE_BATCH_SQL = "WITH " + _ROUTED + """, u AS (
  SELECT collection_id, start_ts AS s, end_ts AS e FROM applicable WHERE op = 'delete'
  UNION ALL SELECT collection_id, start_ts, end_ts FROM gaps
), """ + _islands("out", "u") + """
SELECT collection_id, s AS start_ts, e AS end_ts FROM out"""

GRANULE_COVERAGE_SQL = "WITH " + _PAGES + """, gr AS (
  SELECT collection_id, start_ts AS s, end_ts AS e FROM normalized WHERE valid
), """ + _islands("isl", "gr") + """
SELECT i.collection_id, i.s AS start_ts, i.e AS end_ts,
  (SELECT count(*) FROM (SELECT DISTINCT granule_id, start_ts, end_ts FROM normalized n
                         WHERE n.valid AND n.collection_id = i.collection_id AND n.start_ts >= i.s AND n.end_ts <= i.e)) AS granules
FROM isl i"""

DAILY_GAP_SECONDS_SQL = """WITH gg AS (
  SELECT collection_id, greatest(start_ts, TIMESTAMP '2026-01-01') AS s, least(end_ts, TIMESTAMP '2027-01-01') AS e FROM gaps
), """ + _islands("m", "gg") + """, d AS (
  SELECT collection_id, s, e, unnest(generate_series(CAST(s AS DATE), CAST(e - INTERVAL 1 MICROSECOND AS DATE), INTERVAL 1 DAY)) AS day
  FROM m
)
SELECT collection_id, CAST(day AS DATE) AS gap_day,
  sum(epoch_us(least(e, CAST(day AS TIMESTAMP) + INTERVAL 1 DAY)) - epoch_us(greatest(s, CAST(day AS TIMESTAMP)))) / 1e6 AS gap_seconds
FROM d GROUP BY ALL HAVING gap_seconds > 0"""

UNEXPLAINED_GAP_TIME_SQL = f"""WITH gg AS (
  SELECT collection_id, start_ts AS s, CASE WHEN year(end_ts) = {OPEN_YEAR} THEN {AS_OF} ELSE end_ts END AS e FROM gaps
), rr AS (SELECT collection_id, start_ts AS s, end_ts AS e FROM reasons
), """ + _islands("gm", "gg") + ", " + _islands("rm", "rr") + """, ex AS (
  SELECT g.collection_id, sum(epoch_us(least(g.e, r.e)) - epoch_us(greatest(g.s, r.s))) AS us
  FROM gm g JOIN rm r ON r.collection_id = g.collection_id AND r.s < g.e AND g.s < r.e GROUP BY 1
), tot AS (SELECT collection_id, sum(epoch_us(e) - epoch_us(s)) AS us FROM gm GROUP BY 1
), ids AS (SELECT DISTINCT collection_id FROM gaps)
SELECT ids.collection_id, coalesce(tot.us, 0) / 1e6 AS gap_seconds, coalesce(ex.us, 0) / 1e6 AS explained_seconds,
       (coalesce(tot.us, 0) - coalesce(ex.us, 0)) / 1e6 AS unexplained_seconds
FROM ids LEFT JOIN tot USING (collection_id) LEFT JOIN ex USING (collection_id)"""

_ISO_UTC_DATE = r"'^\d{4}-\d{2}-\d{2}$'"
_ISO_UTC_TIME = r"'^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$'"


def _utc(x: str) -> str:
    return (f"(CASE WHEN regexp_matches({x}, {_ISO_UTC_DATE}) THEN TRY_CAST({x} AS TIMESTAMP) "
            f"WHEN regexp_matches({x}, {_ISO_UTC_TIME}) THEN TRY_CAST(replace(regexp_replace({x}, "
            f"'(Z|[+-]\\d{{2}}:\\d{{2}})$', ''), 'T', ' ') AS TIMESTAMP) - (CASE WHEN regexp_matches({x}, "
            f"'[+-]\\d{{2}}:\\d{{2}}$') THEN (CASE WHEN substr({x}, -6, 1) = '-' THEN -1 ELSE 1 END) * "
            f"(CAST(substr({x}, -5, 2) AS INTEGER) * 60 + CAST(substr({x}, -2, 2) AS INTEGER)) ELSE 0 END) "
            f"* INTERVAL 1 MINUTE END)")


_REG_ITEMS = """
rp AS (
  SELECT request_id, received_at, CASE WHEN json_valid(body) THEN body END AS b FROM registration_requests
  WHERE http_method = 'POST'
), rok AS (
  SELECT * FROM rp WHERE b IS NOT NULL AND json_type(b) = 'OBJECT' AND json_type(b, '$.collections') = 'ARRAY'
), rix AS (
  SELECT request_id, received_at, b ->> '$.backfill' AS backfill, b,
         unnest(range(CAST(json_array_length(b, '$.collections') AS BIGINT))) AS i FROM rok
), rit AS (
  SELECT request_id, received_at, backfill, CAST(i AS INTEGER) AS item_index,
         json_extract(b, '$.collections[' || i || ']') AS item FROM rix
), rbad AS (
  SELECT DISTINCT request_id FROM rit
  WHERE json_type(item) <> 'OBJECT' OR (item ->> '$.short_name') IS NULL OR (item ->> '$.version') IS NULL
), reg_items AS (
  SELECT request_id, received_at, item_index, item ->> '$.short_name' AS short_name, item ->> '$.version' AS version,
    (item ->> '$.short_name') || '___' || replace(item ->> '$.version', '.', '_') AS collection_id,
    CASE WHEN regexp_matches(item ->> '$.tolerance', '^[0-9]+$') THEN TRY_CAST(item ->> '$.tolerance' AS BIGINT) END
      AS tolerance,
    backfill
  FROM rit WHERE request_id NOT IN (SELECT request_id FROM rbad)
)"""

_EXTENTS = f"""
dp AS (
  SELECT short_name, version, fetched_at, body FROM collection_docs WHERE json_valid(body) AND json_type(body) = 'OBJECT'
), dn AS (
  SELECT DISTINCT ON (short_name, version) * FROM dp ORDER BY short_name, version, fetched_at DESC, body DESC
), dr AS (
  SELECT short_name, version, json_extract(body, '$.items[0].umm.TemporalExtents[0].RangeDateTimes[0]') AS rg FROM dn
), extents AS (
  SELECT short_name, version, short_name || '___' || replace(version, '.', '_') AS collection_id,
    coalesce(rg IS NOT NULL AND json_type(rg) <> 'NULL', FALSE) AS found,
    CASE WHEN rg IS NOT NULL AND json_type(rg) <> 'NULL' THEN {_wall("(rg ->> '$.BeginningDateTime')")} END AS extent_start,
    CASE WHEN rg IS NOT NULL AND json_type(rg) <> 'NULL' THEN
      CASE WHEN (rg ->> '$.EndingDateTime') IS NULL THEN TIMESTAMP '9999-12-31 23:59:59.999999'
           ELSE {_wall("(rg ->> '$.EndingDateTime')")} END END AS extent_end
  FROM dr
)"""

DECODE_REGISTRATION_REQUESTS_SQL = "WITH " + _REG_ITEMS + """
SELECT request_id, item_index, short_name, version, collection_id, tolerance, backfill FROM reg_items"""

DECODE_REASON_REQUESTS_SQL = f"""
WITH rp AS (
  SELECT request_id, CASE WHEN json_valid(body) THEN body END AS b FROM reason_requests
), rok AS (
  SELECT * FROM rp WHERE b IS NOT NULL AND json_type(b) = 'OBJECT' AND json_type(b, '$.reasons') = 'ARRAY'
), rix AS (
  SELECT request_id, b, unnest(range(CAST(json_array_length(b, '$.reasons') AS BIGINT))) AS i FROM rok
), it AS (
  SELECT request_id, CAST(i AS INTEGER) AS item_index, json_extract(b, '$.reasons[' || i || ']') AS item FROM rix
)
SELECT request_id, item_index,
  (item ->> '$.shortname') || '___' || replace(item ->> '$.version', '.', '_') AS collection_id,
  {_utc("(item ->> '$.start_ts')")} AS start_ts, {_utc("(item ->> '$.end_ts')")} AS end_ts,
  item ->> '$.reason' AS reason
FROM it"""

READ_COLLECTION_EXTENTS_SQL = "WITH " + _EXTENTS + """
SELECT collection_id, found, extent_start, extent_end FROM extents"""

EXTENT_MISMATCHES_SQL = "WITH " + _EXTENTS + """
SELECT c.collection_id, c.temporal_extent_start AS registered_start, c.temporal_extent_end AS registered_end,
       x.extent_start AS catalog_start, x.extent_end AS catalog_end
FROM collections c JOIN extents x USING (collection_id)
WHERE x.found AND (c.temporal_extent_start IS DISTINCT FROM x.extent_start OR c.temporal_extent_end IS NULL
                   OR c.temporal_extent_end IS DISTINCT FROM x.extent_end)"""

REGISTER_COLLECTIONS_SQL = "WITH " + _REG_ITEMS + ", " + _EXTENTS + """, known AS (SELECT DISTINCT collection_id FROM collections
), firsts AS (
  SELECT collection_id, min((received_at, request_id, item_index)) AS f FROM reg_items GROUP BY 1
), lab AS (
  SELECT i.*, x.extent_start, x.extent_end, (k.collection_id IS NOT NULL) AS is_known,
    (x.found IS TRUE) AS has_extent, ((i.received_at, i.request_id, i.item_index) = fi.f) AS is_first
  FROM reg_items i LEFT JOIN known k USING (collection_id)
  LEFT JOIN extents x ON x.short_name = i.short_name AND x.version = i.version
  LEFT JOIN firsts fi USING (collection_id)
)
SELECT request_id, item_index, collection_id,
  CASE WHEN NOT is_known AND has_extent AND is_first THEN 'new'
       WHEN NOT is_known AND NOT has_extent THEN 'not_found'
       WHEN lower(backfill) = 'force' THEN 'force' ELSE 'skip' END AS status,
  CASE WHEN NOT is_known AND has_extent AND is_first THEN extent_start END AS extent_start,
  CASE WHEN NOT is_known AND has_extent AND is_first THEN extent_end END AS extent_end
FROM lab"""

UPSERT_TOLERANCES_SQL = "WITH " + _REG_ITEMS + """, w AS (
  SELECT short_name, version AS version_id, arg_max(tolerance, (received_at, request_id, item_index)) AS t
  FROM reg_items WHERE tolerance IS NOT NULL GROUP BY 1, 2
), st AS (SELECT DISTINCT short_name, version_id, granule_gap FROM tolerances)
SELECT coalesce(st.short_name, w.short_name) AS short_name, coalesce(st.version_id, w.version_id) AS version_id,
       coalesce(w.t, st.granule_gap) AS granule_gap
FROM st FULL OUTER JOIN w ON st.short_name = w.short_name AND st.version_id = w.version_id"""

BULK_REGISTER_FROM_LISTS_SQL = """
WITH l AS (SELECT DISTINCT ON (file_name, line_no) * FROM collection_lists),
f AS (SELECT file_name, min(line_no) AS fl FROM l GROUP BY 1),
x AS (SELECT l.*, string_split(line, ',') AS parts, fl FROM l JOIN f USING (file_name))
SELECT file_name, line_no, regexp_replace(parts[1], '^\\s+|\\s+$', '', 'g') AS short_name,
  regexp_replace(parts[2], '^\\s+|\\s+$', '', 'g') AS version,
  CASE WHEN regexp_matches(regexp_replace(parts[3], '^\\s+|\\s+$', '', 'g'), '^[+-]?[0-9]+$')
       THEN TRY_CAST(regexp_replace(parts[3], '^\\s+|\\s+$', '', 'g') AS BIGINT) END AS tolerance
FROM x WHERE NOT (line_no = fl AND lower(parts[1]) IN ('short_name', 'shortname', 'name')) AND len(parts) >= 2"""

UNREGISTERED_EVENT_COLLECTIONS_SQL = "WITH " + _ROUTED + """, un AS (
  SELECT r.*, CASE WHEN strpos(raw_collection_id, '___') > 0 THEN
      regexp_extract(raw_collection_id, '^(.*)___(.*)$', 1) || '___' || replace(regexp_extract(raw_collection_id, '^(.*)___(.*)$', 2), '.', '_')
    END AS alt
  FROM routed r WHERE collection_id IS NOT NULL AND collection_id NOT IN (SELECT collection_id FROM reg)
)
SELECT collection_id, count(*) AS events, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
       bool_or(coalesce(alt IN (SELECT collection_id FROM reg), FALSE)) AS version_only_match
FROM un GROUP BY 1"""

AFFECTED_GAPS_SQL = "WITH " + _ROUTED + """
SELECT DISTINCT g.gap_id, a.op, g.collection_id, g.start_ts, g.end_ts
FROM gaps g JOIN applicable a ON a.collection_id = g.collection_id
 AND ((a.op = 'ingest' AND a.start_ts < g.end_ts AND g.start_ts < a.end_ts)
   OR (a.op = 'delete' AND a.start_ts <= g.end_ts AND g.start_ts <= a.end_ts))"""

DELETION_OVERLAP_WARNINGS_SQL = "WITH " + _ROUTED + """
SELECT DISTINCT a.collection_id, a.granule_start, a.granule_end, g.start_ts AS gap_start, g.end_ts AS gap_end
FROM applicable a JOIN gaps g ON a.op = 'delete' AND a.collection_id = g.collection_id
 AND a.start_ts < g.end_ts AND g.start_ts < a.end_ts"""


ESTIMATE_GRANULE_CADENCE_SQL = "WITH " + _PAGES + """, st AS (SELECT DISTINCT collection_id, start_ts FROM normalized WHERE valid
), d AS (
  SELECT collection_id, epoch_us(lead(start_ts) OVER (PARTITION BY collection_id ORDER BY start_ts)) - epoch_us(start_ts) AS diff
  FROM st
), k AS (SELECT collection_id, count(*) AS n FROM st GROUP BY 1
), r AS (
  SELECT collection_id, diff, row_number() OVER (PARTITION BY collection_id ORDER BY diff) AS rn FROM d WHERE diff IS NOT NULL
)
SELECT r.collection_id, k.n AS granules, r.diff / 1e6 AS cadence_seconds FROM r JOIN k USING (collection_id)
WHERE k.n >= 2 AND r.rn = CAST(ceil((k.n - 1) / 2.0) AS BIGINT)"""

GAP_TIME_BY_REASON_SQL = """
WITH p AS (
  SELECT DISTINCT g.gap_id, g.collection_id, greatest(g.start_ts, r.start_ts) AS s, least(g.end_ts, r.end_ts) AS e, r.reason
  FROM gaps g JOIN reasons r ON r.collection_id = g.collection_id AND r.start_ts < g.end_ts AND g.start_ts < r.end_ts
)
SELECT lower(regexp_replace(reason, '^\\s+|\\s+$', '', 'g')) AS reason_key, sum(epoch_us(e) - epoch_us(s)) / 1e6 AS explained_seconds,
       count(DISTINCT gap_id) AS gaps, count(DISTINCT collection_id) AS collections
FROM p GROUP BY 1"""

REPORT_STATUS_SQL = "WITH w AS (" + WEEKLY_GAP_REPORT_SQL + """), n AS (SELECT collection_id, count(*) AS rows FROM w GROUP BY 1)
SELECT c.collection_id,
  CAST(CASE WHEN strpos(c.collection_id, '___') = 0 THEN 0 ELSE coalesce(n.rows, 0) END AS BIGINT) AS row_count,
  CASE WHEN strpos(c.collection_id, '___') > 0 THEN regexp_extract(c.collection_id, '^(.*)___(.*)$', 1) || '_'
       || regexp_extract(c.collection_id, '^(.*)___(.*)$', 2) || '_filtered_time_gaps.csv' END AS report_name,
  CASE WHEN strpos(c.collection_id, '___') = 0 THEN 'invalid_format' WHEN coalesce(n.rows, 0) > 0 THEN 'uploaded'
       ELSE 'no gaps' END AS status
FROM collections c LEFT JOIN n USING (collection_id)"""

DOWNLOAD_GAP_REPORT_SQL = "WITH w AS (" + WEEKLY_GAP_REPORT_SQL + """)
SELECT CAST(row_number() OVER (ORDER BY CAST(gap_begin AS TIMESTAMP), CAST(gap_end AS TIMESTAMP)) AS INTEGER) AS line_no,
       gap_begin, gap_end
FROM w WHERE collection_id = 'GNSSRO_ATMPRF_L1B___2_0_1'"""

QUERY_COLLECTION_GAPS_SQL = "WITH q AS (" + _main_read(None, None, False) + """)
SELECT start_ts, end_ts, reason FROM q WHERE collection_id = 'GNSSRO_ATMPRF_L1B___2_0_1'"""

AUDIT_CONSTRAINTS_SQL = """
SELECT 'collections' AS table_name, collection_id, temporal_extent_start AS start_ts, temporal_extent_end AS end_ts,
       'start_before_end' AS rule FROM collections
WHERE temporal_extent_end IS NOT NULL AND NOT (temporal_extent_end > temporal_extent_start)
UNION ALL SELECT 'collections', collection_id, temporal_extent_start, temporal_extent_end, 'id_too_long' FROM collections
WHERE length(collection_id) > 255
UNION ALL SELECT 'gaps', collection_id, start_ts, end_ts, 'start_before_end' FROM gaps WHERE start_ts >= end_ts
UNION ALL SELECT 'gaps', collection_id, start_ts, end_ts, 'unregistered' FROM gaps
WHERE collection_id NOT IN (SELECT collection_id FROM collections)
UNION ALL SELECT 'gaps', collection_id, start_ts, end_ts, 'duplicate' FROM (
  SELECT *, count(*) OVER (PARTITION BY collection_id, start_ts, end_ts) AS n FROM gaps) WHERE n > 1
UNION ALL SELECT 'reasons', collection_id, start_ts, end_ts, 'start_before_end' FROM reasons WHERE start_ts >= end_ts
UNION ALL SELECT 'reasons', collection_id, start_ts, end_ts, 'min_length' FROM reasons
WHERE epoch_us(end_ts) - epoch_us(start_ts) < 1000000
UNION ALL SELECT 'reasons', collection_id, start_ts, end_ts, 'reason_too_long' FROM reasons WHERE length(reason) > 255
UNION ALL SELECT 'reasons', collection_id, start_ts, end_ts, 'duplicate' FROM (
  SELECT *, count(*) OVER (PARTITION BY collection_id, start_ts, end_ts) AS n FROM reasons) WHERE n > 1"""

DROP_COLLECTIONS_SQL = """
SELECT * FROM collections
WHERE NOT (strpos(collection_id, '___') > 0 AND starts_with(regexp_extract(collection_id, '^(.*)___(.*)$', 1), 'OCNSST'))"""

SAVE_AND_LOAD_GAP_TABLES_SQL = "SELECT gap_id, collection_id, start_ts, end_ts FROM gaps"

YEARLY_COVERAGE_SQL = f"""
WITH sp AS (
  SELECT collection_id, temporal_extent_start AS s,
         CASE WHEN year(temporal_extent_end) = {OPEN_YEAR} THEN {AS_OF} ELSE temporal_extent_end END AS e
  FROM collections WHERE temporal_extent_end IS NOT NULL
), spv AS (SELECT * FROM sp WHERE s < e
), gg AS (SELECT collection_id, start_ts AS s, end_ts AS e FROM gaps
), """ + _islands("gm", "gg") + """, cl AS (
  SELECT g.collection_id, greatest(g.s, p.s) AS s, least(g.e, p.e) AS e FROM gm g JOIN spv p USING (collection_id)
  WHERE greatest(g.s, p.s) < least(g.e, p.e)
), yrs AS (
  SELECT collection_id, s, e, unnest(range(year(s), year(e - INTERVAL 1 MICROSECOND) + 1)) AS y FROM spv
), gy AS (
  SELECT collection_id, s, e, unnest(range(year(s), year(e - INTERVAL 1 MICROSECOND) + 1)) AS y FROM cl
), ex AS (
  SELECT collection_id, y, sum(epoch_us(least(e, make_timestamp(y + 1, 1, 1, 0, 0, 0)))
         - epoch_us(greatest(s, make_timestamp(y, 1, 1, 0, 0, 0)))) / 1e6 AS xs FROM yrs GROUP BY 1, 2
), gs AS (
  SELECT collection_id, y, sum(epoch_us(least(e, make_timestamp(y + 1, 1, 1, 0, 0, 0)))
         - epoch_us(greatest(s, make_timestamp(y, 1, 1, 0, 0, 0)))) / 1e6 AS g FROM gy GROUP BY 1, 2
)
SELECT ex.collection_id, CAST(ex.y AS INTEGER) AS year, ex.xs AS extent_seconds, coalesce(gs.g, 0.0) AS gap_seconds,
       1 - coalesce(gs.g, 0.0) / ex.xs AS covered_fraction
FROM ex LEFT JOIN gs USING (collection_id, y)"""

STALE_OPEN_GAPS_SQL = "WITH " + _ROUTED + f""", rg AS (SELECT * FROM gaps WHERE collection_id IN (SELECT collection_id FROM reg)
), lastg AS (
  SELECT collection_id, arg_max(start_ts, start_ts) AS s, arg_max(end_ts, start_ts) AS e FROM rg GROUP BY 1
), newest AS (SELECT collection_id, max(end_ts) AS ne FROM applicable WHERE op = 'ingest' GROUP BY 1)
SELECT l.collection_id, l.s AS open_gap_start, n.ne AS newest_ingest_end,
       (epoch_us(n.ne) - epoch_us(l.s)) / 1e6 AS lag_seconds
FROM lastg l JOIN newest n USING (collection_id) WHERE year(l.e) = {OPEN_YEAR} AND n.ne > l.s"""

ORACLES: dict[str, str] = {
    "decode_reason_requests": DECODE_REASON_REQUESTS_SQL,
    "read_collection_extents": READ_COLLECTION_EXTENTS_SQL,
    "extent_mismatches": EXTENT_MISMATCHES_SQL,
    "affected_gaps": AFFECTED_GAPS_SQL,
    "deletion_overlap_warnings": DELETION_OVERLAP_WARNINGS_SQL,
    "gap_change_feed": GAP_CHANGE_FEED_SQL,
    "reconcile_gap_state": RECONCILE_GAP_STATE_SQL,
    "rebuild_live_coverage_gaps": REBUILD_LIVE_COVERAGE_GAPS_SQL,
    "forced_backfill": FORCED_BACKFILL_SQL,
    "staged_backfill": BACKFILL_GAPS_SQL,
    "estimate_granule_cadence": ESTIMATE_GRANULE_CADENCE_SQL,
    "gap_time_by_reason": GAP_TIME_BY_REASON_SQL,
    "query_collection_gaps": QUERY_COLLECTION_GAPS_SQL,
    "audit_constraints": AUDIT_CONSTRAINTS_SQL,
    "drop_collections": DROP_COLLECTIONS_SQL,
    "save_and_load_gap_tables": SAVE_AND_LOAD_GAP_TABLES_SQL,
    "yearly_coverage": YEARLY_COVERAGE_SQL,
    "stale_open_gaps": STALE_OPEN_GAPS_SQL,
    "flatten_granule_pages": FLATTEN_GRANULE_PAGES_SQL,
    "normalize_granules": NORMALIZE_GRANULES_SQL,
    "seed_gaps": SEED_GAPS_SQL,
    "backfill_gaps": BACKFILL_GAPS_SQL,
    "query_time_gaps": QUERY_TIME_GAPS_SQL,
    "unknown_time_gaps": UNKNOWN_TIME_GAPS_SQL,
    "annotate_gaps": ANNOTATE_GAPS_SQL,
    "unknown_gaps": UNKNOWN_GAPS_SQL,
    "reasons_without_gaps": REASONS_WITHOUT_GAPS_SQL,
    "filter_gaps_by_window": FILTER_GAPS_BY_WINDOW_SQL,
    "gaps_meeting_tolerance": GAPS_MEETING_TOLERANCE_SQL,
    "close_open_gaps": CLOSE_OPEN_GAPS_SQL,
    "get_known_gaps": GET_KNOWN_GAPS_SQL,
    "find_overlapping_intervals": FIND_OVERLAPPING_INTERVALS_SQL,
    "collections_without_gaps": COLLECTIONS_WITHOUT_GAPS_SQL,
    "orphan_reasons": ORPHAN_REASONS_SQL,
    "parse_collection_ids": PARSE_COLLECTION_IDS_SQL,
    "coverage_summary": COVERAGE_SUMMARY_SQL,
    "split_extents": SPLIT_EXTENTS_SQL,
    "replay_granule_events": REPLAY_GRANULE_EVENTS_SQL,
    "apply_ingest_batch": APPLY_INGEST_BATCH_SQL,
    "apply_delete_batch": APPLY_DELETE_BATCH_SQL,
    "granule_coverage": GRANULE_COVERAGE_SQL,
    "daily_gap_seconds": DAILY_GAP_SECONDS_SQL,
    "unexplained_gap_time": UNEXPLAINED_GAP_TIME_SQL,
}
