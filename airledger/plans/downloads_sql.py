"""DuckDB SQL equivalents of download planning and API response parsing."""

from airledger.plans.shared_sql import (
    RESPONSE_POINTS_CTE,
    RESPONSES_CTE,
    RESUME_POINTS_CTE,
    SESSIONS_CTE,
    each,
    parse_epoch_ms,
    json_integer,
    json_string,
    parse_leading_number,
)

_WINDOWS_CTE = f"""{RESUME_POINTS_CTE}, windows AS (
    SELECT sensor_id, session_id, CAST(place AS INT) AS window_no, opens AS start_ms,
        least(opens + 43200000, resumed.end_ms) AS end_ms, opens + 43200000 >= resumed.end_ms AS is_last
    FROM resumed, unnest(range(resumed.start_ms, resumed.end_ms, 43200000)) WITH ORDINALITY AS starts(opens, place)
    WHERE pending
)"""

SESSION_SUMMARY = f"""
WITH {SESSIONS_CTE}, streams AS (SELECT * FROM owned JOIN session_streams USING (session_id) WHERE this_year)
SELECT sensor_id,
    (SELECT count(*) FROM bounded WHERE sensor_id = r.sensor_id AND this_year) AS found_count,
    (SELECT count(*) FROM owned WHERE sensor_id = r.sensor_id AND this_year) AS owned_count,
    (SELECT count(*) FROM streams WHERE sensor_id = r.sensor_id) AS stream_count,
    (SELECT count(*) FROM streams WHERE sensor_id = r.sensor_id AND stream_id <> 0) AS usable_count,
    (SELECT session_id FROM chosen WHERE sensor_id = r.sensor_id) AS chosen_session_id
FROM sensors r
"""

REGISTERED_SESSIONS = f"""
WITH {SESSIONS_CTE}
SELECT session_id, station, list_pos, session_start_ms, end_ms,
    session_id IN (SELECT session_id FROM owned) AS is_owned, this_year AS is_this_year,
    session_id IN (SELECT session_id FROM chosen) AS is_chosen
FROM bounded JOIN sensors USING (sensor_id)
"""

RESUME_POINTS = f"""
WITH {RESUME_POINTS_CTE}
SELECT sensor_id, session_id, mark_ms, start_ms,
    CASE WHEN next_start_ms IS NOT NULL THEN 'progress' WHEN mark_ms IS NOT NULL THEN 'mark' ELSE 'session' END
        AS start_source,
    end_ms, pending
FROM resumed
"""

BACKFILL_WINDOWS = f"""
WITH {_WINDOWS_CTE}
SELECT sensor_id, window_no, session_id, start_ms, end_ms, CAST(count(nullif(stream_id, 0)) AS INT) AS request_count
FROM windows JOIN session_streams USING (session_id) GROUP BY ALL
"""

INGEST_COUNTS = f"""
WITH {_WINDOWS_CTE}
SELECT w.sensor_id, window_no, slot, s.stream_id, start_ms, count(DISTINCT seq) AS point_count,
    count(DISTINCT seq) FILTER (time_ms <> 0 AND val IS NOT NULL) AS valid_count
FROM windows w JOIN session_streams s USING (session_id)
LEFT JOIN measurements m ON m.stream_id = s.stream_id AND time_ms >= start_ms AND time_ms < end_ms + if(is_last, 1, 0)
WHERE s.stream_id <> 0 GROUP BY ALL
"""

MEASUREMENTS_IN_WINDOWS = f"""
WITH {_WINDOWS_CTE}
SELECT w.sensor_id, session_id, window_no, slot, seq, time_ms, val
FROM windows w JOIN session_streams s USING (session_id)
JOIN measurements m ON m.stream_id = s.stream_id AND time_ms >= start_ms AND time_ms < end_ms + if(is_last, 1, 0)
WHERE s.stream_id <> 0
"""


def _time_bound_ms(field_name: str) -> str:
    return f"coalesce({json_integer('entry', field_name)}, {parse_epoch_ms(json_string('entry', field_name))})"


PARSE_SESSION_LISTS = f"""
WITH {RESPONSES_CTE}
SELECT response_id, CAST(place - 1 AS INT) AS list_pos, sensor_id, {json_integer("entry", "id")} AS session_id,
    {json_string("entry", "title")} AS title, {json_string("entry", "type")} AS session_type,
    {_time_bound_ms("start_datetime")} AS start_ms, {_time_bound_ms("end_datetime")} AS end_ms,
    CAST(coalesce(json_array_length(entry, '$.streams'), 0) AS INT) AS stream_count
FROM responses, unnest(json_extract(document, '$.sessions[*]')) WITH ORDINALITY AS entries(entry, place)
WHERE endpoint = 'sessions' AND reason IS NULL
"""

SESSIONS_FROM_RESPONSES = f"""
WITH {RESPONSES_CTE}, newest AS (
    SELECT * FROM responses WHERE reason IS NULL QUALIFY response_id = max(response_id)
        OVER (PARTITION BY endpoint, if(endpoint = 'sessions', sensor_id, CAST(session_id AS VARCHAR)))
)
SELECT DISTINCT ON (s.session_id) s.session_id, s.sensor_id, list_pos, title,
    CAST(s.start_ms AS VARCHAR) AS start_datetime, CAST(s.end_ms AS VARCHAR) AS end_datetime, session_type,
    {each("d.document ->> '$.@' AS @", "username, latitude, longitude")}
FROM ({PARSE_SESSION_LISTS}) s LEFT JOIN newest d ON d.endpoint = 'streams' AND d.session_id = s.session_id
WHERE s.session_id IS NOT NULL AND s.response_id IN (SELECT response_id FROM newest)
ORDER BY s.session_id, s.response_id DESC, list_pos
"""

_COORDINATE_EXPR = parse_leading_number("document ->> '$.@'")

PARSE_SESSION_DETAILS = f"""
WITH {RESPONSES_CTE}
SELECT response_id, CAST(place AS INT) AS slot, session_id, document ->> '$.username' AS username,
    {each(f"coalesce({_COORDINATE_EXPR}, 0) AS @", "latitude, longitude")},
    {json_integer("entry", "stream_id")} AS stream_id,
    {each("entry ->> '$.@' AS @", "sensor_name, measurement_type, sensor_unit")},
    coalesce({json_integer("entry", "stream_id")}, 0) <> 0 AS usable,
    CAST(coalesce(json_array_length(entry, '$.measurements'), 0) AS INT) AS point_count
FROM responses, unnest(json_extract(document, '$.streams[*]')) WITH ORDINALITY AS entries(entry, place)
WHERE endpoint = 'streams' AND reason IS NULL
"""

PARSE_MEASUREMENT_RESPONSES = f"""
WITH {RESPONSE_POINTS_CTE}
SELECT response_id, point_pos, sensor_id, stream_id, time_ms, val,
    coalesce(time_ms, 0) <> 0 AND val IS NOT NULL AS is_valid,
    coalesce(time_ms BETWEEN start_ms AND end_ms, false) AS in_range
FROM answered
"""

_SAME_REQUEST = each(
    "g.@ IS NOT DISTINCT FROM f.@",
    "endpoint, sensor_id, session_id, stream_id, start_ms, end_ms",
    " AND ",
)

QUARANTINE_RESPONSES = f"""
WITH {RESPONSES_CTE}
SELECT response_id, endpoint, sensor_id, reason,
    EXISTS (FROM responses g WHERE g.reason IS NULL AND g.response_id > f.response_id AND {_SAME_REQUEST}) AS recovered
FROM responses f WHERE reason IS NOT NULL
"""

REFETCH_PLAN = f"""
WITH {RESPONSES_CTE}, ranges AS (
    SELECT stream_id, start_ms, end_ms, reason FROM responses
    WHERE endpoint = 'measurements' AND stream_id IS NOT NULL AND start_ms < end_ms
), pieces AS (
    SELECT stream_id, low, lead(low) OVER (PARTITION BY stream_id ORDER BY low) AS high,
        row_number() OVER (PARTITION BY stream_id ORDER BY low) AS place
    FROM (SELECT DISTINCT stream_id, unnest([start_ms, end_ms]) AS low FROM ranges)
), uncovered AS (
    SELECT stream_id, low, high, place - row_number() OVER (PARTITION BY stream_id ORDER BY low) AS island
    FROM pieces JOIN ranges USING (stream_id) WHERE start_ms <= low AND high <= end_ms
    GROUP BY stream_id, low, high, place HAVING bool_and(reason IS NOT NULL)
)
SELECT stream_id, min(low) AS start_ms, max(high) AS end_ms FROM uncovered GROUP BY stream_id, island
"""

DISCOVER_OWNED_SESSIONS = f"""
WITH {RESPONSES_CTE}, lists AS (
    SELECT sensor_id, max(response_id) AS response_id FROM responses
    WHERE endpoint = 'sessions' AND reason IS NULL GROUP BY ALL
), details AS (
    SELECT session_id, arg_max(document, response_id) AS detail FROM responses
    WHERE endpoint = 'streams' AND reason IS NULL GROUP BY ALL
), candidates AS (
    SELECT sensor_id, session_id, detail, coalesce({json_string("detail", "username")} = owner_name, false) AS owned,
        count(*) FILTER (owned) OVER (
            PARTITION BY sensor_id ORDER BY list_pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0 AS asked
    FROM ({PARSE_SESSION_LISTS}) JOIN lists USING (sensor_id, response_id) JOIN sensors USING (sensor_id)
    LEFT JOIN details USING (session_id) WHERE session_id IS NOT NULL
)
SELECT sensor_id, CASE WHEN bool_or(owned) THEN 'found' WHEN response_id IS NULL THEN 'no_list' ELSE 'not_found' END
        AS outcome,
    max(session_id) FILTER (asked AND owned) AS session_id,
    CAST(max(coalesce(json_array_length(detail, '$.streams'), 0)) FILTER (asked AND owned) AS INT) AS stream_count,
    count(*) FILTER (asked) AS lookup_count, count(*) FILTER (asked AND detail IS NULL) AS failed_count,
    count(*) FILTER (NOT asked) AS skipped_count
FROM sensors LEFT JOIN lists USING (sensor_id) LEFT JOIN candidates USING (sensor_id) GROUP BY sensor_id, response_id
"""
