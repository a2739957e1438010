"""DuckDB SQL equivalents of the CSV archive jobs and checks."""

from airledger.plans.shared_sql import (
    METRICS_IN_RANGE,
    NOW_MS,
    ROUNDED_METRICS,
    SESSIONS_CTE,
    SLOTTED_CTE,
    parse_archive_time_ms,
    parse_strict_number,
    trim_whitespace,
)

TIME_TEXT_EXPR = "strftime(epoch_ms(time_ms), '%Y-%m-%dT%H:%M:%S.000')"

_SESSION_NAME_EXPR = (
    "replace(" + trim_whitespace("coalesce(title, 'SinTitulo')") + ", ' ', '_')"
)
_NAME_COLUMNS = f"{_SESSION_NAME_EXPR} AS session_name, sensor_id || '_' || session_name || '.csv' AS file_name"

_LINES_CTE = rf"""records AS (
    SELECT *, [
        if(field LIKE '"%', replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"'), field)
        FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1)
    ] AS fields
    FROM archive_lines
), data_lines AS (
    SELECT *, fields[3] AS time_text, {parse_archive_time_ms("fields[3]")} AS time_ms
    FROM records WHERE line_no > 9 AND fields[3] NOT IN ('', 'Timestamp')
), first_lines AS (
    SELECT * FROM data_lines WHERE time_ms IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name, time_ms)
), files AS (
    SELECT file_name, count(DISTINCT time_text) AS stamps, max(time_ms) AS latest_ms FROM data_lines GROUP BY ALL
), file_sensors AS (
    SELECT file_name, fields[6] AS sensor_id FROM records WHERE line_no = 2 AND fields[6] <> ''
)"""

_APPENDED_CTE = """appended AS (
    SELECT *, coalesce(stamps, 0) + row_number() OVER (PARTITION BY file_name ORDER BY list_pos, time_text) AS object_id
    FROM (SELECT * FROM offers QUALIFY list_pos = min(list_pos) OVER (PARTITION BY file_name, time_text))
    LEFT JOIN files USING (file_name)
)"""

# Collect the values of all of a session's slots, in slot order, for each second present in ``winners``.
SLOT_LISTS_CTE = """slot_lists AS (
    SELECT session_id, time_text, list(val ORDER BY slot) AS vals
    FROM (SELECT DISTINCT session_id, time_text FROM winners) JOIN session_streams USING (session_id)
    LEFT JOIN winners USING (session_id, time_text, slot) GROUP BY ALL
)"""


def _build_sync_ctes(sessions_table: str) -> str:
    return f"""{_LINES_CTE}, {SESSIONS_CTE}, {SLOTTED_CTE}, targets AS (
        SELECT * EXCLUDE (stamps), coalesce(latest_ms + 60000, session_start_ms) AS start_ms
        FROM (SELECT *, {_NAME_COLUMNS} FROM {sessions_table} WHERE this_year) LEFT JOIN files USING (file_name)
        WHERE start_ms < {NOW_MS} AND start_ms < end_ms
    ), winners AS (
        SELECT session_id, {TIME_TEXT_EXPR} AS time_text, slot, arg_max(val, seq) AS val
        FROM slotted JOIN targets USING (session_id) WHERE time_ms BETWEEN start_ms AND end_ms GROUP BY ALL
    ), {SLOT_LISTS_CTE}, offers AS (SELECT * FROM slot_lists JOIN targets USING (session_id)), {_APPENDED_CTE}"""


SYNC_ARCHIVE = f"""
WITH {_build_sync_ctes("chosen")}
SELECT file_name, object_id, session_name, time_text,
    coalesce(latitude, '') AS latitude, coalesce(longitude, '') AS longitude, vals
FROM appended
"""

ARCHIVE_ALL_SESSIONS = f"""
WITH {_build_sync_ctes("owned")}
SELECT file_name, object_id, session_id, session_name, time_text, vals FROM appended
"""

ARCHIVE_EMBEDDED_POINTS = f"""
WITH {_LINES_CTE}, shifted AS (
    SELECT session_id, slot, place, point, point.time_ms - 3600000 AS time_ms, {TIME_TEXT_EXPR} AS time_text
    FROM session_streams, unnest(points) WITH ORDINALITY AS listed(point, place) WHERE point.time_ms <> 0
), winners AS (
    SELECT session_id, time_text, slot, arg_max(point, place).val AS val
    FROM shifted GROUP BY session_id, time_text, slot
), {SLOT_LISTS_CTE}, offers AS (
    SELECT * FROM slot_lists
    JOIN (SELECT session_id, time_text, arg_min(point, (slot, place)) AS first FROM shifted GROUP BY ALL)
        USING (session_id, time_text)
    JOIN (SELECT session_id, list_pos, {_NAME_COLUMNS} FROM sessions) USING (session_id)
    ANTI JOIN data_lines USING (file_name, time_text)
), {_APPENDED_CTE}
SELECT file_name, object_id, session_name, time_text, first.latitude, first.longitude, vals FROM appended
"""

EMBEDDED_MEASUREMENT_SCAN = """
SELECT session_id, slot, CAST(place - 1 AS INT) AS point_pos, point.time_ms, point.val, point.latitude, point.longitude
FROM session_streams, unnest(points) WITH ORDINALITY AS listed(point, place) WHERE point.time_ms <> 0
"""

ARCHIVE_HEADERS = r"""
WITH cells AS (
    SELECT session_id, slot, CAST(place AS INT) AS line_no, coalesce(cell, '') AS field
    FROM sessions JOIN session_streams USING (session_id),
        unnest(['Sensor_Package_Name', sensor_id, 'Sensor_Name', sensor_name, 'Measurement_Type', measurement_type,
            'Measurement_Units', sensor_unit, slot || ':Measurement_Value']) WITH ORDINALITY AS listed(cell, place)
)
SELECT session_id, line_no, if(line_no = 9, 'ObjectID,Session_Name,Timestamp,Latitude,Longitude,', ',,,,,')
    || string_agg(if(regexp_matches(field, '[,"\r\n]'), '"' || replace(field, '"', '""') || '"', field),
        ',' ORDER BY slot) AS line
FROM cells GROUP BY session_id, line_no
"""

READ_ARCHIVE_ROWS = f"""
WITH {_LINES_CTE}
SELECT file_name, line_no,
    CASE WHEN regexp_full_match(fields[1], '[0-9]+') THEN TRY_CAST(fields[1] AS BIGINT) END AS object_id,
    fields[2] AS session_name, time_text, epoch_ms(time_ms) AS measured_at,
    {parse_strict_number("fields[4]")} AS latitude, {parse_strict_number("fields[5]")} AS longitude,
    [{parse_strict_number("field")} FOR field IN fields[6:]] AS vals
FROM data_lines
"""

ARCHIVE_MARKS = f"""
WITH {_LINES_CTE}
SELECT file_name, count(time_text) AS data_lines, count(time_text) - count(time_ms) AS invalid_lines,
    count(DISTINCT time_text) AS distinct_stamps, count(DISTINCT time_text) + 1 AS next_object_id,
    epoch_ms(max(time_ms)) AS latest_at, epoch_ms(max(time_ms) + 60000) AS resume_at
FROM archive_lines LEFT JOIN data_lines USING (file_name, line_no) GROUP BY ALL
"""

COMPACT_ARCHIVE = f"""
WITH {_LINES_CTE}
SELECT * FROM archive_lines WHERE line_no <= 9
UNION ALL
SELECT file_name, place + 9, place || regexp_replace(line, '^("([^"]|"")*")?[^,]*', '')
FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY time_ms) AS place FROM first_lines)
"""


def _header_field(line_no: int) -> str:
    from_clause = f"records h WHERE h.file_name = p.file_name AND h.line_no = {line_no}"
    return f"(SELECT nullif(h.fields[5 + slot], '') FROM {from_clause})"


IMPORT_ARCHIVE_POINTS = f"""
WITH {_LINES_CTE}, points AS (
    SELECT file_name, time_ms, CAST(place AS INT) AS slot, {parse_strict_number("field")} AS val
    FROM first_lines, unnest(fields[6:]) WITH ORDINALITY AS cells(field, place)
)
SELECT file_name, epoch_ms(time_ms) AS measured_at, slot, {_header_field(2)} AS sensor_id,
    {_header_field(4)} AS sensor_name, {_header_field(6)} AS measurement_type, {_header_field(8)} AS sensor_unit, val
FROM points p WHERE val IS NOT NULL
"""

RESTORE_STATIONS_FROM_ARCHIVE = f"""
WITH {_LINES_CTE}, candidates AS (
    SELECT sensor_id, time_ms, fields[2] AS session_name,
        [nullif({parse_strict_number("field")}, 0) FOR field IN fields[6:10]] AS vals
    FROM first_lines JOIN file_sensors USING (file_name) JOIN sensors USING (sensor_id)
    QUALIFY row_number() OVER (PARTITION BY sensor_id, time_ms ORDER BY file_name) = 1
)
SELECT sensor_id, epoch_ms(time_ms) AS measured_at, session_name, {ROUNDED_METRICS}
FROM (
    SELECT *, vals[1] AS pm10, vals[2] AS pm25, vals[3] AS humidity, vals[4] AS temperature, vals[5] AS pm1
    FROM candidates
)
ANTI JOIN (SELECT sensor_id, epoch_ms(measured_at) // 1000 * 1000 AS time_ms FROM station_readings)
    USING (sensor_id, time_ms)
WHERE {METRICS_IN_RANGE}
"""

RECONCILE_ARCHIVE_WITH_TABLE = f"""
WITH {_LINES_CTE}, archived AS (
    SELECT DISTINCT sensor_id, time_ms FROM first_lines JOIN file_sensors USING (file_name)
), stored AS (
    SELECT DISTINCT sensor_id, epoch_ms(measured_at) // 1000 * 1000 AS time_ms
    FROM station_readings SEMI JOIN file_sensors USING (sensor_id)
)
SELECT sensor_id, CAST(epoch_ms(time_ms) AS DATE) AS utc_day, count(a.time_ms + t.time_ms) AS in_both,
    count(*) - count(t.time_ms) AS archive_only, count(*) - count(a.time_ms) AS table_only
FROM archived a FULL JOIN stored t USING (sensor_id, time_ms) GROUP BY ALL
"""
