"""DuckDB SQL queries for stream alignment and the station load jobs."""

from airledger.plans.audits_sql import NAMED_METRIC_EXPR
from airledger.plans.nodes_sql import PREVIEW_NODES
from airledger.plans.shared_sql import (
    RESPONSE_POINTS_CTE,
    WATERMARKS_CTE,
    METRIC_LIST,
    METRICS_IN_RANGE,
    NOW_MS,
    RESUME_POINTS_CTE,
    ROUNDED_METRICS,
    SESSIONS_CTE,
    SLOTTED_CTE,
    STORED_CTE,
    each,
    parse_leading_number,
    overflows,
    round_to_decimal,
    slot_metric_aggs,
    trim_whitespace,
)

_LATITUDE = "DECIMAL(10,8)"
_LONGITUDE = "DECIMAL(11,8)"
_COORDINATES_OR_ZERO = each(
    f"coalesce({parse_leading_number('@')}, 0) AS @", "latitude, longitude"
)
_COORDINATES_OR_NULL = each(
    f"nullif({parse_leading_number('@')}, 0) AS @", "latitude, longitude"
)
_SLOT_VALUES = each("arg_max(val, seq) FILTER (slot = @) AS slot_@", "1, 2, 3, 4, 5")
_TITLE_EXPR = trim_whitespace("coalesce(nullif(title, ''), 'SinTitulo')")


def build_loaded_rows_cte(
    start_expr: str,
    metric_aggs: str = slot_metric_aggs(),
    coordinate_exprs: str = _COORDINATES_OR_ZERO,
) -> str:
    """Build the ``loaded`` CTE, which holds the typed, valid rows for a sync starting at ``start_expr``."""
    return f"""{SLOTTED_CTE}, {RESUME_POINTS_CTE}, labels AS (
        SELECT session_id, sensor_id, regexp_replace({_TITLE_EXPR}, ' ', '_') AS session_name, {coordinate_exprs},
            {start_expr} AS from_ms, end_ms
        FROM resumed WHERE from_ms < {NOW_MS} AND from_ms < end_ms
    ), loaded AS (
        SELECT sensor_id, session_name, epoch_ms(time_ms) AS measured_at, {round_to_decimal("latitude", _LATITUDE)} AS latitude,
            {round_to_decimal("longitude", _LONGITUDE)} AS longitude, {ROUNDED_METRICS}
        FROM (
            SELECT sensor_id, session_name, latitude, longitude, time_ms, {metric_aggs}
            FROM slotted JOIN labels USING (session_id) WHERE time_ms BETWEEN from_ms AND end_ms GROUP BY ALL
        ) WHERE {METRICS_IN_RANGE} AND NOT {overflows("latitude", _LATITUDE)} AND NOT {overflows("longitude", _LONGITUDE)}
    )"""


ENRICH_MEASUREMENTS = f"""
WITH {SLOTTED_CTE}
SELECT session_id, slot, seq, sensor_id, regexp_replace({_TITLE_EXPR}, ' ', '_') AS session_name, {_COORDINATES_OR_ZERO},
    {NAMED_METRIC_EXPR} AS named_metric, epoch_ms(time_ms) AS measured_at, val
FROM slotted JOIN session_streams USING (session_id, slot) JOIN sessions USING (session_id)
"""

PIVOT_STREAMS = f"""
WITH {SLOTTED_CTE}
SELECT session_id, epoch_ms(time_ms) AS measured_at, {_SLOT_VALUES}, CAST(count(DISTINCT slot) AS INT) AS filled_slots
FROM slotted GROUP BY ALL
"""

PIVOT_BY_STREAM_NAME = f"""
WITH {SLOTTED_CTE}, named AS (
    SELECT session_id, {NAMED_METRIC_EXPR} AS metric, min(slot) AS slot FROM session_streams GROUP BY ALL
)
SELECT session_id, epoch_ms(time_ms) AS measured_at, {each("arg_max(val, seq) FILTER (metric = '@') AS @")}
FROM slotted JOIN named USING (session_id, slot) WHERE metric IS NOT NULL GROUP BY ALL
"""

_NEAREST_VALUE_TEMPLATE = "first(o.val ORDER BY abs(o.time_ms - p.time_ms), o.time_ms) FILTER (o.slot = @) AS slot_@"

ALIGN_STREAMS_NEAREST = f"""
WITH {SLOTTED_CTE}, winners AS (SELECT session_id, slot, time_ms, arg_max(val, seq) AS val FROM slotted GROUP BY ALL)
SELECT p.session_id, epoch_ms(p.time_ms) AS measured_at, {each(_NEAREST_VALUE_TEMPLATE, "1, 2, 3, 4, 5")}
FROM winners p JOIN winners o ON o.session_id = p.session_id AND abs(o.time_ms - p.time_ms) <= 30000
WHERE p.slot = 1 GROUP BY ALL
"""

VALIDATE_STATION_ROWS = f"""
WITH {SLOTTED_CTE}
SELECT session_id, epoch_ms(time_ms) AS measured_at, concat_ws(',',
    CASE WHEN {overflows("latitude", _LATITUDE)} THEN 'latitude' END,
    CASE WHEN {overflows("longitude", _LONGITUDE)} THEN 'longitude' END,
    {each(f"CASE WHEN {overflows('@')} THEN '@' END")}) AS bad_columns
FROM (SELECT session_id, time_ms, {slot_metric_aggs()} FROM slotted GROUP BY ALL)
JOIN (SELECT session_id, {_COORDINATES_OR_ZERO} FROM sessions) USING (session_id)
WHERE bad_columns <> ''
"""

SYNC_STATIONS = f"""
WITH {build_loaded_rows_cte("start_ms")}, {STORED_CTE}
SELECT * FROM stored ANTI JOIN loaded USING (sensor_id, measured_at)
UNION ALL BY NAME
SELECT loaded.*, id, created_at FROM loaded JOIN stored USING (sensor_id, measured_at)
UNION ALL BY NAME
SELECT loaded.*, coalesce(max_id, 0) + row_number() OVER (PARTITION BY sensor_id ORDER BY measured_at) AS id,
    epoch_ms({NOW_MS}) AS created_at
FROM loaded ANTI JOIN stored USING (sensor_id, measured_at) LEFT JOIN marks USING (sensor_id)
"""

SYNC_STATIONS_LEGACY = f"""
WITH {build_loaded_rows_cte("coalesce(mark_ms + 60000, session_start_ms)", slot_metric_aggs(METRIC_LIST), _COORDINATES_OR_NULL)}
SELECT * FROM loaded
"""

RUN_INGEST_SERVICE = f"""
WITH {build_loaded_rows_cte("start_ms")}, {STORED_CTE}, touched AS (
    SELECT 'readings' AS target_table, r.node_key IS NOT NULL AS was_stored, n.node_key IS NOT NULL AS is_written
    FROM readings r FULL JOIN (FROM ({PREVIEW_NODES}) WHERE has_date) n USING (node_key)
    UNION ALL
    SELECT 'station_readings', stored.sensor_id IS NOT NULL, loaded.sensor_id IS NOT NULL
    FROM stored FULL JOIN loaded USING (sensor_id, measured_at)
)
SELECT target_table, count(*) FILTER (was_stored) AS rows_before, count(*) FILTER (NOT was_stored) AS rows_inserted,
    count(*) FILTER (was_stored AND is_written) AS rows_overwritten, count(was_stored) AS rows_after
FROM unnest(['readings', 'station_readings']) AS targets(target_table) LEFT JOIN touched USING (target_table)
GROUP BY ALL
"""

LOAD_LANDED_RESPONSES = f"""
WITH {RESPONSE_POINTS_CTE}, {STORED_CTE}, points AS (
    SELECT sensor_id, slot, time_ms, val, (response_id, point_pos) AS seq
    FROM answered SEMI JOIN sensors USING (sensor_id) SEMI JOIN sessions USING (session_id)
    JOIN session_streams USING (session_id, stream_id)
    WHERE stream_id <> 0 AND time_ms <> 0 AND val IS NOT NULL
), loaded AS (
    SELECT sensor_id, epoch_ms(time_ms) AS measured_at, {ROUNDED_METRICS}
    FROM (SELECT sensor_id, time_ms, {slot_metric_aggs()} FROM points GROUP BY ALL) WHERE {METRICS_IN_RANGE}
)
SELECT loaded.*, if(id IS NULL, 'inserted', 'updated') AS outcome
FROM loaded LEFT JOIN stored USING (sensor_id, measured_at)
"""

RECOVER_LATE_POINTS = f"""
WITH {SLOTTED_CTE}, {SESSIONS_CTE}, {WATERMARKS_CTE}, {STORED_CTE}, candidates AS (
    SELECT sensor_id, epoch_ms(time_ms) AS measured_at, {ROUNDED_METRICS} FROM (
        SELECT sensor_id, time_ms, {slot_metric_aggs()}
        FROM slotted JOIN chosen USING (session_id) JOIN marks USING (sensor_id)
        WHERE coalesce(layout, 'current') = 'current' AND time_ms BETWEEN session_start_ms AND mark_ms GROUP BY ALL
    ) WHERE {METRICS_IN_RANGE}
)
SELECT sensor_id, measured_at, {each("coalesce(t.@, c.@) AS @")}, if(id IS NULL, 'inserted', 'filled') AS outcome
FROM candidates c LEFT JOIN stored t USING (sensor_id, measured_at)
WHERE id IS NULL OR {each("t.@ IS NULL AND c.@ IS NOT NULL", separator=" OR ")}
"""

RELOAD_ALL_SESSIONS = f"""
WITH {SLOTTED_CTE}, {SESSIONS_CTE}, points AS (
    SELECT *, epoch_ms(time_ms) AS measured_at FROM slotted JOIN owned USING (session_id)
    QUALIFY list_pos = max(list_pos) OVER (PARTITION BY sensor_id, time_ms)
)
SELECT sensor_id, measured_at, session_id, {slot_metric_aggs(METRIC_LIST)}
FROM points WHERE layout = 'legacy' GROUP BY ALL
UNION ALL
SELECT sensor_id, measured_at, session_id, {slot_metric_aggs("humidity, temperature, pm25, pm10, pm1")}
FROM points WHERE layout = 'humidity_first' GROUP BY ALL
UNION ALL
SELECT sensor_id, measured_at, session_id, {slot_metric_aggs()}
FROM points WHERE coalesce(layout, '') NOT IN ('legacy', 'humidity_first') GROUP BY ALL
"""
