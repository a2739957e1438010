"""DuckDB SQL queries that compute the final output of the streaming jobs."""

from airledger.plans.archives_sql import SLOT_LISTS_CTE, TIME_TEXT_EXPR
from airledger.plans.shared_sql import (
    METRICS_IN_RANGE,
    NOW_MS,
    RESPONSES_CTE,
    ROUNDED_METRICS,
    SESSIONS_CTE,
    SLOTTED_CTE,
    VALID_CTE,
    slot_metric_aggs,
    to_utc,
)

STREAM_STATION_ROWS = f"""
WITH {SLOTTED_CTE}, {SESSIONS_CTE}
SELECT sensor_id, epoch_ms(time_ms) AS measured_at, {ROUNDED_METRICS}
FROM (SELECT sensor_id, time_ms, {slot_metric_aggs()} FROM slotted JOIN chosen USING (session_id) GROUP BY ALL)
WHERE {METRICS_IN_RANGE}
"""

STREAM_HOURLY_STATS = f"""
WITH {VALID_CTE}
SELECT stream_id, epoch_ms(time_ms // 3600000 * 3600000) AS hour_start, count(*) AS point_count,
    min(val) AS min_val, max(val) AS max_val, avg(val) AS mean_val
FROM (SELECT stream_id, time_ms, arg_max(val, seq) AS val FROM valid GROUP BY ALL) GROUP BY ALL
"""

STREAM_FIRST_SEEN_POINTS = f"""
WITH {VALID_CTE}
SELECT DISTINCT ON (stream_id, time_ms) stream_id, epoch_ms(time_ms) AS measured_at, seq, sensor_id, val
FROM valid WHERE abs(time_ms * 1000 - epoch_us(fetched_at)) <= 86400000000 ORDER BY stream_id, time_ms, seq
"""

STREAM_ACTIVITY_PERIODS = f"""
WITH {VALID_CTE}, steps AS (
    SELECT *, time_ms - lag(time_ms) OVER (PARTITION BY sensor_id ORDER BY time_ms) AS step
    FROM (SELECT DISTINCT sensor_id, time_ms FROM valid)
)
SELECT sensor_id, epoch_ms(min(time_ms)) AS period_start, epoch_ms(max(time_ms)) AS period_end,
    count(*) AS instant_count
FROM (SELECT *, count(*) FILTER (step > 7200000) OVER (PARTITION BY sensor_id ORDER BY time_ms) AS period FROM steps)
GROUP BY sensor_id, period
"""

STREAM_SENSOR_STATUS = f"""
WITH {VALID_CTE}
SELECT station, epoch_ms(max(time_ms)) AS last_at, {to_utc("max(fetched_at)")} AS last_fetched_at,
    CASE WHEN max(time_ms) IS NULL THEN 'never' WHEN max(time_ms) < {NOW_MS} - 7200000 THEN 'silent' ELSE 'live' END
        AS liveness
FROM sensors LEFT JOIN (FROM valid WHERE time_ms * 1000 <= epoch_us(fetched_at)) USING (sensor_id) GROUP BY station
"""

STREAM_DOWNLOAD_PROGRESS = f"""
WITH {RESPONSES_CTE}, {SESSIONS_CTE}, requests AS (
    SELECT session_id, stream_id, start_ms, end_ms, bool_or(reason IS NULL) AS is_good,
        bool_or(reason IS NULL AND json_array_length(document) > 0) AS has_points
    FROM responses WHERE endpoint = 'measurements'
        AND session_id IS NOT NULL AND stream_id IS NOT NULL AND start_ms IS NOT NULL AND end_ms IS NOT NULL
    GROUP BY ALL
), progress AS (
    SELECT session_id, count(DISTINCT (start_ms, end_ms)) AS window_count,
        window_count - count(DISTINCT (start_ms, end_ms)) FILTER (has_points) AS empty_count,
        max(end_ms) AS next_start_ms, min(start_ms) FILTER (NOT is_good) AS retry_from_ms
    FROM requests GROUP BY session_id
)
SELECT progress.*, next_start_ms < end_ms AS has_more FROM progress LEFT JOIN bounded USING (session_id)
"""

STREAM_ARCHIVE_APPEND = f"""
WITH {SLOTTED_CTE}, winners AS (
    SELECT session_id, {TIME_TEXT_EXPR} AS time_text, fetched_at, slot, arg_max(val, seq) AS val
    FROM slotted SEMI JOIN sessions USING (session_id) GROUP BY session_id, time_text, fetched_at, slot
    QUALIFY fetched_at = min(fetched_at) OVER (PARTITION BY session_id, time_text)
), {SLOT_LISTS_CTE}
SELECT session_id, row_number() OVER (PARTITION BY session_id ORDER BY fetched_at, time_text) AS object_id,
    time_text, vals
FROM slot_lists JOIN (SELECT DISTINCT session_id, time_text, fetched_at FROM winners) USING (session_id, time_text)
"""
