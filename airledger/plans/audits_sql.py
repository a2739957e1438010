"""DuckDB SQL equivalents of the data quality audits."""

from airledger.plans.shared_sql import (
    CELLS_CTE,
    WATERMARKS_CTE,
    SESSIONS_CTE,
    SLOTTED_CTE,
    STORED_CTE,
    VALID_CTE,
    each,
    round_to_decimal,
    slot_metric_aggs,
)

NAMED_METRIC_EXPR = """CASE upper(trim(regexp_extract(sensor_name, '[^-]*$'), ' '))
    WHEN 'PM1' THEN 'pm1' WHEN 'PM2.5' THEN 'pm25' WHEN 'PM10' THEN 'pm10'
    WHEN 'F' THEN 'temperature' WHEN 'RH' THEN 'humidity' END"""

METRIC_PROFILE = f"""
WITH {CELLS_CTE}
SELECT station, metric, count(val) AS value_count, min(val) AS min_val, max(val) AS max_val, avg(val) AS mean_val
FROM (SELECT sensor_id, station, unnest([{each("'@'")}]) AS metric FROM sensors)
LEFT JOIN (FROM cells WHERE val > 0) USING (sensor_id, metric)
GROUP BY ALL
"""

CLIPPED_METRIC_PROFILE = f"""
WITH RECURSIVE {CELLS_CTE}, kept AS (
    SELECT sensor_id, metric, val, CAST(val * 100 AS HUGEINT) AS cents, 0 AS pass FROM cells WHERE val > 0
    UNION ALL
    SELECT sensor_id, metric, val, cents, pass + 1 FROM (
        SELECT *, count(*) OVER w AS n, sum(cents) OVER w AS total, sum(cents * cents) OVER w AS squares
        FROM kept WHERE pass < 10 WINDOW w AS (PARTITION BY sensor_id, metric)
    ) WHERE (n * cents - total) * (n * cents - total) <= 9 * (n * squares - total * total)
), passes AS (
    SELECT sensor_id, metric, pass, count(*) AS n, min(val) AS low, max(val) AS high, avg(val) AS mean
    FROM kept GROUP BY ALL
)
SELECT sensor_id, metric, max(n) AS value_count, min(n) AS kept_count,
    CAST(count(DISTINCT n) - 1 AS INT) AS round_count,
    max(low) AS min_val, min(high) AS max_val, arg_max(mean, pass) AS mean_val
FROM passes GROUP BY ALL
"""

STATION_ROW_COUNTS = f"""
WITH {STORED_CTE}
SELECT station, count(id) AS row_count, min(measured_at) AS first_at, max(measured_at) AS last_at
FROM sensors LEFT JOIN stored USING (sensor_id) GROUP BY ALL
"""

LATEST_READINGS = f"""
WITH {STORED_CTE}
SELECT station, CAST(row_number() OVER (PARTITION BY station ORDER BY measured_at DESC) AS INT) AS recency,
    measured_at, temperature AS temperature_f, humidity AS humidity_pct,
    pm1 AS pm1_ugm3, pm25 AS pm25_ugm3, pm10 AS pm10_ugm3
FROM sensors JOIN stored USING (sensor_id) QUALIFY recency <= 10
"""

DAILY_STATION_HEALTH = f"""
WITH {STORED_CTE}, dated AS (
    SELECT *, CAST(measured_at AS DATE) AS utc_day FROM stored JOIN sensors USING (sensor_id)
), days AS (
    SELECT station, CAST(unnest(generate_series(min(utc_day), max(utc_day), INTERVAL 1 DAY)) AS DATE) AS utc_day
    FROM dated GROUP BY station
)
SELECT station, utc_day, count(id) AS row_count, CAST(count(DISTINCT hour(measured_at)) AS INT) AS hours_covered,
    count(id) FILTER ({each("@ IS NULL", separator=" OR ")}) AS incomplete_count,
    count(id) FILTER (pm1 > pm25 OR pm25 > pm10 OR pm1 < 0 OR pm25 < 0 OR pm10 < 0
        OR humidity < 0 OR humidity > 100) AS implausible_count,
    count(id) FILTER (coalesce(latitude, 0) = 0 OR coalesce(longitude, 0) = 0) AS unlocated_count
FROM days LEFT JOIN dated USING (station, utc_day) GROUP BY ALL
"""

LAYOUT_AUDIT = f"""
SELECT * FROM (
    SELECT session_id, slot, station, {NAMED_METRIC_EXPR} AS named_metric,
        ['pm10', 'pm25', 'humidity', 'temperature', 'pm1'][slot] AS loaded_as,
        CASE layout
            WHEN 'legacy' THEN ['pm1', 'temperature', 'pm25', 'pm10', 'humidity'][slot]
            WHEN 'humidity_first' THEN ['humidity', 'temperature', 'pm25', 'pm10', 'pm1'][slot]
            ELSE loaded_as
        END AS noted_as
    FROM sensors JOIN sessions USING (sensor_id) JOIN session_streams USING (session_id) WHERE slot <= 5
) WHERE named_metric <> loaded_as OR named_metric <> noted_as
"""

POINT_QUALITY_REPORT = """
WITH fetches AS (
    SELECT seq, sensor_id, stream_id, time_ms, val, count(*) AS copies FROM measurements GROUP BY ALL
), classed AS (
    SELECT *, arg_max(val, seq) OVER w AS kept_val, CASE
        WHEN coalesce(time_ms, 0) = 0 THEN 'untimed'
        WHEN val IS NULL THEN 'valueless'
        WHEN seq < max(seq) FILTER (val IS NOT NULL) OVER w THEN 'superseded'
        ELSE 'kept'
    END AS class
    FROM fetches WINDOW w AS (PARTITION BY sensor_id, stream_id, time_ms)
)
SELECT sensor_id, CAST(sum(copies) AS BIGINT) AS row_count, CAST(sum(copies - 1) AS BIGINT) AS repeated_count,
    count(*) FILTER (class = 'untimed') AS untimed_count,
    count(*) FILTER (class = 'valueless') AS valueless_count,
    count(*) FILTER (class = 'superseded') AS superseded_count,
    count(*) FILTER (class = 'kept') AS kept_count,
    count(*) FILTER (class = 'superseded' AND val <> kept_val) AS revised_count,
    count(*) FILTER (class = 'kept' AND val = 0) AS zero_count
FROM classed GROUP BY ALL
"""

CLASSIFY_REPLAYED_AND_LATE = f"""
WITH {VALID_CTE}, {WATERMARKS_CTE}, classed AS (
    SELECT sensor_id, mark_ms, CASE
        WHEN id IS NOT NULL THEN 'replayed'
        WHEN time_ms < mark_ms THEN 'late'
        WHEN time_ms < mark_ms + 60000 THEN 'skipped'
        ELSE 'new'
    END AS class
    FROM (SELECT DISTINCT sensor_id, time_ms FROM valid)
    LEFT JOIN (SELECT sensor_id, epoch_ms(measured_at) AS time_ms, id FROM station_readings) USING (sensor_id, time_ms)
    LEFT JOIN marks USING (sensor_id)
)
SELECT sensor_id, epoch_ms(mark_ms) AS mark_at,
    {each("count(*) FILTER (class = '@') AS @_count", "replayed, late, skipped, new")}
FROM classed GROUP BY ALL
"""

EXPLAIN_UNLOADED_POINTS = f"""
WITH {VALID_CTE}, {SESSIONS_CTE}, homes AS (
    SELECT DISTINCT ON (stream_id) stream_id, session_id, slot FROM session_streams
    WHERE stream_id <> 0 ORDER BY stream_id, session_id, slot
)
SELECT p.sensor_id, CASE
        WHEN r.sensor_id IS NULL THEN 'unregistered'
        WHEN s.session_id IS NULL THEN 'unknown_stream'
        WHEN s.username IS DISTINCT FROM r.owner_name THEN 'not_owned'
        WHEN NOT s.this_year THEN 'other_year'
        WHEN c.list_pos < s.list_pos THEN 'later_session'
        WHEN time_ms < s.session_start_ms OR time_ms > s.end_ms THEN 'outside_session'
        WHEN slot > 5 THEN 'extra_slot'
        ELSE 'eligible'
    END AS verdict, count(DISTINCT seq) AS point_count
FROM valid p
LEFT JOIN homes h USING (stream_id)
LEFT JOIN sensors r ON r.sensor_id = p.sensor_id
LEFT JOIN bounded s ON s.session_id = h.session_id AND s.sensor_id = p.sensor_id
LEFT JOIN chosen c ON c.sensor_id = p.sensor_id
GROUP BY ALL
"""

_METRICS_MATCH = each(
    f"(s.@ IS NULL AND t.@ IS NULL OR coalesce({round_to_decimal('s.@')} = t.@, false))",
    separator=" AND ",
)

RECONCILE_SOURCE_WITH_TABLE = f"""
WITH {SLOTTED_CTE}, {SESSIONS_CTE}, {STORED_CTE}, source AS (
    SELECT sensor_id, epoch_ms(time_ms) AS measured_at, time_ms, {slot_metric_aggs()}
    FROM slotted JOIN chosen USING (session_id) GROUP BY sensor_id, time_ms
)
SELECT sensor_id, CAST(measured_at AS DATE) AS utc_day,
    count(*) FILTER (time_ms IS NOT NULL AND id IS NOT NULL AND {_METRICS_MATCH}) AS equal_count,
    count(*) FILTER (time_ms IS NOT NULL AND id IS NOT NULL AND NOT ({_METRICS_MATCH})) AS differing_count,
    count(*) FILTER (id IS NULL) AS source_only,
    count(*) FILTER (time_ms IS NULL) AS table_only
FROM source s FULL JOIN (FROM stored SEMI JOIN chosen USING (sensor_id)) t USING (sensor_id, measured_at)
GROUP BY ALL
"""
