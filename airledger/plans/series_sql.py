"""DuckDB SQL queries for the time-series and neighbouring-sensor reports."""

from airledger.plans.shared_sql import CELLS_CTE, STORED_CTE, each, parse_iso_timestamp

REPORTING_GAPS = f"""
WITH {STORED_CTE}, steps AS (
    SELECT sensor_id, lag(measured_at) OVER (PARTITION BY sensor_id ORDER BY measured_at) AS gap_start,
        measured_at AS gap_end, epoch_ms(gap_end) - epoch_ms(gap_start) AS gap_ms
    FROM stored QUALIFY gap_start IS NOT NULL
), pace AS (
    SELECT sensor_id, list(gap_ms ORDER BY gap_ms)[(count(*) + 1) // 2] AS usual_ms FROM steps GROUP BY sensor_id
)
SELECT * FROM steps JOIN pace USING (sensor_id) WHERE gap_ms > 60000 AND gap_ms > 3 * usual_ms
"""

STUCK_RUNS = f"""
WITH {CELLS_CTE}, islands AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id, metric ORDER BY measured_at)
        - row_number() OVER (PARTITION BY sensor_id, metric, val ORDER BY measured_at) AS island
    FROM cells
)
SELECT sensor_id, metric, min(measured_at) AS run_start, max(measured_at) AS run_end, count(*) AS value_count, val
FROM islands GROUP BY sensor_id, metric, val, island HAVING count(*) >= 10
"""

SPIKE_READINGS = f"""
WITH {STORED_CTE}, framed AS (
    SELECT sensor_id, measured_at, pm25,
        list(pm25) OVER (PARTITION BY sensor_id ORDER BY measured_at ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) AS around
    FROM stored WHERE pm25 IS NOT NULL
), centred AS (
    SELECT *, list_sort(around)[6] AS local_median FROM framed WHERE len(around) = 11
)
SELECT sensor_id, measured_at, pm25, local_median, list_sort([abs(v - local_median) FOR v IN around])[6] AS local_mad
FROM centred WHERE abs(pm25 - local_median) > 5 * greatest(local_mad, 1)
"""

RESAMPLE_STATION_SERIES = f"""
WITH {CELLS_CTE}, timed AS (
    SELECT sensor_id, metric, epoch_ms(measured_at) AS ms, CAST(val AS DOUBLE) AS val FROM cells
), grid AS (
    SELECT DISTINCT sensor_id, metric, (ms // 600000 + unnest(range(13))) * 600000 AS ms FROM timed
)
SELECT g.sensor_id, g.metric, epoch_ms(g.ms) AS grid_at,
    if(a.ms = g.ms, a.val, a.val + (b.val - a.val) * (g.ms - a.ms) / (b.ms - a.ms)) AS val,
    a.ms <> g.ms AS interpolated
FROM grid g
ASOF JOIN timed a ON a.sensor_id = g.sensor_id AND a.metric = g.metric AND a.ms <= g.ms
ASOF JOIN timed b ON b.sensor_id = g.sensor_id AND b.metric = g.metric AND b.ms >= g.ms
WHERE b.ms - a.ms <= 7200000
"""

ROLLING_PM25_MEAN = f"""
WITH {STORED_CTE}
SELECT sensor_id, measured_at, count(val) OVER w AS value_count, avg(val) OVER w AS mean_24h, max(val) OVER w AS max_24h
FROM (SELECT *, CASE WHEN pm25 > 0 THEN pm25 END AS val FROM stored)
WINDOW w AS (PARTITION BY sensor_id ORDER BY epoch_ms(measured_at) RANGE BETWEEN 86399999 PRECEDING AND CURRENT ROW)
"""

STATION_ROLLUPS = f"""
WITH {CELLS_CTE}
SELECT grain, CAST(date_trunc(grain, measured_at) AS TIMESTAMP) AS period_start, is_fleet,
    if(is_fleet, '', cells.sensor_id) AS sensor_id, metric,
    count(*) AS value_count, min(val) AS min_val, max(val) AS max_val, avg(val) AS mean_val
FROM cells, unnest(['hour', 'day']) AS grains(grain), unnest([true, false]) AS scopes(is_fleet)
WHERE val > 0 GROUP BY ALL
"""

UNIFIED_READINGS = f"""
WITH {STORED_CTE}
SELECT 'node' AS origin, node_key AS row_key, CAST(NULL AS VARCHAR) AS sensor_id,
    CASE WHEN regexp_full_match(observed_at, '[0-9]{{13}}') THEN epoch_ms(TRY_CAST(observed_at AS BIGINT))
        ELSE {parse_iso_timestamp("observed_at")} END AS measured_at,
    temperature AS temperature_c, humidity, CAST(NULL AS DOUBLE) AS pm1, pm25, pm10, co, no2
FROM readings
UNION ALL
SELECT 'station', sensor_id || '/' || epoch_ms(measured_at), sensor_id, measured_at, (temperature - 32) / 1.8,
    {each("CAST(@ AS DOUBLE)", "humidity, pm1, pm25, pm10")}, NULL, NULL
FROM stored
"""

_NEIGHBOURS_CTE = """positions AS (
    SELECT sensor_id, radians(arg_max(latitude, measured_at)) AS lat, radians(arg_max(longitude, measured_at)) AS lon
    FROM station_readings
    WHERE latitude <> 0 AND longitude <> 0 AND abs(latitude) <= 90 AND abs(longitude) <= 180 GROUP BY ALL
), neighbours AS (
    SELECT a.sensor_id AS sensor_a, b.sensor_id AS sensor_b, 2 * 6371000 * asin(sqrt(least(1,
        pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) AS distance_m
    FROM positions a JOIN positions b ON b.lat BETWEEN a.lat - 0.001 AND a.lat + 0.001 WHERE distance_m <= 1000
)"""

NEIGHBOUR_AGREEMENT = f"""
WITH {_NEIGHBOURS_CTE}, hourly AS (
    SELECT sensor_id, epoch_ms(measured_at) // 3600000 AS hour, avg(pm25) AS val
    FROM station_readings WHERE pm25 > 0 GROUP BY ALL
)
SELECT sensor_a, sensor_b, distance_m, count(*) AS shared_hours, avg(a.val) AS mean_a, avg(b.val) AS mean_b,
    sqrt(avg(pow(a.val - b.val, 2))) AS rms_difference
FROM neighbours JOIN hourly a ON a.sensor_id = sensor_a JOIN hourly b ON b.sensor_id = sensor_b AND b.hour = a.hour
WHERE sensor_a < sensor_b GROUP BY ALL HAVING count(*) >= 24
"""

SITE_CLUSTERS = f"""
WITH RECURSIVE {_NEIGHBOURS_CTE}, reached AS (
    SELECT sensor_id, sensor_id AS origin FROM positions
    UNION
    SELECT sensor_b, origin FROM reached JOIN neighbours ON sensor_a = sensor_id WHERE origin < sensor_b
)
SELECT sensor_id, site_id, count(*) OVER (PARTITION BY site_id) AS site_size, neighbour_count
FROM (SELECT sensor_id, min(origin) AS site_id FROM reached GROUP BY ALL)
JOIN (SELECT sensor_a AS sensor_id, count(*) - 1 AS neighbour_count FROM neighbours GROUP BY ALL) USING (sensor_id)
"""
