"""DuckDB SQL queries for station table maintenance and data repairs."""

from airledger.plans.shared_sql import (
    METRICS_IN_RANGE,
    ROUNDED_METRICS,
    STORED_CTE,
    VALID_CTE,
    each,
)
from airledger.plans.stations_sql import (
    NAMED_METRIC_EXPR,
    SYNC_STATIONS,
    build_loaded_rows_cte,
)

_COUNT_AND_TIME_RANGE_AGGS = "count(measured_at) AS row_count, min(measured_at) AS first_at, max(measured_at) AS last_at"
_IS_HUMIDITY_FIRST = (
    "sensor_id IN (SELECT sensor_id FROM sensors WHERE layout = 'humidity_first')"
)
_COLUMNS = (
    "sensor_id, id, session_name, measured_at, latitude, longitude, "
    + each("@")
    + ", created_at"
)

CREATE_STATION_TABLES = f"""
SELECT CAST(unnest(range(1, 13)) AS INT) AS ordinal, unnest([{each("'@'", _COLUMNS)}]) AS column_name,
    unnest(['string', 'bigint', 'string', 'timestamp', 'decimal(10,8)', 'decimal(11,8)',
        {each("'decimal(8,2)'")}, 'timestamp']) AS data_type,
    unnest(range(1, 13)) <= 4 AS is_required, unnest([{each("count(@)", _COLUMNS)}]) AS filled_count
FROM station_readings
"""

PUBLISH_STATION_VIEWS = f"""
WITH {STORED_CTE} SELECT station, stored.* EXCLUDE (sensor_id) FROM stored JOIN sensors USING (sensor_id)
"""

TRUNCATE_STATIONS = """
SELECT station, count(id) AS rows_before, CAST(0 AS BIGINT) AS rows_after, CAST(1 AS BIGINT) AS next_id
FROM sensors LEFT JOIN station_readings USING (sensor_id) GROUP BY station
"""

REBUILD_STATIONS = f"""
WITH {build_loaded_rows_cte("session_start_ms")}
SELECT station, row_count, nullif(row_count, 0) AS max_id, first_at, last_at
FROM (SELECT station, {_COUNT_AND_TIME_RANGE_AGGS} FROM sensors LEFT JOIN loaded USING (sensor_id) GROUP BY ALL)
"""

EXPORT_STATION_FOLDERS = f"""
WITH {STORED_CTE}
SELECT station, {_COUNT_AND_TIME_RANGE_AGGS}, {each("count(@)", separator=" + ")} AS value_count,
    CAST(sum(list_sum([{each("@")}])) AS DECIMAL(20,2)) AS value_sum
FROM stored JOIN sensors USING (sensor_id) GROUP BY ALL
"""

LOAD_STATION_DATABASE = f"""
WITH {STORED_CTE}
SELECT station, {_COUNT_AND_TIME_RANGE_AGGS}, {each("CAST(sum(@) AS DECIMAL(18,2)) AS @_sum")}
FROM stored JOIN sensors USING (sensor_id) GROUP BY ALL
"""

RELABEL_METRICS = f"""
WITH {STORED_CTE}
SELECT sensor_id, id, session_name, measured_at, latitude, longitude, pm1 AS pm10_real, temperature AS pm25_real,
    pm25 AS humidity_real, pm10 AS temperature_real, humidity AS pm1_real, created_at
FROM stored
"""


def _build_repair_query(replacements: str) -> str:
    return f"""
    WITH {STORED_CTE}
    SELECT * FROM stored WHERE NOT {_IS_HUMIDITY_FIRST}
    UNION ALL
    SELECT * REPLACE ({replacements}) FROM stored WHERE {_IS_HUMIDITY_FIRST}
    """


ROTATE_COLUMNS = _build_repair_query(
    "pm1 AS humidity, temperature AS pm1, humidity AS temperature"
)

SWAP_VALUES = _build_repair_query("temperature AS pm1, pm1 AS temperature")

REPAIR_AND_VERIFY = """
WITH cells AS (
    SELECT station, unnest(['before', 'before', 'before', 'after', 'after', 'after']) AS phase,
        unnest(['temperature', 'humidity', 'pm1', 'temperature', 'humidity', 'pm1']) AS metric,
        unnest([temperature, humidity, pm1, temperature, pm1, humidity]) AS cell
    FROM sensors LEFT JOIN station_readings USING (sensor_id) WHERE layout = 'humidity_first'
)
SELECT station, phase, metric, count(val) AS value_count, min(val) AS min_val, max(val) AS max_val, avg(val) AS mean_val
FROM (SELECT *, CASE WHEN cell > 0 THEN cell END AS val FROM cells) GROUP BY ALL
"""

REPAIR_DEFAULT_COORDINATES = f"""
WITH {STORED_CTE}, located AS (
    SELECT sensor_id, session_name, measured_at, latitude, longitude FROM stored WHERE latitude <> 0 AND longitude <> 0
)
SELECT r.sensor_id, r.measured_at, coalesce(a.latitude, b.latitude) AS latitude,
    coalesce(a.longitude, b.longitude) AS longitude, coalesce(a.measured_at, b.measured_at) AS taken_from
FROM stored r
ASOF LEFT JOIN located a
    ON a.sensor_id = r.sensor_id AND a.session_name = r.session_name AND a.measured_at < r.measured_at
ASOF LEFT JOIN located b
    ON b.sensor_id = r.sensor_id AND b.session_name = r.session_name AND b.measured_at > r.measured_at
WHERE coalesce(r.latitude, 0) = 0 AND coalesce(r.longitude, 0) = 0 AND taken_from IS NOT NULL
"""

UPDATE_FROM_SNAPSHOT = f"""
WITH {STORED_CTE}, {VALID_CTE}, sent AS (
    SELECT sensor_id, time_ms, {each("nullif(arg_max(val, seq) FILTER (metric = '@'), 0) AS @")}
    FROM valid JOIN (SELECT stream_id, {NAMED_METRIC_EXPR} AS metric FROM session_streams) USING (stream_id)
    WHERE stream_id <> 0 GROUP BY ALL HAVING count(DISTINCT metric) = 5
), snapshot AS (
    SELECT sensor_id, time_ms, {ROUNDED_METRICS} FROM sent WHERE {METRICS_IN_RANGE}
)
SELECT r.* REPLACE ({each("if(s.time_ms IS NULL, r.@, s.@) AS @")})
FROM stored r LEFT JOIN snapshot s ON s.sensor_id = r.sensor_id AND s.time_ms = epoch_ms(r.measured_at)
"""

RECLAIM_STATION_STORAGE = f"""
WITH swapped AS ({SWAP_VALUES})
SELECT sensor_id, count(*) AS live_rows, count(*) AS stored_rows,
    {each("CAST(sum(@) AS DECIMAL(18,2)) AS @_sum", "pm1, temperature")}
FROM ({SYNC_STATIONS.replace("FROM station_readings", "FROM swapped")}) GROUP BY ALL
"""
