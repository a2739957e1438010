"""Explicit schemas for the input tables. Schema inference is never used."""

METRICS = ("pm1", "temperature", "pm25", "pm10", "humidity")

METRIC_TYPE = "decimal(8,2)"
COORDINATE_TYPES = {"latitude": "decimal(10,8)", "longitude": "decimal(11,8)"}
NUMERIC_TYPES = {**COORDINATE_TYPES, **dict.fromkeys(METRICS, METRIC_TYPE)}
NUMERIC_COLUMNS = ", ".join(
    f"{name} {data_type}" for name, data_type in NUMERIC_TYPES.items()
)

# Metrics in slots 0 to 5 of a node payload. Slot 6 holds the date.
NODE_METRICS = ("temperature", "humidity", "pm25", "pm10", "co", "no2")


def columns_ddl(names, data_type: str) -> str:
    """Build a DDL string for columns that share a data type."""
    return ", ".join(f"{name} {data_type}" for name in names)


SENSORS = "sensor_id string, station string, owner_name string, layout string"

SESSIONS = """
    session_id bigint, sensor_id string, list_pos int, title string, start_datetime string,
    end_datetime string, session_type string, username string, latitude string, longitude string
"""

SESSION_STREAMS = """
    session_id bigint, slot int, stream_id bigint, sensor_name string, measurement_type string,
    sensor_unit string,
    points array<struct<time_ms: bigint, val: double, latitude: double, longitude: double>>
"""

MEASUREMENTS = """
    seq bigint, sensor_id string, stream_id bigint, time_ms bigint, val double, fetched_at timestamp
"""

API_RESPONSES = """
    response_id bigint, endpoint string, sensor_id string, session_id bigint, stream_id bigint,
    start_ms bigint, end_ms bigint, fetched_at timestamp, http_status int, body string
"""

DOWNLOAD_PROGRESS = "session_id bigint, sensor_id string, next_start_ms bigint"

STATION_READINGS = f"""
    sensor_id string, id bigint, session_name string, measured_at timestamp,
    {NUMERIC_COLUMNS}, created_at timestamp
"""

ARCHIVE_LINES = "file_name string, line_no bigint, line string"

NODES = "node_key string, payload string"

NODE_EXPORTS = "export_id bigint, exported_at timestamp, body string"

READINGS = f"node_key string, observed_at string, {columns_ddl(NODE_METRICS, 'double')}"

SYNC_CURSOR = "id bigint, last_key string"

INPUT_TABLES = {
    "sensors": SENSORS,
    "sessions": SESSIONS,
    "session_streams": SESSION_STREAMS,
    "measurements": MEASUREMENTS,
    "api_responses": API_RESPONSES,
    "download_progress": DOWNLOAD_PROGRESS,
    "station_readings": STATION_READINGS,
    "archive_lines": ARCHIVE_LINES,
    "nodes": NODES,
    "node_exports": NODE_EXPORTS,
    "readings": READINGS,
    "sync_cursor": SYNC_CURSOR,
}
