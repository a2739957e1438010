"""Shared expressions and CTEs for the DuckDB queries, written for simplicity rather than scalability."""

NOW_MS = "epoch_ms(TIMESTAMP '2025-03-10 00:00:00')"
METRIC_LIST = "pm1, temperature, pm25, pm10, humidity"

_DECIMAL_PATTERN = r"(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"
_DATETIME_PATTERN = (
    "[0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)


def each(template: str, names: str = METRIC_LIST, separator: str = ", ") -> str:
    """Render the template once per name, replacing ``@`` with the name, and join the results."""
    return separator.join(template.replace("@", name) for name in names.split(", "))


def parse_leading_number(expr: str) -> str:
    return f"TRY_CAST(regexp_extract({expr}, '^{_WHITESPACE_PATTERN}*([+-]?(?:Infinity|{_DECIMAL_PATTERN}))', 1) AS DOUBLE)"


def parse_strict_number(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?{_DECIMAL_PATTERN}') THEN TRY_CAST({expr} AS DOUBLE) END"


def round_to_decimal(expr: str, data_type: str = "DECIMAL(8,2)") -> str:
    """Cast a double to a decimal via its shortest string form, rounding half away from zero (null on overflow)."""
    return (
        f"TRY_CAST(TRY_CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,25)) AS {data_type})"
    )


def overflows(expr: str, data_type: str = "DECIMAL(8,2)") -> str:
    return f"({expr} IS NOT NULL AND {round_to_decimal(expr, data_type)} IS NULL)"


def trim_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def parse_iso_timestamp(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '{_DATETIME_PATTERN}(\.[0-9]+)?Z')
        THEN TRY_CAST(rtrim({expr}, 'Z') AS TIMESTAMP) END"""


def parse_epoch_ms(expr: str) -> str:
    integer_expr = f"CASE WHEN regexp_full_match({expr}, '[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END"
    return f"coalesce(epoch_us({parse_iso_timestamp(expr)}) // 1000, {integer_expr})"


def parse_archive_time_ms(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '{_DATETIME_PATTERN}\.000') THEN epoch_ms(TRY_CAST({expr} AS TIMESTAMP)) END"


def to_utc(timestamp: str) -> str:
    """Convert a timestamp to UTC wall-clock time, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


def slot_metric_aggs(slot_order: str = "pm10, pm25, humidity, temperature, pm1") -> str:
    """Build aggregates that pivot the latest value of slots 1 to 5 into metric columns, mapping zero to null."""
    slot_by_metric = {
        name: slot for slot, name in enumerate(slot_order.split(", "), start=1)
    }
    return ", ".join(
        f"nullif(arg_max(val, seq) FILTER (slot = {slot_by_metric[name]}), 0) AS {name}"
        for name in METRIC_LIST.split(", ")
    )


METRICS_IN_RANGE = f"NOT ({each(overflows('@'), separator=' OR ')})"
ROUNDED_METRICS = each(f"{round_to_decimal('@')} AS @")

STORED_CTE = f"""stored AS (
    SELECT * REPLACE ({to_utc("measured_at")} AS measured_at, {to_utc("created_at")} AS created_at) FROM station_readings
)"""

_METRIC_UNPIVOT_TEMPLATE = "SELECT sensor_id, measured_at, '@' AS metric, @ AS val FROM stored WHERE @ IS NOT NULL"
CELLS_CTE = f"{STORED_CTE}, cells AS ({each(_METRIC_UNPIVOT_TEMPLATE, separator=' UNION ALL ')})"

VALID_CTE = (
    "valid AS (SELECT * FROM measurements WHERE time_ms <> 0 AND val IS NOT NULL)"
)

SLOTTED_CTE = f"""{VALID_CTE}, slotted AS (
    SELECT session_id, slot, seq, time_ms, val, fetched_at
    FROM valid JOIN session_streams USING (stream_id) WHERE stream_id <> 0
)"""

SESSIONS_CTE = f"""bounded AS (
    SELECT *, {parse_epoch_ms("start_datetime")} AS session_start_ms, {parse_epoch_ms("end_datetime")} AS end_ms,
        coalesce(session_start_ms <= epoch_ms(TIMESTAMP '2025-12-31 23:59:59')
            AND end_ms >= epoch_ms(TIMESTAMP '2025-01-01 00:00:00'), false) AS this_year
    FROM sessions
), owned AS (
    SELECT * FROM bounded JOIN sensors USING (sensor_id) WHERE username = owner_name
), chosen AS (
    SELECT * FROM owned WHERE this_year QUALIFY list_pos = min(list_pos) OVER (PARTITION BY sensor_id)
)"""

WATERMARKS_CTE = """marks AS (
    SELECT sensor_id, epoch_ms(max(measured_at)) AS mark_ms, max(id) AS max_id FROM station_readings GROUP BY ALL
)"""

RESUME_POINTS_CTE = f"""{SESSIONS_CTE}, {WATERMARKS_CTE}, resumed AS (
    SELECT chosen.*, mark_ms, next_start_ms,
        coalesce(next_start_ms, mark_ms + 60000, session_start_ms) AS start_ms,
        start_ms < {NOW_MS} AND start_ms < end_ms AS pending
    FROM chosen LEFT JOIN marks USING (sensor_id) LEFT JOIN download_progress USING (session_id)
)"""

RESPONSES_CTE = """responses AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS document, CASE
        WHEN http_status IS NULL THEN 'no_answer'
        WHEN http_status <> 200 THEN 'http_error'
        WHEN document IS NULL THEN 'bad_json'
        WHEN json_type(document) <> if(endpoint = 'measurements', 'ARRAY', 'OBJECT') THEN 'wrong_shape'
    END AS reason
    FROM api_responses
)"""


def json_field(json_expr: str, field_name: str, json_types: str, data_type: str) -> str:
    """Extract and cast a JSON object's field, or return null if it has none of the given JSON types."""
    string_expr = f"json_extract_string({json_expr}, '$.{field_name}')"
    return f"CASE WHEN json_type({json_expr}, '$.{field_name}') IN ({json_types}) THEN TRY_CAST({string_expr} AS {data_type}) END"


def json_integer(json_expr: str, field_name: str) -> str:
    return json_field(json_expr, field_name, "'BIGINT', 'UBIGINT'", "BIGINT")


def json_string(json_expr: str, field_name: str) -> str:
    return json_field(json_expr, field_name, "'VARCHAR'", "VARCHAR")


RESPONSE_POINTS_CTE = f"""{RESPONSES_CTE}, answered AS (
    SELECT response_id, CAST(place - 1 AS INT) AS point_pos, sensor_id, session_id, stream_id, start_ms, end_ms,
        {json_integer("element", "time")} AS time_ms,
        {json_field("element", "value", "'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE")} AS val
    FROM responses, unnest(json_extract(document, '$[*]')) WITH ORDINALITY AS elements(element, place)
    WHERE endpoint = 'measurements' AND reason IS NULL
)"""
