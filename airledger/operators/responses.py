"""Parse and classify raw responses from the remote service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions import variants
from airledger.functions.evaluation import once
from airledger.functions.numbers import parse_leading_number
from airledger.functions.times import HOUR_MS, parse_epoch_ms, period_index
from airledger.operators.alignment import (
    is_valid_point,
    map_slots_to_metrics,
    pivot_slots,
)
from airledger.operators.joins import join_lookup
from airledger.operators.ordering import (
    keep_first_per_key,
    add_running_totals,
    add_lag_column,
)
from airledger.operators.sessions import get_streams_with_id
from airledger.operators.station_rows import get_session_attributes, storable_coordinate
from airledger.session import materialize, spread

REQUEST_COLUMNS = (
    "endpoint",
    "sensor_id",
    "session_id",
    "stream_id",
    "start_ms",
    "end_ms",
)

# Response body schemas for the three endpoints. Fields whose JSON type matters stay variants until type-checked.
SESSION_LIST_SCHEMA = """struct<sessions: array<struct<
    id: variant, title: variant, type: variant, start_datetime: variant, end_datetime: variant,
    streams: array<variant>>>>"""
SESSION_DETAIL_SCHEMA = """struct<username: string, latitude: string, longitude: string, streams: array<struct<
    stream_id: variant, sensor_name: string, measurement_type: string, sensor_unit: string,
    measurements: array<struct<time: variant, value: variant, latitude: variant, longitude: variant>>>>>"""
MEASUREMENT_LIST_SCHEMA = "array<struct<time: variant, value: variant>>"


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add the parsed ``document`` and a failure ``reason``, which is null for successful responses."""
    status = F.col("http_status")
    body = F.col("body")
    document = F.col("document")
    expected_type = F.when(F.col("endpoint") == "measurements", "array").otherwise(
        "object"
    )
    reason = (
        F.when(status.isNull(), "no_answer")
        .when(status != 200, "http_error")
        .when(document.isNull(), variants.parse_failure_reason(body))
        .when(variants.top_level_type(body, document) != expected_type, "wrong_shape")
    )
    parsed = spread(responses).withColumn(
        "document", once(variants.parse_json_strict(F.when(status == 200, body)))
    )
    return parsed.withColumn("reason", reason)


def answers(responses: DataFrame, endpoint: str, schema: str) -> DataFrame:
    """Return an endpoint's successful responses, with the body parsed into ``answer`` using ``schema``."""
    ok_responses = responses.filter(
        (F.col("endpoint") == endpoint) & (F.col("http_status") == 200)
    )
    parsed_body = variants.cast_variant(
        variants.parse_json_strict(F.col("body")), schema
    )
    return (
        spread(ok_responses)
        .withColumn("answer", once(parsed_body))
        .filter("answer IS NOT NULL")
        .drop("body")
    )


def _array_size_or_zero(array_col: Column) -> Column:
    return F.coalesce(F.array_size(array_col), F.lit(0))


def _variant_to_epoch_ms(value: Column) -> Column:
    return F.coalesce(
        variants.integer_value(value), parse_epoch_ms(variants.string_value(value))
    )


def parse_session_entries(responses: DataFrame) -> DataFrame:
    """Return one typed row per entry of every successful session list response. Unparseable fields are null."""
    entries = answers(responses, "sessions", SESSION_LIST_SCHEMA).select(
        "response_id",
        "sensor_id",
        F.posexplode("answer.sessions").alias("list_pos", "entry"),
    )
    entry = F.col("entry")
    return entries.select(
        "response_id",
        "list_pos",
        "sensor_id",
        variants.integer_value(entry["id"]).alias("session_id"),
        variants.string_value(entry["title"]).alias("title"),
        variants.string_value(entry["type"]).alias("session_type"),
        _variant_to_epoch_ms(entry["start_datetime"]).alias("start_ms"),
        _variant_to_epoch_ms(entry["end_datetime"]).alias("end_ms"),
        _array_size_or_zero(entry["streams"]).alias("stream_count"),
    )


def parse_detail_streams(responses: DataFrame) -> DataFrame:
    """Return one row per stream of every successful session detail response, with the slot that sets its column."""
    coordinates = (
        F.coalesce(parse_leading_number(F.col("answer")[name]), F.lit(0.0)).alias(name)
        for name in ("latitude", "longitude")
    )
    details = answers(responses, "streams", SESSION_DETAIL_SCHEMA).select(
        "response_id", "session_id", "answer.username", *coordinates, "answer.streams"
    )
    stream_id = variants.integer_value(F.col("entry.stream_id"))
    return details.select(
        "*", F.posexplode("streams").alias("position", "entry")
    ).select(
        "response_id",
        (F.col("position") + 1).alias("slot"),
        "session_id",
        "username",
        "latitude",
        "longitude",
        stream_id.alias("stream_id"),
        "entry.sensor_name",
        "entry.measurement_type",
        "entry.sensor_unit",
        F.coalesce(stream_id != 0, F.lit(False)).alias("usable"),
        _array_size_or_zero(F.col("entry.measurements")).alias("point_count"),
    )


def _get_latest_details(responses: DataFrame) -> DataFrame:
    details = answers(responses, "streams", SESSION_DETAIL_SCHEMA).filter(
        "session_id IS NOT NULL"
    )
    return keep_first_per_key(details, ["session_id"], F.desc("response_id")).select(
        "session_id", "answer.*"
    )


def build_sessions_table(responses: DataFrame) -> DataFrame:
    """Build the ``sessions`` table from the latest successful list per sensor and detail per session."""
    session_lists = answers(responses, "sessions", SESSION_LIST_SCHEMA)
    latest_ids = session_lists.groupBy("sensor_id").agg(
        F.max("response_id").alias("response_id")
    )
    entries = parse_session_entries(
        responses.join(latest_ids, "response_id", "left_semi")
    ).filter("session_id IS NOT NULL")
    sessions = keep_first_per_key(
        entries, ["session_id"], F.desc("response_id"), "list_pos"
    )
    return sessions.join(_get_latest_details(responses), "session_id", "left").select(
        "session_id",
        "sensor_id",
        "list_pos",
        "title",
        F.col("start_ms").cast("string").alias("start_datetime"),
        F.col("end_ms").cast("string").alias("end_datetime"),
        "session_type",
        "username",
        "latitude",
        "longitude",
    )


def discover_sessions(sensors: DataFrame, responses: DataFrame) -> DataFrame:
    """Find the first owned session in each sensor's latest session list, and count the lookups needed.

    Each listed id counts as one lookup, up to and including the first owned session. A lookup without a
    successful detail response counts as failed, and its session as not owned.
    """
    session_ids = F.transform(
        "answer.sessions", lambda entry: variants.integer_value(entry["id"])
    )
    session_lists = answers(
        responses, "sessions", "struct<sessions: array<struct<id: variant>>>"
    )
    session_lists = session_lists.select(
        "sensor_id", "response_id", F.array_compact(session_ids).alias("ids")
    )
    latest_lists = sensors.join(
        keep_first_per_key(session_lists, ["sensor_id"], F.desc("response_id")),
        "sensor_id",
        "left",
    )
    candidates = latest_lists.select(
        "*", F.posexplode_outer("ids").alias("place", "session_id")
    ).drop("ids")

    details = answers(
        responses, "streams", "struct<username: variant, streams: array<variant>>"
    )
    username = variants.string_value(F.col("answer.username")).alias("username")
    detail = F.struct(
        username, _array_size_or_zero(F.col("answer.streams")).alias("stream_count")
    )
    details = details.groupBy("session_id").agg(
        F.max_by(detail, "response_id").alias("detail")
    )
    with_details = join_lookup(
        candidates, details, "session_id", spread_by="sensor_id", how="left"
    )

    first_owned_pos = F.expr(
        "min(if(detail.username = owner_name, place, NULL)) OVER (PARTITION BY sensor_id)"
    )
    is_looked_up = "place <= coalesce(first_owned, place)"
    outcome = "CASE WHEN count(first_owned) > 0 THEN 'found' WHEN count(response_id) > 0 THEN 'not_found' END"
    return (
        with_details.withColumn("first_owned", first_owned_pos)
        .groupBy("sensor_id")
        .agg(
            F.expr(f"coalesce({outcome}, 'no_list') AS outcome"),
            F.expr("max(if(place = first_owned, session_id, NULL)) AS session_id"),
            F.expr(
                "max(if(place = first_owned, detail.stream_count, NULL)) AS stream_count"
            ),
            F.expr(f"count_if({is_looked_up}) AS lookup_count"),
            F.expr(f"count_if({is_looked_up} AND detail IS NULL) AS failed_count"),
            F.expr("count_if(place > first_owned) AS skipped_count"),
        )
    )


def build_streams_table(responses: DataFrame) -> DataFrame:
    """Build the ``session_streams`` table, including embedded points, from each session's latest successful detail."""

    def parse_point(point: Column) -> Column:
        return F.struct(
            variants.integer_value(point["time"]).alias("time_ms"),
            variants.number_value(point["value"]).alias("val"),
            *(
                variants.number_value(point[name]).alias(name)
                for name in ("latitude", "longitude")
            ),
        )

    entries = _get_latest_details(responses).select(
        "session_id", F.posexplode("streams").alias("position", "entry")
    )
    return entries.select(
        "session_id",
        (F.col("position") + 1).alias("slot"),
        variants.integer_value(F.col("entry.stream_id")).alias("stream_id"),
        "entry.sensor_name",
        "entry.measurement_type",
        "entry.sensor_unit",
        F.transform("entry.measurements", parse_point).alias("points"),
    )


def parse_response_points(responses: DataFrame) -> DataFrame:
    """Explode successful measurement responses into points, with request columns, ``is_valid`` and ``in_range``."""
    elements = answers(responses, "measurements", MEASUREMENT_LIST_SCHEMA).select(
        "*", F.posexplode("answer").alias("point_pos", "element")
    )
    points = elements.withColumns(
        {
            "time_ms": variants.integer_value(F.col("element.time")),
            "val": variants.number_value(F.col("element.value")),
        }
    )
    in_range = F.expr("coalesce(time_ms BETWEEN start_ms AND end_ms, false)")
    return points.withColumns(
        {"is_valid": is_valid_point(), "in_range": in_range}
    ).drop("answer", "element")


def response_point_order() -> Column:
    """Return a numeric sort key that orders points by response id, then by position within the response."""
    return F.expr("CAST(response_id AS decimal(19, 0)) * 2147483648 + point_pos")


def build_rows_from_responses(
    responses: DataFrame, sensors: DataFrame, sessions: DataFrame, streams: DataFrame
) -> DataFrame:
    """Build candidate station rows from the measurement responses of known sensors, sessions and streams.

    Duplicate points for a slot resolve to the last element of the latest response. Each row takes its
    session attributes from the session of its latest point.
    """
    known_streams = get_streams_with_id(streams).join(
        sessions, "session_id", "left_semi"
    )
    measurement_responses = spread(responses.filter("endpoint = 'measurements'"))
    registered = join_lookup(
        measurement_responses,
        sensors.select("sensor_id"),
        "sensor_id",
        spread_by="response_id",
    )
    with_slots = join_lookup(
        registered, known_streams, ["session_id", "stream_id"], spread_by="response_id"
    )
    points = (
        parse_response_points(with_slots)
        .filter("is_valid")
        .withColumn("seq", response_point_order())
    )
    rows = pivot_slots(
        points,
        ["sensor_id", "time_ms"],
        F.max_by("session_id", "seq").alias("session_id"),
    )
    session_attrs = get_session_attributes(sessions, storable_coordinate).drop(
        "sensor_id"
    )
    return join_lookup(
        map_slots_to_metrics(rows), session_attrs, "session_id", spread_by="time_ms"
    )


def flag_recovered(failed: DataFrame, successful: DataFrame) -> DataFrame:
    """Add a ``recovered`` flag to failed responses, true if the same request later succeeded."""
    request_key = F.struct(*REQUEST_COLUMNS).alias("request")
    latest_success = successful.groupBy(request_key).agg(
        F.max("response_id").alias("latest_good_id")
    )
    joined = join_lookup(
        failed.select("*", request_key),
        latest_success,
        "request",
        spread_by="response_id",
        how="left",
    )
    is_recovered = F.expr("coalesce(latest_good_id > response_id, false)")
    return joined.withColumn("recovered", is_recovered).drop(
        "request", "latest_good_id"
    )


def find_uncovered_ranges(responses: DataFrame) -> DataFrame:
    """Find each stream's maximal time ranges covered by a failed request but by no successful one.

    A sweep line over the range boundaries counts the failed and successful requests covering each point
    in time, which avoids a self-join on overlapping ranges.
    """
    range_responses = responses.filter(
        "endpoint = 'measurements' AND stream_id IS NOT NULL AND start_ms < end_ms"
    )
    boundaries = classify_responses(range_responses).selectExpr(
        "stream_id",
        "reason IS NULL AS is_good",
        "stack(2, start_ms, 1, end_ms, -1) AS (at_ms, step)",
    )
    deltas = materialize(
        boundaries.groupBy("stream_id", "at_ms").agg(
            F.expr("sum(if(is_good, step, 0)) AS good_step"),
            F.expr("sum(if(is_good, 0, step)) AS failed_step"),
        )
    )
    hour = period_index(F.col("at_ms"), HOUR_MS)
    delta_cols = {"good": F.col("good_step"), "failed": F.col("failed_step")}
    transitions = (
        add_running_totals(deltas, ["stream_id"], "at_ms", hour, delta_cols)
        .withColumn(
            "was_uncovered", F.expr("failed > failed_step AND good = good_step")
        )
        .filter("was_uncovered != (failed > 0 AND good = 0)")
        .select("stream_id", "at_ms", "was_uncovered")
    )
    range_ends = add_lag_column(
        transitions, ["stream_id"], "at_ms", hour, "start_ms"
    ).filter("was_uncovered")
    return range_ends.select("stream_id", "start_ms", F.col("at_ms").alias("end_ms"))
