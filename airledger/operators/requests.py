"""Build request rows for the remote service's three endpoints."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.times import format_iso, year_bounds
from airledger.operators.backfill import WINDOW_MS, split_into_windows, is_pending
from airledger.operators.joins import join_lookup
from airledger.operators.ordering import keep_first_per_key
from airledger.operators.responses import find_uncovered_ranges
from airledger.operators.sessions import (
    overlaps_current_year,
    get_streams_with_id,
    with_time_bounds,
)


def _build_requests(endpoint: str, df: DataFrame) -> DataFrame:
    missing_cols = (
        name
        for name in ("session_id", "stream_id", "start_ms", "end_ms")
        if name not in df.columns
    )
    return df.withColumns(
        {
            "endpoint": F.lit(endpoint),
            **dict.fromkeys(missing_cols, F.lit(None).cast("bigint")),
        }
    )


def build_session_list_requests(sensors: DataFrame, now: datetime) -> DataFrame:
    """Build one request per sensor, with the current year's bounds as ISO strings in ``year_start`` and ``year_end``."""
    bounds = (
        format_iso(F.lit(ms)).alias(name)
        for name, ms in zip(("year_start", "year_end"), year_bounds(now))
    )
    return _build_requests("sessions", sensors.select("sensor_id", *bounds))


def build_session_detail_requests(sessions: DataFrame) -> DataFrame:
    """Build one request per listed session that has an id. A ``point_limit`` of 1 keeps the response small."""
    grouped = sessions.filter("session_id IS NOT NULL").groupBy(
        "sensor_id", "session_id"
    )
    return _build_requests(
        "streams",
        grouped.agg(F.min("list_pos").alias("list_pos"), F.lit(1).alias("point_limit")),
    )


def build_measurement_requests(
    ranges: DataFrame, streams: DataFrame, window_ms: int = WINDOW_MS
) -> DataFrame:
    """Build one request per stream and time window of each session's range from ``start_ms`` to ``end_ms``."""
    stream_ranges = get_streams_with_id(streams).join(
        ranges["sensor_id", "session_id", "start_ms", "end_ms"], "session_id"
    )
    # A few ranges explode into many windows, so repartition across all cores first.
    repartitioned = stream_ranges.repartition(
        streams.sparkSession.sparkContext.defaultParallelism, "session_id", "slot"
    )
    return _build_requests("measurements", split_into_windows(repartitioned, window_ms))


def build_retry_requests(responses: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Build requests for failed time ranges that no successful response covers."""
    stream_lookup = keep_first_per_key(
        responses, ["stream_id"], F.desc("response_id")
    ).select("stream_id", "sensor_id", "session_id")
    ranges = join_lookup(
        find_uncovered_ranges(responses),
        stream_lookup,
        "stream_id",
        spread_by="start_ms",
    )
    return _build_requests("measurements", split_into_windows(ranges, window_ms))


def get_unfetched_ranges(
    sessions: DataFrame, progress: DataFrame, now: datetime
) -> DataFrame:
    """Return this year's sessions with a range left to fetch, starting from saved progress or else the session start."""
    with_progress = (
        with_time_bounds(sessions)
        .filter(overlaps_current_year(now))
        .join(progress.drop("sensor_id"), "session_id", "left")
    )
    return with_progress.withColumn(
        "start_ms", F.coalesce("next_start_ms", "session_start_ms")
    ).filter(is_pending(now))
