"""Compute each download's resume point and the time windows left to backfill."""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.times import HOUR_MS, MINUTE_MS, epoch_ms
from airledger.operators.alignment import join_stream_ranges, is_valid_point
from airledger.operators.sessions import count_session_streams, get_streams_with_id
from airledger.session import materialize

WINDOW_MS = 12 * HOUR_MS

# A download resumes this long after the latest stored row. Points in between are never fetched.
RESUME_GAP_MS = MINUTE_MS


def high_water_marks(station_rows: DataFrame) -> DataFrame:
    """Return each sensor's latest timestamp (``mark_ms``) and highest id (``max_id``)."""
    return station_rows.groupBy("sensor_id").agg(
        F.unix_millis(F.max("measured_at")).alias("mark_ms"),
        F.max("id").alias("max_id"),
    )


def is_pending(now: datetime) -> Column:
    """Return a condition for downloads that start before both ``now`` and the end of their session."""
    return (F.col("start_ms") < epoch_ms(now)) & (F.col("start_ms") < F.col("end_ms"))


def with_resume_points(
    sessions: DataFrame,
    watermarks: DataFrame,
    progress: DataFrame | None,
    now: datetime,
    resume_gap_ms: int = RESUME_GAP_MS,
) -> DataFrame:
    """Add ``start_ms``, ``start_source`` and ``pending`` to sessions with time bounds.

    The start is the session's saved progress, falling back to the sensor's high-water mark plus
    ``resume_gap_ms`` and then to the session start. A negative gap re-reads data before the high-water mark.
    """
    joined_df = sessions.join(watermarks, "sensor_id", "left")
    if progress is None:
        joined_df = joined_df.withColumn("next_start_ms", F.lit(None).cast("bigint"))
    else:
        joined_df = joined_df.join(
            progress.select("session_id", "next_start_ms"), "session_id", "left"
        )
    saved_start = F.col("next_start_ms")
    watermark = F.col("mark_ms")
    source = (
        F.when(saved_start.isNotNull(), "progress")
        .when(watermark.isNotNull(), "mark")
        .otherwise("session")
    )
    start = F.coalesce(saved_start, watermark + resume_gap_ms, "session_start_ms")
    resume_points = joined_df.withColumns(
        {"start_ms": start, "start_source": source}
    ).drop("next_start_ms")
    return resume_points.withColumn("pending", is_pending(now))


def window_number(time_ms: Column, window_ms: int) -> Column:
    """Return the 1-based window number of a time between ``start_ms`` and ``end_ms`` inclusive.

    Windows include their start but not their end, except that the last includes both.
    """
    elapsed_ms = F.least(time_ms, F.col("end_ms") - 1) - F.col("start_ms")
    return (F.floor(elapsed_ms / window_ms) + 1).cast("int")


def split_into_windows(ranges: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Split each non-empty range from ``start_ms`` to ``end_ms`` into contiguous windows, one row each."""
    window_numbers = F.sequence(F.lit(1), window_number(F.col("end_ms"), window_ms))
    windows_df = ranges.filter("start_ms < end_ms").withColumn(
        "window_no", F.explode(window_numbers)
    )
    start = F.col("start_ms") + (F.col("window_no").cast("bigint") - 1) * window_ms
    return windows_df.withColumns(
        {"start_ms": start, "end_ms": F.least(start + window_ms, F.col("end_ms"))}
    )


def iter_window_batches(
    df: DataFrame, window_ms: int, windows_per_batch: int | None
) -> Iterator[tuple[int | None, DataFrame]]:
    """Yield timestamped rows in ordered batches of consecutive windows, skipping empty batches.

    Each batch is paired with the cumulative number of completed windows, or None for the final batch,
    which completes them all. If ``windows_per_batch`` is None, there is only one batch.
    """
    if windows_per_batch is not None:
        batch_end = (
            F.ceil(window_number(F.col("time_ms"), window_ms) / windows_per_batch)
            * windows_per_batch
        )
        df = materialize(df.withColumn("batch_end", batch_end))
        for windows_done in sorted(
            row.batch_end for row in df.select("batch_end").distinct().collect()
        )[:-1]:
            yield windows_done, df.filter(F.col("batch_end") == windows_done).drop(
                "start_ms", "end_ms"
            )
            df = df.filter(F.col("batch_end") > windows_done)
    yield None, df.drop("start_ms", "end_ms")


def get_pending_ranges(resume_points: DataFrame) -> DataFrame:
    """Return the time range left to load for each pending session."""
    return resume_points.filter("pending").select(
        "sensor_id", "session_id", "start_ms", "end_ms"
    )


def get_pending_stream_ranges(
    resume_points: DataFrame, streams: DataFrame
) -> DataFrame:
    """Join each pending range to its session's streams that have an id."""
    return get_pending_ranges(resume_points).join(
        get_streams_with_id(streams), "session_id"
    )


def plan_windows(
    resume_points: DataFrame, streams: DataFrame, window_ms: int = WINDOW_MS
) -> DataFrame:
    """Return the windows of every pending session that has streams, with the request count for each window."""
    ranges = get_pending_ranges(resume_points).join(
        count_session_streams(streams), "session_id"
    )
    request_count = F.col("usable_count").cast("int").alias("request_count")
    windows_df = split_into_windows(ranges, window_ms)
    return windows_df.select(
        "sensor_id", "window_no", "session_id", "start_ms", "end_ms", request_count
    )


def assign_points_to_windows(
    points: DataFrame, stream_ranges: DataFrame, window_ms: int = WINDOW_MS
) -> DataFrame:
    """Return the points within their stream's range, each with its ``window_no``.

    The window number is derived from the timestamp, so this range join needs only an equi-join on the stream.
    """
    return join_stream_ranges(points, stream_ranges).withColumn(
        "window_no", window_number(F.col("time_ms"), window_ms)
    )


def count_window_points(
    points: DataFrame,
    resume_points: DataFrame,
    streams: DataFrame,
    window_ms: int = WINDOW_MS,
) -> DataFrame:
    """Count the distinct points, both total and valid, for each planned window and stream."""
    ranges = get_pending_stream_ranges(resume_points, streams)
    keys = ["session_id", "window_no", "slot"]
    windowed_points = assign_points_to_windows(
        points, ranges.drop("sensor_id"), window_ms
    )
    counts_df = (
        windowed_points.select(*keys, "seq", is_valid_point().alias("is_valid"))
        .distinct()
        .groupBy(keys)
        .agg(
            F.count("*").alias("point_count"),
            F.count_if("is_valid").alias("valid_count"),
        )
    )
    windows_df = (
        split_into_windows(ranges, window_ms)
        .join(counts_df, keys, "left")
        .fillna(0, ["point_count", "valid_count"])
    )
    return windows_df.select(
        "sensor_id",
        "window_no",
        "slot",
        "stream_id",
        "start_ms",
        "point_count",
        "valid_count",
    )


def advance_progress(
    resume_points: DataFrame, windows_done: int, window_ms: int = WINDOW_MS
) -> DataFrame:
    """Return the progress to save after ``windows_done`` windows are stored, omitting sessions that are caught up."""
    progress_df = get_pending_ranges(resume_points).withColumn(
        "next_start_ms", F.col("start_ms") + windows_done * window_ms
    )
    return progress_df.filter("next_start_ms < end_ms").select(
        "session_id", "sensor_id", "next_start_ms"
    )
