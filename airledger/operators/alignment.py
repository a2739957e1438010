"""Align the points of a session's streams into one row per timestamp."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.layouts import (
    DEFAULT_LAYOUT,
    LAYOUTS,
    SLOTS,
    select_by_layout,
    named_metric,
)
from airledger.functions.lists import dense_list
from airledger.functions.numbers import zero_to_null
from airledger.functions.times import HOUR_MS, SECOND_MS, period_index
from airledger.operators.joins import join_lookup
from airledger.operators.ordering import keep_first_per_key
from airledger.operators.sessions import get_owned_sessions, get_streams_with_id
from airledger.schemas import METRICS
from airledger.session import materialize

SLOT_COLUMNS = tuple(f"slot_{slot}" for slot in SLOTS)

MAX_LISTED_BACKFILLS = 200

# Maximum number of slots per aggregation, limited by the width of a bigint bitmask.
_MAX_PIVOT_SLOTS = 64


def is_valid_point() -> Column:
    """Return a condition for points with a non-null, non-zero time and a non-null value. Zero is a valid value."""
    return F.expr("time_ms IS NOT NULL AND time_ms != 0 AND val IS NOT NULL")


def filter_valid_points(points: DataFrame) -> DataFrame:
    return points.filter(is_valid_point())


def measured_at() -> Column:
    """Convert ``time_ms`` to the ``measured_at`` timestamp column."""
    return F.timestamp_millis("time_ms").alias("measured_at")


def point_hour() -> Column:
    """Return ``time_ms`` as whole hours since the epoch."""
    return period_index(F.col("time_ms"), HOUR_MS)


def get_stream_points(
    points: DataFrame, streams: DataFrame, aligned_by: str | None = None
) -> DataFrame:
    """Return the valid points of the given streams, with the streams' columns in place of ``sensor_id``.

    If the next step groups by one of those columns and `point_hour`, pass that column as ``aligned_by``.
    """
    return _join_streams(filter_valid_points(points), streams, aligned_by)


def _join_streams(
    points: DataFrame, streams: DataFrame, aligned_by: str | None
) -> DataFrame:
    partition_keys = [aligned_by, point_hour()] if aligned_by else []
    return join_lookup(
        points.drop("sensor_id"),
        streams,
        "stream_id",
        spread_by="seq",
        regroup_by=partition_keys,
        is_stored=True,
    )


def get_points_in_ranges(
    points: DataFrame,
    streams: DataFrame,
    ranges: DataFrame,
    aligned_by: str | None = None,
) -> DataFrame:
    """Return each session's valid points from ``start_ms`` to ``end_ms`` inclusive, with the range's columns."""
    return join_stream_ranges(
        filter_valid_points(points),
        get_streams_with_id(streams).join(ranges, "session_id"),
        aligned_by,
    )


def join_stream_ranges(
    points: DataFrame, stream_ranges: DataFrame, aligned_by: str | None = None
) -> DataFrame:
    """Return the points within their stream's range, with the range's columns in place of ``sensor_id``.

    The overall time bounds are pushed down to the scan as literals, so a poll skips historical data. The streams
    that start earliest are listed by id, so that a few backfills don't widen the filter for the whole fleet.
    """
    ranges = materialize(stream_ranges.dropna(subset=["start_ms", "end_ms"]))
    time_ms = F.col("time_ms")
    bounds_df = ranges.select("stream_id", "start_ms", "end_ms")
    earliest_df = bounds_df.orderBy("start_ms").limit(MAX_LISTED_BACKFILLS + 1)
    latest_df = bounds_df.orderBy(F.desc("end_ms")).limit(1)
    boundary_rows = earliest_df.unionByName(
        latest_df.select("end_ms"), allowMissingColumns=True
    ).collect()
    scan_filter = F.lit(False)
    if earliest_rows := sorted(
        (row for row in boundary_rows if row.start_ms is not None),
        key=lambda row: row.start_ms,
    ):
        fleet_start_ms = earliest_rows[-1].start_ms
        max_end_ms = max(row.end_ms for row in boundary_rows)
        backfill_ids = ", ".join(
            str(row.stream_id) for row in earliest_rows if row.start_ms < fleet_start_ms
        )
        is_recent_or_backfill = (time_ms >= fleet_start_ms) | F.expr(
            f"stream_id IN ({backfill_ids})" if backfill_ids else "false"
        )
        scan_filter = (
            time_ms.between(earliest_rows[0].start_ms, max_end_ms)
            & is_recent_or_backfill
        )
    return _join_streams(points.filter(scan_filter), ranges, aligned_by).filter(
        "time_ms BETWEEN start_ms AND end_ms"
    )


def latest_value(condition: Column) -> Column:
    """Return an aggregate that selects the ``val`` with the highest ``seq`` among points matching the condition."""
    return F.max_by("val", F.when(condition, F.col("seq")))


def pivot_slots(
    points: DataFrame, keys: Sequence[str | Column], *aggregates: Column
) -> DataFrame:
    """Pivot to one row per key with the latest value of slots 1 to 5. Higher slots produce rows but no column.

    This is a single hash aggregation, so duplicates and a row's slots are combined before the shuffle.
    """
    slot_aggs = (
        latest_value(F.col("slot") == slot).alias(f"slot_{slot}") for slot in SLOTS
    )
    return points.groupBy(*keys).agg(*slot_aggs, *aggregates)


def pivot_slot_lists(
    points: DataFrame, keys: Sequence[str], max_slots: int
) -> DataFrame:
    """Pivot to one row per key, with ``vals`` holding the latest value of each slot up to ``slot_count``.

    This normally takes one aggregation with a column per slot. If ``max_slots`` is too large for that,
    the points are deduplicated first and collected into arrays in a second aggregation.
    """
    if max_slots > _MAX_PIVOT_SLOTS:
        deduped_df = points.groupBy(*keys, "slot_count", "slot").agg(
            F.max_by("val", "seq").alias("val")
        )
        return collect_slots(deduped_df, keys)
    values = F.array(
        *(latest_value(F.col("slot") == slot) for slot in range(1, max_slots + 1))
    )
    return (
        points.groupBy(*keys, "slot_count")
        .agg(F.slice(values, 1, "slot_count").alias("vals"))
        .drop("slot_count")
    )


def collect_slots(
    deduped_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Collect each slot's single ``val`` into a ``vals`` array of length ``slot_count``, with null for missing slots."""
    vals = dense_list(F.col("slot"), F.col("val"), F.max("slot_count")).alias("vals")
    return deduped_df.groupBy(*keys).agg(vals, *aggregates)


def max_slot_count(streams: DataFrame) -> int:
    """Return the maximum number of slots in any session."""
    return streams.agg(F.max("slot")).first()[0] or 1


def map_slots_to_metrics(
    df: DataFrame, layout: str | Column = DEFAULT_LAYOUT, zero_as_null: bool = True
) -> DataFrame:
    """Replace the five slot columns with metric columns, using a layout name or a column of layout names.

    The station table stores zero as null, which also discards true readings of zero.
    """
    metric_cols = {}
    for metric in METRICS:
        col_by_layout = {
            name: F.col(SLOT_COLUMNS[order.index(metric)])
            for name, order in LAYOUTS.items()
        }
        value = (
            col_by_layout[layout]
            if isinstance(layout, str)
            else select_by_layout(layout, col_by_layout)
        )
        metric_cols[metric] = zero_to_null(value) if zero_as_null else value
    return df.withColumns(metric_cols).drop(*SLOT_COLUMNS)


def pivot_sessions(points: DataFrame, streams: DataFrame) -> DataFrame:
    """Pivot to one row per session and millisecond, with five slot columns and the number of filled slots."""
    stream_points = get_stream_points(points, get_streams_with_id(streams))
    keys = ["session_id", "time_ms"]
    # A bitmask counts distinct slots without another shuffle, unless a session has more slots than bits.
    filled_slots = F.bit_count(F.bit_or(F.expr("shiftleft(1L, slot)"))).alias(
        "filled_slots"
    )
    if max_slot_count(streams) <= _MAX_PIVOT_SLOTS:
        pivoted_df = pivot_slots(stream_points, keys, filled_slots)
    else:
        partial_df = pivot_slots(
            stream_points,
            [*keys, F.floor(F.col("slot") / _MAX_PIVOT_SLOTS)],
            filled_slots,
        )
        total_filled = F.sum("filled_slots").cast("int").alias("filled_slots")
        pivoted_df = partial_df.groupBy(keys).agg(
            *(F.max(name).alias(name) for name in SLOT_COLUMNS), total_filled
        )
    return pivoted_df.select("session_id", measured_at(), *SLOT_COLUMNS, "filled_slots")


def get_streams_by_metric(streams: DataFrame) -> DataFrame:
    """Return, per session and ``metric``, the ``stream_id`` of the first stream named for it, if that stream has an id."""
    named_streams = streams.withColumn(
        "metric", named_metric(F.col("sensor_name"))
    ).filter("metric IS NOT NULL")
    first_streams = named_streams.groupBy("session_id", "metric").agg(
        F.min_by("stream_id", "slot").alias("stream_id")
    )
    return first_streams.filter("stream_id != 0")


def pivot_by_name(points: DataFrame, streams: DataFrame) -> DataFrame:
    """Pivot to one row per session and millisecond, taking each metric from the stream named for it."""
    metric_aggs = (
        latest_value(F.col("metric") == metric).alias(metric) for metric in METRICS
    )
    metric_points = get_stream_points(
        points, get_streams_by_metric(streams), aligned_by="session_id"
    )
    pivoted_df = metric_points.groupBy("session_id", point_hour(), "time_ms").agg(
        *metric_aggs
    )
    return pivoted_df.select("session_id", measured_at(), *METRICS)


def pivot_owned_history(
    points: DataFrame, sensors: DataFrame, sessions: DataFrame, streams: DataFrame
) -> DataFrame:
    """Pivot all owned sessions to one row per sensor and millisecond, mapping slots by each sensor's layout.

    If several sessions have the same timestamp, the whole row comes from the session listed last.
    """
    owned_sessions = get_owned_sessions(sensors, sessions).select(
        "session_id", "sensor_id", "list_pos", "layout"
    )
    stream_points = get_stream_points(
        points,
        get_streams_with_id(streams).join(owned_sessions, "session_id"),
        aligned_by="sensor_id",
    )
    pivoted_df = pivot_slots(
        stream_points.withColumn("hour", point_hour()),
        [*owned_sessions.columns, "hour", "time_ms"],
    )
    metrics_df = map_slots_to_metrics(pivoted_df, F.col("layout")).drop("layout")
    deduped_df = keep_first_per_key(
        metrics_df, ["time_ms", "sensor_id", "hour"], F.desc("list_pos")
    )
    return deduped_df.select("sensor_id", measured_at(), "session_id", *METRICS)


def align_nearest(
    points: DataFrame, streams: DataFrame, tolerance_ms: int = 30 * SECOND_MS
) -> DataFrame:
    """Match each slot 1 point to the other slots' nearest values within the tolerance, preferring the earlier on a tie.

    Sessions are partitioned by hour. Rows near an hour boundary are replicated into the adjacent
    hour, so that every lookup stays inside one sorted window and no candidate pairs are built.
    """
    stream_points = get_stream_points(
        points, get_streams_with_id(streams).filter(F.col("slot").isin(*SLOTS))
    )
    time_ms = F.col("time_ms")
    hours = F.sequence(
        period_index(time_ms - tolerance_ms, HOUR_MS),
        period_index(time_ms + tolerance_ms, HOUR_MS),
    )
    pivoted_df = pivot_slots(stream_points, ["session_id", "time_ms"]).withColumn(
        "hour", F.explode(hours)
    )

    hour_window = Window.partitionBy("session_id", "hour")
    windows = {
        "before": hour_window.orderBy(time_ms),
        "after": hour_window.orderBy(time_ms.desc()),
    }
    candidate_cols = {}
    for direction, window in windows.items():
        running_window = window.rowsBetween(Window.unboundedPreceding, 0)
        for name in SLOT_COLUMNS[1:]:
            last_seen_ms = F.last(
                F.when(F.col(name).isNotNull(), time_ms), ignorenulls=True
            ).over(running_window)
            candidate_cols[f"{name}_{direction}"] = F.last(name, ignorenulls=True).over(
                running_window
            )
            candidate_cols[f"{name}_{direction}_gap"] = F.coalesce(
                F.abs(last_seen_ms - time_ms), F.lit(tolerance_ms + 1)
            )

    def nearest_value(name: str) -> Column:
        gap_before = F.col(f"{name}_before_gap")
        gap_after = F.col(f"{name}_after_gap")
        value = F.when(gap_before <= gap_after, F.col(f"{name}_before")).otherwise(
            F.col(f"{name}_after")
        )
        return F.when(F.least(gap_before, gap_after) <= tolerance_ms, value).alias(name)

    is_anchor = F.col("slot_1").isNotNull() & (
        F.col("hour") == period_index(time_ms, HOUR_MS)
    )
    anchor_df = pivoted_df.withColumns(candidate_cols).filter(is_anchor)
    return anchor_df.select(
        "session_id", measured_at(), "slot_1", *map(nearest_value, SLOT_COLUMNS[1:])
    )
