"""Gap, stuck-value and spike detection, resampling and rolling statistics for station time series.

None of these operators sorts all of a sensor's rows in a single task. Rows are partitioned by hour or
by day, and only a bounded number of rows from each partition is compared across partitions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.evaluation import once
from airledger.functions.numbers import positive_or_null
from airledger.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, period_index
from airledger.operators.alignment import measured_at
from airledger.operators.joins import hot_key_condition
from airledger.operators.ordering import add_lag_column
from airledger.operators.profiles import one_row_per_metric
from airledger.operators.station_rows import measured_at_ms
from airledger.schemas import METRICS
from airledger.session import materialize


def _epoch_hour() -> Column:
    return period_index(F.col("time_ms"), HOUR_MS)


def compute_hourly_means(rows: DataFrame, metric: str = "pm25") -> DataFrame:
    """Compute the mean of positive values, as ``val``, per sensor and ``hour`` since the epoch."""
    hour = period_index(measured_at_ms(), HOUR_MS).alias("hour")
    mean = F.sum(metric).cast("double") / F.count("*")
    return (
        rows.filter(F.col(metric) > 0).groupBy("sensor_id", hour).agg(mean.alias("val"))
    )


def find_gaps(
    rows: DataFrame, min_gap_ms: int = MINUTE_MS, factor: int = 3
) -> DataFrame:
    """Find intervals between rows that exceed both ``min_gap_ms`` and ``factor`` times the sensor's lower median.

    The median interval is computed from counts of distinct interval lengths. These lengths sum to no more
    than the series' time span, so a year has at most about 250,000 of them.
    """
    times = rows.select("sensor_id", measured_at_ms().alias("time_ms"))
    intervals = add_lag_column(
        times, ["sensor_id"], "time_ms", _epoch_hour(), "previous_ms"
    ).filter("previous_ms IS NOT NULL")
    gap = F.col("time_ms") - F.col("previous_ms")
    # Short intervals are only counted. Long ones keep their end time because they may be gaps.
    long_interval_end = F.when(gap > min_gap_ms, F.col("time_ms")).alias("end_ms")
    interval_counts = materialize(
        intervals.groupBy("sensor_id", gap.alias("gap_ms"), long_interval_end).count()
    )

    sensor_window = Window.partitionBy("sensor_id")
    reaches_median = 2 * F.sum("count").over(sensor_window.orderBy("gap_ms")) >= F.sum(
        "count"
    ).over(sensor_window)
    median_intervals = (
        interval_counts.groupBy("sensor_id", "gap_ms")
        .agg(F.sum("count").alias("count"))
        .withColumn("reaches_half", reaches_median)
        .filter("reaches_half")
        .groupBy("sensor_id")
        .agg(F.min("gap_ms").alias("usual_ms"))
    )
    gaps = (
        interval_counts.filter("end_ms IS NOT NULL")
        .join(median_intervals, "sensor_id")
        .filter(f"gap_ms > {factor} * usual_ms")
    )
    return gaps.selectExpr(
        "sensor_id",
        "timestamp_millis(end_ms - gap_ms) AS gap_start",
        "timestamp_millis(end_ms) AS gap_end",
        "gap_ms",
        "usual_ms",
    )


def _find_runs_per_period(rows: DataFrame, min_length: int) -> DataFrame:
    """Find each metric's runs of equal values within a ``period`` that reach ``min_length`` or are ``at_edge``.

    The period is an hour for hot-key sensors. Other sensors use a day, since nearly all of their values
    would otherwise be the first or last of an hour.
    """
    period_window = Window.partitionBy("sensor_id", "period").orderBy("measured_at")
    frame_ends = -1, Window.currentRow, Window.unboundedFollowing
    preceding_window, running_window, full_window = (
        period_window.rowsBetween(Window.unboundedPreceding, end) for end in frame_ends
    )
    positions = {
        f"{name}_place": F.count(name).over(running_window) for name in METRICS
    }
    start_flags = {
        f"{name}_starts": F.isnotnull(name)
        & ~F.last(name, ignorenulls=True).over(preceding_window).eqNullSafe(F.col(name))
        for name in METRICS
    }

    def run_state_struct(metric: str) -> Column:
        position = F.col(f"{metric}_place")
        is_start = F.col(f"{metric}_starts")
        latest_start = F.max(F.when(is_start, position))
        return F.struct(
            F.col(metric).alias("val"),
            position.alias("place"),
            latest_start.over(running_window).alias("start"),
            latest_start.over(full_window).alias("last_start"),
            F.max(F.when(is_start, F.col("measured_at")))
            .over(running_window)
            .alias("run_start"),
        )

    hour, day = (
        period_index(measured_at_ms(), period_ms) for period_ms in (HOUR_MS, DAY_MS)
    )
    return (
        rows.withColumn(
            "period", F.when(hot_key_condition(rows, "sensor_id"), hour).otherwise(day)
        )
        .withColumns(positions | start_flags)
        .withColumns({metric: run_state_struct(metric) for metric in METRICS})
        .transform(one_row_per_metric, ["sensor_id", "period", "measured_at"])
        .withColumns(
            {
                "at_edge": F.expr("start IN (1, last_start)"),
                "length": F.expr("place - start + 1"),
            }
        )
        .filter(
            F.isnotnull("val") & (F.col("at_edge") | (F.col("length") >= min_length))
        )
        .groupBy(
            "sensor_id", "metric", "period", "start", "at_edge", "val", "run_start"
        )
        .agg(
            F.max("measured_at").alias("run_end"), F.max("length").alias("value_count")
        )
    )


def find_stuck_runs(rows: DataFrame, min_length: int = 10) -> DataFrame:
    """Find maximal runs of a repeated value per sensor and metric. Nulls and time gaps don't break a run."""
    series_key = ["sensor_id", "metric"]
    # Only the first and last run of each period can continue into another period.
    period_runs = _find_runs_per_period(rows, min_length).withColumn(
        "inner_period", F.when(~F.col("at_edge"), F.col("period"))
    )
    merge_window = Window.partitionBy(*series_key, "inner_period").orderBy("run_start")
    is_continuation = (F.col("start") == 1) & F.lag("val").over(
        merge_window
    ).eqNullSafe(F.col("val"))
    runs = (
        period_runs.withColumn("starts_run", ~is_continuation)
        .withColumn(
            "run",
            F.count_if("starts_run").over(
                merge_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*series_key, "inner_period", "run", "val")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("value_count").alias("value_count"),
        )
    )
    return runs.filter(F.col("value_count") >= min_length).select(
        *series_key, "run_start", "run_end", "value_count", "val"
    )


def find_spikes(
    rows: DataFrame, metric: str = "pm25", half_window: int = 5, factor: int = 5
) -> DataFrame:
    """Find spikes using a Hampel filter over each reading and the ``half_window`` values on either side.

    A spike differs from the window's median by more than ``factor`` times the median absolute deviation,
    which is floored at 1.
    """
    values = rows.filter(F.col(metric).isNotNull()).select(
        "sensor_id", measured_at_ms().alias("time_ms"), metric
    )
    hour_window = Window.partitionBy("sensor_id", "hour").orderBy("time_ms")
    row_index = F.row_number().over(hour_window) - 1
    row_count = F.count("*").over(
        hour_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    with_edge_distance = values.withColumn("hour", _epoch_hour()).withColumn(
        "depth", F.least(row_index, row_count - row_index - 1)
    )

    # Readings whose window fits within their hour are evaluated in that hour's partition. The rest are
    # evaluated in a per-sensor boundary partition (on_seam), which also holds copies of the neighbours they need.
    edge_distance = F.col("depth")
    boundary_flag = F.explode(
        F.when(edge_distance < 2 * half_window, F.lit([False, True])).otherwise(
            F.lit([False])
        )
    )
    neighbour_window = Window.partitionBy(
        "sensor_id", F.when(~F.col("on_seam"), F.col("hour"))
    ).orderBy("time_ms")
    candidates = (
        with_edge_distance.withColumn("on_seam", boundary_flag)
        .withColumn(
            "around",
            F.collect_list(metric).over(
                neighbour_window.rowsBetween(-half_window, half_window)
            ),
        )
        .filter(
            (F.col("on_seam") == (edge_distance < half_window))
            & (F.size("around") == 2 * half_window + 1)
        )
    )
    median = F.col("local_median")
    abs_deviation = F.abs(F.col(metric) - median)
    sorted_deviations = F.sort_array(
        F.transform("around", lambda value: F.abs(value - median))
    )
    return (
        candidates.withColumn("local_median", once(F.sort_array("around")[half_window]))
        .filter(abs_deviation > factor)
        .withColumn("local_mad", once(sorted_deviations[half_window]))
        .filter(abs_deviation > factor * F.col("local_mad"))
        .select("sensor_id", measured_at(), metric, "local_median", "local_mad")
    )


def resample(
    rows: DataFrame, step_ms: int = 10 * MINUTE_MS, max_gap_ms: int = 2 * HOUR_MS
) -> DataFrame:
    """Resample every metric at multiples of ``step_ms``, interpolating linearly across gaps up to ``max_gap_ms``.

    Only the first and last value in each time bucket can affect a grid point, so the rest are never shuffled.
    """

    def first_last_struct(metric: str) -> Column:
        time_ms = f"if({metric} IS NULL, NULL, unix_millis(measured_at))"
        first = (
            f"min({time_ms}) AS to_ms, double(min_by({metric}, {time_ms})) AS to_val"
        )
        last = f"max({time_ms}) AS last_ms, double(max_by({metric}, {time_ms})) AS last_val"
        return F.expr(f"struct({first}, {last})").alias(metric)

    buckets = rows.groupBy(
        "sensor_id", period_index(measured_at_ms(), step_ms).alias("cell")
    ).agg(*map(first_last_struct, METRICS))
    metric_buckets = one_row_per_metric(buckets, ["sensor_id", "cell"]).filter(
        "to_ms IS NOT NULL"
    )
    series_window = Window.partitionBy("sensor_id", "metric").orderBy("cell")
    segments = metric_buckets.withColumns(
        {
            "from_ms": F.lag("last_ms").over(series_window),
            "from_val": F.lag("last_val").over(series_window),
        }
    )
    can_interpolate = F.col("to_ms") - F.col("from_ms") <= max_gap_ms
    first_bucket = F.when(
        can_interpolate, period_index(F.col("from_ms"), step_ms) + 1
    ).otherwise(F.col("cell"))
    grid = (
        segments.filter(can_interpolate | (F.col("to_ms") == F.col("cell") * step_ms))
        .withColumn("grid_cell", F.explode(F.sequence(first_bucket, F.col("cell"))))
        .withColumn("grid_ms", F.col("grid_cell") * step_ms)
    )
    interpolation_expr = (
        "from_val + (to_val - from_val) * (grid_ms - from_ms) / (to_ms - from_ms)"
    )
    return grid.selectExpr(
        "sensor_id",
        "metric",
        "timestamp_millis(grid_ms) AS grid_at",
        f"if(grid_ms = to_ms, to_val, {interpolation_expr}) AS val",
        "grid_ms != to_ms AS interpolated",
    )


def compute_rolling_stats(
    rows: DataFrame, metric: str = "pm25", hours: int = 24
) -> DataFrame:
    """Compute the count, mean and max of positive values over the trailing ``hours`` for every row.

    A sliding frame would re-aggregate the entire window for each row. Instead, the window is split into the
    start of the row's own hour, the full hours before it, and the end of the hour in which the window begins.
    The two partial hours use running aggregates, so the work per row is constant.
    """
    values = rows.select(
        "sensor_id",
        measured_at_ms().alias("time_ms"),
        positive_or_null(F.col(metric)).alias("val"),
    )

    def window_stats_struct(value: Column, window) -> Column:
        aggs = {"n": F.count(value), "total": F.sum(value), "peak": F.max(value)}
        return F.struct(*(agg.over(window).alias(name) for name, agg in aggs.items()))

    # Copy each value to its expiry time, so it shares a partition with the last rows whose window includes it.
    expiry_events = values.filter("val IS NOT NULL").withColumn(
        "time_ms", F.col("time_ms") + hours * HOUR_MS
    )
    events = values.withColumn("is_row", F.lit(True)).unionByName(
        expiry_events.withColumn("is_row", F.lit(False))
    )
    hour_window = Window.partitionBy("sensor_id", "hour").rowsBetween(
        Window.unboundedPreceding, 0
    )
    is_row, val = F.col("is_row"), F.col("val")
    partial_hours = (
        events.withColumn("hour", _epoch_hour())
        .withColumn(
            "oldest",
            window_stats_struct(
                F.when(~is_row, val),
                hour_window.orderBy(F.desc("time_ms"), is_row.desc()),
            ),
        )
        .filter(is_row)
        .withColumn("own", window_stats_struct(val, hour_window.orderBy("time_ms")))
    )

    full_hours_window = (
        Window.partitionBy("sensor_id").orderBy("hour").rangeBetween(1 - hours, -1)
    )
    full_hour_stats = F.struct(
        F.coalesce(F.sum(F.count(val)).over(full_hours_window), F.lit(0)).alias("n"),
        F.sum(F.sum(val)).over(full_hours_window).alias("total"),
        F.max(F.max(val)).over(full_hours_window).alias("peak"),
    )
    full_hours = (
        values.withColumn("hour", _epoch_hour())
        .groupBy("sensor_id", "hour")
        .agg(full_hour_stats.alias("whole"))
    )
    count_expr = "own.n + whole.n + oldest.n"
    total_expr = (
        "coalesce(own.total, 0) + coalesce(whole.total, 0) + coalesce(oldest.total, 0)"
    )
    return partial_hours.join(full_hours, ["sensor_id", "hour"]).select(
        "sensor_id",
        measured_at(),
        F.expr(count_expr).alias("value_count"),
        F.expr(f"try_divide(double({total_expr}), {count_expr})").alias(
            f"mean_{hours}h"
        ),
        F.greatest("own.peak", "whole.peak", "oldest.peak").alias(f"max_{hours}h"),
    )
