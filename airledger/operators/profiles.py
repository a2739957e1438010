"""Counts, ranges and summary statistics for the station table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.numbers import zero_to_null
from airledger.functions.times import (
    DAY_MS,
    HOUR_MS,
    floor_ms,
    hour_of_day,
    parse_iso_timestamp,
    utc_day,
)
from airledger.operators.joins import join_lookup, union_with_label
from airledger.operators.station_rows import measured_at_ms
from airledger.schemas import METRICS
from airledger.session import materialize

# Maps each metric to a column name with a unit suffix, in display order.
UNIT_LABELS = {
    "temperature": "temperature_f",
    "humidity": "humidity_pct",
    "pm1": "pm1_ugm3",
    "pm25": "pm25_ugm3",
    "pm10": "pm10_ugm3",
}

# Split the sum of squares into high and low parts to avoid bigint overflow.
_SQUARE_SPLIT = 10**8
_SUM_TERM_EXPRS = {
    "n": "1",
    "total": "cents",
    "high": f"cents * cents DIV {_SQUARE_SPLIT}",
    "low": f"cents * cents % {_SQUARE_SPLIT}",
}
_SERIES_KEY = ["sensor_id", "metric"]


def _metric_stats_struct(metric: str) -> Column:
    positive = f"if({metric} > 0, {metric}, NULL)"
    aggs = f"count({positive}) AS value_count, min({positive}) AS min_val, max({positive}) AS max_val, sum({positive}) AS total"
    return F.expr(f"struct({aggs})").alias(metric)


def one_row_per_metric(
    rows: DataFrame, keys: Sequence[str], metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Unpivot per-metric struct columns into rows with the keys, ``metric`` and the struct's fields."""
    return rows.unpivot(list(keys), list(metrics), "metric", "fields").select(
        *keys, "metric", "fields.*"
    )


def _with_mean(totals: DataFrame) -> DataFrame:
    return totals.withColumn(
        "mean_val", F.try_divide(F.col("total").cast("double"), "value_count")
    ).drop("total")


def profile_metrics(
    rows: DataFrame, sensors: DataFrame, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Compute the count, min, max and mean of positive values for every station and metric."""
    totals = sensors.join(
        rows.groupBy("sensor_id").agg(*map(_metric_stats_struct, metrics)),
        "sensor_id",
        "left",
    )
    return _with_mean(
        one_row_per_metric(totals, ["station"], metrics).fillna(0, ["value_count"])
    )


def _is_outlier(sigma: int) -> Column:
    """Check whether ``cents`` is more than ``sigma`` standard deviations from the mean, using the moment sums.

    In integer arithmetic, with ``k = sigma``, the test is ``(n x - total)^2 + k^2 total^2 > k^2 n squares``.
    A cheap double-precision check rules out most values and an exact decimal check decides the rest,
    so a value exactly at the threshold is kept.
    """

    def exceeds_threshold(sql_type: str, tolerance_factor: str) -> str:
        distance, total, high = (
            f"CAST({term} AS {sql_type})"
            for term in ("n * cents - total", "total", "high")
        )
        sum_sq = f"({high} * {_SQUARE_SPLIT} + low)"
        sigma_sq = sigma**2
        return f"{distance} * {distance} + {sigma_sq} * {total} * {total} > {sigma_sq} * n * {sum_sq} * {tolerance_factor}"

    return F.expr(
        f"{exceeds_threshold('double', '0.999999D')} AND {exceeds_threshold('decimal(19, 0)', '1')}"
    )


def profile_sigma_clipped(
    rows: DataFrame,
    sigma: int = 3,
    max_passes: int = 10,
    values_per_task: int = 200_000,
) -> DataFrame:
    """Summarize each sensor's positive values after removing outliers by iterative sigma clipping.

    Each pass runs over distinct value counts. A (sensor, metric) series with at most ``values_per_task`` distinct
    values runs all passes after a single shuffle. Larger series use a distributed path that gives the same result.
    """
    unpivoted = rows.unpivot("sensor_id", list(METRICS), "metric", "val")
    counts = materialize(
        unpivoted.filter("val > 0").groupBy(*_SERIES_KEY, "val").count()
    )
    values = counts.withColumn("cents", F.expr("bigint(val * 100)"))
    series_sizes = counts.groupBy(_SERIES_KEY).agg(F.count("*").alias("size"))
    large_series = materialize(series_sizes.filter(F.col("size") > values_per_task))
    with_size = join_lookup(
        values, large_series, _SERIES_KEY, spread_by="cents", how="left"
    )

    stats = _sigma_clip_single_task(
        with_size.filter("size IS NULL"), _is_outlier(sigma), max_passes
    )
    if not large_series.isEmpty():
        large_series_values = materialize(
            with_size.filter("size IS NOT NULL").drop("size")
        )
        stats = stats.unionByName(
            _sigma_clip_distributed(large_series_values, _is_outlier(sigma), max_passes)
        )
    output_exprs = (
        "value_count",
        "n AS kept_count",
        "round_count",
        "min_val",
        "max_val",
        "total / (n * 100) AS mean_val",
    )
    return stats.selectExpr(*_SERIES_KEY, *output_exprs)


def _moment_sums(is_inlier: Column) -> dict[str, Column]:
    return {
        name: F.sum(F.when(is_inlier, F.expr(f"count * ({term})")))
        for name, term in _SUM_TERM_EXPRS.items()
    }


def _summarize_inliers(
    values: DataFrame, is_inlier: Column, round_count: Column
) -> DataFrame:
    inlier_val = F.when(is_inlier, F.col("val"))
    return values.groupBy(_SERIES_KEY).agg(
        F.sum("count").alias("value_count"),
        F.max(round_count).alias("round_count"),
        F.min(inlier_val).alias("min_val"),
        F.max(inlier_val).alias("max_val"),
        *(total.alias(name) for name, total in _moment_sums(is_inlier).items()),
    )


def _sigma_clip_single_task(
    values: DataFrame, is_outlier: Column, max_passes: int
) -> DataFrame:
    values = values.withColumn("dropped_in", F.lit(0))
    is_inlier = F.col("dropped_in") == 0
    sums = {
        name: total.over(Window.partitionBy(_SERIES_KEY))
        for name, total in _moment_sums(is_inlier).items()
    }
    for pass_num in range(1, max_passes + 1):
        dropped_in = F.when(is_inlier & is_outlier, pass_num).otherwise(
            F.col("dropped_in")
        )
        values = (
            values.withColumns(sums).withColumn("dropped_in", dropped_in).drop(*sums)
        )
    return _summarize_inliers(values, is_inlier, F.col("dropped_in"))


def _sigma_clip_distributed(
    values: DataFrame, is_outlier: Column, max_passes: int
) -> DataFrame:
    """Sigma-clip with one aggregation per pass.

    Inliers always form a contiguous range, so the next pass only needs one summary row per series.
    """
    stats = materialize(_summarize_inliers(values, F.lit(True), F.lit(0)))
    was_inlier = F.expr("val BETWEEN min_val AND max_val")
    for pass_num in range(1, max_passes + 1):
        round_count = F.when(was_inlier & is_outlier, pass_num).otherwise(
            F.col("round_count")
        )
        stats = materialize(
            _summarize_inliers(
                join_lookup(values, stats, _SERIES_KEY, "cents"),
                was_inlier & ~is_outlier,
                round_count,
            )
        )
        if stats.filter(F.col("round_count") == pass_num).isEmpty():
            break
    return stats


def count_and_time_range_aggs() -> list[Column]:
    """Return aggregate expressions for the row count and the first and last timestamps."""
    timestamp = F.col("measured_at")
    return [
        F.count("*").alias("row_count"),
        F.min(timestamp).alias("first_at"),
        F.max(timestamp).alias("last_at"),
    ]


def count_station_rows(rows: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return the row count and time range of every station, including stations with no rows."""
    counts = sensors.join(
        rows.groupBy("sensor_id").agg(*count_and_time_range_aggs()), "sensor_id", "left"
    )
    return counts.fillna(0, ["row_count"]).select(
        "station", "row_count", "first_at", "last_at"
    )


def get_latest_station_rows(
    rows: DataFrame, sensors: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each station's latest rows, with units in the column names. Older rows are dropped before the shuffle."""
    recency_rank = F.row_number().over(
        Window.partitionBy("sensor_id").orderBy(F.desc("measured_at"))
    )
    latest = (
        rows.withColumn("recency", recency_rank)
        .filter(F.col("recency") <= limit)
        .join(sensors, "sensor_id")
    )
    metric_cols = (F.col(metric).alias(label) for metric, label in UNIT_LABELS.items())
    return latest.select("station", "recency", "measured_at", *metric_cols)


def compute_daily_health(rows: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute completeness and plausibility counts per station and UTC day, from its first day to its last."""
    hour_bit = F.call_function("shiftleft", F.lit(1), hour_of_day(measured_at_ms()))
    is_implausible = "pm1 > pm25 OR pm25 > pm10 OR least(pm1, pm25, pm10) < 0 OR humidity NOT BETWEEN 0 AND 100"
    is_missing_location = (
        zero_to_null(F.col("latitude")).isNull()
        | zero_to_null(F.col("longitude")).isNull()
    )
    counts = {
        "row_count": F.count("*"),
        "hours_covered": F.bit_count(F.bit_or(hour_bit)),
        "incomplete_count": F.count_if(
            F.expr(" OR ".join(f"{metric} IS NULL" for metric in METRICS))
        ),
        "implausible_count": F.count_if(F.expr(is_implausible)),
        "unlocated_count": F.count_if(is_missing_location),
    }
    active_days = rows.groupBy("sensor_id", utc_day(measured_at_ms()).alias("day")).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    # Fill date gaps by exploding each active day into itself and the empty days that follow it.
    day = F.col("day")
    fill_end_day = F.date_sub(
        F.lead(day).over(Window.partitionBy("sensor_id").orderBy(day)), 1
    )
    all_days = (
        active_days.join(sensors, "sensor_id")
        .withColumn("through", F.coalesce(fill_end_day, day))
        .withColumn(
            "days_on", F.explode(F.sequence(F.lit(0), F.date_diff("through", day)))
        )
    )
    filled_counts = (
        F.when(F.col("days_on") == 0, F.col(name)).otherwise(0).alias(name)
        for name in counts
    )
    return all_days.select(
        "station", F.date_add(day, "days_on").alias("utc_day"), *filled_counts
    )


def build_rollups(rows: DataFrame) -> DataFrame:
    """Build hourly and daily rollups of positive values, per sensor and fleet-wide.

    Rows are aggregated once by sensor and hour, and the three coarser levels are derived from that result.
    Metrics are unpivoted only at the end, so no aggregation needs a separate group per metric.
    """

    def merge_stats(metric: str) -> Column:
        agg_fns = {
            "value_count": F.sum,
            "min_val": F.min,
            "max_val": F.max,
            "total": F.sum,
        }
        return F.struct(
            *(
                agg_fn(f"{metric}.{name}").alias(name)
                for name, agg_fn in agg_fns.items()
            )
        ).alias(metric)

    hourly = rows.groupBy(
        "sensor_id", floor_ms(measured_at_ms(), HOUR_MS).alias("hour_ms")
    ).agg(*map(_metric_stats_struct, METRICS))
    hourly = hourly.withColumn("day_ms", floor_ms(F.col("hour_ms"), DAY_MS))
    keys = ["sensor_id", "hour_ms", "day_ms"]
    coarser_levels = hourly.groupingSets(
        [["sensor_id", "day_ms"], ["hour_ms"], ["day_ms"]], *keys
    )
    all_levels = hourly.unionByName(coarser_levels.agg(*map(merge_stats, METRICS)))
    totals = one_row_per_metric(all_levels, keys).filter("value_count > 0")
    return _with_mean(totals).selectExpr(
        "if(hour_ms IS NULL, 'day', 'hour') AS grain",
        "timestamp_millis(coalesce(hour_ms, day_ms)) AS period_start",
        "sensor_id IS NULL AS is_fleet",
        "coalesce(sensor_id, '') AS sensor_id",
        "metric",
        "value_count",
        "min_val",
        "max_val",
        "mean_val",
    )


def unify_readings(node_readings: DataFrame, station_rows: DataFrame) -> DataFrame:
    """Union node readings and station rows, labelled by origin, with parsed timestamps and temperatures in Celsius."""
    observed_at = F.col("observed_at")
    from_epoch_ms = F.timestamp_millis(
        F.when(observed_at.rlike(r"^[0-9]{13}\z"), observed_at.try_cast("bigint"))
    )
    nodes = node_readings.withColumnsRenamed(
        {"node_key": "row_key", "temperature": "temperature_c"}
    ).withColumn(
        "measured_at", F.coalesce(parse_iso_timestamp(observed_at), from_epoch_ms)
    )
    stations = station_rows.select(
        F.concat_ws("/", "sensor_id", measured_at_ms()).alias("row_key"),
        "sensor_id",
        "measured_at",
        ((F.col("temperature") - 32).cast("double") / 1.8).alias("temperature_c"),
        *(
            F.col(metric).cast("double")
            for metric in METRICS
            if metric != "temperature"
        ),
    )
    metrics = ["temperature_c", "humidity", "pm1", "pm25", "pm10", "co", "no2"]
    unified = union_with_label("origin", {"node": nodes, "station": stations})
    return unified.select("origin", "row_key", "sensor_id", "measured_at", *metrics)
