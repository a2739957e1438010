"""Approximate fleet-wide statistics. Each takes one scan and shuffles only fixed-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.numbers import positive_or_null
from airledger.functions.times import utc_day
from airledger.operators.alignment import filter_valid_points
from airledger.operators.joins import join_lookup
from airledger.operators.station_rows import measured_at_ms
from airledger.schemas import METRICS

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def approx_daily_quantiles(rows: DataFrame, accuracy: int = 5_000) -> DataFrame:
    """Estimate quantiles of each metric's positive values per UTC day, with a rank error of about 1 / accuracy."""

    def summarize_metric(metric: str):
        value = positive_or_null(F.col(metric))
        quantiles = F.percentile_approx(value, list(QUANTILES.values()), accuracy)
        return F.struct(
            F.count(value).alias("value_count"), quantiles.alias("quantiles")
        ).alias(metric)

    daily = rows.groupBy(utc_day(measured_at_ms()).alias("utc_day")).agg(
        *map(summarize_metric, METRICS)
    )
    summaries = daily.unpivot("utc_day", list(METRICS), "metric", "summary").filter(
        "summary.value_count > 0"
    )
    quantile_cols = (
        F.col("summary.quantiles")[index].alias(name)
        for index, name in enumerate(QUANTILES)
    )
    return summaries.select("utc_day", "metric", "summary.value_count", *quantile_cols)


def approx_distinct_timestamps(
    points: DataFrame, precision_bits: int = 15
) -> DataFrame:
    """Estimate distinct (sensor, timestamp) pairs and streams per fetch day, merging HLL sketches for ``all`` days."""
    day = utc_day(F.unix_millis("fetched_at")).alias("day")
    daily = (
        filter_valid_points(points)
        .groupBy(day)
        .agg(
            F.count("*").alias("point_count"),
            F.hll_sketch_agg(F.xxhash64("sensor_id", "time_ms"), precision_bits).alias(
                "instants"
            ),
            F.hll_sketch_agg("stream_id", precision_bits).alias("streams"),
        )
    )
    exploded = daily.withColumn(
        "fetch_day", F.explode(F.array(F.col("day").cast("string"), F.lit("all")))
    )
    return exploded.groupBy("fetch_day").agg(
        F.sum("point_count").alias("point_count"),
        F.hll_sketch_estimate(F.hll_union_agg("instants")).alias("approx_instants"),
        F.hll_sketch_estimate(F.hll_union_agg("streams")).alias("approx_streams"),
    )


def find_frequent_values(
    points: DataFrame, streams: DataFrame, min_support: float = 0.01
) -> DataFrame:
    """Find the most frequent values (heavy hitters) for each measurement type.

    Includes every value with a relative frequency of at least ``min_support``, and none below half of it.
    """
    stream_types = streams.filter(
        "measurement_type IS NOT NULL AND stream_id != 0"
    ).select("stream_id", "measurement_type")
    points_with_type = join_lookup(
        points.filter("val IS NOT NULL"), stream_types, "stream_id", spread_by="seq"
    )
    # At most 2 / min_support values can reach half of min_support. Adding zero normalizes -0.0 to 0.0.
    top_k = F.expr(
        f"approx_top_k(val + 0.0D, {round(2 / min_support)}, {round(40 / min_support)})"
    )
    top_k_by_type = points_with_type.groupBy("measurement_type").agg(
        top_k.alias("top"), F.count("*").alias("type_count")
    )
    value_counts = top_k_by_type.select(
        "measurement_type", F.inline("top").alias("val", "approx_count"), "type_count"
    )
    return value_counts.filter(
        F.col("approx_count") >= 0.75 * min_support * F.col("type_count")
    )
