"""Ordered operations on series that are too long for one task.

A window partitioned only by sensor would put a high-volume sensor's entire history into one task. These
operators split each series into buckets, usually hours, process each bucket, and then combine the results using
one or two rows per bucket. Timestamps are whole milliseconds, so an hour has at most 3.6 million distinct values.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.session import materialize


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: str | Column
) -> DataFrame:
    """Deduplicate by key, keeping the first row in sort order. Spark drops the rest both before and after the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    bucket: Column,
    amounts: dict[str, Column],
) -> DataFrame:
    """Add each amount's cumulative sum over the series, including the current row.

    A series is ordered by ``bucket`` and then by ``order_by``, which must be unique within a bucket.
    """
    bucketed_df = df.withColumn("_bucket", bucket)
    bucket_keys = [*keys, "_bucket"]

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_sums_df = bucketed_df.groupBy(bucket_keys).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    prefix_sums = F.struct(
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(name)
            for name in amounts
        )
    )
    offsets_df = bucket_sums_df.select(*bucket_keys, prefix_sums.alias("_carried"))

    running_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_totals_df = bucketed_df.withColumns(
        {name: F.sum(amount).over(running_window) for name, amount in amounts.items()}
    )
    # The window already partitioned and sorted these rows by bucket, so a merge join needn't shuffle or sort them again.
    totals = {name: F.col("_carried")[name] + F.col(name) for name in amounts}
    return (
        partial_totals_df.join(offsets_df.hint("merge"), bucket_keys)
        .withColumns(totals)
        .drop("_bucket", "_carried")
    )


def add_lag_column(
    df: DataFrame, keys: Sequence[str], order_by: str, bucket: Column, output_col: str
) -> DataFrame:
    """Add the previous row's ``order_by`` value as ``output_col``, or null for the first row of a series."""
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(order_by)
    lagged_df = df.withColumn("_bucket", bucket).withColumns(
        {
            output_col: F.lag(order_by).over(bucket_window),
            "_next": F.lead(order_by).over(bucket_window),
        }
    )
    # Only each bucket's first and last rows go into the series-wide window partition.
    is_interior = F.col(output_col).isNotNull() & F.col("_next").isNotNull()
    boundary_window = Window.partitionBy(
        *keys, F.when(is_interior, F.col("_bucket"))
    ).orderBy(order_by)
    return lagged_df.withColumn(
        output_col, F.coalesce(output_col, F.lag(order_by).over(boundary_window))
    ).drop("_bucket", "_next")


def add_global_row_number(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add a global 1-based row number, sorting range partitions in parallel.

    Only one summary row per shuffle partition is collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sorted_df = materialize(
        sorted_df.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.count("*"), F.min("_serial")).collect()
    )
    starts = accumulate((size for _, size, _ in partition_stats), initial=1)
    offsets = {
        partition_id: start - min_serial
        for (partition_id, _, min_serial), start in zip(partition_stats, starts)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    row_number = F.col("_serial") + F.expr(f"array({offsets_sql})[_range]")
    return sorted_df.withColumn(output_col, row_number).drop("_range", "_serial")
