"""Sessionize the point stream into activity periods per sensor."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airledger.functions.times import HOUR_MS, hour_start
from airledger.operators.alignment import measured_at, filter_valid_points
from airledger.operators.station_rows import STATION_KEY
from airledger.session import materialize
from airledger.sinks.table import Table, TableSpec, partition_by_day
from airledger.streaming.batches import start_batches

_PERIOD_SCHEMA = "sensor_id string, period_start timestamp, period_end timestamp, instant_count bigint"

EVENT_TIMES = TableSpec(
    "sensor_id string, measured_at timestamp",
    STATION_KEY,
    partition_by_day("measured_at"),
)
ACTIVITY_PERIODS = TableSpec(
    _PERIOD_SCHEMA, ["sensor_id", "period_end"], partition_by_day("period_end")
)


class ActivityStream:
    """Maintains each sensor's activity periods: runs of event times at most ``max_gap_ms`` apart.

    New event times are aggregated by sensor and hour, then merged with existing periods within the gap threshold.
    A late point can therefore bridge two periods, and a micro-batch doesn't need to read earlier date partitions.
    The gap threshold must be at least one hour.
    """

    def __init__(self, spark: SparkSession, folder: str, max_gap_ms: int = 2 * HOUR_MS):
        if max_gap_ms < HOUR_MS:
            raise ValueError("The pause that ends a period must be at least an hour.")
        self._checkpoint = f"{folder}/_checkpoints/activity"
        self._max_pause_ms = max_gap_ms
        self.instants = Table(spark, f"{folder}/instants", EVENT_TIMES)
        self.periods = Table(spark, f"{folder}/activity_periods", ACTIVITY_PERIODS)

    def start(
        self, points: DataFrame, trigger_seconds: int | None = None
    ) -> StreamingQuery:
        """Start the streaming query. Points may arrive out of order."""
        event_times = filter_valid_points(points).select("sensor_id", measured_at())
        return start_batches(event_times, self.merge, self._checkpoint, trigger_seconds)

    def merge(self, batch: DataFrame) -> None:
        """Insert the batch's new event times and merge them into the periods, with any left by an interrupted run."""
        self.instants.insert_missing(batch.distinct())
        pending_events = self.instants.written_since(
            self.periods.state().tags.get("instants_version", 0)
        )
        hourly_intervals = pending_events.groupBy(
            "sensor_id", hour_start("measured_at")
        ).agg(
            F.min("measured_at").alias("period_start"),
            F.max("measured_at").alias("period_end"),
            F.count("*").alias("instant_count"),
        )
        hourly_intervals = materialize(hourly_intervals.drop("hour_start"))
        earliest_end = F.timestamp_millis(
            F.unix_millis(F.min("period_start")) - self._max_pause_ms
        )
        lookback_bounds = hourly_intervals.groupBy("sensor_id").agg(
            earliest_end.alias("period_end")
        )
        candidate_periods = self.periods.read_from(lookback_bounds).join(
            lookback_bounds.toDF("sensor_id", "reach"), "sensor_id"
        )
        candidate_periods = materialize(
            candidate_periods.filter("period_end >= reach").drop("reach")
        )
        progress_tags = {"instants_version": self.instants.state().version}
        self.periods.upsert(
            self._join_spans(hourly_intervals.unionByName(candidate_periods)),
            candidate_periods.select(self.periods.key),
            progress_tags,
        )

    def _join_spans(self, intervals: DataFrame) -> DataFrame:
        sensor_window = Window.partitionBy("sensor_id").orderBy("period_start")
        max_previous_end = F.max("period_end").over(
            sensor_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap_ms = F.unix_millis("period_start") - F.unix_millis(max_previous_end)
        return (
            intervals.withColumn("follows_pause", gap_ms > self._max_pause_ms)
            .withColumn("period", F.count_if("follows_pause").over(sensor_window))
            .groupBy("sensor_id", "period")
            .agg(
                F.min("period_start").alias("period_start"),
                F.max("period_end").alias("period_end"),
                F.sum("instant_count").alias("instant_count"),
            )
        )
