"""Aggregate incoming points into hourly statistics per stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airledger.functions.times import hour_start
from airledger.operators.alignment import measured_at, filter_valid_points
from airledger.sinks.table import Table, TableSpec, partition_by_day
from airledger.streaming.batches import start_batches

LATEST_POINTS = TableSpec(
    "stream_id bigint, measured_at timestamp, seq bigint, val double",
    ["stream_id", "measured_at"],
    partition_by_day("measured_at"),
)
HOURLY_STATS = TableSpec(
    "stream_id bigint, hour_start timestamp, point_count bigint, min_val double, max_val double, mean_val double",
    ["stream_id", "hour_start"],
    partition_by_day("hour_start"),
)


class HourlyStatsStream:
    """Maintains statistics per stream and hour. Corrections replace earlier values, so affected hours are recomputed."""

    def __init__(self, spark: SparkSession, folder: str):
        self._checkpoint = f"{folder}/_checkpoints/hourly_stats"
        self.points = Table(spark, f"{folder}/latest_points", LATEST_POINTS)
        self.stats = Table(spark, f"{folder}/hourly_stats", HOURLY_STATS)

    def start(
        self, points: DataFrame, trigger_seconds: int | None = None
    ) -> StreamingQuery:
        """Start the streaming query. Points may arrive out of order."""
        valid_points = filter_valid_points(points).select(
            "stream_id", measured_at(), "seq", "val"
        )
        return start_batches(
            valid_points, self.merge, self._checkpoint, trigger_seconds
        )

    def merge(self, batch: DataFrame) -> None:
        """Upsert each point's latest value, and recompute the hours affected by the batch."""
        is_initial_load = self.points.is_empty()
        latest_aggs = [F.max("seq").alias("seq"), F.max_by("val", "seq").alias("val")]
        upserted_points = self.points.accumulate(
            batch.groupBy(self.points.key).agg(*latest_aggs), *latest_aggs
        )
        columns = ["stream_id", hour_start("measured_at"), "val"]
        points_to_aggregate = upserted_points.select(columns)
        if not is_initial_load:
            affected_hours = points_to_aggregate.select(self.stats.key).distinct()
            points_to_aggregate = (
                self.points.read_near(upserted_points)
                .select(columns)
                .join(affected_hours, self.stats.key, "left_semi")
            )
        self.stats.upsert(
            points_to_aggregate.groupBy(self.stats.key).agg(
                F.count("*").alias("point_count"),
                F.min("val").alias("min_val"),
                F.max("val").alias("max_val"),
                F.avg("val").alias("mean_val"),
            )
        )
