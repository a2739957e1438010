"""Deduplicate the point stream, keeping the first occurrence of each point."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airledger.functions.times import DAY_MS
from airledger.operators.alignment import measured_at, filter_valid_points
from airledger.operators.ordering import keep_first_per_key
from airledger.schemas import MEASUREMENTS
from airledger.sinks.table import Table, TableSpec, partition_by_day
from airledger.streaming.batches import start_batches

FIRST_SEEN_POINTS = TableSpec(
    "stream_id bigint, measured_at timestamp, seq bigint, sensor_id string, val double",
    ["stream_id", "measured_at"],
    partition_by_day("measured_at"),
)
OUT_OF_HORIZON_POINTS = TableSpec(MEASUREMENTS, ["seq"], partition_by_day("fetched_at"))


class FirstSeenStream:
    """Keeps each point's first value. Points more than ``horizon_ms`` from their fetch time go to a separate table.

    With a watermark, one bad clock could cause every other point to be treated as late. Here acceptance depends
    only on the row itself, and the horizon limits the date partitions that a micro-batch is deduplicated against.
    """

    def __init__(self, spark: SparkSession, folder: str, horizon_ms: int = DAY_MS):
        self._checkpoint = f"{folder}/_checkpoints/first_seen"
        self._is_timely = F.expr(
            f"abs(time_ms * 1000 - unix_micros(fetched_at)) <= {horizon_ms * 1000}"
        )
        self.points = Table(spark, f"{folder}/first_seen_points", FIRST_SEEN_POINTS)
        self.untimely = Table(spark, f"{folder}/untimely_points", OUT_OF_HORIZON_POINTS)

    def start(
        self, points: DataFrame, trigger_seconds: int | None = None
    ) -> StreamingQuery:
        """Start the streaming query. Points must arrive in ascending ``seq`` order."""
        return start_batches(
            filter_valid_points(points), self.merge, self._checkpoint, trigger_seconds
        )

    def merge(self, batch: DataFrame) -> None:
        """Insert the batch's points that aren't already stored."""
        self.untimely.insert_missing(batch.filter(~self._is_timely).distinct())
        in_horizon_points = batch.filter(self._is_timely).select(
            "stream_id", measured_at(), "seq", "sensor_id", "val"
        )
        self.points.insert_missing(
            keep_first_per_key(in_horizon_points, self.points.key, "seq")
        )
