"""Track station liveness from the stream of measurement points."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airledger.functions.times import HOUR_MS, epoch_ms
from airledger.operators.alignment import measured_at, filter_valid_points
from airledger.session import materialize
from airledger.sinks.table import Table, TableSpec
from airledger.streaming.batches import Lookup, current, start_batches

SENSOR_STATUS = TableSpec(
    "station string, last_at timestamp, last_fetched_at timestamp, liveness string",
    ["station"],
)


class SensorStatusStream:
    """Track each station's high-water mark and liveness. The state store holds one row per sensor."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        clock: Callable[[], datetime],
        silence_ms: int = 2 * HOUR_MS,
    ):
        self._checkpoint = f"{folder}/_checkpoints/sensor_status"
        self._clock = clock
        self._silence_ms = silence_ms
        self.status = Table(spark, f"{folder}/sensor_status", SENSOR_STATUS)

    def start(
        self, points: DataFrame, sensors: Lookup, every_seconds: int | None = None
    ) -> StreamingQuery:
        """Start the query. Points timestamped after their fetch are ignored, so clock skew can't keep a station live."""
        if self.status.is_empty():
            null_timestamps = dict.fromkeys(
                ["last_at", "last_fetched_at"], F.lit(None).cast("timestamp")
            )
            self.status.overwrite(
                self._judged(current(sensors).withColumns(null_timestamps))
            )

        def write_status(batch_df: DataFrame) -> None:
            # State is committed only if the batch is fully consumed, which a join alone doesn't guarantee.
            self.status.overwrite(
                self._judged(
                    current(sensors).join(materialize(batch_df), "sensor_id", "left")
                )
            )

        high_water_marks = (
            filter_valid_points(points)
            .select("sensor_id", measured_at(), "fetched_at")
            .filter("measured_at <= fetched_at")
            .groupBy("sensor_id")
            .agg(
                F.max("measured_at").alias("last_at"),
                F.max("fetched_at").alias("last_fetched_at"),
            )
        )
        return start_batches(
            high_water_marks,
            write_status,
            self._checkpoint,
            every_seconds,
            output_mode="complete",
        )

    def read(self) -> DataFrame:
        """Return the status with liveness recomputed, since no batch updates the table if all sensors stop reporting."""
        return self._judged(self.status.read())

    def _judged(self, high_water_marks: DataFrame) -> DataFrame:
        is_silent = (
            F.unix_millis("last_at") < epoch_ms(self._clock()) - self._silence_ms
        )
        liveness = (
            F.when(F.col("last_at").isNull(), "never")
            .when(is_silent, "silent")
            .otherwise("live")
        )
        return high_water_marks.withColumn("liveness", liveness)
