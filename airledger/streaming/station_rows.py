"""Pivot the stream of measurement points into wide station rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airledger.functions.layouts import SLOTS
from airledger.operators.alignment import (
    SLOT_COLUMNS,
    measured_at,
    map_slots_to_metrics,
    pivot_slots,
    get_stream_points,
    filter_valid_points,
)
from airledger.operators.sessions import get_streams_with_id
from airledger.operators.station_rows import (
    STATION_KEY,
    get_accepted_rows,
    validate_rows,
    get_rejected_rows,
    measured_at_ms,
)
from airledger.schemas import METRIC_TYPE, METRICS, columns_ddl
from airledger.sinks.table import Table, TableSpec, partition_by_day
from airledger.streaming.batches import Lookup, current, start_batches

SEQ_COLUMNS = tuple(f"seq_{slot}" for slot in SLOTS)


def _station_keyed_spec(*columns: str) -> TableSpec:
    schema = ", ".join(["sensor_id string", "measured_at timestamp", *columns])
    return TableSpec(schema, STATION_KEY, partition_by_day("measured_at"))


LATEST_SLOT_VALUES = _station_keyed_spec(
    columns_ddl(SLOT_COLUMNS, "double"), columns_ddl(SEQ_COLUMNS, "bigint")
)
METRIC_ROWS = _station_keyed_spec(columns_ddl(METRICS, METRIC_TYPE))
OVERFLOWING_ROWS = _station_keyed_spec(
    columns_ddl(METRICS, "double"), "bad_columns string"
)


class StationRowStream:
    """Maintain wide station rows when a timestamp's slots and corrections arrive in different micro-batches.

    Each slot's highest ``seq`` is stored with its value, so a later batch updates only the slots for
    which it has a newer point. A correction can move a row into or out of the quarantine table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._checkpoint = f"{folder}/_checkpoints/station_rows"
        self.winners = Table(spark, f"{folder}/slot_winners", LATEST_SLOT_VALUES)
        self.rows = Table(spark, f"{folder}/station_rows", METRIC_ROWS)
        self.quarantine = Table(spark, f"{folder}/overflowing_rows", OVERFLOWING_ROWS)

    def start(
        self,
        points: DataFrame,
        sessions: Lookup,
        streams: Lookup,
        every_seconds: int | None = None,
    ) -> StreamingQuery:
        """Start processing points from the streams of the given sessions. Expects one session per sensor."""

        def process_batch(batch_df: DataFrame) -> None:
            stream_slots = get_streams_with_id(current(streams)).join(
                current(sessions)["session_id", "sensor_id"], "session_id"
            )
            self.merge(get_stream_points(batch_df, stream_slots))

        valid_points = filter_valid_points(points).select(
            "seq", "stream_id", "time_ms", "val"
        )
        return start_batches(
            valid_points, process_batch, self._checkpoint, every_seconds
        )

    def merge(self, slotted_points: DataFrame) -> None:
        """Merge a batch into the latest slot values and upsert each affected row into the output or quarantine table."""
        max_seq_aggs = (
            F.expr(f"max(if(slot = {slot}, seq, NULL)) AS {name}")
            for slot, name in zip(SLOTS, SEQ_COLUMNS)
        )
        latest_values = self.winners.accumulate(
            pivot_slots(slotted_points, ["sensor_id", measured_at()], *max_seq_aggs),
            *(
                F.max_by(value_col, seq_col).alias(value_col)
                for value_col, seq_col in zip(SLOT_COLUMNS, SEQ_COLUMNS)
            ),
            *(F.max(seq_col).alias(seq_col) for seq_col in SEQ_COLUMNS),
        )
        validated_df = validate_rows(
            map_slots_to_metrics(latest_values).withColumn("time_ms", measured_at_ms())
        )
        rejected_df = self.quarantine.upsert(
            get_rejected_rows(validated_df), delete=latest_values.select(STATION_KEY)
        )
        self.rows.upsert(
            get_accepted_rows(validated_df),
            delete=rejected_df.select(STATION_KEY),
            is_laid_out=True,
        )
