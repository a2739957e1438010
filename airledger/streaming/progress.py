"""Track download progress from the stream of API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airledger.operators.responses import classify_responses
from airledger.operators.sessions import with_time_bounds
from airledger.sinks.table import Table, TableSpec, partition_by_hash
from airledger.streaming.batches import Lookup, current, start_batches

_DAY_EXPR = "start_ms DIV 86400000"
_TOTALS_SCHEMA = "session_id bigint, window_count bigint, empty_count bigint, next_start_ms bigint, retry_from_ms bigint"

REQUESTS = TableSpec(
    "session_id bigint, stream_id bigint, start_ms bigint, end_ms bigint, is_good boolean, has_points boolean",
    ["session_id", "stream_id", "start_ms", "end_ms"],
    _DAY_EXPR,
)
SESSION_DAYS = TableSpec(
    f"{_TOTALS_SCHEMA}, day bigint",
    ["session_id", "day"],
    partition_by_hash("session_id DIV 4096", 256),
)
SESSION_PROGRESS = TableSpec(f"{_TOTALS_SCHEMA}, has_more boolean", ["session_id"])


class DownloadProgressStream:
    """Track each session's total and empty window counts, resume position and earliest failed window.

    The state is the best outcome of each request, which retries and replays can only improve. A batch reads
    only the request partitions for its own days; other days come from one aggregate row per session and day.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._checkpoint = f"{folder}/_checkpoints/download_progress"
        self.requests = Table(spark, f"{folder}/request_outcomes", REQUESTS)
        self.days = Table(spark, f"{folder}/session_days", SESSION_DAYS)
        self.progress = Table(spark, f"{folder}/session_progress", SESSION_PROGRESS)

    def start(
        self, responses: DataFrame, sessions: Lookup, every_seconds: int | None = None
    ) -> StreamingQuery:
        """Start processing measurement responses with no null request key fields. They may arrive in any order."""
        measurement_responses = responses.filter("endpoint = 'measurements'").dropna(
            subset=self.requests.key
        )
        return start_batches(
            measurement_responses,
            lambda batch_df: self.merge(batch_df, current(sessions)),
            self._checkpoint,
            every_seconds,
        )

    def merge(self, responses: DataFrame, sessions: DataFrame) -> None:
        """Upsert each request's best outcome and recompute progress for the sessions in the batch."""
        outcomes = classify_responses(responses).selectExpr(
            *self.requests.key,
            "reason IS NULL AS is_good",
            "reason IS NULL AND try_variant_get(document, '$[0]') IS NOT NULL AS has_points",
        )
        best_outcome_aggs = [
            F.bool_or(name).alias(name) for name in ("is_good", "has_points")
        ]
        updated_requests = self.requests.accumulate(
            outcomes.groupBy(self.requests.key).agg(*best_outcome_aggs),
            *best_outcome_aggs,
        )
        windows = (
            self.requests.read_near(updated_requests)
            .join(
                updated_requests.select("session_id").distinct(),
                "session_id",
                "left_semi",
            )
            .groupBy("session_id", "start_ms", "end_ms")
            .agg(
                F.bool_or("has_points").alias("has_points"),
                F.bool_and("is_good").alias("is_good"),
            )
        )
        daily_totals = windows.groupBy(
            "session_id", F.expr(_DAY_EXPR).alias("day")
        ).agg(
            F.count("*").alias("window_count"),
            F.count_if(~F.col("has_points")).alias("empty_count"),
            F.max("end_ms").alias("next_start_ms"),
            F.min(F.when(~F.col("is_good"), F.col("start_ms"))).alias("retry_from_ms"),
        )
        updated_session_ids = self.days.upsert(daily_totals).select("session_id")
        all_daily_totals = self.days.read_near(updated_session_ids).join(
            updated_session_ids, "session_id", "left_semi"
        )
        progress = all_daily_totals.groupBy("session_id").agg(
            *(F.sum(name).alias(name) for name in ("window_count", "empty_count")),
            F.max("next_start_ms").alias("next_start_ms"),
            F.min("retry_from_ms").alias("retry_from_ms"),
        )
        progress_with_end = progress.join(
            with_time_bounds(sessions).select("session_id", "end_ms"),
            "session_id",
            "left",
        )
        self.progress.upsert(
            progress_with_end.withColumn(
                "has_more", F.col("next_start_ms") < F.col("end_ms")
            )
        )
