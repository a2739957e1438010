"""Remote service source. Executors send the requests, and each response is landed along with its request."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.folders import Folder
from airledger.operators import requests as asking
from airledger.operators import responses
from airledger.schemas import API_RESPONSES
from airledger.session import materialize
from airledger.sources.transport import OUTCOME_COLUMNS, Transport, send_all

_REQUEST_COLUMNS = list(responses.REQUEST_COLUMNS)


@dataclass(frozen=True)
class RemoteService:
    """A rate-limited client with at most ``connections`` concurrent connections, each pausing after every request."""

    spark: SparkSession
    transport: Transport
    landing_folder: str
    connections: int = 8
    pause_seconds: float = 1.0

    def landed(self) -> DataFrame:
        """Return every request sent so far with its response or failure, in the ``api_responses`` schema."""
        Folder(self.spark, self.landing_folder).create()
        return self.spark.read.schema(API_RESPONSES).parquet(self.landing_folder)

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Send the requests, append the results to the landing folder, and return the new rows.

        Requests are distributed evenly, so one long session doesn't cause skew. A time range is complete once it
        has a valid response fetched at or after its end, so a rerun fetches only failed or new ranges.
        Requests with an ``owner_name`` are sent in list order per sensor, until a response matches that owner.
        """
        landed_df = self.landed()
        max_response_id = landed_df.agg(F.max("response_id")).first()[0]
        if max_response_id is not None:
            final_responses = self._landed_for(requests).filter(
                "unix_millis(fetched_at) >= end_ms"
            )
            requests = requests.join(
                responses.classify_responses(final_responses).filter("reason IS NULL"),
                _REQUEST_COLUMNS,
                "left_anti",
            )

        if "owner_name" in requests.columns:
            partitioned_requests = requests.repartition(
                self.connections, "sensor_id"
            ).sortWithinPartitions("sensor_id", "list_pos")
        else:
            partitioned_requests = requests.repartition(
                self.connections, *_REQUEST_COLUMNS
            ).sortWithinPartitions("start_ms", *_REQUEST_COLUMNS)
        # Interleave IDs round-robin across connections, so that later requests get higher IDs.
        index_in_partition = F.monotonically_increasing_id() - F.shiftleft(
            F.spark_partition_id().cast("bigint"), 33
        )
        response_id = (
            (max_response_id or 0)
            + 1
            + index_in_partition * self.connections
            + F.spark_partition_id()
        )
        requests_with_ids = partitioned_requests.withColumn("response_id", response_id)
        passthrough_schema = requests_with_ids.select(
            "response_id", *_REQUEST_COLUMNS
        ).schema
        send_partition = partial(
            send_all,
            transport=self.transport,
            pause_seconds=self.pause_seconds,
            kept_columns=passthrough_schema.names,
        )
        results = requests_with_ids.mapInArrow(
            send_partition, f"{passthrough_schema.toDDL()}, {OUTCOME_COLUMNS}"
        )
        timestamped_results = results.withColumn(
            "fetched_at", F.timestamp_micros("fetched_us")
        )
        timestamped_results.to(landed_df.schema).write.mode("append").parquet(
            self.landing_folder
        )
        return self.landed().filter(F.col("response_id") > (max_response_id or 0))

    def refetch(self) -> DataFrame:
        """Retry the time ranges left uncovered by failed requests, and return the newly landed rows."""
        return self.fetch(materialize(asking.build_retry_requests(self.landed())))

    def sessions_and_streams(
        self, sensors: DataFrame, now: datetime, all_sessions: bool = False
    ) -> dict[str, DataFrame]:
        """Fetch session lists and details, and return them as the input tables for a sync.

        Details are fetched up to each sensor's first owned session, unless ``all_sessions`` is set.
        """
        list_responses = self.fetch(asking.build_session_list_requests(sensors, now))
        detail_requests = asking.build_session_detail_requests(
            responses.parse_session_entries(list_responses)
        )
        detail_responses = self.fetch(
            detail_requests
            if all_sessions
            else detail_requests.join(sensors["sensor_id", "owner_name"], "sensor_id")
        )
        return {
            "sensors": sensors,
            "sessions": materialize(
                responses.build_sessions_table(
                    list_responses.unionByName(detail_responses)
                )
            ),
            "session_streams": materialize(
                responses.build_streams_table(detail_responses)
            ),
        }

    def points(
        self, ranges: DataFrame, streams: DataFrame, window_ms: int
    ) -> DataFrame:
        """Fetch the sessions' time ranges in windows, as ``measurements`` rows. Failed windows yield no points."""
        requests = materialize(
            asking.build_measurement_requests(ranges, streams, window_ms)
        )
        self.fetch(requests)
        parsed_points = responses.parse_response_points(self._landed_for(requests))
        return parsed_points.select(
            responses.response_point_order().alias("seq"),
            "sensor_id",
            "stream_id",
            "time_ms",
            "val",
        )

    def _landed_for(self, requests: DataFrame) -> DataFrame:
        """Return the landed results for these range requests. The time filter skips files from older polls."""
        min_start_ms = F.lit(requests.agg(F.min("start_ms")).first()[0])
        return (
            self.landed()
            .filter(F.col("start_ms") >= min_start_ms)
            .join(requests, _REQUEST_COLUMNS, "left_semi")
        )
