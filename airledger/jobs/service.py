"""The ingest service, which runs the node sync and the station sync concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from threading import Event

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.folders import Folder
from airledger.jobs import stations
from airledger.operators.joins import union_with_label
from airledger.polling import poll
from airledger.sinks.stores import NodeStore, StationStore
from airledger.sinks.table import Table
from airledger.sources.dataset import Dataset
from airledger.sources.remote import RemoteService
from airledger.streaming import nodes

_SERVICE_START_FILE = "_service_start.json"


def utc_now() -> datetime:
    return datetime.now(UTC)


@dataclass(frozen=True)
class IngestService:
    """Runs the node and station flows with the given source, targets and clock. Each resumes from its own state."""

    source: Dataset
    node_store: NodeStore
    station_store: StationStore
    clock: Callable[[], datetime] = utc_now
    station_settings: stations.SyncSettings = stations.MAIN_SYNC
    node_poll_seconds: int = nodes.POLL_SECONDS
    remote: RemoteService | None = None

    def run(self, once: bool = False, stop_event: Event | None = None) -> None:
        """Poll both flows at their own intervals until stopped, or run each once.

        A failure in one flow never stops the other. With ``once``, failures are raised after both have finished.
        """
        stop_event = stop_event or Event()
        for table in self._targets().values():
            _get_or_init_start_version(table)

        def run_node_flow() -> None:
            interval = None if once else self.node_poll_seconds
            nodes.run_node_sync(
                self.source.stream("nodes"), self.node_store, interval, stop_event
            )

        def sync_stations() -> None:
            stations.sync(
                self.source,
                self.station_store,
                self.clock(),
                self.station_settings,
                self.remote,
            )

        def run_station_flow() -> None:
            poll(
                sync_stations,
                None if once else self.station_settings.poll_seconds,
                stop_event,
            )

        spark = self.source.spark
        with ThreadPoolExecutor(max_workers=2) as pool:
            futures = [
                pool.submit(inheritable_thread_target(spark)(flow))
                for flow in (run_node_flow, run_station_flow)
            ]
            try:
                errors = [error for future in futures if (error := future.exception())]
            finally:
                stop_event.set()
        if errors:
            raise ExceptionGroup("An ingest flow failed", errors)

    def account(self) -> DataFrame:
        """Reconcile each target table: rows at the first service start, keys inserted or overwritten, and rows now."""
        return union_with_label(
            "target_table",
            {
                name: _reconcile_row_counts(table)
                for name, table in self._targets().items()
            },
        )

    def _targets(self) -> dict[str, Table]:
        return {
            "readings": self.node_store.readings,
            "station_readings": self.station_store.rows,
        }


def _get_or_init_start_version(table: Table) -> int:
    """Return the table version at the service's first run. It is persisted once so that it survives restarts."""
    folder = Folder(table.spark, table.path)
    if not folder.has(_SERVICE_START_FILE):
        folder.create_json(_SERVICE_START_FILE, table.state().version)
    return folder.read_json(_SERVICE_START_FILE)


def _reconcile_row_counts(table: Table) -> DataFrame:
    start_version = _get_or_init_start_version(table)
    written_keys = table.written_since(start_version).select(table.key)
    existing_keys = table.read_near(written_keys, start_version).select(
        *table.key, F.lit(True).alias("was_stored")
    )
    key_flags = (
        written_keys.distinct()
        .join(existing_keys, table.key, "left")
        .select("was_stored")
    )
    stages = {
        "before": table.read(start_version).select(),
        "written": key_flags,
        "after": table.read().select(),
    }
    return union_with_label("stage", stages).selectExpr(
        "count_if(stage = 'before') AS rows_before",
        "count_if(stage = 'written' AND was_stored IS NULL) AS rows_inserted",
        "count_if(was_stored) AS rows_overwritten",
        "count_if(stage = 'after') AS rows_after",
    )
