"""CLI commands that run jobs against a target folder."""

import argparse
import json
import logging
import os
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airledger.jobs import archives, maintenance, repairs, stations
from airledger.jobs import nodes as node_jobs
from airledger.jobs.service import IngestService, utc_now
from airledger.operators.nodes import lookup_nodes, reached_by
from airledger.operators.repairs import miswired_sensors
from airledger.operators.sessions import select_sessions_to_sync
from airledger.operators.station_rows import join_station_names
from airledger.polling import poll
from airledger.sinks.catalog import StationCatalog
from airledger.sinks.database import STATION_TABLE, Database
from airledger.sinks.station_folders import write_station_folders
from airledger.sinks.stores import NodeStore, StationStore
from airledger.sources.archive_folder import scan_archive
from airledger.sources.dataset import Dataset
from airledger.sources.export_folder import read_exports
from airledger.sources.remote import RemoteService
from airledger.sources.transport import HttpTransport
from airledger.streaming import nodes as node_stream
from airledger.streaming.activity import ActivityStream
from airledger.streaming.archives import SessionArchiveStream
from airledger.streaming.first_seen import FirstSeenStream
from airledger.streaming.hourly_stats import HourlyStatsStream
from airledger.streaming.progress import DownloadProgressStream
from airledger.streaming.station_rows import StationRowStream
from airledger.streaming.status import SensorStatusStream

log = logging.getLogger(__name__)

ENDPOINTS = ("sessions", "streams", "measurements")
STREAM_POLL_SECONDS = 60

# Job name -> (job class, streaming source table, lookup tables).
STREAM_JOBS = {
    "station-rows": (StationRowStream, "measurements", ["sessions", "session_streams"]),
    "session-archives": (
        SessionArchiveStream,
        "measurements",
        ["sessions", "session_streams"],
    ),
    "hourly-stats": (HourlyStatsStream, "measurements", []),
    "first-seen": (FirstSeenStream, "measurements", []),
    "activity": (ActivityStream, "measurements", []),
    "sensor-status": (SensorStatusStream, "measurements", ["sensors"]),
    "download-progress": (DownloadProgressStream, "api_responses", ["sessions"]),
}


class Deployment:
    """The source, targets and clock configured by the CLI options. Each public method implements one command."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark, self.options = spark, options
        self.data = Dataset(spark, options.data)
        self.nodes = NodeStore(spark, options.target)
        self.stations = StationStore(spark, options.target)
        self.archive = f"{options.target}/archive"

    def import_tables(self) -> None:
        """Copy the dataset's readings, station rows, cursor and progress into a new target."""
        maintenance.import_targets(self.data, self.nodes, self.stations)

    def service(self) -> DataFrame:
        """Run the node sync (every 2 minutes) and the station sync (every 10 minutes) concurrently."""
        settings = self._settings()
        remote = self._remote()
        service = IngestService(
            self.data, self.nodes, self.stations, self._now, settings, remote=remote
        )
        service.run(self.options.once)
        return service.account()

    def sync_nodes(self) -> None:
        """Incrementally load the nodes after the cursor, every 2 minutes."""
        nodes = self.data.stream("nodes", self.options.files_per_batch)
        node_stream.run_node_sync(
            nodes, self.nodes, self._pause(node_stream.POLL_SECONDS)
        )

    def sync_stations(self) -> DataFrame:
        """Incrementally sync all stations every 10 minutes, or every minute with --legacy."""
        settings = self._settings()
        remote = self._remote()

        def sync_once() -> None:
            stations.sync(self.data, self.stations, self._now(), settings, remote)
            if self.options.reclaim:
                self.stations.reclaim()

        poll(sync_once, self._pause(settings.poll_seconds))
        return self.stations.load_report.read()

    def sync_archive(self) -> None:
        """Append new rows to the CSV files in TARGET/archive, every minute."""
        settings = archives.ArchiveSettings(
            self.options.all_sessions, windows_per_write=self.options.windows_per_write
        )

        def sync_once() -> None:
            appended_df = archives.sync(
                self.data, self.archive, self._now(), settings, self._remote()
            )
            log.info("Appended %d rows in %s", appended_df.count(), self.archive)

        poll(sync_once, self._pause(settings.poll_seconds))

    def stream(self) -> None:
        """Run a streaming job over measurements or API responses, writing to TARGET/NAME every minute."""
        job_class, source_table, lookup_tables = STREAM_JOBS[self.options.name]
        lookup_loaders = {name: self.data.opener(name) for name in lookup_tables}
        if job_class is StationRowStream:
            lookup_loaders["sessions"] = lambda: select_sessions_to_sync(
                self.data["sensors"], self.data["sessions"], self._now()
            )
        job_kwargs = {"clock": self._now} if job_class is SensorStatusStream else {}
        job = job_class(
            self.spark, f"{self.options.target}/{self.options.name}", **job_kwargs
        )
        stream_df = self.data.stream(source_table, self.options.files_per_batch)
        job.start(
            stream_df, *lookup_loaders.values(), self._pause(STREAM_POLL_SECONDS)
        ).awaitTermination()

    def bootstrap_cursor(self) -> DataFrame:
        """Reinitialize the node sync from the first node that has a timestamp."""
        return node_jobs.bootstrap(self.data["nodes"], self.nodes)

    def replay_nodes(self) -> DataFrame:
        """Backfill missing readings for the nodes up to the cursor, or for the given keys."""
        nodes = self.data["nodes"]
        if self.options.keys:
            keys_df = self.spark.createDataFrame(
                [(key,) for key in self.options.keys], "node_key string"
            )
            return node_jobs.replay(lookup_nodes(nodes, keys_df), self.nodes)
        return node_jobs.replay(
            nodes.filter(reached_by(self.nodes.cursor())), self.nodes
        )

    def restore_readings(self) -> DataFrame:
        """Restore node readings that exist only in the backups in --exports."""
        return node_jobs.restore(
            read_exports(self.spark, self.options.exports), self.nodes
        )

    def load_responses(self) -> DataFrame:
        """Upsert the dataset's raw measurement API responses into the station table."""
        return stations.load_responses(
            self.data["api_responses"], self.data, self.stations, self._now()
        )

    def refetch(self) -> DataFrame:
        """Retry the windows that failed in earlier syncs and merge their measurements. Requires --urls."""
        if not self.options.urls:
            raise SystemExit("refetch needs --urls")
        return stations.reload_failed(
            self.data["sensors"], self.stations, self._now(), self._remote()
        )

    def restore_stations(self) -> DataFrame:
        """Backfill gaps in the station table from the CSV files in TARGET/archive."""
        lines = scan_archive(self.spark, self.archive).lines
        return stations.restore_from_archive(
            lines, self.data["sensors"], self.stations, self._now()
        )

    def archive_embedded(self) -> DataFrame:
        """Append the measurements embedded in session details to TARGET/archive."""
        return (
            archives.append_embedded(self.data, self.archive)
            .groupBy("file_name")
            .count()
        )

    def compact_archive(self) -> None:
        """Write compacted copies of the files in TARGET/archive to the folder given by --into."""
        archives.compact(
            scan_archive(self.spark, self.archive).lines, self.options.into
        )

    def recover_late(self) -> DataFrame:
        """Merge late-arriving measurements that predate each station's latest row."""
        return stations.recover_late(self.data, self.stations, self._now())

    def repair(self) -> DataFrame:
        """Remap the metrics of miswired stations to the correct columns. The repair is applied only once."""
        return repairs.repair_and_profile(
            self.stations, miswired_sensors(self.data["sensors"])
        )

    def repair_coordinates(self) -> DataFrame:
        """Fill in missing coordinates from each session's known position."""
        return repairs.locate_rows(self.stations)

    def load_database(self) -> None:
        """Upsert the station rows into the database at --jdbc-url.

        Connection properties, such as the user and password, are read as a JSON object from the
        environment variable AIRLEDGER_JDBC_PROPERTIES, which keeps them off the command line.
        """
        self._database().table(STATION_TABLE).upsert(
            join_station_names(self.stations.rows.read(), self.data["sensors"])
        )

    def sync_nodes_database(self) -> None:
        """Sync nodes to the database at --jdbc-url every 2 minutes, using a separate cursor stored there."""
        database = self._database()
        node_jobs.seed_database(
            self.nodes.readings.read(), self.nodes.cursors.read(), database
        )
        poll(
            lambda: node_jobs.sync_database(self.data["nodes"], database),
            self._pause(node_stream.POLL_SECONDS),
        )

    def apply_snapshot(self) -> DataFrame:
        """Overwrite stored metrics from the Parquet table at --snapshot, matching on sensor and timestamp."""
        return repairs.apply_snapshot(
            self.stations, self.spark.read.parquet(self.options.snapshot)
        )

    def export(self) -> None:
        """Write one folder per station under TARGET/export."""
        station_rows = join_station_names(
            self.stations.rows.read(), self.data["sensors"]
        )
        print(write_station_folders(station_rows, f"{self.options.target}/export"))

    def truncate(self) -> DataFrame:
        """Truncate the station table and the saved progress."""
        return maintenance.truncate(self.stations, self.data["sensors"])

    def rebuild(self) -> DataFrame:
        """Recreate the station table and its views, and fully reload every session."""
        return maintenance.rebuild(
            self.data, StationCatalog(self.stations), self._now()
        )

    def unused_folders(self) -> None:
        """List superseded data folders, which can be expired once no job is reading them."""
        for table in (*self.nodes.tables, *self.stations.tables):
            for folder in table.unused_folders(self.options.keep_versions):
                print(folder)

    def _now(self) -> datetime:
        return self.options.now or utc_now()

    def _pause(self, seconds: int) -> int | None:
        return None if self.options.once else seconds

    def _settings(self) -> stations.SyncSettings:
        if self.options.legacy:
            return stations.LEGACY_SYNC
        return replace(
            stations.MAIN_SYNC, windows_per_write=self.options.windows_per_write
        )

    def _database(self) -> Database:
        return Database(
            self.spark,
            self.options.jdbc_url,
            json.loads(os.getenv("AIRLEDGER_JDBC_PROPERTIES", "{}")),
        )

    def _remote(self) -> RemoteService | None:
        if not self.options.urls:
            return None
        transport = HttpTransport(dict(zip(ENDPOINTS, self.options.urls)))
        landing_path = f"{self.options.target}/api_responses.parquet"
        return RemoteService(
            self.spark,
            transport,
            landing_path,
            self.options.connections,
            self.options.pause_seconds,
        )
