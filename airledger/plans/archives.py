"""Plans that write, read, validate and restore from the CSV archive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airledger.jobs import archives, stations, summaries
from airledger.jobs.archives import ArchiveSettings
from airledger.operators import archive
from airledger.operators.archive_rows import embedded_points
from airledger.operators.reconcile import compare_with_archive
from airledger.plans.copies import (
    SNAPSHOT_TIME,
    create_archive_folder,
    station_store,
    new_scratch_dir,
)
from airledger.schemas import METRICS
from airledger.sources.archive_folder import scan_archive
from airledger.sources.dataset import Dataset

_ROW_COLUMNS = [
    "file_name",
    "object_id",
    "session_name",
    "time_text",
    "latitude",
    "longitude",
    "vals",
]


def sync_archive(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Incrementally sync each sensor's archive from its latest timestamp. Returns the appended rows."""
    dataset = Dataset(spark, data_dir)
    return archives.sync(
        dataset,
        create_archive_folder(dataset),
        now,
        ArchiveSettings(remembers_marks=False),
    ).select(_ROW_COLUMNS)


def archive_all_sessions(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Archive all of this year's owned sessions into one file per title. Returns the appended rows."""
    dataset = Dataset(spark, data_dir)
    appended_df = archives.sync(
        dataset,
        create_archive_folder(dataset),
        now,
        ArchiveSettings(all_sessions=True, remembers_marks=False),
    )
    return appended_df.select(
        "file_name", "object_id", "session_id", "session_name", "time_text", "vals"
    )


def archive_embedded_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the points embedded in session details, with per-point coordinates. Returns the appended rows."""
    dataset = Dataset(spark, data_dir)
    return archives.append_embedded(dataset, create_archive_folder(dataset)).select(
        _ROW_COLUMNS
    )


def embedded_measurement_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the timestamped points nested in session details into rows with per-point coordinates."""
    return embedded_points(Dataset(spark, data_dir)["session_streams"])


def archive_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nine header lines for each session's archive file."""
    dataset = Dataset(spark, data_dir)
    return archive.header_lines(dataset["sessions"], dataset["session_streams"])


def read_archive_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV files into typed rows, skipping headers and malformed lines."""
    return archive.typed_rows(
        scan_archive(spark, create_archive_folder(Dataset(spark, data_dir))).lines
    )


def archive_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archive file's latest timestamp, resume point, next ID and invalid line count."""
    return archive.file_marks(Dataset(spark, data_dir)["archive_lines"])


def compact_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite each archive with one header, deduplicated and sorted by timestamp. Returns the rewritten lines."""
    dataset = Dataset(spark, data_dir)
    return archives.compact(dataset["archive_lines"], new_scratch_dir(dataset))


def import_archive_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archived values as a table with one row per point, enriched with each file's header metadata."""
    dataset = Dataset(spark, data_dir)
    return summaries.import_points(dataset["archive_lines"], new_scratch_dir(dataset))


def restore_stations_from_archive(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Backfill the station table from the archive without overwriting existing rows. Returns the restored rows."""
    dataset = Dataset(spark, data_dir)
    restored_df = stations.restore_from_archive(
        dataset["archive_lines"], dataset["sensors"], station_store(dataset), now
    )
    return restored_df.select("sensor_id", "measured_at", "session_name", *METRICS)


def reconcile_archive_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct seconds found in the archive only, the station table only or both, per sensor and day."""
    dataset = Dataset(spark, data_dir)
    return compare_with_archive(dataset["archive_lines"], dataset["station_readings"])
