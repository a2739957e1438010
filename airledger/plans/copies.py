"""Create scratch copies of a dataset's targets in the storage formats the jobs use."""

from datetime import UTC, datetime
from urllib.parse import urlsplit
from uuid import uuid4

from airledger.session import new_scratch_folder
from airledger.sinks.archive_folder import write_lines
from airledger.sinks.database import Database, embedded_database
from airledger.sinks.export_folder import write_exports
from airledger.sinks.stores import NodeStore, StationStore
from airledger.sources.dataset import Dataset

# Default value for ``now``. A fixed timestamp makes runs over a snapshot reproducible.
SNAPSHOT_TIME = datetime(2025, 3, 10, tzinfo=UTC)


def new_scratch_dir(dataset: Dataset) -> str:
    """Return a new per-run directory in the shared scratch space."""
    return new_scratch_folder(dataset.spark, "run").path


def unique_schema_name(prefix: str) -> str:
    """Generate a schema name that is unique across runs."""
    return f"{prefix}_{uuid4().hex[:12]}"


def station_store(
    dataset: Dataset, folder: str | None = None, with_progress: bool = False
) -> StationStore:
    """Create a store seeded with the dataset's station rows and, optionally, its download progress."""
    store = StationStore(dataset.spark, folder or new_scratch_dir(dataset))
    store.rows.overwrite(dataset["station_readings"])
    if with_progress:
        store.progress.overwrite(dataset["download_progress"])
    return store


def node_store(
    dataset: Dataset, folder: str | None = None, with_cursor: bool = True
) -> NodeStore:
    """Create a store seeded with the dataset's node readings and, optionally, its sync cursor."""
    store = NodeStore(dataset.spark, folder or new_scratch_dir(dataset))
    store.readings.overwrite(dataset["readings"])
    if with_cursor:
        store.cursors.overwrite(dataset["sync_cursor"])
    return store


def create_local_database(dataset: Dataset) -> Database:
    """Create an empty embedded database. Only this process can access it, so Spark must run in local mode."""
    return embedded_database(dataset.spark, urlsplit(new_scratch_dir(dataset)).path)


def create_archive_folder(dataset: Dataset) -> str:
    """Write the archive lines as CSV files in a scratch directory and return its path."""
    folder = new_scratch_dir(dataset)
    write_lines(dataset["archive_lines"], folder)
    return folder


def create_export_folder(dataset: Dataset) -> str:
    """Write the node tree exports as JSON files in a scratch directory and return its path."""
    folder = new_scratch_dir(dataset)
    write_exports(dataset["node_exports"], folder)
    return folder
