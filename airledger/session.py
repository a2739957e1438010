"""Spark session configuration and scratch storage in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from airledger.folders import TempFolder

# The only setting required for correctness: JSON may contain duplicate keys, in which case the last value is used.
REQUIRED_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

SETTINGS = {
    **REQUIRED_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Spark's default timestamp encoding has no min/max statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A poll generates more classes than the default codegen cache holds, so every poll would recompile them.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Reading a few days of data touches dozens of folders. Listing them on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SMALL_INPUT_BYTES = 64 << 10
_FULL_SPLIT_BYTES = 32 << 20

_scoped_folders: ContextVar[list[TempFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs can also run on a user-provided session."""
    builder = SparkSession.builder.appName("airledger").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily override a session setting, restoring the previous value on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is exact for file scans and too high for derived DataFrames."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def spread(df: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive parsing if the input has too few splits to use them.

    JSON and CSV text compresses so well that a single split can take minutes to process. Large inputs
    already have enough splits and are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        df.isStreaming
        or not _SMALL_INPUT_BYTES
        < estimate_size_bytes(df)
        < num_cores * _FULL_SPLIT_BYTES
    ):
        return df
    return df.repartition(num_cores)


def new_scratch_folder(spark: SparkSession, label: str) -> TempFolder:
    """Allocate a scratch folder path under ``spark.checkpoint.dir``, which all executors can access.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="airledger-"))
        checkpoint_dir = sc.getCheckpointDir()
    return TempFolder(spark, checkpoint_dir, label)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, truncating its lineage.

    The result survives executor loss, no longer depends on files that a job is about to modify,
    and has accurate size statistics for join planning.
    """
    folder = new_scratch_folder(df.sparkSession, "stage")
    tracked_folders = _scoped_folders.get()
    if tracked_folders is not None:
        tracked_folders.append(folder)
    df.write.parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the folders `materialize` wrote in the block, so long-running jobs don't fill the disk."""
    folders: list[TempFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()
