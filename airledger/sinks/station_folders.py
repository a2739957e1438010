"""Write and read Parquet exports of the station table, partitioned by station."""

import re
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.folders import CommitLog
from airledger.schemas import STATION_READINGS
from airledger.session import setting
from airledger.task_files import staging_area

_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Encoding of partition values in Hive-style folder names.
_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_station_folders(readings_df: DataFrame, folder: str) -> str:
    """Export readings partitioned by their ``station`` column, superseding the previous export. Return the new path.

    Range partitioning splits a large station across several files, whose names sort in time order. Each export
    is written to its own subfolder and committed only when complete, so readers never see a partial export.

    Most stations are small, so per-file setup would dominate the run time of Spark's writer. Tasks instead write
    their sorted batches through Arrow. A retried task overwrites the same file names.
    """

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_index, batch in enumerate(batches):
            file_name = (
                f"part-{TaskContext.get().partitionId():06d}-{batch_index:06d}.parquet"
            )
            start = 0
            table = pa.table(batch).drop_columns("station")
            station_runs = pc.run_end_encode(batch["station"])
            for station, end in zip(
                station_runs.values.to_pylist(), station_runs.run_ends.to_pylist()
            ):
                partition_dir = "station=" + _ESCAPE_PATTERN.sub(
                    lambda match: f"%{ord(match[0]):02X}",
                    station or _HIVE_DEFAULT_PARTITION,
                )
                buffer = pa.BufferOutputStream()
                pq.write_table(
                    table[start:end],
                    buffer,
                    store_schema=False,
                    store_decimal_as_integer=True,
                )
                file_writer.create_folder(partition_dir)
                file_writer.replace(f"{partition_dir}/{file_name}", [buffer.getvalue()])
                start = end
        yield from ()

    export_name = f"export-{uuid4().hex}"
    sort_columns = ["station", "measured_at"]
    sorted_df = readings_df.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    with staging_area(
        readings_df.sparkSession, f"{folder}/{export_name}"
    ) as file_writer:
        sorted_df.mapInArrow(write_batches, "station string").write.format("noop").mode(
            "append"
        ).save()
    commit_log = CommitLog(readings_df.sparkSession, f"{folder}/_journal")
    commit_log.write(commit_log.length() + 1, {"export": export_name})
    return f"{folder}/{export_name}"


def read_station_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest committed export in the folder."""
    commit_log = CommitLog(spark, f"{folder}/_journal")
    export_name = commit_log.read(commit_log.length())["export"]
    # Limit listing parallelism, or Spark would launch one listing task per station folder.
    with setting(
        spark, _LISTING_PARALLELISM_CONF, spark.sparkContext.defaultParallelism
    ):
        df = spark.read.schema(f"{STATION_READINGS}, station string").parquet(
            f"{folder}/{export_name}"
        )
    # An empty station name maps to the default partition and reads back as null. Stations are never null, so restore it.
    return df.withColumn("station", F.coalesce("station", F.lit("")))
