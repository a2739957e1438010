"""Read node tree backups from a folder of ``<export_id>.json`` files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file, with its ``export_id`` and its full contents as ``body``."""
    files = spark.read.text(folder, wholetext=True, pathGlobFilter="*.json")
    export_id = F.regexp_extract(
        "_metadata.file_name", r"^(-?[0-9]+)\.json$", 1
    ).try_cast("bigint")
    return files.select(
        export_id.alias("export_id"), F.col("value").alias("body")
    ).filter("export_id IS NOT NULL")
