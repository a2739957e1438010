"""Read the input tables from a folder containing one ``<name>.parquet`` file or folder per table."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from airledger.folders import Folder
from airledger.schemas import INPUT_TABLES
from airledger.session import REQUIRED_SETTINGS


@dataclass(frozen=True)
class Dataset:
    """Reads input tables using their declared schemas. Each read reflects the files present at that time."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        for name, value in REQUIRED_SETTINGS.items():
            self.spark.conf.set(name, value)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(self.path(name))

    def opener(self, name: str) -> Callable[[], DataFrame]:
        """Return a function that reloads the table on each call, for lookups in streaming jobs."""
        return lambda: self[name]

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream, oldest file first, including files that arrive later."""
        if not Folder(self.spark, self.folder).has(f"{name}.parquet"):
            raise FileNotFoundError(self.path(name))
        reader = self.spark.readStream.schema(INPUT_TABLES[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source rejects a path to a single file, but accepts a glob that matches one.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")


# Job input: a Dataset, or a mapping from the same table names to DataFrames.
Source = Dataset | Mapping[str, DataFrame]
