"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark supports."""

import json
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop file system configured for the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def full_path(self) -> str:
        """The fully qualified path, including the scheme, so it resolves the same way on every machine."""
        return self._fs.makeQualified(self._at("")).toString()

    @property
    def uri(self) -> str:
        """The fully qualified path as a percent-encoded URI."""
        hadoop_uri = self._fs.makeQualified(self._at("")).toUri()
        return f"{hadoop_uri.getScheme()}://{hadoop_uri.getAuthority() or ''}{quote(hadoop_uri.getPath())}"

    def create(self) -> None:
        self._fs.mkdirs(self._at(""))

    def has(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def names(self) -> list[str]:
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._at(""))
        ]

    def read_json(self, name: str):
        stream = self._fs.open(self._at(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, value) -> None:
        """Atomically create a JSON file. Raise ``FileExistsError`` rather than overwrite an existing file."""
        temp_path = self._at(f"_draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._at(name)):
            raise FileExistsError(f"{self.path}/{name} was written by someone else")


class TempFolder(Folder):
    """A folder with a unique random name. This is the only kind of folder that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}")

    def remove(self, name: str = "") -> None:
        """Recursively delete the folder, or only the named entry."""
        self._fs.delete(self._at(name), True)


class CommitLog:
    """A log of JSON records numbered from 1. Appending a record atomically commits previously written data."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def length(self) -> int:
        """Count the records by exponential search, which avoids a directory listing."""
        count, step = 0, 1
        while step:
            if self._folder.has(f"{count + step}.json"):
                count, step = count + step, step * 2
            else:
                step //= 2
        return count

    def read(self, version: int) -> dict:
        return self._folder.read_json(f"{version}.json")

    def write(self, version: int, record: dict) -> None:
        self._folder.create_json(f"{version}.json", record)
