"""Keyed Parquet tables with atomic writes that don't require a transactional table format.

Overwriting Parquet in place loses rows if a job fails midway. Instead, every change is written to a new
folder and then committed with a small log entry listing the segments that make up the table. A failure
before the commit leaves the table unchanged, and DataFrames read earlier stay valid until
`Table.reclaim` deletes the replaced segments. Only one writer per table is supported.
"""

from collections import Counter, defaultdict
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airledger.folders import Folder, CommitLog, TempFolder
from airledger.session import materialize

_UNPARTITIONED = "0"

# Minimum number of tasks that write a single partition, such as the current day, unless it is small.
_WRITE_PARALLELISM = 8
# Maximum number of segments per partition in one write. An upsert rewrites only the segments with matching keys.
_FOLDERS_PER_PARTITION = 64

# Write folders created by this process and not yet deleted, by table path. No other folders are ever deleted.
_owned_write_folders: dict[str, dict[str, TempFolder]] = defaultdict(dict)


def partition_by_day(column: str) -> str:
    """Return a SQL expression that partitions by the UTC date of a timestamp column."""
    return f"date_from_unix_date(int(floor(unix_seconds({column}) / 86400)))"


def partition_by_hash(expression: str, num_buckets: int) -> str:
    """Return a SQL expression that hash-partitions into a fixed number of buckets."""
    return f"pmod(xxhash64({expression}), {num_buckets})"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, unique key and partition expression (SQL over the key columns).

    If batches cover narrow ranges of one key column, set ``grows_by`` to it so upserts skip files outside the range.
    """

    schema: str
    key: Sequence[str]
    partition: str = _UNPARTITIONED
    grows_by: str | None = None


class Segment(NamedTuple):
    """A data folder created by a single write, named ``<partition>~<number>``."""

    write_id: str
    name: str

    @property
    def part(self) -> str:
        return self.name.partition("~")[0]


Segments = list[Segment]


class SegmentScan(NamedTuple):
    """A subset of a table's segments and a DataFrame of all their rows."""

    pieces: Segments
    rows: DataFrame


@dataclass(frozen=True)
class TableState:
    """A commit log entry: the table's state after ``version`` commits."""

    version: int = 0
    pieces: Segments = field(default_factory=list)
    written: Segments = field(default_factory=list)
    last_removal: int = 0
    tags: dict = field(default_factory=dict)
    catalog_name: str | None = None


class Table:
    """A keyed table stored at a path. Rows passed to a write must be unique by key.

    Writes shuffle their rows to produce well-sized files. Pass ``is_laid_out`` to skip the shuffle when the rows
    map one-to-one from a table with the same partitioning and are therefore already well distributed.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.spec = spec
        self.key = list(spec.key)
        self.schema = StructType.fromDDL(spec.schema)
        self.data_path = f"{path}/data"
        self._journal = CommitLog(spark, f"{path}/_journal")

    def state(self, version: int | None = None) -> TableState:
        """Return the table state at a version (default: latest). Version 0 is the empty table."""
        version = self._journal.length() if version is None else version
        if not version:
            return TableState()
        commit = self._journal.read(version)
        segment_fields = {
            name: [Segment(*segment) for segment in commit[name]]
            for name in ("pieces", "written")
        }
        return TableState(**commit | segment_fields)

    def is_empty(self) -> bool:
        return not self.state().pieces

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot at a version (default: latest). Later writes don't affect the result."""
        return self._load(self.state(version).pieces)

    def read_near(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Read only the partitions that the given rows belong to."""
        segments = self.state(version).pieces
        return self._load(
            _within(segments, self._partitions_of(rows)) if segments else []
        )

    def read_from(self, rows: DataFrame) -> DataFrame:
        """Read only the date partitions on or after the earliest date in the given rows."""
        segments = self.state().pieces
        days = self._partitions_of(rows) if segments else ()
        return self._load(
            [segment for segment in segments if days and segment.part >= min(days)]
        )

    def locate(self, keys: DataFrame) -> SegmentScan:
        """Find the segments that contain any of the given keys."""
        segments = self.state().pieces
        matched_segments = self._pieces_holding(
            keys, segments and _within(segments, self._partitions_of(keys))
        )
        return SegmentScan(matched_segments, self._load(matched_segments))

    def written_since(self, version: int) -> DataFrame:
        """Return the input rows of all writes after a version, without deduplicating across writes."""
        later_versions = range(version + 1, self.state().version + 1)
        return self._load(
            [segment for v in later_versions for segment in self.state(v).written]
        )

    def overwrite(
        self, rows: DataFrame, tags: dict | None = None, is_laid_out: bool = False
    ) -> DataFrame:
        """Replace all rows and return the new ones. Tags are saved in the same commit, so they can track progress."""
        state = self.state()
        new_segments = self._write(
            rows, is_laid_out or self.spec.partition == _UNPARTITIONED
        )
        self._publish(
            state,
            tags,
            pieces=new_segments,
            written=new_segments,
            last_removal=state.version + 1,
        )
        return self._load(new_segments)

    def truncate(self) -> None:
        """Remove all rows and clear the table's tags."""
        state = self.state()
        self._publish(
            replace(state, tags={}),
            pieces=[],
            written=[],
            last_removal=state.version + 1,
        )

    def append(self, rows: DataFrame) -> DataFrame:
        """Append rows whose keys are known to be new, and return them."""
        state = self.state()
        new_segments = self._write(rows)
        if new_segments:
            self._publish(
                state, pieces=state.pieces + new_segments, written=new_segments
            )
            self.compact()
        return self._load(new_segments)

    def insert_missing(self, rows: DataFrame) -> DataFrame:
        """Insert the rows whose keys are not yet in the table, and return the inserted rows."""
        if not self.is_empty():
            rows = materialize(rows)
            rows = rows.join(self.read_near(rows), self.key, "left_anti")
        return self.append(rows)

    def upsert(
        self,
        rows: DataFrame,
        delete: DataFrame | None = None,
        tags: dict | None = None,
        is_laid_out: bool = False,
        located: SegmentScan | None = None,
    ) -> DataFrame:
        """Upsert rows by key and return them.

        Existing rows that match a row of ``delete`` on all of its columns are deleted in the same commit.
        Only segments with updated or deleted rows are rewritten. Pass them as ``located`` to skip the lookup.
        """
        state = self.state()
        new_segments = self._write(rows, is_laid_out)
        if delete is None:
            stale_keys = self._load(new_segments).select(self.key)
            candidate_segments = _within(
                state.pieces, {segment.part for segment in new_segments}
            )
        else:
            stale_keys = delete.unionByName(
                self._load(new_segments).select(delete.columns)
            )
            candidate_segments = state.pieces and _within(
                state.pieces, self._partitions_of(stale_keys)
            )
        matched_segments = (
            located.pieces
            if located
            else self._pieces_holding(stale_keys, candidate_segments)
        )
        rewritten_segments = (
            self._write(
                self._load(matched_segments).join(
                    stale_keys, stale_keys.columns, "left_anti"
                )
            )
            if matched_segments
            else []
        )
        if matched_segments or new_segments:
            last_removal = (
                state.version + 1
                if matched_segments and delete is not None
                else state.last_removal
            )
            segments = (
                sorted(set(state.pieces) - set(matched_segments))
                + rewritten_segments
                + new_segments
            )
            self._publish(
                state,
                tags,
                pieces=segments,
                written=new_segments,
                last_removal=last_removal,
            )
            self.compact()
        return self._load(new_segments)

    def accumulate(self, rows: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate each row with the existing row for its key, then upsert and return the results.

        This is idempotent when the aggregates are insensitive to duplicates, as ``max`` is.
        """
        if not self.is_empty():
            rows = materialize(rows.select(self.schema.names))
            existing_rows = self.read_near(rows).join(rows, self.key, "left_semi")
            rows = existing_rows.unionByName(rows).groupBy(self.key).agg(*aggregates)
        return self.upsert(rows)

    def compact(self, max_pieces: int = 32) -> None:
        """Rewrite partitions with more than ``max_pieces`` segments. Runs automatically after appends and upserts."""
        state = self.state()
        fragmented_partitions = {
            part
            for part, count in Counter(segment.part for segment in state.pieces).items()
            if count > max_pieces
        }
        if fragmented_partitions:
            compacted_segments = self._write(
                self._load(_within(state.pieces, fragmented_partitions))
            )
            unchanged_segments = [
                segment
                for segment in state.pieces
                if segment.part not in fragmented_partitions
            ]
            self._publish(
                state, pieces=unchanged_segments + compacted_segments, written=[]
            )

    def unused_folders(self, keep_versions: int = 20) -> list[str]:
        """List folders not referenced by the last ``keep_versions`` versions. Call only while no job is writing."""
        if not Folder(self.spark, self.path).has("data"):
            return []
        write_ids = [
            name.removeprefix("write_id=")
            for name in Folder(self.spark, self.data_path).names()
        ]
        all_segments = {
            segment for write_id in write_ids for segment in self._pieces_of(write_id)
        }
        recent_states = map(
            self.state, range(self.state().version + 1)[-keep_versions:]
        )
        return sorted(
            map(
                self._folder,
                all_segments.difference(
                    *(state.pieces + state.written for state in recent_states)
                ),
            )
        )

    def reclaim(self) -> None:
        """Delete this process's folders that the current version doesn't reference, including those of failed writes.

        Earlier versions can't be read afterwards. Folders from earlier processes are kept; `unused_folders` lists them.
        """
        live_segments = set(self.state().pieces)
        owned_folders = _owned_write_folders[self.path]
        for write_id, folder in list(owned_folders.items()):
            if any(segment.write_id == write_id for segment in live_segments):
                for segment in set(self._pieces_of(write_id)) - live_segments:
                    folder.remove(f"part={segment.name}")
            else:
                folder.remove()
                del owned_folders[write_id]

    def read_files(self) -> DataFrame:
        """Read all data files in storage, including those that the current version doesn't reference."""
        Folder(self.spark, self.data_path).create()
        return self.spark.read.schema(self.schema).parquet(
            self.data_path, recursiveFileLookup=True
        )

    def mirror_to(self, catalog_name: str) -> None:
        """Sync the partitions of an external catalog table over `data_path`, now and on every later commit."""
        self._publish(self.state(), written=[], catalog_name=catalog_name)

    def _partition(self) -> Column:
        return F.expr(self.spec.partition).alias("part")

    def _partitions_of(self, rows: DataFrame) -> set[str]:
        partitions = rows.select(self._partition()).distinct()
        return {
            row.part for row in partitions.selectExpr("string(part) AS part").collect()
        }

    def _pieces_holding(self, keys: DataFrame, segments: Segments) -> Segments:
        if not segments:
            return []
        existing_rows = self._load(segments).filter(self._may_hold(keys))
        matched_files = existing_rows.select(*keys.columns, "_metadata.file_path").join(
            keys, keys.columns, "left_semi"
        )
        segment_columns = (
            F.regexp_extract(
                "file_path", r"write_id=([^/]+)/part=([^/]+)/[^/]+$", group
            )
            for group in (1, 2)
        )
        return [
            Segment(*row)
            for row in set(
                matched_files.select("file_path")
                .distinct()
                .select(*segment_columns)
                .collect()
            )
        ]

    def _may_hold(self, keys: DataFrame) -> Column:
        """Build a key range predicate with literal bounds, so that it is pushed down to the scan."""
        column = self.spec.grows_by
        return (
            F.col(column).between(*keys.agg(F.min(column), F.max(column)).first())
            if column
            else F.lit(True)
        )

    def _folder(self, segment: Segment) -> str:
        return f"{self.data_path}/write_id={segment.write_id}/part={segment.name}"

    def _pieces_of(self, write_id: str) -> Segments:
        names = Folder(self.spark, f"{self.data_path}/write_id={write_id}").names()
        return [
            Segment(write_id, name.removeprefix("part="))
            for name in sorted(names)
            if name.startswith("part=")
        ]

    def _load(self, segments: Segments) -> DataFrame:
        if not segments:
            # The optimizer needs the false filter to recognize an empty relation and eliminate joins against it.
            empty_df = self.spark.range(0).filter("false")
            return empty_df.select(
                *(F.lit(None).cast(c.dataType).alias(c.name) for c in self.schema)
            )
        return self.spark.read.schema(self.schema).parquet(*map(self._folder, segments))

    def _write(self, rows: DataFrame, is_laid_out: bool = False) -> Segments:
        """Write rows to a new folder. Rebalancing splits large partitions and coalesces small ones."""
        folder = TempFolder(self.spark, self.data_path, "write_id=w")
        write_id = folder.path.rpartition("=")[2]
        _owned_write_folders[self.path][write_id] = folder
        partitioned_df = (
            rows.select(self.schema.names)
            .to(self.schema)
            .select("*", self._partition())
        )
        if not is_laid_out:
            salt = F.pmod(F.hash(*self.key), F.lit(_WRITE_PARALLELISM))
            partitioned_df = (
                partitioned_df.withColumn("lane", salt)
                .hint("rebalance", "part", "lane")
                .drop("lane")
            )
        segment_name = F.concat_ws(
            "~", "part", F.spark_partition_id() % _FOLDERS_PER_PARTITION
        )
        sorted_df = partitioned_df.withColumn(
            "part", segment_name
        ).sortWithinPartitions("part", *self.key)
        sorted_df.write.partitionBy("part").parquet(folder.path)
        return self._pieces_of(write_id)

    def _publish(
        self, previous_state: TableState, new_tags: dict | None = None, **changes
    ) -> None:
        state = replace(
            previous_state,
            version=previous_state.version + 1,
            tags=previous_state.tags | (new_tags or {}),
            **changes,
        )
        self._journal.write(state.version, asdict(state))
        if state.catalog_name and self.spark.catalog.tableExists(state.catalog_name):
            _set_catalog_partitions(self.spark, state.catalog_name, state.pieces)


def _within(segments: Segments, partitions: Collection[str]) -> Segments:
    return [segment for segment in segments if segment.part in partitions]


def _set_catalog_partitions(
    spark: SparkSession, table_name: str, segments: Segments
) -> None:
    partition_rows = spark.sql(f"SHOW PARTITIONS {table_name}").collect()
    registered = {
        Segment(*(level.split("=")[1] for level in row.partition.split("/")))
        for row in partition_rows
    }
    expected = set(segments)
    for action, separator, changed in (
        ("DROP", ", ", registered - expected),
        ("ADD", " ", expected - registered),
    ):
        if changed:
            clauses = (
                f"PARTITION (write_id = '{write_id}', part = '{part}')"
                for write_id, part in changed
            )
            spark.sql(f"ALTER TABLE {table_name} {action} {separator.join(clauses)}")
    spark.catalog.refreshTable(table_name)
