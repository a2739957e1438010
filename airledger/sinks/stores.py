"""Table stores used by the ingest pipelines: one for station readings and one for node readings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger import schemas
from airledger.operators.backfill import high_water_marks
from airledger.operators.nodes import Cursor, live_cursor
from airledger.operators.station_rows import (
    STATION_KEY,
    get_accepted_rows,
    validate_rows,
    assign_incremental_ids,
    join_existing_rows,
    get_rejected_rows,
    measured_at_ms,
)
from airledger.session import materialize
from airledger.sinks.table import (
    SegmentScan,
    Table,
    TableSpec,
    partition_by_day,
    partition_by_hash,
)

STATION_ROWS = TableSpec(
    schemas.STATION_READINGS, STATION_KEY, partition_by_day("measured_at")
)
PROGRESS = TableSpec(schemas.DOWNLOAD_PROGRESS, ["session_id"])
WATERMARKS = TableSpec("sensor_id string, mark_ms bigint, max_id bigint", ["sensor_id"])
REJECTED_ROWS = TableSpec(
    f"""sensor_id string, time_ms bigint, session_name string,
    {schemas.columns_ddl(schemas.NUMERIC_TYPES, "double")}, bad_columns string""",
    ["sensor_id", "time_ms"],
)
DB_REJECTED_ROWS = TableSpec(f"{schemas.STATION_READINGS}, reason string", STATION_KEY)
LOAD_REPORT = TableSpec(
    "station string, rows_written bigint, rows_rejected bigint", ["station"]
)

# Keys are roughly time-ordered, so a batch's keys share a prefix and cover a narrow range in only a few partitions.
READINGS = TableSpec(
    schemas.READINGS,
    ["node_key"],
    partition_by_hash("left(node_key, 3)", 256),
    grows_by="node_key",
)
CURSOR = TableSpec(schemas.SYNC_CURSOR, ["id"])


class StationStore:
    """Station readings and their download progress, quarantine and load report tables, stored under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.rows = Table(spark, f"{folder}/station_readings", STATION_ROWS)
        self.progress = Table(spark, f"{folder}/download_progress", PROGRESS)
        self.quarantine = Table(spark, f"{folder}/rejected_station_rows", REJECTED_ROWS)
        self.refused = Table(spark, f"{folder}/refused_station_rows", DB_REJECTED_ROWS)
        self.load_report = Table(spark, f"{folder}/station_load_report", LOAD_REPORT)
        self._marks = Table(spark, f"{folder}/station_marks", WATERMARKS)
        self.tables = [
            self.rows,
            self.progress,
            self.quarantine,
            self.refused,
            self.load_report,
            self._marks,
        ]

    def marks(self) -> DataFrame:
        """Return each sensor's high-water marks: its latest timestamp and maximum ID.

        The result is persisted and updated incrementally from newly written rows, so a poll doesn't scan
        the full history. It is fully recomputed after rows are deleted.
        """
        rows_state = self.rows.state()
        watermarks_state = self._marks.state()
        processed_version = watermarks_state.tags.get("rows_version", 0)
        if processed_version == rows_state.version:
            return self._marks.read()
        if processed_version < rows_state.last_removal:
            watermarks = high_water_marks(self.rows.read(rows_state.version))
        else:
            combined = self._marks.read().unionByName(
                high_water_marks(self.rows.written_since(processed_version))
            )
            watermarks = combined.groupBy("sensor_id").agg(
                F.max("mark_ms").alias("mark_ms"), F.max("max_id").alias("max_id")
            )
        return self._marks.overwrite(
            watermarks, tags={"rows_version": rows_state.version}
        )

    def screen(self, candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Quarantine candidates that fail validation. Return the typed valid rows and the rejected rows."""
        validated = materialize(validate_rows(candidates))
        return get_accepted_rows(validated), self.quarantine.upsert(
            get_rejected_rows(validated)
        )

    def upsert(
        self, rows: DataFrame, now: datetime, watermark_version: int | None = None
    ) -> DataFrame:
        """Upsert typed rows. Nulls overwrite existing values; an existing ``id`` and ``created_at`` are preserved.

        Rows may include their sensor's ``mark_ms`` as of ``watermark_version``. If the table is still at that version,
        rows after the watermark are known to be new and skip the lookup, so an insert-only poll reads no existing rows.
        """
        is_watermark_current = watermark_version == self.rows.state().version
        may_exist = (
            (measured_at_ms() <= F.col("mark_ms")).eqNullSafe(True)
            if is_watermark_current
            else F.lit(True)
        )
        overlapping_rows = rows.filter(may_exist)
        new_rows = rows.filter(~may_exist).drop("id", "created_at")
        segment_scan = self.rows.locate(overlapping_rows.select(STATION_KEY))
        matched_rows = join_existing_rows(overlapping_rows, segment_scan.rows)
        if segment_scan.pieces:
            # ID assignment reads its input twice, so materialize to avoid shuffling the existing rows twice.
            matched_rows = materialize(matched_rows)
        return self.write(
            matched_rows.unionByName(new_rows, allowMissingColumns=True),
            now,
            segment_scan,
        )

    def write(
        self,
        matched_rows: DataFrame,
        now: datetime,
        segment_scan: SegmentScan | None = None,
    ) -> DataFrame:
        """Upsert rows already joined to their existing ID (null for new rows), and return them as written."""
        watermarks = None if "max_id" in matched_rows.columns else self.marks()
        return self.rows.upsert(
            assign_incremental_ids(matched_rows, watermarks, now), located=segment_scan
        )

    def reclaim(self) -> None:
        """Delete obsolete files written by this process from all of the store's tables."""
        if (
            self._marks.state().tags.get("rows_version", 0)
            >= self.rows.state().last_removal
        ):
            # Refresh the watermarks first, or their next incremental update would read deleted segments.
            self.marks()
        for table in self.tables:
            table.reclaim()


class NodeStore:
    """Node readings and their sync cursor, stored under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.readings = Table(spark, f"{folder}/readings", READINGS)
        self.cursors = Table(spark, f"{folder}/sync_cursor", CURSOR)
        self.tables = [self.readings, self.cursors]

    def cursor(self) -> Cursor | None:
        return live_cursor(self.cursors.read())

    def set_cursor(self, last_key: str) -> None:
        """Create or overwrite the active cursor row. The next sync restarts from this position."""
        cursor = self.cursor()
        self._write_cursor(Cursor(cursor.id if cursor else 1, last_key))

    def advance_cursor(self, last_key: str) -> None:
        """Advance the cursor as part of the current sync. The cursor never moves backwards."""
        cursor = self.cursor()
        if last_key > (cursor.last_key or ""):
            version_range = [self.sync_origin(), self.cursors.state().version + 1]
            self._write_cursor(
                Cursor(cursor.id, last_key), tags={"moved_by_sync": version_range}
            )

    def sync_origin(self) -> int:
        """Return the cursor table version that the current sync started from."""
        state = self.cursors.state()
        start_version, end_version = state.tags.get("moved_by_sync") or (None, None)
        return start_version if end_version == state.version else state.version

    def _write_cursor(self, cursor: Cursor, tags: dict | None = None) -> None:
        cursor_df = self.spark.sql(
            "SELECT :id AS id, :last_key AS last_key", args=cursor._asdict()
        )
        self.cursors.overwrite(
            self.cursors.read().filter(F.col("id") != cursor.id).unionByName(cursor_df),
            tags,
        )
