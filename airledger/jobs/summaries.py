"""Tables derived entirely from other data. Each function returns the contents of its table after the write."""

from pyspark.sql import DataFrame

from airledger.operators.alignment import pivot_owned_history
from airledger.operators.archive import labelled_points
from airledger.operators.profiles import build_rollups, unify_readings
from airledger.operators.station_rows import STATION_KEY
from airledger.sinks.table import Table, TableSpec, partition_by_day
from airledger.sources.dataset import Source


def _build_table(
    df: DataFrame, path: str, key_columns: list[str], partition_expr: str
) -> Table:
    schema_ddl = ", ".join(f"{name} {data_type}" for name, data_type in df.dtypes)
    return Table(
        df.sparkSession, path, TableSpec(schema_ddl, key_columns, partition_expr)
    )


def write_rollups(station_rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table of hourly and daily rollups."""
    rollups_df = build_rollups(station_rows)
    key_columns = ["grain", "period_start", "is_fleet", "sensor_id", "metric"]
    return _build_table(
        rollups_df, path, key_columns, partition_by_day("period_start")
    ).overwrite(rollups_df)


def write_unified(
    node_readings: DataFrame, station_rows: DataFrame, path: str
) -> DataFrame:
    """Overwrite the unified table of node readings and station rows."""
    unified_df = unify_readings(node_readings, station_rows)
    return _build_table(unified_df, path, ["origin", "row_key"], "origin").overwrite(
        unified_df
    )


def reload_history(source: Source, path: str) -> DataFrame:
    """Rebuild station history from all owned sessions, overwriting any earlier reload."""
    history_df = pivot_owned_history(
        source["measurements"],
        source["sensors"],
        source["sessions"],
        source["session_streams"],
    )
    return _build_table(
        history_df, path, STATION_KEY, partition_by_day("measured_at")
    ).overwrite(history_df)


def import_points(archive_lines: DataFrame, path: str) -> DataFrame:
    """Upsert archive values as one labelled measurement per row, so that the import is idempotent."""
    points_df = labelled_points(archive_lines)
    table = _build_table(
        points_df,
        path,
        ["file_name", "measured_at", "slot"],
        partition_by_day("measured_at"),
    )
    table.upsert(points_df)
    return table.read()
