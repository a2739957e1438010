"""Register the station table and its serving views in the Spark catalog for SQL access.

The catalog tables are external and intended for reads only, so dropping one deletes no data. Writes go
through the store, which keeps the catalog in sync.
"""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from airledger.folders import Folder
from airledger.operators.joins import NUM_SALT_BUCKETS, is_broadcastable
from airledger.schemas import SENSORS
from airledger.sinks.stores import StationStore

REQUIRED_COLUMNS = ("sensor_id", "id", "session_name", "measured_at")
COLUMN_DEFAULTS = {
    "latitude": "0",
    "longitude": "0",
    "created_at": "current_timestamp()",
}


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _qualify_path(spark: SparkSession, path: str) -> str:
    """Build a fully qualified LOCATION clause, since the catalog resolves relative paths against its warehouse."""
    return f"LOCATION {_quote_literal(Folder(spark, path).full_path)}"


def _schema_folder(schema: str, folder: str) -> str:
    return f"{folder}/_schemas/{schema}"


def create_schema(spark: SparkSession, schema: str, folder: str) -> None:
    """Create a schema if it does not exist, located in a dedicated empty subfolder of ``folder``."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(schema)} {_qualify_path(spark, _schema_folder(schema, folder))}"
    )


def register_parquet(spark: SparkSession, table: str, columns: str, path: str) -> None:
    """Register existing Parquet files as an external table without copying them."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet {_qualify_path(spark, path)}"
    )
    spark.catalog.refreshTable(table)


def publish_renamed_view(
    spark: SparkSession, view: str, table: str, column_mapping: dict[str, str]
) -> DataFrame:
    """Create or replace a view that renames a table's columns simultaneously, without rewriting any data."""
    columns = ", ".join(
        f"{name} AS {column_mapping.get(name, name)}"
        for name, _ in list_columns(spark, table)
    )
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM {table}")
    return spark.table(view)


def list_columns(spark: SparkSession, table: str) -> list[tuple[str, str]]:
    """Return the name and type of each non-partition column, in catalog order."""
    return [
        (column.name, column.dataType)
        for column in spark.catalog.listColumns(table)
        if not column.isPartition
    ]


class StationCatalog:
    """Registers a store's station table in a storage schema and exposes it through views in a serving schema."""

    def __init__(
        self,
        store: StationStore,
        storage_schema: str = "telemetry",
        serving_schema: str = "api",
    ):
        self.store, self.spark = store, store.spark
        self.storage_schema = storage_schema
        self.serving_schema = serving_schema
        self.table = f"{_quote_identifier(storage_schema)}.station_readings"
        self.registry = f"{_quote_identifier(storage_schema)}.sensors"
        self.view = f"{_quote_identifier(serving_schema)}.station_readings"
        self._served_columns = ", ".join(
            name for name in store.rows.schema.names if name != "sensor_id"
        )

    def create_table(self) -> None:
        """Create the typed external table if it does not exist, and sync it with the store's contents."""
        columns = ", ".join(
            f"{column.name} {column.dataType.simpleString()}"
            + (
                f" DEFAULT {COLUMN_DEFAULTS[column.name]}"
                if column.name in COLUMN_DEFAULTS
                else ""
            )
            for column in self.store.rows.schema
        )
        create_schema(self.spark, self.storage_schema, self.store.folder)
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.table} ({columns}, write_id string, part string)
            USING parquet PARTITIONED BY (write_id, part) {_qualify_path(self.spark, self.store.rows.data_path)}"""
        )
        self.store.rows.mirror_to(self.table)

    def publish(self, sensors_path: str) -> None:
        """Create or replace the view of all registered stations, which users can filter by ``station``.

        A single view scales to any fleet size, whereas per-station views would need one statement each. If the
        registry is too large to broadcast, the view's join is salted.
        """
        self.create_table()
        register_parquet(self.spark, self.registry, SENSORS, sensors_path)
        create_schema(self.spark, self.serving_schema, self.store.folder)
        num_salts = (
            1 if is_broadcastable(self.spark.table(self.registry)) else NUM_SALT_BUCKETS
        )
        self.spark.sql(
            f"""CREATE OR REPLACE VIEW {self.view} AS SELECT station, {self._served_columns}
            FROM (SELECT *, pmod(hash(measured_at), {num_salts}) AS salt FROM {self.table})
            JOIN (SELECT *, explode(sequence(0, {num_salts - 1})) AS salt FROM {self.registry}) USING (sensor_id, salt)"""
        )

    def publish_station(self, station: str, columns: Sequence[str] = ("*",)) -> str:
        """Create or replace an additional view for one station, named after it, and return its qualified name."""
        view = f"{_quote_identifier(self.serving_schema)}.{_quote_identifier(station)}"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT {', '.join(columns)} FROM ({self._select(station)})"
        )
        return view

    def served(self, station: str | None = None) -> DataFrame:
        """Return the published readings for all stations, or for one. An unknown station returns no rows."""
        return (
            self.spark.table(self.view)
            if station is None
            else self.spark.sql(self._select(station))
        )

    def _select(self, station: str) -> str:
        """Build a station query that filters on ``sensor_id``. Files are sorted by it, which enables data skipping."""
        sensor_row = (
            self.spark.table(self.registry)
            .filter(f"station = {_quote_literal(station)}")
            .first()
        )
        condition = (
            f"sensor_id = {_quote_literal(sensor_row.sensor_id)}"
            if sensor_row
            else "false"
        )
        return f"SELECT {_quote_literal(station)} AS station, {self._served_columns} FROM {self.table} WHERE {condition}"

    def drop(self) -> None:
        """Drop the views, tables and serving schema if they exist.

        Spark deletes a schema's folder when the schema is dropped, so the schema is dropped only if its location
        is the empty folder that `publish` created for this store. Otherwise, only the store's view is dropped from it.
        """
        quoted_schema = _quote_identifier(self.serving_schema)
        if self.spark.catalog.databaseExists(quoted_schema):
            self.spark.sql(f"DROP VIEW IF EXISTS {self.view}")
            expected_folder = Folder(
                self.spark, _schema_folder(self.serving_schema, self.store.folder)
            )
            if (
                unquote(self.spark.catalog.getDatabase(quoted_schema).locationUri)
                == expected_folder.full_path
                and not expected_folder.names()
            ):
                for view in (
                    self.spark.sql(f"SHOW VIEWS IN {quoted_schema}")
                    .filter("NOT isTemporary")
                    .collect()
                ):
                    self.spark.sql(
                        f"DROP VIEW IF EXISTS {quoted_schema}.{_quote_identifier(view.viewName)}"
                    )
                self.spark.sql(f"DROP SCHEMA {quoted_schema} RESTRICT")
        for table in (self.table, self.registry):
            if self.spark.catalog.tableExists(table):
                if self.spark.catalog.getTable(table).tableType != "EXTERNAL":
                    raise ValueError(
                        f"{table} is not an external table; dropping it would delete its data"
                    )
                self.spark.sql(f"DROP TABLE {table}")
