"""Load, describe, truncate and rebuild the station table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.jobs import stations
from airledger.operators.joins import join_lookup, union_with_label
from airledger.operators.profiles import count_and_time_range_aggs, count_station_rows
from airledger.operators.station_rows import STATION_KEY, assign_incremental_ids
from airledger.session import materialize
from airledger.sinks.catalog import (
    COLUMN_DEFAULTS,
    REQUIRED_COLUMNS,
    StationCatalog,
    list_columns,
)
from airledger.sinks.stores import NodeStore, StationStore
from airledger.sources.dataset import Dataset, Source


def import_targets(
    source: Source, node_store: NodeStore, station_store: StationStore
) -> None:
    """Import existing readings, station rows, cursor and progress, skipping tables that were already written."""
    targets = {
        "readings": node_store.readings,
        "sync_cursor": node_store.cursors,
        "station_readings": station_store.rows,
        "download_progress": station_store.progress,
    }
    for name, table in targets.items():
        if table.state().version == 0:
            table.overwrite(source[name])


def insert_rows(store: StationStore, df: DataFrame, now: datetime) -> DataFrame:
    """Insert typed rows that satisfy the table constraints. Quarantine and return the rest with a ``reason``.

    Parquet does not enforce constraints, so they are validated here. A row is rejected if a required column
    is null, or if its key (sensor and timestamp) is already stored or is duplicated in the input. Missing
    columns take their defaults; a missing ``id`` is auto-incremented per sensor.
    """
    has_id = "id" in df.columns
    defaults = {
        **{name: F.expr(value) for name, value in COLUMN_DEFAULTS.items()},
        "created_at": F.lit(now),
    }
    missing_fields = (
        field for field in store.rows.schema if field.name not in df.columns
    )
    df = df.withColumns(
        {
            c.name: defaults.get(c.name, F.lit(None)).cast(c.dataType)
            for c in missing_fields
        }
    )

    keys_df = df.select(STATION_KEY).unionByName(
        store.rows.read_near(df).select(STATION_KEY)
    )
    duplicate_keys_df = (
        keys_df.groupBy(STATION_KEY)
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    null_check_sql = " OR ".join(
        f"{name} IS NULL" for name in REQUIRED_COLUMNS if has_id or name != "id"
    )
    reason = F.when(F.expr(null_check_sql), "null_required").when(
        F.col("copies") > 1, "repeated_key"
    )
    checked_df = (
        join_lookup(df, duplicate_keys_df, STATION_KEY, "id", how="left")
        .withColumn("reason", reason)
        .drop("copies")
    )

    valid_df = checked_df.filter("reason IS NULL")
    store.rows.append(
        valid_df if has_id else assign_incremental_ids(valid_df, store.marks(), now)
    )
    return store.refused.append(checked_df.filter("reason IS NOT NULL"))


def describe_table(catalog: StationCatalog) -> DataFrame:
    """Return one row per column of the catalog table, with its data type and non-null count."""
    column_stats = (
        F.struct(
            F.lit(ordinal).alias("ordinal"),
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.lit(name in REQUIRED_COLUMNS).alias("is_required"),
            F.count(name).alias("filled_count"),
        )
        for ordinal, (name, data_type) in enumerate(
            list_columns(catalog.spark, catalog.table), start=1
        )
    )
    return (
        catalog.spark.table(catalog.table)
        .agg(F.array(*column_stats).alias("columns"))
        .select(F.inline("columns"))
    )


def truncate_store(store: StationStore) -> None:
    """Truncate the progress, quarantine and station tables, which resets the ids, and reclaim their storage.

    Progress is truncated first so that an interrupted run cannot leave it pointing past deleted rows.
    """
    for table in (store.progress, store.quarantine, store.rows):
        table.truncate()
    store.reclaim()


def truncate(store: StationStore, sensors: DataFrame) -> DataFrame:
    """Truncate the store, and return each station's row counts before and after, along with its next id."""

    def count_rows(alias: str) -> DataFrame:
        return count_station_rows(store.rows.read(), sensors).select(
            "station", F.col("row_count").alias(alias)
        )

    counts_before = materialize(count_rows("rows_before"))
    truncate_store(store)
    next_ids = sensors.join(store.marks(), "sensor_id", "left").selectExpr(
        "station", "coalesce(max_id, 0) + 1 next_id"
    )
    return counts_before.join(count_rows("rows_after"), "station").join(
        next_ids, "station"
    )


def rebuild(dataset: Dataset, catalog: StationCatalog, now: datetime) -> DataFrame:
    """Drop and recreate the table and its views, fully reload every station, and return row counts from the views."""
    catalog.drop()
    truncate_store(catalog.store)
    catalog.publish(dataset.path("sensors"))
    stations.sync(dataset, catalog.store, now)
    view_stats = (
        catalog.served()
        .groupBy("station")
        .agg(F.max("id").alias("max_id"), *count_and_time_range_aggs())
    )
    station_stats = (
        dataset["sensors"].join(view_stats, "station", "left").fillna(0, ["row_count"])
    )
    return station_stats.select("station", "row_count", "max_id", "first_at", "last_at")


def audit_storage(store: StationStore) -> DataFrame:
    """Return each sensor's live row count, with the row count and control totals across all remaining data files."""
    df = union_with_label(
        "seen",
        {
            "live": store.rows.read().select("sensor_id"),
            "stored": store.rows.read_files(),
        },
    )
    count_aggs = (
        F.count_if(F.col("seen") == label).alias(f"{label}_rows")
        for label in ("live", "stored")
    )
    return df.groupBy("sensor_id").agg(
        *count_aggs, *(F.sum(m).alias(f"{m}_sum") for m in ("pm1", "temperature"))
    )
