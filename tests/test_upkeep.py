"""Tests for the catalog, maintenance jobs, exports and the database."""

import os
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from airledger.jobs import maintenance
from airledger.operators.station_rows import join_station_names
from airledger.plans.copies import unique_schema_name, station_store
from airledger.schemas import METRICS
from airledger.sinks import table as tables
from airledger.sinks.catalog import StationCatalog
from airledger.sinks.station_folders import read_station_folders, write_station_folders
from tests.building import (
    DAY,
    NOW,
    T0,
    create_dataset,
    make_input_df,
    make_point,
    make_sensor,
    session,
    stored,
    streams,
)
from tests.comparing import collect_sorted_tuples
from tests.failing import InjectedFailure, failing

METRIC_VALUES = dict(zip(METRICS, (10, 20, 30, 40, 50)))
SPECIAL_CHARS_STATION = "o'dd/name"


@pytest.fixture
def data(spark, tmp_path):
    return create_dataset(
        spark,
        tmp_path,
        sensors=[
            make_sensor(layout="humidity_first"),
            make_sensor("s2", station=SPECIAL_CHARS_STATION),
            make_sensor("idle"),
        ],
        sessions=[session()],
        session_streams=streams(),
        measurements=[make_point(1, 101, T0 + 5, 1.0)],
        download_progress=[
            {"session_id": 1, "sensor_id": "s1", "next_start_ms": T0 + DAY}
        ],
        station_readings=[
            stored(
                1, T0 + 1, sensor_id, "屋上 🌫", latitude="1.23456789", **METRIC_VALUES
            )
            for sensor_id in ("s1", "s2", "x")
        ],
    )


@pytest.fixture
def store(data, tmp_path):
    """Create a station store at a relative path that contains a space."""
    return station_store(
        data, os.path.relpath(tmp_path / "my target"), with_progress=True
    )


@pytest.fixture
def catalog(data, store):
    return StationCatalog(
        store, unique_schema_name("telemetry"), unique_schema_name("api")
    )


def test_views_reflect_later_writes_and_remain_valid_after_truncation(
    spark, data, store, catalog
):
    for _ in range(2):
        catalog.publish(data.path("sensors"))
    view_name = catalog.publish_station("station_s1", ["id", "pm1"])
    assert collect_sorted_tuples(spark.table(view_name)) == [(1, 10)]
    store.rows.upsert(
        make_input_df(
            spark, "station_readings", [stored(1, T0 + 1, pm1=11), stored(2, T0 + DAY)]
        )
    )
    assert collect_sorted_tuples(spark.table(view_name)) == [(1, 11), (2, None)]
    assert [
        catalog.served(station).count()
        for station in (None, SPECIAL_CHARS_STATION, "station_idle", "unknown")
    ] == [3, 1, 0, 0]
    maintenance.truncate_store(store)
    assert catalog.served().isEmpty() and spark.table(view_name).columns == [
        "id",
        "pm1",
    ]


def test_insert_enforces_constraints_and_fills_defaults(spark, store):
    readings = [stored(0, T0 + offset) for offset in (0, 1, 2, 2)] + [
        stored(0, T0 + 3, session_name=None)
    ]
    input_df = make_input_df(spark, "station_readings", readings).select(
        "sensor_id", "session_name", "measured_at"
    )
    assert (
        collect_sorted_tuples(maintenance.insert_rows(store, input_df, NOW), "reason")
        == [("null_required",)] + [("repeated_key",)] * 3
    )
    assert store.refused.read().count() == 4
    inserted_rows = collect_sorted_tuples(
        store.rows.read().filter("id > 1"), "id", "latitude", "pm1", "created_at"
    )
    assert inserted_rows == [(2, 0, None, NOW.replace(tzinfo=None))]


def test_rebuild_result_is_independent_of_initial_state(spark, data, store, catalog):
    with failing(store, "upsert"), pytest.raises(InjectedFailure):
        maintenance.rebuild(data, catalog, NOW)
    catalog.publish_station("station_s1")
    counts = collect_sorted_tuples(
        maintenance.rebuild(data, catalog, NOW), "station", "row_count", "max_id"
    )
    assert counts == [
        (SPECIAL_CHARS_STATION, 0, None),
        ("station_idle", 0, None),
        ("station_s1", 1, 1),
    ]
    assert store.rows.read().count() == 1 and store.progress.is_empty()
    assert (
        spark.table(catalog.table).schema["latitude"].metadata["CURRENT_DEFAULT"] == "0"
    )


def test_drop_removes_owned_serving_schema_but_keeps_externally_created_schema(
    spark, data, catalog, tmp_path
):
    catalog.publish(data.path("sensors"))
    catalog.drop()
    assert not spark.catalog.databaseExists(
        catalog.serving_schema
    ) and not spark.catalog.tableExists(catalog.table)
    spark.sql(f"CREATE SCHEMA {catalog.serving_schema} LOCATION '{tmp_path}/foreign'")
    catalog.publish(data.path("sensors"))
    catalog.drop()
    assert (tmp_path / "foreign").exists() and not spark.catalog.tableExists(
        catalog.view
    )
    assert catalog.store.rows.read().count() == 3


def test_export_splits_large_station_in_time_order_and_overwrites_previous_export(
    spark, data, tmp_path, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    export_dir = str(tmp_path / "export")
    readings_df = make_input_df(
        spark, "station_readings", [stored(n, T0 + n * 37 % 500) for n in range(500)]
    )
    path = write_station_folders(
        join_station_names(readings_df, data["sensors"]), export_dir
    )
    files = sorted(Path(path, "station=station_s1").glob("*.parquet"))
    timestamps = [
        ts
        for file in files
        for ts in pq.ParquetFile(file).read()["measured_at"].to_pylist()
    ]
    assert (
        len(files) > 1 and len(timestamps) == 500 and timestamps == sorted(timestamps)
    )
    write_station_folders(
        join_station_names(data["station_readings"], data["sensors"]), export_dir
    )
    assert collect_sorted_tuples(
        read_station_folders(spark, export_dir), "station"
    ) == [(SPECIAL_CHARS_STATION,), ("station_s1",)]
