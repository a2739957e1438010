"""Tests for broadcast, shuffle and memory behaviour on large sensor fleets. All data is synthetic."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from airledger.operators.alignment import get_stream_points
from airledger.operators.joins import join_lookup
from airledger.operators.profiles import build_rollups
from airledger.operators.series import find_stuck_runs
from airledger.operators.station_rows import join_station_names
from airledger.schemas import METRICS
from airledger.session import estimate_size_bytes, materialize
from airledger.sinks.station_folders import read_station_folders, write_station_folders
from airledger.sources import archive_folder
from tests.building import (
    HOUR,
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
from tests.explaining import get_operator_inputs, get_physical_plan, count_shuffled_rows

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
PIVOT_SHUFFLE_PATTERN = r"Exchange .*\n.*partial_max_by\(val"


@pytest.fixture
def fleet(spark, tmp_path, set_conf):
    """Create two overlapping sessions with duplicate points spanning several hours. Disables broadcast joins."""
    set_conf(BROADCAST_THRESHOLD_KEY, "-1")
    named_streams = [
        row | {"sensor_name": f"Kit-{name}"}
        for n in (1, 2)
        for row, name in zip(streams(n), ("PM1", "RH"))
    ]
    point_keys = [
        (row["stream_id"], T0 + step * HOUR // 2)
        for row in named_streams
        for step in range(5)
    ] * 2
    points = [make_point(seq, *key, float(seq)) for seq, key in enumerate(point_keys)]
    tables = {
        "sensors": [make_sensor()],
        "sessions": [session(1), session(2)],
        "session_streams": named_streams,
    }
    return create_dataset(spark, tmp_path, measurements=points + points[:3], **tables)


@pytest.fixture
def quiet_streams(spark, tmp_path, set_conf):
    """Create 3,000 streams with one point each. Disables broadcast joins."""
    set_conf(BROADCAST_THRESHOLD_KEY, "-1")
    stream_rows = streams(count=3000)
    points = [make_point(row["slot"], row["stream_id"], T0, 1.0) for row in stream_rows]
    return create_dataset(
        spark,
        tmp_path,
        sensors=[make_sensor()],
        sessions=[session()],
        session_streams=stream_rows,
        measurements=points,
    )


@pytest.fixture
def writes(monkeypatch):
    """Capture the DataFrames written as Parquet during a test."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        written_dfs.append(writer._df)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return written_dfs


def test_replicated_lookup_just_above_threshold_is_not_broadcast(spark, set_conf):
    lookup_df = materialize(
        spark.range(100).selectExpr("id AS key", "-id AS label", "string(id) AS unused")
    )
    set_conf(BROADCAST_THRESHOLD_KEY, str(estimate_size_bytes(lookup_df) - 1))
    fact_df = spark.range(100_000).selectExpr("id AS serial", "id AS key")
    joined_df = join_lookup(fact_df, lookup_df, "key", "serial").select(
        "serial", "label"
    )
    assert not get_operator_inputs("BroadcastExchange", joined_df)
    assert collect_sorted_tuples(joined_df) == [(n, -n) for n in range(100)]


def test_export_writes_only_parquet_files_and_round_trips_names_and_values(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    names = ["", "007", "a/../b", "50%25 = #1?", "tab\t[x]{y}*\\:"]
    sensors_df = make_input_df(
        spark,
        "sensors",
        [make_sensor(f"s{n}", station=name) for n, name in enumerate(names)],
    )
    readings = [
        stored(n, T0 + n, f"s{n % 5}", pm1=n / 4, longitude="-179.12345678")
        for n in range(15)
    ]
    export_df = join_station_names(
        make_input_df(spark, "station_readings", readings), sensors_df
    )
    path = Path(write_station_folders(export_df, str(tmp_path)))
    assert len(list(path.iterdir())) == len(names)
    assert {file.suffix for file in path.glob("*/*")} == {".parquet"}
    assert collect_sorted_tuples(
        read_station_folders(spark, str(tmp_path)), *export_df.columns
    ) == collect_sorted_tuples(export_df)


def test_rollups_do_not_group_by_metric(spark):
    readings = [
        stored(1, T0, pm1=1),
        stored(2, T0 + 1, pm1=2),
        stored(3, T0 + HOUR, pm1=6, pm10=0),
    ]
    rollups_df = build_rollups(
        make_input_df(
            spark, "station_readings", [*readings, stored(1, T0, "s2", pm1=3)]
        )
    )
    assert not re.search(
        r"Aggregate\(keys=\[[^]]*metric", get_physical_plan(rollups_df)
    )
    assert collect_sorted_tuples(
        rollups_df, "grain", "sensor_id", "value_count", "mean_val"
    ) == [
        *[("day", "", 4, 3.0), ("day", "s1", 3, 3.0), ("day", "s2", 1, 3.0)],
        *[("hour", "", 1, 6.0), ("hour", "", 3, 2.0)],
        *[("hour", "s1", 1, 6.0), ("hour", "s1", 2, 1.5), ("hour", "s2", 1, 3.0)],
    ]


def test_skewed_stream_is_spread_across_partitions(spark, set_conf):
    set_conf(BROADCAST_THRESHOLD_KEY, "-1")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    points_df = spark.range(9000).selectExpr(
        "id AS seq", "if(id < 1000, id, 7) AS stream_id", "1 AS time_ms", "1 AS val"
    )
    joined_df = get_stream_points(points_df, spark.range(1000).toDF("stream_id"))
    partition_sizes = [
        size
        for _, size in collect_sorted_tuples(
            joined_df.select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
    ]
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 3000


def test_stuck_run_detection_shuffles_changing_values_of_low_volume_sensors_once(spark):
    def make_reading(sensor_index: int, hour: int) -> dict:
        stuck_values = (
            {"pm1": None if hour == 24 else -1}
            if 18 <= hour <= 28
            else {"pm10": -2} if 3 <= hour <= 12 else {}
        )
        return stored(
            hour,
            T0 + hour * HOUR,
            f"s{sensor_index}",
            **dict.fromkeys(METRICS, hour) | stuck_values,
        )

    readings = [make_reading(n, hour) for n in range(1005) for hour in range(48)]
    runs_df = find_stuck_runs(
        materialize(make_input_df(spark, "station_readings", readings))
    )
    assert count_shuffled_rows(runs_df) < 4 * len(readings)
    run_counts_df = runs_df.groupBy(
        "metric",
        F.unix_millis("run_start"),
        F.unix_millis("run_end"),
        "value_count",
        "val",
    ).count()
    assert collect_sorted_tuples(run_counts_df) == [
        ("pm1", T0 + 18 * HOUR, T0 + 28 * HOUR, 10, -1, 1005),
        ("pm10", T0 + 3 * HOUR, T0 + 12 * HOUR, 10, -2, 1005),
    ]


def test_small_archive_files_are_packed_into_one_partition_per_core(
    spark, tmp_path, monkeypatch
):
    num_cores = spark.sparkContext.defaultParallelism
    num_files = 64 * num_cores
    for n in range(num_files):
        (tmp_path / f"{n}.csv").write_bytes(b"first\r\nsecond\r\n")
    partition_counts = []

    def spy_materialize(df):
        partition_counts.append(df.rdd.getNumPartitions())
        return materialize(df)

    monkeypatch.setattr(archive_folder, "materialize", spy_materialize)
    lines_df = archive_folder.scan_archive(spark, str(tmp_path)).lines
    assert partition_counts[0] == num_cores
    assert collect_sorted_tuples(lines_df.groupBy("line_no", "line").count()) == [
        (1, "first", num_files),
        (2, "second", num_files),
    ]
