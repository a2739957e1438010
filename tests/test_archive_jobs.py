"""Byte-level tests for CSV archives. The malformed lines are synthetic."""

from pathlib import Path

import pytest
from airledger.sources.archive_folder import scan_archive
from tests.building import (
    HOUR,
    T0,
    create_dataset,
    make_point,
    make_sensor,
    session,
    streams,
)
from tests.comparing import collect_sorted_tuples

CSV_FILENAME = "s1_Roof_north_side.csv"
CSV_HEADER_LINES = [
    ",,,,,Sensor_Package_Name,Sensor_Package_Name",
    ",,,,,s1,s1",
    ",,,,,Sensor_Name,Sensor_Name",
    ',,,,,unit-PM1,"a ""b"", c"',
    ",,,,,Measurement_Type,Measurement_Type",
    ",,,,,,",
    ",,,,,Measurement_Units,Measurement_Units",
    ",,,,,µg/m³,",
    "ObjectID,Session_Name,Timestamp,Latitude,Longitude,1:Measurement_Value,2:Measurement_Value",
]
CSV_DATA_LINES = [
    "1,Roof_north_side,2025-03-08T00:00:00.000,10.5,-20.25,0,68.5",
    "2,Roof_north_side,2025-03-09T01:00:00.000,10.5,-20.25,30,",
]


def to_csv_bytes(lines: list[str]) -> bytes:
    return "".join(f"{line}\r\n" for line in lines).encode()


@pytest.fixture
def data(spark, tmp_path):
    first_stream, second_stream = streams(count=2)
    embedded_points = [
        {"time_ms": T0 + hours * HOUR, "val": 2.5, "latitude": 1.25} for hours in (1, 2)
    ]
    return create_dataset(
        spark,
        tmp_path,
        sensors=[make_sensor()],
        sessions=[session()],
        session_streams=[
            first_stream | {"sensor_name": "unit-PM1", "sensor_unit": "µg/m³"},
            second_stream | {"sensor_name": 'a "b", c', "points": embedded_points},
        ],
        measurements=[
            make_point(1, 101, T0 + 900, 4.0),
            make_point(2, 101, T0 + 100, 0.0),
            make_point(3, 102, T0, 68.5),
            make_point(4, 101, T0 + 25 * HOUR, 30.0),
        ],
    )


@pytest.fixture
def folder(tmp_path) -> Path:
    archive_dir = tmp_path / "my archive"
    archive_dir.mkdir()
    return archive_dir


def test_unclosed_quote_does_not_consume_following_lines(spark, folder):
    lines = ['1,"cut', "2,plain", '3,"a,b",x', '4,"cut', '5,"', '6,"a\r\nb",x']
    (folder / CSV_FILENAME).write_bytes(to_csv_bytes(lines))
    assert collect_sorted_tuples(
        scan_archive(spark, str(folder)).lines, "line_no", "line"
    ) == list(enumerate(lines, start=1))


def test_line_numbers_are_consecutive_across_input_splits(spark, folder, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "101")
    lines = [
        "" if n % 7 == 0 else f'{n},"one\r\n""two""\nthree","a\nb"'
        for n in range(1, 301)
    ]
    (folder / "50%_shade.csv").write_bytes(to_csv_bytes(lines))
    actual = collect_sorted_tuples(scan_archive(spark, str(folder)).lines)
    assert actual == [
        ("50%_shade.csv", n, line) for n, line in enumerate(lines, start=1)
    ]
