"""Tests for loading the station table, including interrupted runs and reruns."""

import json
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest
from airledger.jobs.responses import SUCCESSFUL_RESPONSES, route_responses
from airledger.plans.copies import station_store
from airledger.sinks.table import Table
from tests.building import (
    HOUR,
    MINUTE,
    T0,
    create_dataset,
    append_rows,
    make_point,
    make_response,
    make_sensor,
    session,
    stored,
    streams,
)
from tests.comparing import collect_sorted_tuples

MINUTES_SINCE_T0_SQL = f"(unix_millis(measured_at) - {T0}) DIV {MINUTE}"


@pytest.fixture
def data(spark, tmp_path):
    """Create a 30-hour session with an empty middle window, set to resume with one existing row."""
    return create_dataset(
        spark,
        tmp_path,
        sensors=[make_sensor(), make_sensor("idle")],
        sessions=[session()],
        session_streams=streams(),
        station_readings=[stored(7, T0 + MINUTE, pm10=1, pm25=2)],
        download_progress=[
            {"session_id": 1, "sensor_id": "s1", "next_start_ms": T0},
            {"session_id": 9, "sensor_id": "s1", "next_start_ms": 5},
        ],
        measurements=[
            make_point(1, 101, T0 + MINUTE, 4.0),
            make_point(2, 101, T0 + MINUTE, 1.005),
            make_point(3, 101, T0 + MINUTE, None),
            make_point(4, 101, T0 + 2 * MINUTE, 999999.995),
            make_point(5, 102, T0 + 30 * HOUR, 5.0),
            make_point(6, 101, T0, 0.0),
            make_point(7, 101, T0 + 30 * HOUR + 1, 6.0),
        ],
    )


@pytest.fixture
def store(data, tmp_path):
    return station_store(data, str(tmp_path / "target"), with_progress=True)


def assert_caught_up(store):
    assert collect_sorted_tuples(
        store.rows.read(),
        MINUTES_SINCE_T0_SQL,
        "id",
        "pm10",
        "pm25",
        f"unix_millis(created_at) = {T0}",
    ) == [
        (0, 8, None, None, False),
        (1, 7, Decimal("1.01"), None, True),
        (1800, 9, None, 5, False),
    ]
    assert collect_sorted_tuples(store.progress.read(), "session_id") == [(9,)]


def test_every_response_is_routed_to_successful_or_failed_table(spark, data, tmp_path):
    append_rows(
        data,
        "api_responses",
        [
            make_response(1, "[]", http_status=500),
            make_response(2, "[]"),
            make_response(3, "null"),
        ],
    )
    failed_df = route_responses(data["api_responses"], str(tmp_path))
    assert collect_sorted_tuples(failed_df, "response_id", "reason", "recovered") == [
        (1, "http_error", True),
        (3, "wrong_shape", False),
    ]
    assert collect_sorted_tuples(
        Table(spark, f"{tmp_path}/good_responses", SUCCESSFUL_RESPONSES).read(),
        "response_id",
    ) == [(2,)]
