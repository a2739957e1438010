"""Tests that compare plans with hand-computed results, to catch errors shared by a plan and its reference SQL."""

import pytest

from airledger.operators.responses import classify_responses
from tests.building import HOUR, MINUTE, T0, create_dataset, make_point, session, stored
from tests.comparing import PLANS, collect_sorted_tuples

MS_SINCE_T0_SQL = f"unix_millis(measured_at) - {T0}"


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: PLANS[name](
        spark, create_dataset(spark, tmp_path, **tables).folder
    )


def points(*rows: tuple) -> list[dict]:
    """Build measurement points from (stream, time, value) tuples given in fetch order."""
    return [make_point(seq, *row) for seq, row in enumerate(rows)]


def test_resampling_interpolates_only_short_gaps(run):
    values = [(5, -10), (15, None), (25, 30), (30, 7), (151, 1)]
    resampled_df = run(
        "resample_station_series",
        station_readings=[stored(m, T0 + m * MINUTE, pm1=v) for m, v in values],
    )
    minute_expr = f"(unix_millis(grid_at) - {T0}) / {MINUTE}"
    assert collect_sorted_tuples(
        resampled_df, minute_expr, "round(val, 9)", "interpolated"
    ) == [(10, 0, True), (20, 20, True), (30, 7, False)]


def test_rollups_weight_readings_equally(run):
    values = [
        ("s1", 0, 1),
        ("s1", 1, 3),
        ("s1", 2, 0),
        ("s1", HOUR, 8),
        ("s2", 0, 20),
        ("s2", 1, -4),
    ]
    rollups_df = run(
        "station_rollups",
        station_readings=[
            stored(1, T0 + ms, sensor_id, pm25=v) for sensor_id, ms, v in values
        ],
    )
    assert collect_sorted_tuples(
        rollups_df,
        "grain",
        "sensor_id",
        "value_count",
        "min_val",
        "max_val",
        "mean_val",
    ) == [
        ("day", "", 4, 1, 20, 8),
        ("day", "s1", 3, 1, 8, 4),
        ("day", "s2", 1, 20, 20, 20),
        ("hour", "", 1, 8, 8, 8),
        ("hour", "", 3, 1, 20, 8),
        ("hour", "s1", 1, 8, 8, 8),
        ("hour", "s1", 2, 1, 3, 2),
        ("hour", "s2", 1, 20, 20, 20),
    ]


def test_response_over_parser_limit_is_classified_as_too_large_not_bad_json(spark):
    bodies_expr = """array('[1', concat('["', repeat('x', 21000000 + int(id)), '"]'))"""
    responses_df = spark.range(1).selectExpr(
        "'measurements' AS endpoint",
        "200 AS http_status",
        f"explode({bodies_expr}) body",
    )
    assert collect_sorted_tuples(classify_responses(responses_df), "reason") == [
        ("bad_json",),
        ("too_large",),
    ]
