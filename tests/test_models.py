"""Tests that evaluate the models against holdout data, exact solutions and injected faults."""

import math
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from airledger.models import calibration, daily_shapes, drift, imputation, stream_metric
from airledger.models.evaluation import report_accuracy, report_errors
from airledger.plans.copies import station_store
from airledger.schemas import METRICS
from airledger.sources.dataset import Dataset
from tests.building import HOUR, T0, make_input_df, make_sensor, stored
from tests.comparing import assert_matches_sql, records, collect_sorted_tuples


@pytest.fixture
def sample(spark, data_root) -> Dataset:
    return Dataset(spark, str(data_root / "sf0.01"))


def test_imputation_beats_median_baseline_without_holdout_leakage(sample):
    readings_df = sample["station_readings"]
    estimates_df = imputation.impute_pm25(readings_df)
    errors = report_errors(
        "test", estimates_df.filter("held_out"), "pm25", "estimate", "baseline"
    )
    assert errors["estimate"] < 0.4 * errors["baseline"]
    expected_sql = """SELECT sensor_id, make_timestamp(epoch_us(measured_at)) AS measured_at,
            pm25 IS NOT NULL AS held_out, pm25
        FROM station_readings WHERE (pm1 > 0 OR pm10 > 0) AND (pm25 IS NULL OR pm25 > 0 AND id % 5 = 0)"""
    assert_matches_sql(
        estimates_df.filter("estimate >= 0").drop("estimate", "baseline"),
        expected_sql,
        sample.folder,
    )

    masked_df = readings_df.withColumn(
        "pm25", F.expr("if(id % 5 = 0 AND pm25 > 0, 1, pm25)")
    )
    original_sum, masked_sum = (
        collect_sorted_tuples(df, "sum(estimate)")[0]
        for df in (estimates_df, imputation.impute_pm25(masked_df))
    )
    assert original_sum == pytest.approx(masked_sum, rel=1e-9)


def test_classifier_predicts_stream_metric_from_values(sample):
    predictions_df = stream_metric.classify_streams(
        sample["measurements"], sample["session_streams"]
    )
    assert (
        report_accuracy(
            "test",
            predictions_df.filter("held_out"),
            "named_metric",
            "predicted_metric",
        )
        > 0.7
    )
    expected_sql = """SELECT session_id, slot, count(DISTINCT time_ms) AS point_count, session_id % 5 = 0 AS held_out
        FROM session_streams JOIN measurements USING (stream_id) WHERE time_ms <> 0 AND val IS NOT NULL
        GROUP BY ALL HAVING point_count >= 10"""
    classified_df = predictions_df.filter(F.col("predicted_metric").isin(*METRICS))
    assert_matches_sql(
        classified_df.drop("named_metric", "predicted_metric"),
        expected_sql,
        sample.folder,
    )


def test_daily_profiles_are_assigned_to_nearest_centroid(sample):
    readings_df = sample["station_readings"]
    profiles_df = daily_shapes.daily_profiles(readings_df).drop("peak_hour")
    assignments = records(
        daily_shapes.cluster_profiles(readings_df).join(profiles_df, "sensor_id")
    )
    profiles, labels = (
        np.array([row[name] for row in assignments])
        for name in ("profile", "cluster_no")
    )
    centroids = np.array(
        [profiles[labels == cluster_no].mean(axis=0) for cluster_no in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert (distances.argmin(axis=1) == labels).all() and profiles.mean(
        axis=1
    ) == pytest.approx(1)
    assert [row["distance"] for row in assignments] == pytest.approx(
        distances.min(axis=1)
    )
    assert [row["peak_hour"] for row in assignments] == profiles.argmax(axis=1).tolist()


def test_cluster_count_is_capped_by_distinct_profiles(spark):
    profile_fns = {
        "flat": lambda _: 0.1,
        "also_flat": lambda _: 0.7,
        "peaked": lambda hour: 9 if hour in (3, 5) else 1,
    }
    readings = [
        stored(h, T0 + h * HOUR, name, pm25=profile_fn(h))
        for name, profile_fn in profile_fns.items()
        for h in range(24)
    ]
    clusters_df = daily_shapes.cluster_profiles(
        make_input_df(
            spark, "station_readings", [*readings, stored(1, T0, "short", pm25=1)]
        )
    )
    also_flat, flat, peaked = collect_sorted_tuples(clusters_df)
    assert also_flat[1:] == flat[1:] == (1 - peaked[1], 0, 0) and peaked[2:] == (3, 0)


@pytest.mark.parametrize("max_task_links", [calibration.MAX_TASK_LINKS, 2])
def test_single_task_and_distributed_calibration_match_exact_solution(
    spark, max_task_links
):
    rng = Random(6)
    pairs = [(0, 1), (0, 2), (1, 2), (2, 3), (3, 4), (5, 6)]
    edges = [(a, b, rng.uniform(-50, 50)) for a, b in pairs] + [(7, 8, 0.0)]
    incidence = np.zeros((len(edges), 9))
    for row, (a, b, _) in enumerate(edges):
        incidence[row, [a, b]] = 1, -1
    exact_offsets = np.linalg.solve(
        incidence.T @ incidence + np.eye(9), incidence.T @ [edge[2] for edge in edges]
    )
    edges_df = spark.createDataFrame(
        edges, "sensor_a string, sensor_b string, difference double"
    )
    _, edge_counts, offsets = zip(
        *collect_sorted_tuples(calibration.calibrate(edges_df, max_task_links))
    )
    assert (
        offsets == pytest.approx(exact_offsets, abs=1e-5)
        and list(edge_counts) == np.abs(incidence).sum(axis=0).tolist()
    )


def test_both_calibration_solvers_agree_on_a_large_network(spark):
    rng = Random(9)
    pairs = [
        (a, (a + step) % 600)
        for a in range(600)
        for step in rng.sample(range(1, 300), 50)
    ]
    edges = [(a, b, rng.uniform(-50, 50)) for a, b in pairs]
    edges_df = spark.createDataFrame(
        edges, "sensor_a string, sensor_b string, difference double"
    )
    single_task_offsets = (
        calibration._solve_in_task(edges_df.toArrow())
        .sort_by("sensor_id")["pm25_offset"]
        .to_pylist()
    )
    assert [
        offset
        for *_, offset in collect_sorted_tuples(
            calibration._solve_distributed(edges_df)
        )
    ] == pytest.approx(single_task_offsets, abs=2e-5)


def test_drift_matches_peers_across_grid_cells_and_reports_unscored_reasons(spark):
    station_specs = {"north": (0.0001, 40), "south": (-0.0001, 40), "new": (50, 5)}
    readings = [
        stored(hour, T0 + hour * HOUR, name, latitude=latitude, longitude=10, pm25=9)
        for name, (latitude, num_hours) in station_specs.items()
        for hour in range(num_hours)
    ]
    sensors_df = make_input_df(
        spark, "sensors", [make_sensor(name) for name in (*station_specs, "idle")]
    )
    scores_df = drift.score_drift(
        make_input_df(spark, "station_readings", readings), sensors_df
    )
    assert collect_sorted_tuples(
        scores_df, "sensor_id", "peer_count", "drift_rank", "unscored_reason"
    ) == [
        ("idle", 0, None, "no_pm25"),
        ("new", 0, None, "too_few_hours"),
        ("north", 1, 1, None),
        ("south", 1, 2, None),
    ]


def test_drifting_station_ranks_first_despite_ambient_shift_and_constant_bias(spark):
    rng = Random(8)
    sensor_ids = [f"s{n}" for n in range(8)]

    def simulate_pm25(sensor_id: str, hour: int) -> float:
        ambient_pm25 = 10 + 3 * math.sin(hour / 4) + (20 if hour > 70 else 0)
        error_factor = {"s3": 1 + max(hour - 50, 0) / 100, "s5": 3}.get(sensor_id, 1)
        return round(ambient_pm25 * error_factor * rng.uniform(0.97, 1.03), 2)

    readings = [
        stored(
            hour,
            T0 + hour * HOUR,
            sensor_id,
            latitude=4.6,
            longitude=-74.1,
            pm25=simulate_pm25(sensor_id, hour),
            humidity=50,
        )
        for sensor_id in sensor_ids
        for hour in range(96)
    ]
    sensors_df = make_input_df(
        spark, "sensors", [make_sensor(sensor_id) for sensor_id in sensor_ids]
    )
    scores_df = drift.score_drift(
        make_input_df(spark, "station_readings", readings), sensors_df
    )
    ranked = collect_sorted_tuples(scores_df, "drift_rank", "sensor_id", "drift_pct")
    assert ranked[0] == (1, "s3", pytest.approx(33, abs=6)) and all(
        abs(pct) < 8 for _, _, pct in ranked[1:]
    )
