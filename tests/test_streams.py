"""Tests that streaming jobs match their batch results across multiple micro-batches, restarts and replays."""

from contextlib import contextmanager

import pytest
from airledger.session import scratch_scope
from airledger.sinks.table import Table
from airledger.streaming.activity import ActivityStream
from airledger.streaming.progress import DownloadProgressStream
from airledger.streaming.station_rows import StationRowStream
from tests.building import (
    DAY,
    HOUR,
    T0,
    create_dataset,
    make_input_df,
    append_rows,
    make_point,
    make_response,
    make_sensor,
    session,
    streams,
)
from tests.comparing import collect_sorted_tuples
from tests.failing import InjectedFailure, failing


@contextmanager
def stopping_scope():
    """Inject a failure after a micro-batch finishes its writes but before it is committed to the checkpoint."""
    with scratch_scope():
        yield
    raise InjectedFailure


def test_correction_moves_row_into_and_out_of_quarantine(spark, tmp_path):
    dataset = create_dataset(
        spark,
        tmp_path,
        sensors=[make_sensor()],
        sessions=[session()],
        session_streams=streams(),
    )
    job = StationRowStream(spark, str(tmp_path / "job"))
    steps = [
        (make_point(1, 102, T0, 7.0), [(None, 7)], 0),
        (make_point(2, 101, T0, 1e9), [], 1),
        (make_point(3, 101, T0, 2.0), [(2, 7)], 0),
    ]
    for point, expected_rows, expected_quarantine_count in steps:
        append_rows(dataset, "measurements", [point])
        job.start(
            dataset.stream("measurements"),
            dataset["sessions"],
            dataset["session_streams"],
        ).awaitTermination()
        assert (
            collect_sorted_tuples(job.rows.read(), "pm10", "pm25"),
            job.quarantine.read().count(),
        ) == (expected_rows, expected_quarantine_count)


@pytest.mark.parametrize("job_type", [StationRowStream])
def test_running_stream_loads_newly_added_session(spark, tmp_path, job_type):
    dataset = create_dataset(
        spark, tmp_path, sessions=[session()], session_streams=streams()
    )
    append_rows(dataset, "measurements", [make_point(1, 101, T0, 1.0)])
    job = job_type(spark, str(tmp_path / "job"))
    query = job.start(
        dataset.stream("measurements"),
        dataset.opener("sessions"),
        dataset.opener("session_streams"),
        1,
    )
    query.processAllAvailable()
    append_rows(dataset, "sessions", [session(2, "s2")])
    append_rows(dataset, "session_streams", streams(2))
    append_rows(dataset, "measurements", [make_point(2, 201, T0, 2.0, "s2")])
    query.processAllAvailable()
    query.stop()
    assert (job.rows if job_type is StationRowStream else job).read().count() == 2


def test_late_point_merges_two_periods_without_reading_earlier_partitions(
    spark, tmp_path
):
    def make_timestamps_df(*hours: int):
        return spark.sql(
            f"SELECT 's1' sensor_id, explode(array{(*hours, hours[0])}) h"
        ).selectExpr(
            "sensor_id", f"timestamp_millis({T0} + bigint(h) * {HOUR}) AS measured_at"
        )

    job = ActivityStream(spark, str(tmp_path / "job"))
    job.merge(make_timestamps_df(*range(-230, 0, 24), 10, 14))
    with failing(Table, "_load", times=0, autospec=True) as load_spy:
        job.merge(make_timestamps_df(12))
    assert {
        segment.part for call in load_spy.call_args_list for segment in call.args[1]
    } == {"2025-03-08"}
    assert collect_sorted_tuples(job.periods.read(), "instant_count") == [(1,)] * 10 + [
        (3,)
    ]


def test_progress_batch_reads_only_affected_day_partitions(spark, tmp_path):
    def make_responses_df(*days: int):
        windows = [
            dict(
                session_id=1, stream_id=101, start_ms=day * DAY, end_ms=day * DAY + HOUR
            )
            for day in days
        ]
        return make_input_df(
            spark,
            "api_responses",
            [make_response(1, "[]", **window) for window in windows],
        )

    job = DownloadProgressStream(spark, str(tmp_path / "job"))
    sessions_df = make_input_df(spark, "sessions", [session()])
    job.merge(make_responses_df(*range(10)), sessions_df)
    with failing(job.requests, "_load", times=0) as load_spy:
        job.merge(make_responses_df(9, 10), sessions_df)
    assert {
        segment.part for call in load_spy.call_args_list for segment in call.args[0]
    } == {"9", "10"}
    assert collect_sorted_tuples(job.progress.read(), "window_count") == [(11,)]
