"""Tests for the ingest service, remote source and CLI. API responses are stubbed with local files."""

import json
import time

import pytest
from airledger.jobs.service import IngestService
from airledger.operators.requests import (
    build_measurement_requests,
    get_unfetched_ranges,
)
from airledger.operators.responses import discover_sessions
from airledger.plans.copies import node_store, station_store
from airledger.sources.remote import RemoteService
from airledger.sources.transport import HttpTransport
from tests.building import (
    HOUR,
    NOW,
    T0,
    create_dataset,
    make_point,
    make_sensor,
    session,
    stored,
    streams,
)
from tests.comparing import collect_sorted_tuples
from tests.failing import failing

EXPECTED_RUN_SUMMARY = [("readings", 1, 1, 1, 2), ("station_readings", 1, 1, 1, 2)]


@pytest.fixture
def data(spark, tmp_path):
    return create_dataset(
        spark,
        tmp_path,
        sensors=[make_sensor()],
        sessions=[session()],
        session_streams=streams(count=2),
        measurements=[make_point(1, 101, T0, 1.0), make_point(2, 101, T0 + HOUR, 2.0)],
        station_readings=[stored(1, T0)],
        download_progress=[{"session_id": 1, "sensor_id": "s1", "next_start_ms": T0}],
        nodes=[{"node_key": key, "payload": '{"6": "today"}'} for key in "ab"],
        readings=[{"node_key": "a"}],
        sync_cursor=[{"id": 1}],
    )


@pytest.mark.parametrize("broken", ["nodes", "stations"])
def test_pipeline_failure_is_isolated_and_restart_completes_both_pipelines(
    data, broken
):
    service = IngestService(
        data, node_store(data), station_store(data, with_progress=True), lambda: NOW
    )
    tables = {
        "nodes": service.node_store.readings,
        "stations": service.station_store.rows,
    }
    with failing(tables[broken], "upsert"), pytest.raises(ExceptionGroup):
        service.run(once=True)
    assert {
        name: table.read().count() for name, table in tables.items()
    } == dict.fromkeys(tables, 2) | {broken: 1}
    service.run(once=True)
    assert collect_sorted_tuples(service.account()) == EXPECTED_RUN_SUMMARY


@pytest.fixture
def answers(tmp_path):
    folder = tmp_path / "answers"
    folder.mkdir()
    return lambda name, body: (folder / name).write_text(json.dumps(body))


@pytest.fixture
def remote(spark, tmp_path):
    base_url = (tmp_path / "answers").as_uri()
    paths = dict(
        sessions="{sensor_id}-{year_start}",
        streams="{session_id}",
        measurements="{stream_id}-{start_ms}",
    )
    transport = HttpTransport(
        {endpoint: f"{base_url}/{path}" for endpoint, path in paths.items()}
    )
    return RemoteService(
        spark, transport, str(tmp_path / "landing"), connections=1, pause_seconds=0.05
    )


def test_fetch_throttles_records_failures_and_retries_only_failed_requests(
    data, remote, answers
):
    ranges_df = get_unfetched_ranges(data["sessions"], data["download_progress"], NOW)
    requests_df = build_measurement_requests(ranges_df, data["session_streams"])
    for hours in (0, 12, 24):
        answers(f"101-{T0 + hours * HOUR}", [])
    start_time = time.time()
    responses_df = remote.fetch(requests_df)
    windows = [(0, 12), (12, 24), (24, 30)]
    expected = [
        (stream_id, *window, status)
        for stream_id, status in ((101, 200), (102, None))
        for window in windows
    ]
    bound_exprs = (f"({bound} - {T0}) / {HOUR}" for bound in ("start_ms", "end_ms"))
    assert (
        collect_sorted_tuples(responses_df, "stream_id", *bound_exprs, "http_status")
        == expected
    )
    fetch_times = [
        seconds
        for (seconds,) in collect_sorted_tuples(responses_df, "double(fetched_at)")
    ]
    assert fetch_times[0] > start_time and all(
        later - earlier > 0.049 for earlier, later in zip(fetch_times, fetch_times[1:])
    )
    assert collect_sorted_tuples(
        remote.fetch(requests_df), "response_id", "stream_id"
    ) == [(7, 102), (8, 102), (9, 102)]


def test_discovery_requests_one_point_and_stops_at_first_owned_session(
    data, remote, answers
):
    remote.transport.urls["streams"] += "-{point_limit}"
    answers(
        "s1-2025-01-01T00:00:00.000Z",
        {"sessions": [{"id": n} for n in (9, 5, 7, 6, 8)]},
    )
    for session_id, username in {5: "Owner", 7: "owner", 6: "owner"}.items():
        answers(f"{session_id}-1", {"username": username})
    remote.sessions_and_streams(data["sensors"], NOW)
    assert collect_sorted_tuples(remote.landed(), "response_id", "session_id") == [
        (1, None),
        (2, 9),
        (3, 5),
        (4, 7),
    ]
    assert collect_sorted_tuples(
        discover_sessions(data["sensors"], remote.landed())
    ) == [("s1", "found", 7, 0, 3, 1, 2)]
    remote.sessions_and_streams(data["sensors"], NOW, all_sessions=True)
    assert remote.landed().count() == 4 + 6
