"""Tests for the node sync job and its helpers."""

import json
import logging

import pytest
from pyspark.errors import StreamingQueryException
from airledger.plans.copies import node_store
from airledger.sinks.table import Table
from airledger.sources.dataset import Dataset
from airledger.streaming.nodes import run_node_sync
from tests.building import create_dataset, append_rows
from tests.comparing import collect_sorted_tuples
from tests.failing import failing


def node(key: str, temperature: float = 1, date: str = "d") -> dict:
    return {"node_key": key, "payload": f'[{temperature}, null, 0, 0, 0, 0, "{date}"]'}


@pytest.fixture
def data(spark, tmp_path):
    return create_dataset(
        spark,
        tmp_path,
        nodes=[
            node("A", date=""),
            node("a"),
            node("b"),
            node("x", 5),
            node("y", date=""),
        ],
        readings=[
            {"node_key": "x", "humidity": 9.0},
            {"node_key": "b", "humidity": 8.0},
        ],
        sync_cursor=[{"id": 3, "last_key": "b"}, {"id": 4, "last_key": "leftover"}],
    )


@pytest.fixture
def store(data, tmp_path):
    return node_store(data, str(tmp_path / "target"))


def test_sync_upserts_rows_and_advances_cursor_past_undated_nodes(data, store, caplog):
    with caplog.at_level(logging.INFO, "airledger"):
        run_node_sync(data.stream("nodes"), store)
    assert collect_sorted_tuples(
        store.readings.read(), "node_key", "temperature", "humidity"
    ) == [("b", None, 8), ("x", 5, None)]
    assert collect_sorted_tuples(store.cursors.read()) == [(3, "y"), (4, "leftover")]
    assert "2 found, 1 skipped, 1 written" in caplog.text

    append_rows(data, "nodes", [node("c"), node("aa")])
    run_node_sync(data.stream("nodes"), store)
    assert collect_sorted_tuples(store.readings.read(), "node_key") == [
        ("b",),
        ("c",),
        ("x",),
    ]
    assert store.cursor().last_key == "y"


@pytest.mark.parametrize("step", ["write", "commit"])
def test_restart_after_failure_does_not_lose_or_duplicate_rows(data, store, step):
    patch_target = (
        (store.readings, "upsert") if step == "write" else (store, "advance_cursor")
    )
    with failing(*patch_target) as failing_mock, pytest.raises(StreamingQueryException):
        run_node_sync(data.stream("nodes"), store)
    assert (failing_mock.call_count, store.cursor().last_key) == (3, "b")
    run_node_sync(data.stream("nodes"), store)
    assert collect_sorted_tuples(store.readings.read(), "node_key", "temperature") == [
        ("b", None),
        ("x", 5),
    ]
    assert store.cursor().last_key == "y"


# The malformed backups are synthetic test data.
EXPORTS = [
    {
        "export_id": 1,
        "body": '{"k": [1,2,3,4,5,6,"old"], "K": {"6": "d", "0": null}, "x": {"6": 1}, "n": null}',
    },
    {"export_id": 2, "body": '{\n"k": "é"}'},
    {"export_id": 3, "body": '{"cut": [1,'},
    {"export_id": 4, "body": None},
    {"export_id": 5, "body": "{}"},
]


def test_streaming_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Dataset(spark, str(tmp_path)).stream("nodes")


def test_batch_key_range_is_pushed_down_to_readings_scan(data, store, capsys, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "2000")
    store.readings.read().filter(store.readings._may_hold(data["nodes"])).explain()
    assert (
        "GreaterThanOrEqual(node_key,A), LessThanOrEqual(node_key,y)"
        in capsys.readouterr().out
    )
