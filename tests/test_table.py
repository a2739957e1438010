"""Tests for keyed Parquet tables and scratch storage."""

from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from airledger.folders import CommitLog
from airledger.session import materialize, scratch_scope
from airledger.sinks.table import Table, TableSpec
from tests.comparing import collect_sorted_tuples


@pytest.fixture
def table(spark, tmp_path):
    table = Table(
        spark,
        str(tmp_path / "with space"),
        TableSpec("k bigint, v string", ["k"], "k DIV 10"),
    )
    table.overwrite(rows(spark, (1, "a"), (2, "b"), (11, "c"), (21, "d")))
    return table


def rows(spark, *pairs):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(str, pairs)).replace('None', 'NULL')} AS t(k, v)"
    )


def test_upsert_rewrites_only_folders_with_matching_keys(spark, table):
    table.append(rows(spark, (3, "e")))
    state_before = table.state()
    table.upsert(rows(spark, (1, None), (12, "new")))
    assert collect_sorted_tuples(table.read()) == [
        (1, None),
        (2, "b"),
        (3, "e"),
        (11, "c"),
        (12, "new"),
        (21, "d"),
    ]
    assert [
        segment.part
        for segment in state_before.pieces
        if segment not in table.state().pieces
    ] == ["0"]
    assert [Path(folder).name for folder in table.unused_folders(keep_versions=1)] == [
        "part=0~0"
    ]
    assert collect_sorted_tuples(table.read(state_before.version), "v") == [
        ("a",),
        ("b",),
        ("c",),
        ("d",),
        ("e",),
    ]
    assert collect_sorted_tuples(table.written_since(state_before.version), "k") == [
        (1,),
        (12,),
    ]


def test_single_key_upsert_rewrites_one_file_of_a_large_partition(
    spark, table, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table.overwrite(rows(spark, *((k, "old") for k in range(10))))
    segments_before = set(table.state().pieces)
    table.upsert(rows(spark, (4, "new")))
    assert (
        len(segments_before) > 2
        and len(segments_before - set(table.state().pieces)) == 1
    )
    assert collect_sorted_tuples(table.read(), "v") == [("new",)] + [("old",)] * 9


def test_delete_can_empty_a_partition(spark, table):
    table.upsert(
        rows(spark, (3, "e")), delete=rows(spark, (21, ""), (99, "")).select("k")
    )
    assert collect_sorted_tuples(table.read(), "k") == [(1,), (2,), (3,), (11,)]


def test_insert_missing_and_accumulate_are_idempotent(spark, table):
    for _ in range(2):
        table.insert_missing(rows(spark, (1, "ignored"), (3, "e")))
        table.accumulate(rows(spark, (2, "z"), (11, "a")), F.max("v").alias("v"))
        assert collect_sorted_tuples(table.read()) == [
            (1, "a"),
            (2, "z"),
            (3, "e"),
            (11, "c"),
            (21, "d"),
        ]


def test_read_near_prunes_other_partitions(spark, table):
    assert collect_sorted_tuples(table.read_near(rows(spark, (15, "")))) == [(11, "c")]


def test_failed_write_leaves_the_table_unchanged(table):
    rows_before = collect_sorted_tuples(table.read())
    with pytest.raises(SparkRuntimeException):
        table.overwrite(
            table.read().selectExpr("k", "if(k = 21, raise_error('stop'), 'x') AS v")
        )
    assert collect_sorted_tuples(table.read()) == rows_before


def test_compaction_preserves_rows(spark, table):
    table.append(rows(spark, (3, "e")))
    rows_before = collect_sorted_tuples(table.read())
    table.compact(max_pieces=1)
    assert (
        len(table.state().pieces) == 3
        and collect_sorted_tuples(table.read()) == rows_before
    )


def test_commit_log_counts_commits_and_rejects_duplicate_version(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    for version in range(1, 10):
        commit_log.write(version, {})
        assert commit_log.length() == version
    with pytest.raises(FileExistsError):
        commit_log.write(9, {})


def test_scratch_scope_deletes_only_files_materialized_inside_it(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope():
        inner_path = Path(urlsplit(materialize(spark.range(1)).inputFiles()[0]).path)
        assert inner_path.exists()
    assert not inner_path.exists() and outer_df.count() == 1
