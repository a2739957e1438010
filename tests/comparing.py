"""Helpers for comparing Spark results with DuckDB results and expected rows."""

import math
from datetime import UTC, datetime
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from airledger.plans.index import get_all_plans
from airledger.schemas import INPUT_TABLES

PLANS = get_all_plans()
SQL_STATEMENTS = {
    name: statement
    for name, plan in PLANS.items()
    if find_spec(f"{plan.__module__}_sql")
    and (
        statement := getattr(
            import_module(f"{plan.__module__}_sql"), name.upper(), None
        )
    )
}


def connect_duckdb(folder) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in the dataset."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for table_name in INPUT_TABLES:
        path = Path(folder) / f"{table_name}.parquet"
        connection.sql(
            f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def records(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries, converting timestamps to naive UTC datetimes."""
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in df.toArrow().to_pylist()
    ]


def _row_sort_key(row: tuple) -> list:
    return [
        (value is None, str(value) if isinstance(value, list) else value)
        for value in row
    ]


def collect_sorted_tuples(df: DataFrame, *exprs: str) -> list[tuple]:
    """Collect all columns, or the given SQL expressions, as sorted tuples. Nulls sort last."""
    selected_df = df.selectExpr(*exprs) if exprs else df
    return sorted(
        (tuple(row.values()) for row in records(selected_df)), key=_row_sort_key
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def assert_matches_sql(df: DataFrame, statement: str, folder) -> None:
    connection = connect_duckdb(folder)
    result = connection.sql(statement)
    assert df.columns == result.columns
    actual = collect_sorted_tuples(df)
    expected = sorted(result.fetchall(), key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)
