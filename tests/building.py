"""Builders for small test input tables. All names, titles and values are synthetic."""

from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airledger.functions.times import epoch_ms
from airledger.schemas import INPUT_TABLES
from airledger.sources.dataset import Dataset

NOW = datetime(2025, 3, 10, tzinfo=UTC)
T0 = epoch_ms(datetime(2025, 3, 8, tzinfo=UTC))
SECOND = 1_000
MINUTE = 60_000
HOUR = 3_600_000
DAY = 86_400_000


def ms_to_datetime(time_ms: int) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(milliseconds=time_ms)


def make_sensor(sensor_id="s1", **fields) -> dict:
    return {
        "sensor_id": sensor_id,
        "station": f"station_{sensor_id}",
        "owner_name": "owner",
        **fields,
    }


def session(
    session_id=1, sensor_id="s1", start=T0, end=T0 + 30 * HOUR, **fields
) -> dict:
    return {
        "session_id": session_id,
        "sensor_id": sensor_id,
        "list_pos": session_id,
        "title": "Roof north side",
        "start_datetime": str(start),
        "end_datetime": str(end),
        "username": "owner",
        "latitude": "10.5",
        "longitude": "-20.25",
        **fields,
    }


def streams(session_id=1, count=5) -> list[dict]:
    """Build stream rows with ``stream_id = 100 * session_id + slot``."""
    return [
        {"session_id": session_id, "slot": slot, "stream_id": 100 * session_id + slot}
        for slot in range(1, count + 1)
    ]


def make_point(seq, stream_id, time_ms, val, sensor_id="s1", fetched_ms=None) -> dict:
    fetched_at = NOW if fetched_ms is None else ms_to_datetime(fetched_ms)
    return dict(
        seq=seq,
        sensor_id=sensor_id,
        stream_id=stream_id,
        time_ms=time_ms,
        val=val,
        fetched_at=fetched_at,
    )


def stored(
    row_id, time_ms, sensor_id="s1", session_name="old", **numeric_fields
) -> dict:
    decimals = {
        name: None if value is None else Decimal(str(value))
        for name, value in numeric_fields.items()
    }
    timestamps = {
        "measured_at": ms_to_datetime(time_ms),
        "created_at": ms_to_datetime(T0),
    }
    return {
        "sensor_id": sensor_id,
        "id": row_id,
        "session_name": session_name,
        **timestamps,
        **decimals,
    }


def make_response(
    response_id, body, endpoint="measurements", http_status=200, **request_fields
) -> dict:
    response_fields = {
        "response_id": response_id,
        "fetched_at": NOW,
        "http_status": http_status,
        "body": body,
    }
    return {
        "endpoint": endpoint,
        "sensor_id": "s1",
        **response_fields,
        **request_fields,
    }


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(INPUT_TABLES[table_name]))
    )


def make_input_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of an input table. Omitted fields are null."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), StructType.fromDDL(INPUT_TABLES[table_name])
    )


def append_rows(dataset: Dataset, table_name: str, rows: list[dict]) -> None:
    """Append rows to a table as a new Parquet file."""
    folder = Path(dataset.path(table_name))
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        folder / f"part-{len(list(folder.iterdir())):04d}.parquet",
    )


def create_dataset(spark: SparkSession, folder: Path, **tables: list[dict]) -> Dataset:
    """Write a dataset with the given tables. All other input tables are created empty."""
    dataset = Dataset(spark, str(folder / "input"))
    for table_name in INPUT_TABLES:
        append_rows(dataset, table_name, tables.get(table_name, []))
    return dataset
