"""Transform aligned points into typed station table rows with incremental IDs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.layouts import DEFAULT_LAYOUT, named_metric
from airledger.functions.numbers import (
    parse_leading_number,
    overflows_decimal,
    to_decimal,
    zero_to_null,
)
from airledger.functions.text import table_session_name
from airledger.functions.times import HOUR_MS, ms_to_timestamp, period_index
from airledger.operators.alignment import (
    map_slots_to_metrics,
    pivot_slots,
    point_hour,
    get_stream_points,
)
from airledger.operators.joins import join_lookup
from airledger.operators.ordering import add_running_totals
from airledger.schemas import COORDINATE_TYPES, METRICS, NUMERIC_TYPES

STATION_KEY = ["sensor_id", "measured_at"]


def measured_at_ms() -> Column:
    """Return ``measured_at`` in epoch milliseconds."""
    return F.unix_millis("measured_at")


def coordinate_or_zero(value: Column, data_type: str) -> Column:
    """Replace a null coordinate with 0. Overflowing values pass through, so validation rejects the row."""
    return F.coalesce(value, F.lit(0.0))


def coordinate_or_null(value: Column, data_type: str) -> Column:
    """Replace a zero coordinate with null. Overflowing values pass through, so validation rejects the row."""
    return zero_to_null(value)


def storable_coordinate(value: Column, data_type: str) -> Column:
    """Replace a coordinate with 0 if it is null or overflows ``data_type``."""
    return F.when(~overflows_decimal(value, data_type), value).otherwise(0.0)


def parse_coordinates(coordinate_rule=coordinate_or_zero) -> dict[str, Column]:
    """Parse the ``latitude`` and ``longitude`` strings as numbers, applying one of the three rules above."""
    return {
        name: coordinate_rule(parse_leading_number(F.col(name)), data_type)
        for name, data_type in COORDINATE_TYPES.items()
    }


def get_session_attributes(
    sessions: DataFrame,
    coordinate_rule=coordinate_or_zero,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Select the session attributes used in station rows: sensor ID, session name and coordinates."""
    with_name_df = sessions.withColumn(
        "session_name", table_session_name(F.col("title"))
    )
    with_coordinates_df = with_name_df.withColumns(parse_coordinates(coordinate_rule))
    return with_coordinates_df.select(
        "session_id", "sensor_id", "session_name", *COORDINATE_TYPES, *extra_cols
    )


def enrich_points(
    points: DataFrame, sessions: DataFrame, streams: DataFrame
) -> DataFrame:
    """Return the valid points of known streams, enriched with slot, named metric and session attributes."""
    stream_metrics_df = streams.filter("stream_id != 0").select(
        "session_id",
        "slot",
        "stream_id",
        named_metric(F.col("sensor_name")).alias("named_metric"),
    )
    return get_stream_points(
        points, stream_metrics_df.join(get_session_attributes(sessions), "session_id")
    )


def build_candidate_rows(
    slotted_points: DataFrame,
    session_attributes: DataFrame,
    layout: str = DEFAULT_LAYOUT,
    zero_as_null: bool = True,
) -> DataFrame:
    """Pivot points into one unrounded row per session and millisecond, with metrics and session attributes."""
    pivoted_df = pivot_slots(
        slotted_points, ["session_id", point_hour().alias("hour"), "time_ms"]
    ).drop("hour")
    metrics_df = map_slots_to_metrics(pivoted_df, layout, zero_as_null)
    return join_lookup(
        metrics_df, session_attributes, "session_id", spread_by="time_ms"
    )


def _numeric_types(df: DataFrame) -> dict[str, str]:
    return {
        name: data_type
        for name, data_type in NUMERIC_TYPES.items()
        if name in df.columns
    }


def validate_rows(candidates: DataFrame) -> DataFrame:
    """Add ``measured_at`` and ``bad_columns``, which lists the columns that fail validation (null if none)."""
    checks = [F.when(F.col("measured_at").isNull(), "measured_at")]
    for name, data_type in _numeric_types(candidates).items():
        checks.append(F.when(overflows_decimal(F.col(name), data_type), name))
    with_timestamp_df = candidates.withColumn(
        "measured_at", ms_to_timestamp(F.col("time_ms"))
    )
    return with_timestamp_df.withColumn(
        "bad_columns", F.nullif(F.concat_ws(",", *checks), F.lit(""))
    )


def get_accepted_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, cast to the table's types and rounded half away from zero."""
    decimal_cols = {
        name: to_decimal(F.col(name), data_type)
        for name, data_type in _numeric_types(validated_df).items()
    }
    return (
        validated_df.filter("bad_columns IS NULL")
        .withColumns(decimal_cols)
        .drop("bad_columns")
    )


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their raw values."""
    return validated_df.filter("bad_columns IS NOT NULL")


def join_existing_rows(
    df: DataFrame, existing_df: DataFrame, preserve_cols: Sequence[str] = ()
) -> DataFrame:
    """Copy ``id``, ``created_at`` and ``preserve_cols`` from the existing row with the same sensor and timestamp.

    Unmatched rows get a null ID and keep their own values.
    """
    existing_struct = F.struct("id", "created_at", *preserve_cols).alias("stored")
    joined_df = df.join(
        existing_df.select(*STATION_KEY, existing_struct), STATION_KEY, "left"
    )
    existing = F.col("stored")
    preserved_values = {
        name: F.when(existing.isNull(), F.col(name)).otherwise(existing[name])
        for name in preserve_cols
    }
    return joined_df.withColumns(
        {"id": existing["id"], "created_at": existing["created_at"], **preserved_values}
    ).drop("stored")


def fill_missing_metrics(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return new rows (null ID) and existing rows with at least one null metric filled from ``df``."""
    non_key_cols = [name for name in existing_df.columns if name not in STATION_KEY]
    joined_df = df.join(
        existing_df.select(*STATION_KEY, F.struct(*non_key_cols).alias("stored")),
        STATION_KEY,
        "left",
    )
    existing = F.col("stored")
    has_fillable_metric = F.greatest(
        *(existing[metric].isNull() & F.col(metric).isNotNull() for metric in METRICS)
    )
    merged_cols = {"id": existing["id"], "created_at": existing["created_at"]}
    merged_cols |= {metric: F.coalesce(existing[metric], metric) for metric in METRICS}
    for name in ("session_name", *COORDINATE_TYPES):
        merged_cols[name] = F.when(existing.isNull(), F.col(name)).otherwise(
            existing[name]
        )
    return (
        joined_df.filter(existing.isNull() | has_fillable_metric)
        .withColumns(merged_cols)
        .drop("stored")
    )


def assign_incremental_ids(
    df: DataFrame, watermarks: DataFrame | None, now: datetime
) -> DataFrame:
    """Assign sequential IDs to new rows in time order, starting after each sensor's ``max_id``.

    New rows are those with a null ID, and their ``created_at`` defaults to ``now``.
    If ``df`` already has ``max_id``, pass ``None`` for ``watermarks`` to skip a join.
    """
    is_new, with_max_id_df = F.col("id").isNull(), df
    if watermarks is not None:
        with_max_id_df = join_lookup(
            df,
            watermarks.select("sensor_id", "max_id"),
            "sensor_id",
            "measured_at",
            how="left",
        )
    hour_bucket = period_index(measured_at_ms(), HOUR_MS)
    with_counts_df = add_running_totals(
        with_max_id_df,
        ["sensor_id"],
        "measured_at",
        hour_bucket,
        {"new_count": is_new.cast("int")},
    )
    with_ids_df = with_counts_df.withColumns(
        {
            "id": F.coalesce("id", F.coalesce("max_id", F.lit(0)) + F.col("new_count")),
            "created_at": F.coalesce("created_at", F.when(is_new, F.lit(now))),
        }
    )
    return with_ids_df.drop("max_id", "new_count")


def join_station_names(df: DataFrame, sensors: DataFrame) -> DataFrame:
    """Add the ``station`` column and drop rows from unregistered sensors."""
    return join_lookup(
        df, sensors.select("sensor_id", "station"), "sensor_id", spread_by="measured_at"
    )
