"""Select the sessions and streams to load points from."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.layouts import (
    DEFAULT_LAYOUT,
    SLOTS,
    named_metric,
    metric_for_slot,
)
from airledger.functions.times import parse_epoch_ms, year_bounds
from airledger.operators.ordering import keep_first_per_key


def with_time_bounds(sessions: DataFrame) -> DataFrame:
    """Add ``session_start_ms`` and ``end_ms``, each null if its source string cannot be parsed."""
    return sessions.withColumns(
        {
            "session_start_ms": parse_epoch_ms(F.col("start_datetime")),
            "end_ms": parse_epoch_ms(F.col("end_datetime")),
        }
    )


def overlaps_current_year(now: datetime) -> Column:
    """Check whether a session's time bounds overlap the current year. False if either bound is null."""
    year_start_ms, year_end_ms = year_bounds(now)
    return F.coalesce(
        (F.col("session_start_ms") <= year_end_ms) & (F.col("end_ms") >= year_start_ms),
        F.lit(False),
    )


def get_registered_sessions(sensors: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return sessions of registered sensors, with their time bounds, the registry columns and ``is_owned``.

    A session is owned if its username exactly matches the sensor's owner. Sessions whose detail lookup
    failed are not owned.
    """
    is_owned = F.coalesce(F.col("username") == F.col("owner_name"), F.lit(False))
    return (
        with_time_bounds(sessions)
        .join(sensors, "sensor_id")
        .withColumn("is_owned", is_owned)
    )


def get_owned_sessions(sensors: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return sessions of registered sensors that belong to the sensor's owner, from any year."""
    return get_registered_sessions(sensors, sessions).filter("is_owned")


def get_current_sessions(
    sensors: DataFrame, sessions: DataFrame, now: datetime
) -> DataFrame:
    """Return owned sessions that overlap the current year."""
    return get_owned_sessions(sensors, sessions).filter(overlaps_current_year(now))


def select_sessions_to_sync(
    sensors: DataFrame, sessions: DataFrame, now: datetime
) -> DataFrame:
    """Select each sensor's first current session in list order for syncing, even if it has no streams."""
    return keep_first_per_key(
        get_current_sessions(sensors, sessions, now), ["sensor_id"], "list_pos"
    )


def flag_sessions(sensors: DataFrame, sessions: DataFrame, now: datetime) -> DataFrame:
    """Return sessions of registered sensors, with ``is_owned``, ``is_this_year`` and ``is_chosen`` flags."""
    selected = select_sessions_to_sync(sensors, sessions, now).select(
        "session_id", F.lit(True).alias("is_chosen")
    )
    flagged = get_registered_sessions(sensors, sessions).withColumn(
        "is_this_year", overlaps_current_year(now)
    )
    return flagged.join(selected, "session_id", "left").fillna(False, ["is_chosen"])


def get_streams_with_id(streams: DataFrame) -> DataFrame:
    """Return ``session_id``, ``slot`` and ``stream_id`` for streams with a nonzero id. Others leave their slot empty."""
    return streams.filter("stream_id != 0").select("session_id", "slot", "stream_id")


def count_session_streams(streams: DataFrame) -> DataFrame:
    """Count each session's streams and how many of them have a nonzero id."""
    return streams.groupBy("session_id").agg(
        F.count("*").alias("stream_count"),
        F.count_if(F.col("stream_id") != 0).alias("usable_count"),
    )


def summarize_sessions(
    sensors: DataFrame, sessions: DataFrame, streams: DataFrame, now: datetime
) -> DataFrame:
    """Count this year's sessions, owned sessions and their streams per registered sensor, with the session to sync."""
    current_year_sessions = get_registered_sessions(sensors, sessions).filter(
        overlaps_current_year(now)
    )
    is_owned = F.col("is_owned")
    totals = (
        current_year_sessions.join(count_session_streams(streams), "session_id", "left")
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("found_count"),
            F.count_if(is_owned).alias("owned_count"),
            F.sum(F.when(is_owned, F.col("stream_count"))).alias("stream_count"),
            F.sum(F.when(is_owned, F.col("usable_count"))).alias("usable_count"),
            F.min_by("session_id", F.when(is_owned, F.col("list_pos"))).alias(
                "chosen_session_id"
            ),
        )
    )
    summary = sensors.select("sensor_id").join(totals, "sensor_id", "left")
    return summary.fillna(
        0, ["found_count", "owned_count", "stream_count", "usable_count"]
    )


def find_mismatched_streams(
    sensors: DataFrame, sessions: DataFrame, streams: DataFrame
) -> DataFrame:
    """Find streams whose name conflicts with their slot's metric in the loader's default layout or the registry's."""
    session_layouts = get_registered_sessions(sensors, sessions).select(
        "session_id", "station", "layout"
    )
    stream_metrics = (
        streams.filter(F.col("slot").isin(*SLOTS))
        .join(session_layouts, "session_id")
        .select(
            "session_id",
            "slot",
            "station",
            named_metric(F.col("sensor_name")).alias("named_metric"),
            metric_for_slot(F.lit(DEFAULT_LAYOUT), F.col("slot")).alias("loaded_as"),
            metric_for_slot(F.col("layout"), F.col("slot")).alias("noted_as"),
        )
    )
    return stream_metrics.filter(
        "named_metric != loaded_as OR named_metric != noted_as"
    )
