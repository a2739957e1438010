"""UTC time arithmetic on epoch milliseconds. No result depends on the session's time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.functions.numbers import parse_unsigned_integer

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_ISO_DATETIME_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"


def epoch_ms(instant: datetime) -> int:
    """Epoch milliseconds of a datetime that has a time zone."""
    return (instant - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(milliseconds=1)


def year_bounds(now: datetime) -> tuple[int, int]:
    """The first and the last whole second of the current UTC year, in epoch milliseconds."""
    year = now.astimezone(UTC).year
    return epoch_ms(datetime(year, 1, 1, tzinfo=UTC)), epoch_ms(
        datetime(year, 12, 31, 23, 59, 59, tzinfo=UTC)
    )


def floor_ms(time_ms: Column, period_ms: int) -> Column:
    """The start of the second, hour or other period that holds the time."""
    return time_ms - F.pmod(time_ms, F.lit(period_ms))


def period_index(time_ms: Column, period_ms: int) -> Column:
    """The number of whole periods from the epoch to the time."""
    return F.floor(time_ms / period_ms)


def hour_start(timestamp: str) -> Column:
    """The start of a timestamp column's UTC hour, as the column ``hour_start``."""
    return F.timestamp_millis(floor_ms(F.unix_millis(timestamp), HOUR_MS)).alias(
        "hour_start"
    )


def hour_of_day(time_ms: Column) -> Column:
    return F.pmod(period_index(time_ms, HOUR_MS), F.lit(24)).cast("int")


def utc_day(time_ms: Column) -> Column:
    return F.date_from_unix_date(period_index(time_ms, DAY_MS).cast("int"))


def ms_to_timestamp(time_ms: Column) -> Column:
    """The time as a timestamp, or null outside the years 1 to 9999."""
    first, last = (
        epoch_ms(bound.replace(tzinfo=UTC)) for bound in (datetime.min, datetime.max)
    )
    return F.timestamp_millis(F.when(time_ms.between(first, last), time_ms))


def parse_iso_timestamp(text: Column) -> Column:
    """The timestamp of a real time written ``yyyy-MM-ddTHH:mm:ssZ``, fraction optional, else null."""
    return F.when(
        text.rlike(rf"^{_ISO_DATETIME_PATTERN}(\.[0-9]+)?Z\z"),
        text.try_cast("timestamp"),
    )


def parse_epoch_ms(text: Column) -> Column:
    """Epoch milliseconds of ISO text ending in ``Z`` or of a string of digits, else null."""
    return F.coalesce(
        F.unix_millis(parse_iso_timestamp(text)), parse_unsigned_integer(text)
    )


def parse_archive_timestamp_ms(text: Column) -> Column:
    """Epoch milliseconds of an archive stamp, a real UTC time ``yyyy-MM-ddTHH:mm:ss.000``, else null."""
    instant = F.concat(text, F.lit("Z")).try_cast("timestamp")
    return F.when(
        text.rlike(rf"^{_ISO_DATETIME_PATTERN}\.000\z"), F.unix_millis(instant)
    )


def _format_iso_seconds(time_ms: Column) -> Column:
    elapsed = F.make_dt_interval(secs=period_index(time_ms, SECOND_MS))
    wall_clock = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + elapsed
    return F.replace(wall_clock.cast("string"), F.lit(" "), F.lit("T"))


def format_stamp(time_ms: Column) -> Column:
    """The archive stamp of the time's whole second."""
    return F.concat(_format_iso_seconds(time_ms), F.lit(".000"))


def format_iso(time_ms: Column) -> Column:
    """The time as ``yyyy-MM-ddTHH:mm:ss.SSSZ``."""
    fraction = F.lpad(F.pmod(time_ms, F.lit(SECOND_MS)).cast("string"), 3, "0")
    return F.concat(_format_iso_seconds(time_ms), F.lit("."), fraction, F.lit("Z"))
