"""Date and time expressions. These work in UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aneroid.functions.columns import as_column

HOUR = 3600
DAY = 86400

# The only accepted format for a reading's timestamp: yyyy-MM-dd HH:mm:ss.
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def parse_time(dt: Column | str) -> Column:
    """Parse ``dt`` as a UTC ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null for any other input."""
    dt = as_column(dt)
    return F.when(
        dt.rlike(_TIMESTAMP_PATTERN), F.concat(dt, F.lit("Z")).try_cast("timestamp")
    )


def utc_time(text: str) -> Column:
    """Build a UTC timestamp literal from an ISO date and time without a time zone."""
    return F.lit(f"{text}Z").cast("timestamp")


def _epoch_to_wall_clock(epoch_seconds: Column) -> Column:
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", epoch_seconds.cast("long"), epoch)


def format_timestamp(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as ``yyyy-MM-dd HH:mm:ss``, dropping fractional seconds."""
    return _epoch_to_wall_clock(F.unix_seconds(timestamp)).cast("string")


def format_local_time(epoch_seconds: Column | str, time_zone: str = "UTC") -> Column:
    """Format a sunrise or sunset time as ``HH:mm`` in ``time_zone``."""
    local_time = F.convert_timezone(
        F.lit("UTC"), F.lit(time_zone), _epoch_to_wall_clock(as_column(epoch_seconds))
    )
    return F.substring(local_time.cast("string"), -8, 5)


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def hour_start(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return F.timestamp_seconds(period_number(timestamp, HOUR) * HOUR)


def second_of_day(timestamp: Column | str) -> Column:
    """Return the number of seconds since midnight UTC."""
    return F.pmod(F.unix_seconds(timestamp), F.lit(DAY))


def calendar_date(timestamp: Column | str, offset_seconds: Column | int = 0) -> Column:
    """Return the date of ``timestamp`` at a UTC offset of ``offset_seconds``."""
    days = F.floor((F.unix_seconds(timestamp) + offset_seconds) / DAY)
    return F.date_from_unix_date(days.cast("int"))


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add ``seconds`` to ``timestamp``."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("long") * 1_000_000
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in seconds, after truncating both to the second."""
    return F.unix_seconds(end) - F.unix_seconds(start)
