"""Arithmetic on ``timestamp_ntz`` values interpreted as UTC.

``date_trunc`` and ``unix_micros`` convert through the session time zone, which shifts values that
fall in a daylight saving gap. These functions are independent of the session time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, hour, minute

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def interval(duration: timedelta) -> Column:
    """Convert ``duration`` to an interval literal."""
    return expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def day_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the start of the day."""
    return timestamp.cast("date").cast("timestamp_ntz")


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the start of the hour."""
    return day_start(timestamp) + interval(timedelta(hours=1)) * hour(timestamp)


def period_start(timestamp: Column, minutes: int) -> Column:
    """Return the start of the tumbling window containing ``timestamp``; ``minutes`` must divide a day evenly."""
    minute_of_day = hour(timestamp) * 60 + minute(timestamp)
    return day_start(timestamp) + interval(timedelta(minutes=minutes)) * floor(
        minute_of_day / minutes
    )


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in microseconds, exact over the full timestamp range."""
    return ((end - start).cast("decimal(20,6)") * MICROS_PER_SECOND).cast("bigint")


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since the Unix epoch."""
    return micros_between(_epoch(), timestamp)


def epoch_seconds(timestamp: Column) -> Column:
    """Return fractional seconds since the Unix epoch as a double."""
    return epoch_micros(timestamp) / MICROS_PER_SECOND


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return _epoch() + interval(timedelta(microseconds=1)) * micros


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
