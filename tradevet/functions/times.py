"""Arithmetic on timezone-naive timestamps, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def _exact_seconds(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(18,6)")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from ``start`` to ``end``, rounded down."""
    return F.floor(_exact_seconds(start, end)).cast("bigint")


def epoch_seconds(timestamp: Column) -> Column:
    """Return the number of seconds since the Unix epoch, rounded down."""
    return seconds_between(timestamp_ntz_literal(datetime(1970, 1, 1)), timestamp)


def event_time(timestamp: Column) -> Column:
    """Interpret a naive timestamp as UTC, since watermarks require a timezone-aware type."""
    seconds = _exact_seconds(timestamp_ntz_literal(datetime(1970, 1, 1)), timestamp)
    return F.timestamp_micros((seconds * 1_000_000).cast("bigint"))


def truncate_to_day(name: str) -> Column:
    """Truncate a timestamp column to its calendar date."""
    return F.col(name).cast("date")


def truncate_to_month(name: str) -> Column:
    """Truncate a date or timestamp column to the first day of the month."""
    return F.trunc(truncate_to_day(name), "month")
