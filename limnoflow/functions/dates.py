"""Date and timestamp arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
)

_SECONDS_PER_DAY = 86_400
_MICROS_PER_HOUR = 3_600_000_000


def utc_date(timestamp: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: Column) -> Column:
    """Return the timestamp for midnight UTC at the start of a date."""
    return timestamp_seconds(unix_date(day).cast("long") * _SECONDS_PER_DAY)


def is_before(timestamp: Column, day: date) -> Column:
    """Return whether a timestamp precedes a UTC date. Supports Parquet predicate pushdown."""
    return timestamp < utc_midnight(lit(day))


def add_hours(timestamp: Column, hours: int) -> Column:
    """Add elapsed hours to a timestamp. Avoids intervals, which would follow local DST changes."""
    return timestamp_micros(unix_micros(timestamp) + hours * _MICROS_PER_HOUR)


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return (unix_micros(end) - unix_micros(start)) / _MICROS_PER_HOUR
