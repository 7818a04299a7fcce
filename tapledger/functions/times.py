"""UTC date and time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in whole seconds, rounded towards negative infinity."""
    return unix_seconds(timestamp_micros(micros_between(start, end)))


def period_number(timestamp: Column | str, period: timedelta) -> Column:
    """Count the full periods from the epoch to ``timestamp``. ``period`` must be a whole number of seconds."""
    return floor(unix_seconds(timestamp) / period.total_seconds())


def period_start(timestamp: Column | str, period: timedelta) -> Column:
    """Truncate ``timestamp`` to the start of its period."""
    return timestamp_micros(period_number(timestamp, period) * to_micros(period))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(period_number(timestamp, timedelta(days=1)).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of the UTC week containing ``timestamp``."""
    return trunc(utc_date(timestamp), "week")
