"""Timestamp expressions that use UTC regardless of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    unix_micros,
)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MICROSECOND = timedelta(microseconds=1)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal for a timezone-aware datetime."""
    return timestamp_micros(lit((timestamp - EPOCH) // MICROSECOND))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def floor_timestamp(timestamp: Column | str, interval: timedelta) -> Column:
    """Truncate `timestamp` to the start of its UTC day, hour or other `interval`."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(interval // MICROSECOND)))


def format_timestamp(timestamp: Column | str) -> Column:
    """Format `timestamp` for substring search, e.g. `2020-01-02 03:04:05.12+00`."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_ntz = timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)
    return concat(utc_ntz.cast("string"), lit("+00"))
