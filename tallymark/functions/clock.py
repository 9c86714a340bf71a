"""Epoch-based time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    lit,
    pmod,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division by a positive divisor, rounding towards negative infinity."""
    divisor = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def timestamp_literal(iso_string: str) -> Column:
    """Parse an ISO 8601 string into a timestamp literal, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(iso_string)
    return lit(
        timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
    )


def interval_index(seconds: Column | int, time_col: str = "arrived_at") -> Column:
    """Return the index of the epoch-aligned interval containing a timestamp (start inclusive)."""
    return floor_div(unix_seconds(time_col), seconds)


def interval_start(seconds: int, time_col: str = "arrived_at") -> Column:
    """Truncate a timestamp to the start of its epoch-aligned interval."""
    return timestamp_seconds(interval_index(seconds, time_col) * seconds)


def batch_id(seconds: Column | int) -> Column:
    """Return the index of the batch in which a record arrived, aliased as ``batch_id``."""
    if isinstance(seconds, int) and seconds < 1:
        raise ValueError(f"a batch must last at least one second, not {seconds}")
    return interval_index(seconds).alias("batch_id")


def minute_start() -> Column:
    """Return a record's arrival time truncated to the minute, aliased as ``minute_start``."""
    return interval_start(MINUTE).alias("minute_start")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded towards negative infinity."""
    return floor_div(micros_between(start, end), 1_000)
