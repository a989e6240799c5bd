"""Time arithmetic on epoch-aligned grids, independent of the session time zone.

A *tick* is the index of a grid point: tick ``n`` is ``n`` steps after the epoch.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // MICROSECOND


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for ``window`` and ``withWatermark``."""
    return f"{to_micros(duration)} microseconds"


def duration_to_steps(duration: timedelta, step: timedelta) -> int:
    """Return the number of steps in ``duration``, rounded up."""
    return -(-duration // step)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def floor_tick(timestamp: Column | str, step: timedelta) -> Column:
    """Return the last tick at or before ``timestamp``."""
    return floor_div(F.unix_micros(timestamp), to_micros(step))


def ceil_tick(timestamp: Column | str, step: timedelta) -> Column:
    """Return the first tick at or after ``timestamp``."""
    return floor_div(F.unix_micros(timestamp) + (to_micros(step) - 1), to_micros(step))


def previous_tick(timestamp: Column | str, step: timedelta) -> Column:
    """Return the last tick strictly before ``timestamp``."""
    return floor_div(F.unix_micros(timestamp) - 1, to_micros(step))


def tick_to_timestamp(tick: Column, step: timedelta) -> Column:
    """Convert a tick to its timestamp."""
    return F.timestamp_micros(tick.cast("long") * to_micros(step))


def floor_timestamp(timestamp: Column | str, step: timedelta) -> Column:
    """Round ``timestamp`` down to the nearest grid point."""
    return tick_to_timestamp(floor_tick(timestamp, step), step)


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to ``timestamp``. Interval arithmetic would be affected by DST in the session time zone."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(floor_tick(timestamp, DAY).cast("int"))


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` with both truncated to milliseconds; negative if ``end`` is earlier."""
    return F.unix_millis(end) - F.unix_millis(start)


def in_time_range(
    time_col: str, start: datetime | None, end: datetime | None
) -> Column:
    """Build a ``start <= time_col < end`` filter that supports predicate pushdown. Either bound may be ``None``."""
    condition = F.lit(True)
    if start is not None:
        condition &= F.col(time_col) >= start
    if end is not None:
        condition &= F.col(time_col) < end
    return condition
