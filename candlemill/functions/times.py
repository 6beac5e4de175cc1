"""Arithmetic on timezone-naive UTC timestamps (TIMESTAMP_NTZ).

``date_trunc``, ``unix_millis`` and ``timestampdiff`` all depend on the session time zone and give incorrect results
around DST transitions. These functions give the same results in any session time zone, so jobs don't need to set it.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
YEAR = timedelta(days=365)

EPOCH = datetime(1970, 1, 1)


def column(col_or_name: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col_or_name) if isinstance(col_or_name, str) else col_or_name


def to_naive_utc(value: datetime) -> datetime:
    """Convert ``value`` to a naive UTC datetime. Naive inputs are assumed to be UTC already."""
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


def timestamp_lit(value: datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal; ``lit`` would apply the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{to_naive_utc(value).isoformat(' ')}'")


def interval_lit(duration: timedelta) -> Column:
    """Create an interval literal."""
    return F.expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for windows and watermarks."""
    return f"{duration // MICROSECOND} microseconds"


def _epoch_micros(time: Column | str) -> Column:
    interval_micros = F.call_function(
        "div", column(time) - timestamp_lit(EPOCH), interval_lit(MICROSECOND)
    )
    # In a UTC session a plain cast is also correct, and much faster. Catalyst eliminates the unused branch.
    cast_micros = F.unix_micros(column(time).cast("timestamp_ltz"))
    return F.when(
        F.expr("current_timezone() IN ('UTC', 'Etc/UTC')"), cast_micros
    ).otherwise(interval_micros)


def to_epoch(time: Column | str, unit: timedelta) -> Column:
    """Return the number of whole units since the Unix epoch, rounded down."""
    if unit == MICROSECOND:
        return _epoch_micros(time)
    # Counting from before year 1 keeps the dividend positive, so truncating division rounds down.
    unit_micros = unit // MICROSECOND
    offset_units = (EPOCH - datetime.min) // unit + 1
    return (
        F.call_function(
            "div", _epoch_micros(time) + offset_units * unit_micros, F.lit(unit_micros)
        )
        - offset_units
    )


def from_epoch(count: Column | str, unit: timedelta) -> Column:
    """Return the timestamp ``count`` units after the Unix epoch."""
    return timestamp_lit(EPOCH) + column(count) * interval_lit(unit)


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the signed, fractional number of units from ``start`` to ``end``."""
    micros = F.call_function(
        "div", column(end) - column(start), interval_lit(MICROSECOND)
    )
    return micros / float(unit // MICROSECOND)


def floor_time(time: Column | str, step: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``step`` since the Unix epoch."""
    return from_epoch(to_epoch(time, step), step)


def window_start(time: Column | str, step: timedelta) -> Column:
    """Return the tumbling window start, a cheaper alternative to ``floor_time`` for grouping.

    Spark allows only one time window per plan node and drops rows with null timestamps.
    """
    return F.window(time, format_duration(step))["start"]


def minute_offset(time: Column | str) -> Column:
    """Return the microseconds since the start of the minute (0 for minute-aligned timestamps)."""
    return F.pmod(_epoch_micros(time), MINUTE // MICROSECOND)


def day_of(time: Column | str) -> Column:
    """Return the UTC date."""
    return column(time).cast("date")


def day_start(time: Column | str) -> Column:
    """Return the start of the day for a timestamp or date."""
    return day_of(time).cast("timestamp_ntz")


def year_start(year: Column | str) -> Column:
    """Return 1 January 00:00 of the given year."""
    return day_start(F.make_date(column(year), F.lit(1), F.lit(1)))


def to_event_time(time: Column | str) -> Column:
    """Convert a naive UTC timestamp to TIMESTAMP_LTZ, the only type that watermarks accept."""
    return F.timestamp_micros(to_epoch(time, MICROSECOND))


def from_event_time(time: Column | str) -> Column:
    """Convert an event time back to a naive UTC timestamp. Inverse of ``to_event_time``."""
    return from_epoch(F.unix_micros(time), MICROSECOND)
