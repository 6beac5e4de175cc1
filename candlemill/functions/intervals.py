"""Bar intervals supported by spot exchanges, and helpers for computing bar boundaries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlemill.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    SECOND,
    column,
    day_of,
    from_epoch,
    day_start,
    interval_lit,
    to_epoch,
)

# Supported intervals, shortest first. Case-sensitive: 1m is a minute and 1M is a month.
INTERVALS = (
    "1s",
    "1m",
    "3m",
    "5m",
    "15m",
    "30m",
    "1h",
    "2h",
    "4h",
    "6h",
    "8h",
    "12h",
    "1d",
    "3d",
    "1w",
    "1M",
)

MONTH = "1M"
WEEK = "1w"

_UNITS = {"s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY, "w": 7 * DAY}
_FIRST_MONDAY_OFFSET = 4 * DAY


def check_interval(interval: str) -> str:
    """Return ``interval``, or raise ValueError if it is unsupported."""
    if interval not in INTERVALS:
        raise ValueError(
            f"unknown interval {interval!r}; choose one of {', '.join(INTERVALS)}"
        )
    return interval


def length(interval: str) -> timedelta:
    """Return the bar duration. Raise ValueError for months, which have no fixed length."""
    if check_interval(interval) == MONTH:
        raise ValueError("a month has no fixed length")
    return int(interval[:-1]) * _UNITS[interval[-1]]


def interval_granularity(interval: str) -> timedelta:
    """Return the largest bucket size, up to one hour, that never crosses a bar boundary of ``interval``."""
    return HOUR if interval == MONTH else min(length(interval), HOUR)


def bar_start_micros(epoch_micros: str, interval: str) -> Column:
    """Return the start of the bar containing a timestamp. Input and output are in epoch microseconds.

    Months follow the calendar and weeks start on Monday. All other bars are aligned to the Unix epoch.
    """
    if interval == MONTH:
        return to_epoch(
            day_start(F.trunc(day_of(from_epoch(epoch_micros, MICROSECOND)), "month")),
            MICROSECOND,
        )
    offset_micros = _FIRST_MONDAY_OFFSET // MICROSECOND if interval == WEEK else 0
    return F.expr(
        f"{epoch_micros} - pmod({epoch_micros} - {offset_micros}, {length(interval) // MICROSECOND})"
    )


def bar_end(start: Column | str, interval: str) -> Column:
    """Return the exclusive end of the bar beginning at ``start``."""
    if interval == MONTH:
        return day_start(F.add_months(day_of(start), 1))
    return column(start) + interval_lit(length(interval))
