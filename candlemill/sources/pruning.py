"""Reading only the part of a stored table that some days or a stretch of time can lie in."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, time
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.times import MINUTE, day_of, timestamp_lit

TimeRange = tuple[datetime, datetime]

_YEAR_COLUMNS = ("year", "p_year")
_DAY_COLUMN = "p_day"
# The scan is given so many stretches at most. The exact days are a filter of their own.
_MAX_TIME_RANGES = 16


def during(
    stored: DataFrame, first: datetime, last: datetime, column: str = "timestamp"
) -> DataFrame:
    """The stored rows from ``first`` through ``last``.

    A filter on the time only skips row groups, so the year and day partitions are filtered too.
    """
    for name in set(_YEAR_COLUMNS).intersection(stored.columns):
        stored = stored.filter(F.col(name).between(first.year, last.year))
    if _DAY_COLUMN in stored.columns:
        stored = stored.filter(
            F.col(_DAY_COLUMN).between(
                day_of(timestamp_lit(first)), day_of(timestamp_lit(last))
            )
        )
    return stored.filter(
        F.col(column).between(timestamp_lit(first), timestamp_lit(last))
    )


def prune_to_days(
    stored: DataFrame, days: Iterable[date], column: str = "timestamp"
) -> DataFrame:
    """The stored rows of just these days. Partitions and row groups of the days in between are skipped."""
    days = sorted(set(days))
    if not days:
        return stored.filter("false")
    for name in set(_YEAR_COLUMNS).intersection(stored.columns):
        stored = stored.filter(F.col(name).isin(sorted({day.year for day in days})))
    day = _DAY_COLUMN if _DAY_COLUMN in stored.columns else f"date({column})"
    listed = ", ".join(f"DATE '{each}'" for each in days)
    whole_days = [
        (datetime.combine(each, time.min), datetime.combine(each, time.max))
        for each in days
    ]
    stretches = (
        F.col(column).between(timestamp_lit(first), timestamp_lit(last))
        for first, last in _merge_ranges(whole_days)
    )
    return stored.filter(f"{day} IN ({listed})").filter(reduce(or_, stretches))


def collect_distinct_days(rows: DataFrame, column: str = "timestamp") -> list[date]:
    """The distinct days that ``rows`` have. This evaluates them."""
    return [day for day, in rows.select(day_of(column)).dropna().distinct().collect()]


def prune_to_matching_days(
    stored: DataFrame, offered: DataFrame, column: str = "timestamp"
) -> DataFrame:
    """The stored rows of the days that ``offered`` has, so that one old row adds one day and not all since."""
    return prune_to_days(stored, collect_distinct_days(offered, column), column)


def prune_to_ranges(
    stored: DataFrame, ranges: DataFrame, column: str = "timestamp"
) -> DataFrame:
    """At least the stored rows that lie in any (range_start, range_end). Partitions far from them aren't read."""
    stretches = [
        (timestamp_lit(first), timestamp_lit(last))
        for first, last in collect_covering_ranges(ranges)
    ]
    parts = {
        column: lambda time: time,
        _DAY_COLUMN: day_of,
        **dict.fromkeys(_YEAR_COLUMNS, F.year),
    }
    for name in sorted(parts.keys() & stored.columns):
        inside = (
            F.col(name).between(parts[name](first), parts[name](last))
            for first, last in stretches
        )
        stored = stored.filter(reduce(or_, inside, F.lit(False)))
    return stored


def collect_covering_ranges(ranges: DataFrame) -> list[TimeRange]:
    """A few stretches of time that cover all rows (range_start, range_end). One row for each day is collected."""
    daily = ranges.groupBy(day_of("range_start")).agg(
        F.min("range_start"), F.max("range_end")
    )
    return _merge_ranges(sorted((first, last) for _, first, last in daily.collect()))


def _merge_ranges(spans: list[TimeRange]) -> list[TimeRange]:
    """Stretches of time that cover the sorted spans, cut at the longest pauses between them."""
    if not spans:
        return []
    starts = [first for first, _ in spans]
    reached = list(accumulate((last for _, last in spans), max))
    pauses = sorted(
        ((after - before, before, after) for before, after in zip(reached, starts[1:])),
        reverse=True,
    )
    cuts = sorted(
        (before, after)
        for length, before, after in pauses[: _MAX_TIME_RANGES - 1]
        if length > MINUTE
    )
    return list(
        zip(
            [starts[0], *(after for _, after in cuts)],
            [*(before for before, _ in cuts), reached[-1]],
        )
    )
