"""Deduplicate candles while keeping the rows of each series and period co-located.

``distinct()`` would scatter a period's candles over all partitions, and the aggregate or window that follows would
have to shuffle them again row by row. Instead, they are collected into sets on the map side. Each set holds only the
candles of one series and period that share an offset within the minute. Its size is therefore bounded by the number
of minutes in the period, regardless of duplicates, off-grid rows or data skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.times import DAY, MICROSECOND, day_of, minute_offset, to_epoch

_ZERO_DURATION = timedelta(0)


def collect_period_rows(candles: DataFrame, key: Sequence[str]) -> DataFrame:
    """Collect the distinct ``rows`` per ``key`` (series and period) and ``offset``. Drop unneeded columns first."""
    value_columns = [name for name in candles.columns if name not in key]
    offset = minute_offset("timestamp").alias("offset")
    return candles.groupBy(*key, offset).agg(
        F.collect_set(F.struct(*value_columns)).alias("rows")
    )


def unpack(row_sets: DataFrame) -> DataFrame:
    """Explode collected sets back into individual rows, preserving the partitioning."""
    return row_sets.select("*", F.inline("rows")).drop("rows")


def with_overlap(
    candles: DataFrame,
    period_length: timedelta,
    before: timedelta,
    after: timedelta = _ZERO_DURATION,
) -> DataFrame:
    """Add each row's ``period`` index since the epoch, for a window looking ``before`` back and ``after`` ahead.

    Rows near a period boundary are replicated into the adjacent period. Filter on ``is_own`` after computing the
    window to drop the replicas.
    """
    if before + after > period_length:
        raise ValueError(
            "a window must not be longer than the periods that it is split into"
        )
    period_micros = period_length // MICROSECOND
    shifts_sql = (
        f"CASE WHEN _clock >= {period_micros - before // MICROSECOND} THEN array(0, 1) "
        f"WHEN _clock < {after // MICROSECOND} THEN array(0, -1) ELSE array(0) END"
    )
    return (
        candles.withColumn("_at", to_epoch("timestamp", MICROSECOND))
        .selectExpr("*", f"pmod(_at, {period_micros}) AS _clock")
        .selectExpr("*", f"explode({shifts_sql}) AS _shift")
        .selectExpr(
            *candles.columns,
            f"(_at - _clock) div {period_micros} + _shift AS period",
            "_shift = 0 AS is_own",
        )
    )


def partition_by_day(
    candles: DataFrame,
    series_key: Sequence[str],
    before: timedelta = _ZERO_DURATION,
    after: timedelta = _ZERO_DURATION,
    whole: bool = False,
) -> DataFrame:
    """Add ``day``, deduplicate, and partition by series, day and offset, optionally applying ``with_overlap``.

    Set ``whole`` to partition by series and day only, for a window over all offsets. This shuffles the sets a
    second time, which costs far less than shuffling individual rows.
    """
    if before or after:
        replicated = with_overlap(candles, DAY, before, after)
        with_day = replicated.withColumn(
            "day", F.expr("date_from_unix_date(int(period))")
        ).drop("period")
    else:
        with_day = candles.withColumn("day", day_of("timestamp"))
    row_sets = collect_period_rows(with_day, [*series_key, "day"])
    return unpack(row_sets.repartition(*series_key, "day") if whole else row_sets)
