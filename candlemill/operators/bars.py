"""Resample candles or ticks into OHLC bars at any interval."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.intervals import (
    MONTH,
    bar_end,
    bar_start_micros,
    check_interval,
    interval_granularity,
    length,
)
from candlemill.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    from_epoch,
    to_epoch,
    window_start,
)
from candlemill.operators.periods import collect_period_rows, unpack
from candlemill.schemas import OHLC, OHLCV, OPTION_KEY, SERIES_KEY


def _validate_intervals(intervals: Sequence[str]) -> list[str]:
    if not intervals:
        raise ValueError("name at least one interval")
    return [check_interval(interval) for interval in dict.fromkeys(intervals)]


def _containing_bars(micros_column: str, intervals: Sequence[str]) -> Column:
    def build_bar_struct(interval: str) -> Column:
        return F.struct(
            F.lit(interval).alias("bar_interval"),
            bar_start_micros(micros_column, interval).alias("start"),
        )

    return F.array(*map(build_bar_struct, intervals))


def _group_by_partial_length(intervals: Sequence[str]) -> dict[timedelta, list[str]]:
    """Group intervals by a small set of partial bar lengths from which they can all be rolled up."""
    granularities = {interval_granularity(interval) for interval in intervals}
    lengths = [
        size
        for size in granularities
        if all(size % other for other in granularities - {size})
    ]
    groups: dict[timedelta, list[str]] = {}
    for interval in intervals:
        groups.setdefault(
            max(size for size in lengths if not interval_granularity(interval) % size),
            [],
        ).append(interval)
    return groups


def _aggregate_partial_bars(
    candles: DataFrame, key: Sequence[str], lengths: Sequence[timedelta]
) -> DataFrame:
    """Aggregate candles into partial bars of at most one hour, with map-side aggregation before the shuffle.

    Duplicates affect neither prices nor counts: candles are grouped by sub-minute offset and counted using a
    bitmask with one bit per minute.
    """
    minute_micros = MINUTE // MICROSECOND
    hour_micros = HOUR // MICROSECOND
    sizes_sql = ", ".join(f"{size // MICROSECOND}L" for size in lengths)
    epoch_candles = candles.select(
        *key, *OHLC, to_epoch("timestamp", MICROSECOND).alias("at")
    )
    return (
        epoch_candles.selectExpr("*", f"explode(array({sizes_sql})) AS size")
        .groupBy(
            *key,
            "size",
            F.expr("at - pmod(at, size) AS piece"),
            F.expr(f"pmod(at, {minute_micros}) AS shift"),
        )
        .agg(
            F.expr("min_by(open, nvl2(open, at, NULL)) AS open"),
            F.expr("min(nvl2(open, at, NULL)) AS open_at"),
            F.expr("max(high) AS high"),
            F.expr("min(low) AS low"),
            F.expr("max_by(close, nvl2(close, at, NULL)) AS close"),
            F.expr("max(nvl2(close, at, NULL)) AS close_at"),
            F.expr(
                f"bit_count(bit_or(shiftleft(1L, int(pmod(at, {hour_micros}) div {minute_micros})))) AS candles"
            ),
        )
    )


def resample(
    candles: DataFrame, intervals: Sequence[str], key: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Resample candles to each of ``intervals`` in a single pass. Empty bars are omitted.

    Each bar takes its earliest non-null open and latest non-null close. The ``candles`` column counts its
    distinct timestamps.
    """
    intervals = _validate_intervals(intervals)
    groups = _group_by_partial_length(intervals)
    partial_bars = _aggregate_partial_bars(candles, key, list(groups))
    partition_columns = []
    if MONTH not in intervals and max(map(length, intervals)) <= DAY:
        # No bar crosses midnight, so all intervals can share a single shuffle by day.
        partition_columns = ["day"]
        partial_bars = partial_bars.withColumn(
            "day", bar_start_micros("piece", "1d")
        ).repartition(*key, "day")
    target_bar_cases = (
        F.when(F.col("size") == size // MICROSECOND, _containing_bars("piece", names))
        for size, names in groups.items()
    )
    bars = (
        partial_bars.select("*", F.inline(F.coalesce(*target_bar_cases)))
        .groupBy(*key, *partition_columns, "bar_interval", "start")
        .agg(
            F.min_by("open", "open_at").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "close_at").alias("close"),
            F.sum("candles").alias("candles"),
        )
    )
    return bars.select(
        *key,
        "bar_interval",
        from_epoch("start", MICROSECOND).alias("bar_start"),
        *OHLC,
        "candles",
    )


def with_bar_end(bars: DataFrame, intervals: Sequence[str]) -> DataFrame:
    """Insert an exclusive ``bar_end`` column after ``bar_start`` for bars at any of ``intervals``."""
    end_cases = (
        F.when(F.col("bar_interval") == interval, bar_end("bar_start", interval))
        for interval in _validate_intervals(intervals)
    )
    insert_index = bars.columns.index("bar_start") + 1
    return bars.select(
        *bars.columns[:insert_index],
        F.coalesce(*end_cases).alias("bar_end"),
        *bars.columns[insert_index:],
    )


def resample_options(market_data: DataFrame, resolution: int) -> DataFrame:
    """Resample option candles to ``resolution``-minute bars with total volume and volume-weighted average close."""
    if resolution < 1:
        raise ValueError("the resolution must be at least one minute")
    weight = "IF(volume > 0 AND close > 0, volume, NULL)"
    bar_key = ["instrument_id", "bar_start"]
    candles = market_data.select(
        *OPTION_KEY,
        *OHLCV,
        window_start("timestamp", resolution * MINUTE).alias("bar_start"),
    )
    return (
        unpack(collect_period_rows(candles, bar_key))
        .groupBy(*bar_key)
        .agg(
            F.expr("min_by(open, nvl2(open, timestamp, NULL)) AS open"),
            F.expr("max(high) AS high"),
            F.expr("min(low) AS low"),
            F.expr("max_by(close, nvl2(close, timestamp, NULL)) AS close"),
            F.expr("sum(greatest(volume, 0)) AS volume"),
            F.expr(f"sum(close * {weight}) / sum({weight}) AS average_price"),
            F.expr("count(*) AS candles"),
        )
    )


def tick_bar_aggregates() -> list[Column]:
    """Return OHLC and count aggregates for deduplicated, priced ticks. Arrival order breaks timestamp ties."""
    return [
        F.expr("min_by(price, (ts, tick_id)) AS open"),
        F.expr("max(price) AS high"),
        F.expr("min(price) AS low"),
        F.expr("max_by(price, (ts, tick_id)) AS close"),
        F.expr("count(price) AS ticks"),
    ]


def resample_ticks(ticks: DataFrame, intervals: Sequence[str]) -> DataFrame:
    """Resample ticks to bars per price_index at each of ``intervals``, dropping null prices and duplicates."""
    valid_ticks = (
        ticks.filter("price IS NOT NULL")
        .select("price_index", "tick_id", "ts", "price")
        .distinct()
    )
    return (
        valid_ticks.withColumn("at", to_epoch("ts", MICROSECOND))
        .select("*", F.inline(_containing_bars("at", _validate_intervals(intervals))))
        .groupBy("price_index", "bar_interval", F.col("start").alias("bar_start"))
        .agg(*tick_bar_aggregates())
        .withColumn("bar_start", from_epoch("bar_start", MICROSECOND))
    )
