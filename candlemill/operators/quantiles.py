"""Approximate quantiles, computed with mergeable sketches to avoid sorting any group."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.times import MILLISECOND, MINUTE, day_of, elapsed
from candlemill.operators.periods import partition_by_day
from candlemill.schemas import INDEX_KEY, SERIES_KEY

# The relative rank error of a quantile is at most 1 / _ACCURACY.
_ACCURACY = 2_000


def _approx_quantiles(column: str, percentiles: Sequence[int]) -> list[Column]:
    quantiles = F.percentile_approx(
        column, [percentile / 100 for percentile in percentiles], _ACCURACY
    )
    return [
        quantiles[index].alias(f"q{percentile:02d}")
        for index, percentile in enumerate(percentiles)
    ]


def compute_return_quantiles(
    index_data: DataFrame, percentiles: Sequence[int] = (1, 5, 50, 95, 99)
) -> DataFrame:
    """Compute approximate quantiles of open-to-close returns per series."""
    candle_return = F.expr("close / open - 1 AS change")
    candles = partition_by_day(
        index_data.filter("open > 0 AND close > 0").select(*INDEX_KEY, candle_return),
        SERIES_KEY,
    )
    return candles.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("return_count"), *_approx_quantiles("change", percentiles)
    )


def compute_feed_delay(
    ticks: DataFrame,
    late_after: timedelta = 10 * MINUTE,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute daily tick latency statistics in milliseconds, and count ticks delayed by more than ``late_after``."""
    delay = elapsed("ts", "received_at", MILLISECOND).alias("delay")
    return (
        ticks.select("tick_id", day_of("ts").alias("day"), delay)
        .distinct()
        .groupBy("day")
        .agg(
            F.count("*").alias("ticks"),
            F.count_if(F.col("delay") > late_after / MILLISECOND).alias("late_ticks"),
            F.max("delay").alias("max_delay"),
            *_approx_quantiles("delay", percentiles),
        )
    )
