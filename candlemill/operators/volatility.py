"""Log returns and volatility estimates for index series."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.times import (
    HOUR,
    MINUTE,
    YEAR,
    column,
    day_of,
    interval_lit,
    window_start,
)
from candlemill.operators.asof import get_latest_volatility
from candlemill.operators.periods import partition_by_day
from candlemill.schemas import INDEX_KEY, SERIES_KEY

# Decayed sums are rescaled whenever the weights have changed by this factor. After three such segments a term
# underflows double precision.
_SEGMENT_DECAY = 1e-150
_LOOKBACK_SEGMENTS = 3


def annualized_volatility(minute_variance: Column | str) -> Column:
    """Convert the variance of one-minute returns to annualized volatility in percent."""
    return 100 * F.sqrt(column(minute_variance) * (YEAR // MINUTE))


def compute_minute_returns(
    index_data: DataFrame, whole_days: bool = False
) -> DataFrame:
    """Return ``log_return`` and ``day`` for each candle with a predecessor exactly one minute earlier.

    Both closes must be positive. If ``whole_days`` is set, the result is partitioned by series and day.
    """
    positive_closes = index_data.filter("close > 0").select(*INDEX_KEY, "close")
    closes = partition_by_day(
        positive_closes, SERIES_KEY, before=MINUTE, whole=whole_days
    )
    # Candles one minute apart have the same offset, so partitioning by it stops an off-grid candle sorting between them.
    lag_window = Window.partitionBy(*SERIES_KEY, "day", "offset").orderBy("timestamp")
    is_consecutive = F.lag("timestamp").over(lag_window) + interval_lit(
        MINUTE
    ) == F.col("timestamp")
    log_return = F.when(
        is_consecutive, F.log(F.col("close") / F.lag("close").over(lag_window))
    )
    returns = closes.withColumn("log_return", log_return)
    return returns.filter("is_own AND log_return IS NOT NULL").select(
        *INDEX_KEY, "day", "log_return"
    )


def compute_realized_volatility(
    index_data: DataFrame, volatility_history: DataFrame, min_returns: int = 30
) -> DataFrame:
    """Compute daily realized volatility per series from minute returns, and join its base currency's published value."""
    daily_volatility = (
        compute_minute_returns(index_data)
        .groupBy(*SERIES_KEY, "day")
        .agg(
            F.count("*").alias("return_count"),
            annualized_volatility(F.expr("avg(log_return * log_return)")).alias(
                "realized"
            ),
        )
        .filter(F.col("return_count") >= min_returns)
    )
    published_volatility = get_latest_volatility(
        volatility_history, day_of("ts").alias("day")
    ).selectExpr("concat(base_currency, 'USDT') AS index_name", "day", "published")
    return daily_volatility.join(
        published_volatility, ["index_name", "day"], "left"
    ).select(*daily_volatility.columns, "published")


def with_decayed_sum(
    df: DataFrame, key_cols: Sequence[str], step_col: str, value_col: str, decay: float
) -> DataFrame:
    """Add ``decayed_sum``, the running sum per key of ``value * decay ** (steps before the current row)``.

    A plain running sum of ``value / decay ** step`` would overflow. The steps are therefore split into
    separately scaled segments, and each row is replicated into the next few segments, where its weight
    has not yet underflowed to zero.
    """
    segment_length = max(1, int(math.log(_SEGMENT_DECAY) / math.log(decay)))
    exploded = df.selectExpr(
        "*", f"explode(sequence(0, {_LOOKBACK_SEGMENTS})) AS _ahead"
    ).selectExpr(
        "*",
        f"{step_col} div {segment_length} + _ahead AS _stretch",
        f"{step_col} % {segment_length} - _ahead * {segment_length} AS _age",
    )
    cumulative_window = (
        Window.partitionBy(*key_cols, "_stretch")
        .orderBy(step_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    scaled_sum = F.sum(F.col(value_col) * F.pow(decay, -F.col("_age"))).over(
        cumulative_window
    )
    summed = exploded.withColumn("_scaled", scaled_sum).filter("_ahead = 0")
    return summed.select(
        *df.columns, (F.col("_scaled") * F.pow(decay, "_age")).alias("decayed_sum")
    )


def compute_ewma_volatility(index_data: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute each series' EWMA volatility at the end of every hour, over its full history.

    The recurrence is linear, so each hour's returns are pre-aggregated into one term. Only those hourly
    terms are then sorted per series.
    """
    if not 0 < decay < 1:
        raise ValueError("the decay must lie between 0 and 1")
    hour_key = [*SERIES_KEY, "day", "hour_start"]
    age = (
        F.row_number().over(Window.partitionBy(*hour_key).orderBy(F.desc("timestamp")))
        - 1
    )
    squared_return = F.expr("log_return * log_return")
    hourly_terms = (
        compute_minute_returns(index_data, whole_days=True)
        .withColumn("hour_start", window_start("timestamp", HOUR))
        .withColumn("age", age)
        .groupBy(*hour_key)
        .agg(
            F.count("*").alias("return_count"),
            F.sum(squared_return * F.pow(decay, "age") * (1 - decay)).alias("term"),
            F.min_by(squared_return, "timestamp").alias("opening"),
        )
    )
    cumulative_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy("hour_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Seed the variance with the series' first squared return.
    seed_term = F.when(
        F.col("clock") == F.col("return_count"),
        F.col("opening") * F.pow(decay, "clock"),
    ).otherwise(0)
    hourly_terms = hourly_terms.withColumn(
        "clock", F.sum("return_count").over(cumulative_window)
    ).withColumn("term", F.col("term") + seed_term)
    variances = with_decayed_sum(hourly_terms, SERIES_KEY, "clock", "term", decay)
    return variances.select(
        *SERIES_KEY,
        "hour_start",
        "return_count",
        annualized_volatility("decayed_sum").alias("volatility"),
    )
