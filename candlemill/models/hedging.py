"""Backtest of buying each option at its first trade and delta hedging it hourly."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.black_scholes import with_model_values
from candlemill.functions.times import (
    HOUR,
    MICROSECOND,
    YEAR,
    elapsed,
    from_epoch,
    timestamp_lit,
    interval_lit,
    to_epoch,
)
from candlemill.models.implied import PRICEABLE_OPTION_FILTER
from candlemill.operators.asof import with_published_volatility, with_underlying_price
from candlemill.operators.lookups import look_up
from candlemill.session import materialize

_CONTRACT_COLUMNS = [
    "price_index",
    "base_currency",
    "option_type",
    "instrument_type",
    "strike",
    "expiration_timestamp",
]


def _find_entry_trades(
    market_data: DataFrame, options: DataFrame, ticks: DataFrame, volatility: DataFrame
) -> DataFrame:
    """Return each option's first trade before its exit time with an underlying price and volatility available."""
    price_starts = ticks.groupBy("price_index").agg(F.min("ts").alias("priced_from"))
    volatility_starts = volatility.groupBy("base_currency").agg(
        F.min("ts").alias("published_from")
    )
    entry_windows = materialize(
        options.join(price_starts, "price_index")
        .join(volatility_starts, "base_currency")
        .selectExpr(
            "instrument_id",
            "greatest(priced_from, published_from) AS known_from",
            "exit_time",
        )
    )
    return (
        look_up(market_data.filter("volume > 0 AND close > 0"), entry_windows)
        .filter("timestamp >= known_from AND timestamp < exit_time")
        .groupBy("instrument_id")
        .agg(
            F.min("timestamp").alias("entry_time"),
            F.min_by("close", "timestamp").alias("close"),
        )
        .join(options, "instrument_id")
    )


def backtest(
    market_data: DataFrame,
    instruments: DataFrame,
    ticks: DataFrame,
    volatility: DataFrame,
    until: datetime,
) -> DataFrame:
    """Return each option's USD premium, hedge P&L, exit value and profit, exiting at expiry or ``until``.

    The hedge is rebalanced to the negative Black-Scholes delta at entry and on every full hour after it. To avoid
    look-ahead bias, each step uses the latest positive price and published volatility as of its timestamp.
    """
    ticks = ticks.filter("price > 0")
    volatility = volatility.filter("volatility > 0")
    options = instruments.filter(
        f"{PRICEABLE_OPTION_FILTER} AND expiration_timestamp IS NOT NULL"
    ).select(
        "instrument_id",
        *_CONTRACT_COLUMNS,
        F.least("expiration_timestamp", timestamp_lit(until)).alias("exit_time"),
    )
    # The first and last hours are clamped to the entry and exit times below.
    hours = F.sequence(
        to_epoch("entry_time", HOUR),
        to_epoch(F.col("exit_time") - interval_lit(MICROSECOND), HOUR) + 1,
    )
    hedge_steps = (
        materialize(_find_entry_trades(market_data, options, ticks, volatility))
        .withColumn("hour", F.explode(hours))
        .withColumn(
            "at",
            F.least(F.greatest(from_epoch("hour", HOUR), "entry_time"), "exit_time"),
        )
    )
    hedge_steps = materialize(
        with_underlying_price(hedge_steps, ticks, "at", crowded=True)
    )
    years_to_expiry = F.nullifzero(elapsed("at", "expiration_timestamp", YEAR))
    model_inputs = {"volatility": F.col("published") / 100, "years": years_to_expiry}
    valuations = with_model_values(
        with_published_volatility(hedge_steps, volatility, "at").withColumns(
            model_inputs
        )
    )

    next_price = F.lead("underlying_price").over(
        Window.partitionBy("instrument_id").orderBy("at")
    )
    payoff = (
        "greatest(IF(option_type = 'call', 1, -1) * (underlying_price - strike), 0)"
    )
    return (
        valuations.withColumn("next_price", next_price)
        .groupBy("instrument_id", "entry_time", "exit_time")
        .agg(
            F.expr(
                "min_by(close * IF(instrument_type = 'reversed', underlying_price, 1), at) AS premium"
            ),
            F.expr("count(next_price) AS hedges"),
            F.expr("sum(delta * (underlying_price - next_price)) AS hedge_gain"),
            F.expr(
                f"max_by(IF(years IS NULL, {payoff}, model_price), at) AS exit_value"
            ),
        )
        .withColumn("profit", F.expr("exit_value - premium + hedge_gain"))
    )
