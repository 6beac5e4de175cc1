"""Forward prices implied by put-call parity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.times import HOUR, window_start
from candlemill.models.implied import get_unexpired_trades
from candlemill.operators.asof import with_underlying_price
from candlemill.session import materialize

_EXPIRY_KEY = ["price_index", "expiration_timestamp"]


def _aggregate_trade(option_type: str) -> Column:
    trade = "struct(instrument_id, close, instrument_type = 'reversed' AS in_coin)"
    return F.expr(
        f"max(IF(option_type = '{option_type}', {trade}, NULL)) AS {option_type}_trade"
    )


def _premium(option_type: str) -> Column:
    return F.expr(
        f"{option_type}_trade.close * IF({option_type}_trade.in_coin, underlying_price, 1)"
    )


def build_forward_curve(
    market_data: DataFrame, instruments: DataFrame, ticks: DataFrame
) -> DataFrame:
    """Compute the median forward price and forward-to-spot ratio of put-call pairs per underlying, expiry and hour.

    A pair is a call and a put with the same strike that traded at the same time; ties are broken by the greatest
    instrument_id. Its forward is the strike plus the call's dollar premium minus the put's. The medians are exact,
    with at most one pair per strike and candle timestamp in the hour.
    """
    grouped_trades = get_unexpired_trades(market_data, instruments).groupBy(
        *_EXPIRY_KEY, "strike", "timestamp"
    )
    pairs = materialize(
        grouped_trades.agg(_aggregate_trade("call"), _aggregate_trade("put")).dropna()
    )
    forward = F.col("strike") + _premium("call") - _premium("put")
    return (
        with_underlying_price(
            pairs, ticks.filter("price > 0"), "timestamp", crowded=True
        )
        .filter("underlying_price IS NOT NULL")
        .groupBy(*_EXPIRY_KEY, window_start("timestamp", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("pairs"),
            F.median(forward).alias("forward_price"),
            F.median(forward / F.col("underlying_price")).alias("spot_ratio"),
        )
    )
