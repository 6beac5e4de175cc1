"""Market data queries: bars, point-in-time prices, option reports and volatility."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import (
    asof,
    bars,
    correlation,
    quantiles,
    snapshots,
    trading,
    volatility,
)
from candlemill.plans.trial import RUN_TIME
from candlemill.sources.dataset import Dataset

INTRADAY_INTERVALS = (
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
)
CALENDAR_INTERVALS = ("3d", "1w", "1M")


def resample_index_bars(
    spark: SparkSession, data_dir: str, intervals: Sequence[str] = INTRADAY_INTERVALS
) -> DataFrame:
    """Resample index candles into bars at each interval, by default from three minutes to one day."""
    return bars.resample(Dataset(spark, data_dir)["index_data"], intervals)


def resample_index_calendar(
    spark: SparkSession, data_dir: str, intervals: Sequence[str] = CALENDAR_INTERVALS
) -> DataFrame:
    """Resample index candles into bars with end timestamps, by default three-day, weekly and monthly."""
    return bars.with_bar_end(
        bars.resample(Dataset(spark, data_dir)["index_data"], intervals), intervals
    )


def resample_option_bars(
    spark: SparkSession, data_dir: str, resolution: int = 60
) -> DataFrame:
    """Resample option candles into OHLCV bars of ``resolution`` minutes."""
    return bars.resample_options(Dataset(spark, data_dir)["market_data"], resolution)


def ticks_to_bars(
    spark: SparkSession, data_dir: str, intervals: Sequence[str] = ("1s", "1m")
) -> DataFrame:
    """Aggregate index price ticks into bars, by default one-second and one-minute."""
    return bars.resample_ticks(Dataset(spark, data_dir)["index_prices"], intervals)


def index_price_lookup(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Resolve price requests using the live price for recent timestamps and a candle's mean price for older ones."""
    data = Dataset(spark, data_dir)
    return asof.resolve_price_requests(
        data["price_requests"], data["index_prices"], data["index_data"], run_time
    )


def option_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each option's latest candle with its contract terms, underlying price, volatility and hours to expiry."""
    data = Dataset(spark, data_dir)
    return snapshots.build_snapshot(
        data["instruments"],
        data["market_data"],
        data["index_prices"],
        data["volatility_history"],
    )


def option_snapshot_history(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build point-in-time option snapshots at each midnight, for backtesting without look-ahead bias."""
    data = Dataset(spark, data_dir)
    return snapshots.build_snapshot_history(
        data["instruments"],
        data["market_data"],
        data["index_prices"],
        data["volatility_history"],
        run_time,
    )


def option_underlying_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each option candle to the latest underlying price as of its timestamp."""
    data = Dataset(spark, data_dir)
    return snapshots.candles_with_underlying(
        data["market_data"], data["instruments"], data["index_prices"]
    )


def expiry_settlement(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Compute each expired option's payoff from the index price at expiry, and include its last traded price."""
    data = Dataset(spark, data_dir)
    return snapshots.compute_settlements(
        data["instruments"], data["index_prices"], data["market_data"], run_time
    )


def option_greeks(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Compute the model price, delta, gamma and vega of each unexpired option."""
    data = Dataset(spark, data_dir)
    return snapshots.compute_greeks(
        data["instruments"], data["index_prices"], data["volatility_history"], run_time
    )


def option_chain_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the end-of-day option chain, with call and put columns per underlying, expiry and strike."""
    data = Dataset(spark, data_dir)
    return trading.build_daily_chain(data["market_data"], data["instruments"])


def daily_option_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily call and put volume per underlying, with the put-call ratio and trailing 7-day total."""
    data = Dataset(spark, data_dir)
    return trading.compute_daily_volume(data["market_data"], data["instruments"])


def most_traded_options(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Return the ``top`` options by volume per underlying and day."""
    data = Dataset(spark, data_dir)
    return trading.rank_most_traded(data["market_data"], data["instruments"], top)


def approx_traded_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of traded options per underlying, daily and over the trailing 7 days."""
    return trading.estimate_traded_instrument_counts(
        Dataset(spark, data_dir)["market_data"]
    )


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each index series' daily realized volatility from minute returns, and include the published value."""
    data = Dataset(spark, data_dir)
    return volatility.compute_realized_volatility(
        data["index_data"], data["volatility_history"]
    )


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each index series' hourly EWMA volatility over its full history."""
    return volatility.compute_ewma_volatility(Dataset(spark, data_dir)["index_data"])


def most_correlated_indexes(
    spark: SparkSession, data_dir: str, top: int = 3
) -> DataFrame:
    """Find each index series' most correlated peers on the same exchange."""
    return correlation.find_most_correlated_peers(
        Dataset(spark, data_dir)["index_data"], top
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each index series' one-minute returns, for setting risk limits."""
    return quantiles.compute_return_quantiles(Dataset(spark, data_dir)["index_data"])


def approx_feed_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate index tick arrival latency per day, for tuning streaming watermark delays."""
    return quantiles.compute_feed_delay(Dataset(spark, data_dir)["index_prices"])
