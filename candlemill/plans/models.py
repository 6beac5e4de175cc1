"""Queries that solve or fit pricing and statistical models."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from candlemill.functions.times import DAY
from candlemill.models import (
    anomalies,
    forwards,
    garch,
    hedging,
    implied,
    liquidity,
    price_range,
    risk,
    surface,
)
from candlemill.operators.snapshots import compute_greeks
from candlemill.plans.trial import RUN_TIME
from candlemill.schemas import OPTION_KEY
from candlemill.sources.dataset import Dataset


def _load_hourly_trades(data: Dataset) -> DataFrame:
    return implied.get_last_hourly_trades(
        data["market_data"], data["instruments"], data["index_prices"]
    )


def implied_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute implied volatility from each option's last trade of every hour."""
    trades_with_iv = implied.with_implied_volatility(
        _load_hourly_trades(Dataset(spark, data_dir))
    )
    return trades_with_iv.select(
        *OPTION_KEY, "underlying_price", "premium", "years", "implied_volatility"
    )


def fit_volatility_smile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a volatility smile to traded prices for each underlying and expiry."""
    return implied.fit_smiles(_load_hourly_trades(Dataset(spark, data_dir)))


def fit_volatility_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each active option daily on its underlying's arbitrage-free surface, including untraded options."""
    data = Dataset(spark, data_dir)
    return surface.value_options(
        data["market_data"], data["instruments"], data["index_prices"]
    )


def implied_forward_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive hourly forward prices per underlying and expiry from paired call and put trades, and compare to spot."""
    data = Dataset(spark, data_dir)
    return forwards.build_forward_curve(
        data["market_data"], data["instruments"], data["index_prices"]
    )


def backtest_delta_hedge(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Backtest the P&L of buying each option at its first trade and delta hedging hourly, without look-ahead bias."""
    data = Dataset(spark, data_dir)
    return hedging.backtest(
        data["market_data"],
        data["instruments"],
        data["index_prices"],
        data["volatility_history"],
        run_time,
    )


def option_value_at_risk(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME, one_in: int = 20
) -> DataFrame:
    """Compute each unexpired option's one-hour VaR and expected shortfall from its underlying's historical returns."""
    data = Dataset(spark, data_dir)
    priced = compute_greeks(
        data["instruments"], data["index_prices"], data["volatility_history"], run_time
    )
    return risk.value_at_risk(priced, data["instruments"], data["index_data"], one_in)


def fit_index_garch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH model to each index series and forecast next-day volatility."""
    return garch.fit_garch(Dataset(spark, data_dir)["index_data"])


def forecast_hourly_range(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Forecast each series' hourly price range on the run date, using a model trained on earlier days."""
    run_day_start = datetime.combine(run_time.date(), datetime.min.time())
    return price_range.forecast_ranges(
        Dataset(spark, data_dir)["index_data"], run_day_start
    )


def predict_option_trading(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Predict each option's next-hour trade probability for every hour of the last day, to prioritize polling."""
    return liquidity.predict_next_hour_trading(
        Dataset(spark, data_dir)["market_data"], run_time - DAY
    )


def cluster_option_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster options into four liquidity tiers by trading volume and frequency."""
    return liquidity.cluster_liquidity_tiers(Dataset(spark, data_dir)["market_data"])


def detect_bad_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each stored candle to detect feed errors that rule-based checks miss."""
    data = Dataset(spark, data_dir)
    return anomalies.score_candles(
        data["market_data"], data["index_data"], data["instruments"]
    )
