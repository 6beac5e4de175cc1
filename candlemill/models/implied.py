"""Implied volatility from option trades, and volatility smile fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.black_scholes import implied_volatility
from candlemill.functions.times import HOUR, YEAR, elapsed, window_start
from candlemill.models.least_squares import fit_plane
from candlemill.operators.asof import with_underlying_price
from candlemill.operators.lookups import look_up

# Premiums below this fraction of the underlying price reflect tick size more than volatility.
_MIN_PREMIUM = 0.001

# Matches options whose contract terms are complete enough for pricing.
PRICEABLE_OPTION_FILTER = "option_type IN ('call', 'put') AND instrument_type IN ('reversed', 'linear') AND strike > 0"
_CONTRACT_COLUMNS = [
    "instrument_id",
    "price_index",
    "option_type",
    "instrument_type",
    "strike",
    "expiration_timestamp",
]


def get_unexpired_trades(market_data: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return pre-expiry candles with positive volume and close, joined to contract terms. Duplicates are kept."""
    trades = market_data.filter("volume > 0 AND close > 0").select(
        "instrument_id", "timestamp", "close"
    )
    return look_up(
        trades, instruments.filter(PRICEABLE_OPTION_FILTER).select(*_CONTRACT_COLUMNS)
    ).filter("timestamp < expiration_timestamp")


def get_last_hourly_trades(
    market_data: DataFrame, instruments: DataFrame, ticks: DataFrame
) -> DataFrame:
    """Return the last trade per option and hour, with its terms, underlying price, USD premium and years to expiry."""
    last_trades = (
        get_unexpired_trades(market_data, instruments)
        .groupBy(*_CONTRACT_COLUMNS, window_start("timestamp", HOUR).alias("hour"))
        .agg(
            F.max("timestamp").alias("timestamp"),
            F.max_by("close", "timestamp").alias("close"),
        )
    )
    priced_trades = with_underlying_price(
        last_trades.drop("hour"), ticks.filter("price > 0"), "timestamp"
    )
    return priced_trades.filter("underlying_price IS NOT NULL").withColumns(
        {
            "premium": F.expr(
                "IF(instrument_type = 'reversed', close * underlying_price, close)"
            ),
            "years": elapsed("timestamp", "expiration_timestamp", YEAR),
        }
    )


def with_implied_volatility(trades: DataFrame) -> DataFrame:
    """Add ``implied_volatility`` to trades with the output schema of ``get_last_hourly_trades``."""
    inputs = map(F.col, ("underlying_price", "strike", "premium", "years"))
    return trades.withColumn(
        "implied_volatility",
        implied_volatility(F.col("option_type") == "call", *inputs),
    )


def select_smile_points(trades: DataFrame) -> DataFrame:
    """Select at- or out-of-the-money trades that meet the minimum premium and have an implied volatility.

    Adds ``implied_volatility`` and ``log_strike``.
    """
    eligible_trades = trades.filter(
        F.col("premium") >= _MIN_PREMIUM * F.col("underlying_price")
    ).filter(
        "IF(option_type = 'call', strike >= underlying_price, strike <= underlying_price)"
    )
    trades_with_iv = with_implied_volatility(eligible_trades).filter(
        "implied_volatility IS NOT NULL"
    )
    return trades_with_iv.withColumn(
        "log_strike", F.expr("ln(strike / underlying_price)")
    )


def fit_smiles(trades: DataFrame, min_points: int = 5) -> DataFrame:
    """Fit implied volatility as a quadratic in log moneyness for each underlying and expiry."""
    smile_key = ["price_index", "expiration_timestamp"]
    points = select_smile_points(trades).withColumn(
        "squared", F.expr("log_strike * log_strike")
    )
    fits = fit_plane(
        points,
        smile_key,
        "implied_volatility",
        "log_strike",
        "squared",
        strikes=F.count_distinct("strike"),
    )
    return fits.filter(
        (F.col("points") >= min_points) & (F.col("strikes") >= 3)
    ).selectExpr(
        *smile_key,
        "points",
        "strikes",
        "intercept AS level",
        "slope_a AS slope",
        "slope_b AS curvature",
        "rmse",
    )
