"""Option snapshots that join contract terms, the latest candle, underlying price and volatility."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.black_scholes import with_model_values
from candlemill.functions.times import (
    HOUR,
    MICROSECOND,
    YEAR,
    day_of,
    elapsed,
    day_start,
    timestamp_lit,
    interval_lit,
)
from candlemill.operators.asof import (
    get_latest_prices,
    get_latest_volatility,
    with_underlying_price,
)
from candlemill.operators.instruments import with_canonical_price_index
from candlemill.operators.lookups import look_up
from candlemill.schemas import OHLCV, OPTION_KEY
from candlemill.session import materialize

_VOLATILITY_SQL = "published / 100"


def get_latest_candles(market_data: DataFrame, *period_cols: Column) -> DataFrame:
    """Return the latest candle per ``instrument_id`` and optional ``period_cols``, preserving null values."""
    latest_values = (F.max_by(name, "timestamp").alias(name) for name in OHLCV)
    return market_data.groupBy("instrument_id", *period_cols).agg(
        F.max("timestamp").alias("timestamp"), *latest_values
    )


def build_snapshot(
    instruments: DataFrame,
    market_data: DataFrame,
    ticks: DataFrame,
    volatility: DataFrame,
) -> DataFrame:
    """Build a snapshot of each option as of its latest candle, with ``maturity`` in hours.

    ``implied_volatility`` holds the latest historical volatility that the exchange published for the base currency.
    Downstream consumers depend on this column name; ``models.implied`` computes the actual implied volatility.
    """
    latest = instruments.join(
        materialize(get_latest_candles(market_data)), "instrument_id"
    )
    priced = with_underlying_price(latest, ticks, "timestamp", crowded=True)
    return priced.join(
        get_latest_volatility(volatility), "base_currency", "left"
    ).select(
        "instrument_id",
        "instrument_name",
        "strike",
        "expiration_timestamp",
        F.expr(_VOLATILITY_SQL).alias("implied_volatility"),
        "option_type",
        F.col("price_index").alias("underlying_market"),
        "underlying_price",
        *OHLCV,
        "timestamp",
        elapsed("timestamp", "expiration_timestamp", HOUR).alias("maturity"),
    )


def _forward_fill_daily(daily: DataFrame, key: str, last_day: Column) -> DataFrame:
    """Forward-fill each daily row to every later midnight (``as_of``) at which it is still the latest for its key."""
    fill_end = F.least(
        F.lead("day").over(Window.partitionBy(key).orderBy("day")), last_day
    )
    fill_ranges = daily.withColumn("until", fill_end).filter("day < until")
    filled = fill_ranges.selectExpr("*", "explode(sequence(day + 1, until)) AS as_of")
    return filled.withColumn("as_of", day_start("as_of")).drop("day", "until")


def build_snapshot_history(
    instruments: DataFrame,
    market_data: DataFrame,
    ticks: DataFrame,
    volatility: DataFrame,
    end_time: datetime,
) -> DataFrame:
    """Build point-in-time snapshots at each midnight between an option's first candle and expiry, up to ``end_time``."""
    last_day = day_of(timestamp_lit(end_time))
    day = day_of("ts").alias("day")
    contracts = instruments.filter("expiration_timestamp IS NOT NULL")
    candles = get_latest_candles(market_data, day_of("timestamp").alias("day")).join(
        contracts, "instrument_id"
    )
    last_active_day = day_of(F.col("expiration_timestamp") - interval_lit(MICROSECOND))
    prices = _forward_fill_daily(get_latest_prices(ticks, day), "price_index", last_day)
    published_volatility = _forward_fill_daily(
        get_latest_volatility(volatility, day), "base_currency", last_day
    )
    return (
        _forward_fill_daily(
            candles, "instrument_id", F.least(last_day, last_active_day)
        )
        .join(prices, ["price_index", "as_of"], "left")
        .join(published_volatility, ["base_currency", "as_of"], "left")
        .select(
            "instrument_id",
            "as_of",
            "timestamp",
            "close",
            "underlying_price",
            F.expr(_VOLATILITY_SQL).alias("volatility"),
            elapsed("as_of", "expiration_timestamp", HOUR).alias("maturity"),
        )
    )


def candles_with_underlying(
    market_data: DataFrame, instruments: DataFrame, ticks: DataFrame
) -> DataFrame:
    """Deduplicate option candles and add the as-of underlying price and moneyness."""
    candles = with_canonical_price_index(market_data, instruments, "strike")
    candles = candles.select(*OPTION_KEY, "price_index", "close", "strike")
    # Look up distinct keys and join back. This keeps candles out of the window and lets Spark split skewed partitions.
    join_keys = ["price_index", "timestamp"]
    prices = with_underlying_price(
        candles.select(*join_keys).distinct(), ticks, "timestamp"
    )
    moneyness = F.try_divide("strike", "underlying_price").alias("moneyness")
    priced = candles.distinct().join(prices, join_keys, "left")
    return priced.select(
        *OPTION_KEY, "price_index", "close", "underlying_price", "price_time", moneyness
    )


def compute_settlements(
    instruments: DataFrame, ticks: DataFrame, market_data: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute each expired option's payoff from the index price at expiry, and include its last trade."""
    expired = instruments.filter(F.col("expiration_timestamp") <= timestamp_lit(as_of))
    trades = market_data.filter("volume > 0 AND close IS NOT NULL")
    last_trades = (
        look_up(trades, expired.select("instrument_id", "expiration_timestamp"))
        .filter("timestamp <= expiration_timestamp")
        .groupBy("instrument_id")
        .agg(
            F.max("timestamp").alias("last_trade_time"),
            F.max_by("close", "timestamp").alias("last_trade_close"),
        )
    )
    gain_sql = "CASE option_type WHEN 'call' THEN underlying_price - strike WHEN 'put' THEN strike - underlying_price END"
    settled = with_underlying_price(
        expired, ticks.filter("price > 0"), "expiration_timestamp", crowded=True
    )
    return settled.join(last_trades, "instrument_id", "left").selectExpr(
        "instrument_id",
        "expiration_timestamp",
        "underlying_price AS settlement_price",
        f"IF({gain_sql} < 0, 0, {gain_sql}) AS payoff",
        "last_trade_time",
        "last_trade_close",
    )


def compute_greeks(
    instruments: DataFrame, ticks: DataFrame, volatility: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute each unexpired option's model price and Greeks from the latest price and volatility at ``as_of``."""
    as_of_filter = F.col("ts") <= timestamp_lit(as_of)
    inputs = (
        instruments.filter("option_type IN ('call', 'put') AND strike > 0")
        .filter(F.col("expiration_timestamp") > timestamp_lit(as_of))
        .join(
            get_latest_prices(ticks.filter(as_of_filter).filter("price > 0")),
            "price_index",
        )
        .join(
            get_latest_volatility(
                volatility.filter(as_of_filter).filter("volatility > 0")
            ),
            "base_currency",
        )
        .withColumns(
            {
                "volatility": F.expr(_VOLATILITY_SQL),
                "years": elapsed(timestamp_lit(as_of), "expiration_timestamp", YEAR),
            }
        )
    )
    return with_model_values(inputs).select(
        "instrument_id",
        "underlying_price",
        "volatility",
        "years",
        "model_price",
        "delta",
        "gamma",
        "vega",
    )
