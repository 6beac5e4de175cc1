"""Daily option trading reports. Candles are aggregated by instrument and day before any join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candlemill.functions.times import day_of
from candlemill.operators.periods import partition_by_day
from candlemill.schemas import OPTION_KEY
from candlemill.session import materialize

_OPTION_TYPES = ("call", "put")
_UNDERLYING_DAY_KEY = ["price_index", "day"]

# Theta sketches retain 2 ** 13 hashes: counts are exact up to that many instruments, with about 1% error above it.
_SKETCH_BITS = 13


def _trailing_days_window(days: int) -> WindowSpec:
    return (
        Window.partitionBy("price_index")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - days, 0)
    )


def _sum_daily_instrument_volume(market_data: DataFrame) -> DataFrame:
    trades = partition_by_day(
        market_data.filter("volume > 0").select(*OPTION_KEY, "volume"),
        ["instrument_id"],
    )
    return trades.groupBy("instrument_id", "day").agg(F.sum("volume").alias("volume"))


def _filter_calls_and_puts(instruments: DataFrame) -> DataFrame:
    return instruments.filter(
        F.col("option_type").isin(*_OPTION_TYPES) & F.col("price_index").isNotNull()
    )


def build_daily_chain(market_data: DataFrame, instruments: DataFrame) -> DataFrame:
    """Build the end-of-day option chain, pivoting calls and puts into columns per underlying, expiry and strike."""
    daily_candles = (
        partition_by_day(
            market_data.select(*OPTION_KEY, "close", "volume"), ["instrument_id"]
        )
        .groupBy("instrument_id", "day")
        .agg(
            F.expr("max_by(close, nvl2(close, timestamp, NULL)) AS close"),
            F.expr("max(nvl2(close, timestamp, NULL)) AS closed_at"),
            F.expr("sum(greatest(volume, 0)) AS volume"),
        )
    )
    agg_exprs = []
    for option_type in _OPTION_TYPES:
        type_filter = f"option_type = '{option_type}'"
        agg_exprs += [
            f"max_by(close, IF({type_filter} AND close IS NOT NULL, (closed_at, instrument_id), NULL)) AS {option_type}_close",
            f"max(IF({type_filter}, closed_at, NULL)) AS {option_type}_time",
            f"sum(IF({type_filter}, volume, 0)) AS {option_type}_volume",
        ]
    chain_key = ["price_index", "expiration_timestamp", "strike"]
    options = _filter_calls_and_puts(instruments).dropna(subset=chain_key)
    return (
        daily_candles.join(options, "instrument_id")
        .groupBy(*chain_key, "day")
        .agg(*map(F.expr, agg_exprs))
    )


def compute_daily_volume(market_data: DataFrame, instruments: DataFrame) -> DataFrame:
    """Compute call and put volume, the put-call ratio and trailing 7-day volume per underlying and day."""
    daily_volumes = (
        _sum_daily_instrument_volume(market_data)
        .join(_filter_calls_and_puts(instruments), "instrument_id")
        .groupBy(*_UNDERLYING_DAY_KEY)
        .agg(
            *(
                F.expr(
                    f"sum(IF(option_type = '{option_type}', volume, 0)) AS {option_type}_volume"
                )
                for option_type in _OPTION_TYPES
            ),
            F.count("*").alias("instruments"),
        )
    )
    return daily_volumes.select(
        *_UNDERLYING_DAY_KEY,
        "call_volume",
        "put_volume",
        F.try_divide("put_volume", "call_volume").alias("put_call_ratio"),
        "instruments",
        F.sum(F.col("call_volume") + F.col("put_volume"))
        .over(_trailing_days_window(7))
        .alias("week_volume"),
    )


def rank_most_traded(
    market_data: DataFrame, instruments: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` options by volume per underlying and day, with their share of that day's volume."""
    # Round so that floating-point summation order does not break ties between equal volumes.
    volumes = _sum_daily_instrument_volume(market_data).withColumn(
        "volume", F.round("volume", 6)
    )
    instrument_lookup = instruments.filter("price_index IS NOT NULL").select(
        "instrument_id", "instrument_name", "price_index"
    )
    traded = materialize(volumes.join(instrument_lookup, "instrument_id"))
    totals = traded.groupBy(*_UNDERLYING_DAY_KEY).agg(F.sum("volume").alias("total"))
    rank_window = Window.partitionBy(*_UNDERLYING_DAY_KEY).orderBy(
        F.desc("volume"), "instrument_id"
    )
    top_options = traded.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top_n
    )
    share = F.try_divide("volume", "total").alias("volume_share")
    return top_options.join(totals, _UNDERLYING_DAY_KEY).select(
        *_UNDERLYING_DAY_KEY,
        "place",
        "instrument_id",
        "instrument_name",
        "volume",
        share,
    )


def estimate_traded_instrument_counts(market_data: DataFrame) -> DataFrame:
    """Estimate the distinct count of traded options per underlying, daily and over the trailing 7 days."""
    daily_sketches = (
        market_data.filter("volume > 0")
        .groupBy("price_index", day_of("timestamp").alias("day"))
        .agg(
            F.theta_sketch_agg(F.xxhash64("instrument_id"), _SKETCH_BITS).alias(
                "sketch"
            )
        )
    )

    def estimate_count(days: int):
        # A union retains only the smallest hashes, so it makes even the single-day estimate independent of row order.
        return F.theta_sketch_estimate(
            F.theta_union_agg("sketch", _SKETCH_BITS).over(_trailing_days_window(days))
        )

    return daily_sketches.select(
        *_UNDERLYING_DAY_KEY,
        estimate_count(1).alias("day_instruments"),
        estimate_count(7).alias("week_instruments"),
    )
