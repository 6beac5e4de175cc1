"""Data quality checks that validate candles against fixed rules, recent history, other fetches and other feeds."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.keys import price_index_from_symbol
from candlemill.functions.payloads import evaluate_once
from candlemill.functions.times import (
    HOUR,
    MICROSECOND,
    MINUTE,
    floor_time,
    to_epoch,
    window_start,
)
from candlemill.operators.asof import get_latest_prices
from candlemill.operators.lookups import look_up
from candlemill.operators.ordering import last_per_key
from candlemill.operators.periods import collect_period_rows, unpack, with_overlap
from candlemill.operators.presence import count_distinct_timestamps
from candlemill.schemas import FETCH_ORDER, INDEX_KEY, OHLCV, OPTION_KEY, SERIES_KEY
from candlemill.session import materialize

PRICE_RULES = {
    "null_price": "open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL",
    "nonpositive_price": "least(open, high, low, close) <= 0",
    "bad_range": "high < greatest(open, low, close) OR low > least(open, high, close)",
    "off_grid": "extract(SECOND FROM timestamp) != 0",
}
OPTION_RULES = {
    "bad_volume": "volume IS NULL OR volume < 0",
    "unknown_instrument": "is_known IS NULL",
    "outside_life": "timestamp < first_minute OR timestamp > expiration_timestamp",
}


def _find_invalid_candles(
    candles: DataFrame, source: str, series_column: str, rules: Mapping[str, str]
) -> DataFrame:
    conditions = {name: F.expr(rules[name]) for name in sorted(rules)}
    violated_rules = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
    id_columns = [
        F.lit(source).alias("source"),
        "exchange",
        F.col(series_column).alias("series"),
        "timestamp",
    ]
    violations = candles.filter(reduce(or_, conditions.values())).select(
        *id_columns, *OHLCV, violated_rules.alias("rules")
    )
    return violations.groupBy(*violations.columns).agg(F.count("*").alias("copies"))


def find_rule_violations(
    market_data: DataFrame, index_data: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Return each distinct invalid candle with the rules it violates. Only invalid candles are shuffled."""
    instrument_lifetimes = instruments.select(
        "instrument_id",
        F.lit(True).alias("is_known"),
        floor_time("creation_timestamp", MINUTE).alias("first_minute"),
        "expiration_timestamp",
    )
    option_candles = look_up(market_data, instrument_lifetimes, "left")
    index_candles = index_data.withColumn("volume", F.lit(None).cast("double"))
    return _find_invalid_candles(
        option_candles, "option", "instrument_id", PRICE_RULES | OPTION_RULES
    ).union(_find_invalid_candles(index_candles, "index", "index_name", PRICE_RULES))


def find_off_tick_trades(
    market_data: DataFrame, instruments: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Find traded candles whose close is more than ``tolerance`` ticks from a multiple of the applicable tick size."""
    applicable_steps_sql = "filter(tick_size_steps, step -> step.above_price < close AND step.tick_size IS NOT NULL)"
    tick_sizes = instruments.select("instrument_id", "tick_size", "tick_size_steps")
    trades = look_up(market_data.filter("volume > 0 AND close > 0"), tick_sizes)
    close_in_ticks = F.try_divide("close", "effective_tick")
    return (
        evaluate_once(
            trades,
            "effective_tick",
            F.expr(f"coalesce(array_max({applicable_steps_sql}).tick_size, tick_size)"),
        )
        .filter(
            (F.col("effective_tick") > 0)
            & (F.abs(close_in_ticks - F.rint(close_in_ticks)) > tolerance)
        )
        .select(*OPTION_KEY, "close", "effective_tick")
        .distinct()
    )


def find_price_spikes(
    index_data: DataFrame,
    lookback: timedelta = 30 * MINUTE,
    min_candles: int = 10,
    threshold: float = 0.02,
) -> DataFrame:
    """Find index candles whose close deviates by more than ``threshold`` from the trailing ``lookback`` median."""
    candles = index_data.filter("close IS NOT NULL").select(*INDEX_KEY, "close")
    key = [*SERIES_KEY, "period"]
    period_window = Window.partitionBy(*key)
    max_close = F.max(F.array_max("rows.close")).over(period_window)
    min_close = F.min(F.array_min("rows.close")).over(period_window)
    row_sets = collect_period_rows(
        with_overlap(candles, 2 * lookback, before=lookback), key
    )
    # The median lies between the min and max, so a period whose closes all stay within the threshold has no spike.
    volatile_periods = row_sets.withColumn(
        "moves", max_close >= min_close * (1 + threshold)
    ).filter("moves")
    lookback_window = period_window.orderBy(
        to_epoch("timestamp", MICROSECOND)
    ).rangeBetween(-(lookback // MICROSECOND), -1)
    sorted_closes = F.sort_array(
        F.collect_list(F.expr("IF(close > 0, close, NULL)")).over(lookback_window)
    )
    median_sql = "(get(closes, int((size(closes) - 1) div 2)) + get(closes, int(size(closes) div 2))) / 2"
    return (
        unpack(volatile_periods)
        .withColumn("closes", sorted_closes)
        .filter("is_own")
        .selectExpr(
            *INDEX_KEY,
            "close",
            f"{median_sql} AS median_close",
            "bigint(size(closes)) AS history_candles",
        )
        .selectExpr(
            *INDEX_KEY,
            "close",
            "median_close",
            "close / median_close - 1 AS deviation",
            "history_candles",
        )
        .filter(
            (F.col("history_candles") >= min_candles) & (F.abs("deviation") > threshold)
        )
    )


def find_revisions(landed: DataFrame) -> DataFrame:
    """Find option candles delivered with differing OHLCV values, and report their first and last fetched versions."""
    delivery = F.struct("close", "volume", "fetched_at")
    order = F.struct(*FETCH_ORDER)
    candles = landed.groupBy(*OPTION_KEY).agg(
        F.count("*").alias("deliveries"),
        F.count_distinct(F.struct(*OHLCV)).alias("versions"),
        F.min_by(delivery, order).alias("first"),
        F.max_by(delivery, order).alias("last"),
    )
    version_columns = (
        f"{version}.{name} AS {version}_{name}"
        for version in ("first", "last")
        for name in ("close", "volume", "fetched_at")
    )
    return candles.filter("versions > 1").selectExpr(
        *OPTION_KEY, "deliveries", "versions", *version_columns
    )


def reconcile(landed: DataFrame, market_data: DataFrame) -> DataFrame:
    """Compare the latest landed version of each candle with the stored one, and count the results per instrument.

    A candle that landed but is not stored is ``pending`` above the high-water mark and ``missed`` below it, where
    the incremental load will never pick it up.
    """
    latest_landed = materialize(
        last_per_key(
            landed.select(*OPTION_KEY, *FETCH_ORDER, *OHLCV), OPTION_KEY, FETCH_ORDER
        )
    )
    stored_counts = materialize(
        count_distinct_timestamps(market_data, ["instrument_id"])
    )
    # Only the landed time range is compared row by row. Stored candles outside it are just counted.
    landed_ranges = latest_landed.groupBy("instrument_id").agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
    )
    stored_in_range = look_up(market_data, materialize(landed_ranges)).filter(
        "timestamp BETWEEN first AND last"
    )
    ohlcv_struct = F.struct(*OHLCV)
    stored = stored_in_range.dropDuplicates(OPTION_KEY).select(
        *OPTION_KEY, ohlcv_struct.alias("stored")
    )
    comparison_counts = (
        latest_landed.select(*OPTION_KEY, ohlcv_struct.alias("landed"))
        .join(stored_counts, "instrument_id", "left")
        .join(stored, OPTION_KEY, "left")
        .groupBy("instrument_id")
        .agg(
            F.expr("count_if(landed <=> stored) AS same"),
            F.expr(
                "count_if(stored IS NOT NULL AND NOT landed <=> stored) AS different"
            ),
            F.expr("count_if(stored IS NULL AND timestamp < max_timestamp) AS missed"),
            F.expr(
                "count_if(max_timestamp IS NULL OR timestamp > max_timestamp) AS pending"
            ),
        )
    )
    return (
        comparison_counts.join(stored_counts, "instrument_id", "full")
        .fillna(0)
        .selectExpr(
            "instrument_id",
            "candles - same - different AS only_stored",
            "same",
            "different",
            "missed",
            "pending",
        )
    )


def compute_hourly_basis(index_data: DataFrame, ticks: DataFrame) -> DataFrame:
    """Compute the basis between spot closes and the options exchange's index per series and hour, in basis points."""
    join_key = ["price_index", "hour_start"]
    index_prices = (
        get_latest_prices(
            ticks.filter("price > 0"), window_start("ts", MINUTE).alias("minute")
        )
        .groupBy("price_index", window_start("minute", HOUR).alias("hour_start"))
        .agg(
            F.expr(
                "map_from_entries(collect_list((minute(minute), underlying_price))) AS by_minute"
            )
        )
    )
    key_columns = {
        "price_index": price_index_from_symbol("index_name"),
        "hour_start": window_start("timestamp", HOUR),
    }
    candles = (
        index_data.filter("close > 0")
        .select(*INDEX_KEY, "close")
        .withColumns(key_columns)
    )
    # Join hourly sets of candles rather than individual rows.
    return (
        unpack(
            collect_period_rows(candles, [*SERIES_KEY, *join_key]).join(
                index_prices, join_key
            )
        )
        .withColumn(
            "basis", F.expr("10000 * (close / by_minute[minute(timestamp)] - 1)")
        )
        .groupBy(*SERIES_KEY, "hour_start")
        .agg(
            F.count("*").alias("candles"),
            F.count("basis").alias("pairs"),
            F.avg(F.abs("basis")).alias("mean_abs_basis"),
            F.min("basis").alias("min_basis"),
            F.max("basis").alias("max_basis"),
        )
        .filter("pairs > 0")
    )
