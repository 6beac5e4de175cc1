"""Compare volatility, correlation and estimates with brute-force reference implementations."""

import math
import tracemalloc
from random import Random
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlemill.functions.times import DAY, MINUTE, from_epoch
from candlemill.operators import correlation, trading, volatility
from tests.support import assert_same_rows, make_df, index_candle, collect_rows, values


def reference_ewma(candles, decay):
    closes = {
        (row["index_name"], row["exchange"], row["timestamp"]): row["close"] or 0
        for row in candles
    }
    variances, hourly_stats = {}, {}
    for (name, exchange, timestamp), close in sorted(closes.items()):
        prev_close = closes.get((name, exchange, timestamp - MINUTE), 0)
        if close > 0 and prev_close > 0:
            squared_return = math.log(close / prev_close) ** 2
            variance = (
                decay * variances.get((name, exchange), squared_return)
                + (1 - decay) * squared_return
            )
            variances[name, exchange] = variance
            hour_key = (
                name,
                exchange,
                timestamp.replace(minute=0, second=0, microsecond=0),
            )
            hourly_stats[hour_key] = hourly_stats.get(hour_key, [0])[
                0
            ] + 1, 100 * math.sqrt(525_600 * variance)
    return hourly_stats


def test_correlated_peers_are_independent_of_block_size(spark):
    rng = Random(4)
    price_paths = {
        f"S{i}": {
            hour: rng.uniform(1, 2) for hour in range(0, 2200) if hour % 50 < 4 + i
        }
        for i in range(9)
    }
    price_paths |= {
        "TWIN1": price_paths["S0"],
        "TWIN2": price_paths["S0"],
        "FLAT": dict.fromkeys(range(99), 2.0),
        "SHORT": {0: 1.0, 1: 2.0},
    }
    candles = [
        index_candle(hour * 60, close, name)
        for name, path in price_paths.items()
        for hour, close in path.items()
    ]
    single_block_df, multi_block_df = (
        correlation.find_most_correlated_peers(
            make_df(spark, "index_data", candles), block_size=size
        )
        for size in (100, 3)
    )
    assert_same_rows(collect_rows(multi_block_df), collect_rows(single_block_df))
    assert values(
        multi_block_df.filter("index_name = 'TWIN1' AND place < 3"),
        "place",
        "peer_name",
    ) == [(1, "S0"), (2, "TWIN2")]
    assert not {"FLAT", "SHORT"} & {
        name
        for pair in values(multi_block_df, "index_name", "peer_name")
        for name in pair
    }


def test_tile_peak_memory_does_not_grow_with_history_length():
    def measure_peak_bytes(num_periods: int) -> int:
        rows = (
            SimpleNamespace(
                period=period,
                block=0,
                seat=position,
                index_name=position,
                places=hours,
                returns=np.sin(hours),
            )
            for period in range(num_periods)
            for position in range(20)
            for hours in [np.arange(1000)]
        )
        tracemalloc.start()
        assert (
            len(
                correlation._find_top_peers_in_tile(
                    ("spot", 0, 0, 20), rows, top=1, min_hours=4
                )
            )
            == 20
        )
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        return peak

    assert 1.1 * measure_peak_bytes(3) > measure_peak_bytes(60)


def assert_near_rank(estimate, population, quantile):
    sorted_values = sorted(population)
    size = len(population)
    min_rank = math.floor((quantile - 0.001) * size)
    max_rank = math.ceil((quantile + 0.001) * size) + 1
    assert (
        sorted_values[max(min_rank, 1) - 1]
        <= estimate
        <= sorted_values[min(max_rank, size) - 1]
    )


def test_instrument_count_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    # 20,000 options trade each day, 5,000 of them new. Day 8 has no trades.
    trades_df = spark.range(200_000).selectExpr(
        "id div 20000 AS day", "string(id % 20000 + day * 5000) AS instrument_id"
    )
    trades_df = trades_df.withColumns(
        {
            "price_index": F.lit("abc_usd"),
            "timestamp": from_epoch("day", DAY),
            "volume": F.expr("double(day != 8)"),
        }
    )
    columns = ("day", "day_instruments", "week_instruments")
    estimates = values(trading.estimate_traded_instrument_counts(trades_df), *columns)
    assert (
        values(
            trading.estimate_traded_instrument_counts(
                trades_df.union(trades_df).repartition(3)
            ),
            *columns,
        )
        == estimates
    )
    assert [row[1] for row in estimates] == pytest.approx([20_000] * 9, rel=0.05)
    assert [row[2] for row in estimates] == pytest.approx(
        [*range(20_000, 50_001, 5000), 50_000, 50_000], rel=0.05
    )
