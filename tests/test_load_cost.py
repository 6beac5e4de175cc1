"""Loads write few output files and keep per-candle overhead low."""

from collections import Counter
from datetime import datetime
from pathlib import Path

from candlemill.functions.times import EPOCH, MILLISECOND
from candlemill.operators.responses import with_time_bounds
from candlemill.sources.layouts import INDEX_DATA, MARKET_DATA
from tests.support import at, make_df, option_candle, values

MINUTES_PER_DAY = 1440


def count_files_per_underlying(store) -> dict[str, int]:
    files = Path(store.path, MARKET_DATA.name).rglob("*.parquet")
    return Counter(
        file.parents[2].name.removeprefix("p_price_index=") for file in files
    )


def test_small_partition_writes_one_file_regardless_of_day_and_task_count(
    spark, store, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    underlyings = ["abc_usd", "def_usd", "ghi_usd"]
    candles = [
        option_candle(underlying, day * MINUTES_PER_DAY, price_index=underlying)
        for underlying in underlyings
        for day in range(20)
    ]
    candles_df = make_df(spark, "market_data", candles).selectExpr(
        "*", "NULL AS index_name"
    )
    assert store.market_data.append(candles_df).count == 60
    assert count_files_per_underlying(store) == dict.fromkeys(underlyings, 1)


def test_skewed_partition_is_written_by_multiple_tasks(spark, store, configure):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    candles_df = make_df(
        spark,
        "market_data",
        [option_candle("1", minute) for minute in range(3 * MINUTES_PER_DAY)],
    ).repartition(8)
    assert (
        store.market_data.append(candles_df.selectExpr("*", "NULL AS index_name")).count
        == 3 * MINUTES_PER_DAY
    )
    assert count_files_per_underlying(store)["abc_usd"] > 1


def test_time_bounds_ignore_invalid_timestamps(spark):
    nan, out_of_range = float("nan"), 1e300
    tick_arrays = [
        [7.9, 2.5, None],
        [nan, 5.0, 3.0],
        [-out_of_range, 4.0, -6.0, out_of_range],
        [nan, out_of_range],
        [None],
        [],
        None,
    ]
    rows = [(i, None, ticks) for i, ticks in enumerate(tick_arrays)] + [
        (len(tick_arrays), "ragged", [1.0])
    ]
    responses_df = spark.createDataFrame(
        rows, "place int, reason string, ticks array<double>"
    )

    def from_millis(millis: int) -> datetime:
        return EPOCH + millis * MILLISECOND

    bounds = (
        with_time_bounds(responses_df, "ticks")
        .orderBy("place")
        .select("first_time", "last_time")
        .collect()
    )
    assert bounds == [
        (from_millis(2), from_millis(7)),
        (from_millis(3), from_millis(5)),
        (from_millis(-6), from_millis(4)),
        *[(None, None)] * 5,
    ]
