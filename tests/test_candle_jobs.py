"""Tests that the candle jobs write the expected data to the store and are idempotent."""

import json
from pathlib import Path

import pytest

from candlemill.jobs import index_candles, lake
from candlemill.operators.bars import resample
from candlemill.sources.dataset import Dataset
from candlemill.sources.layouts import INDEX_DATA, INSTRUMENTS, MARKET_DATA
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    index_candle,
    instrument,
    option_candle,
    kline_response,
    collect_rows,
    values,
    write_dataset,
)


def test_index_load_stops_before_run_time_and_validates_interval(spark, store):
    store.index_data.append(make_df(spark, "index_data", [index_candle(1)]))
    raw_df = make_df(
        spark,
        "raw_klines",
        [
            kline_response(1, range(6)),
            kline_response(2, [3]),
            kline_response(3, [2], bar_interval="7m"),
        ],
    )
    with pytest.raises(ValueError, match="7m"):
        index_candles.load(store, raw_df, at(4), "7m")
    first_report, second_report = (
        index_candles.load(store, raw_df, at(4)) for _ in range(2)
    )
    assert values(first_report.rows, "timestamp") == [at(2), at(3)]
    assert [
        (report.written, report.failed, report.quarantined)
        for report in (first_report, second_report)
    ] == [(2, 1, 1), (0, 0, 0)]


def test_hourly_load_does_not_advance_minute_high_water_mark(spark, store):
    raw_df = make_df(
        spark,
        "raw_klines",
        [
            kline_response(1, range(99)),
            kline_response(2, [0, 60, 120], bar_interval="1h"),
        ],
    )
    written_counts = [
        index_candles.load(store, raw_df, at(999), interval).written
        for interval in ("1h", "1m", "1h")
    ]
    assert (written_counts, store.index_data.read().count()) == ([3, 99, 0], 99)


def test_gap_repair_backfills_candles_and_records_remaining_gaps(spark, store):
    store.index_data.append(
        make_df(spark, "index_data", [index_candle(0), index_candle(9)])
    )
    raw_df = make_df(spark, "raw_klines", [kline_response(1, [0.5, 3, 3.5, 4, 10])])
    assert [index_candles.repair_gaps(store, raw_df).count for _ in range(2)] == [2, 0]
    gaps_df = store.table(index_candles.MISSING_RANGES).read()
    assert values(gaps_df, "gap_start", "gap_end") == [(at(1), at(2)), (at(5), at(8))]


def test_merge_revisions_does_not_rewrite_other_year_partitions(spark, store):
    table = store.index_data
    table.append(
        make_df(
            spark,
            "index_data",
            [index_candle("2023-05-05"), index_candle(0), index_candle(1)],
        )
    )
    original_files = values(table.read(with_file=True).filter("year = 2023"), "file")
    raw_df = make_df(
        spark,
        "raw_klines",
        [
            kline_response(1, ["2023-05-05", 1]),
            kline_response(2, [1, 2], value=None, fetched=5),
        ],
    )
    changes_df = index_candles.merge_revisions(store, raw_df)
    assert values(changes_df, "timestamp", "action", "old_close") == [
        (at(1), "update", 1.0),
        (at(2), "insert", None),
    ]
    assert values(table.read(), "close") == [None, None, 1.0, 1.0]
    assert (
        values(table.read(with_file=True).filter("year = 2023"), "file")
        == original_files
    )
    version = table.version()
    assert index_candles.merge_revisions(store, raw_df).isEmpty()
    assert table.version() == version


def test_compaction_removes_only_duplicates(spark, store, tmp_path):
    unique_candle = option_candle("1", 0, None)
    duplicated_candle = option_candle("1", 0.5)
    next_year_candle = option_candle("2", "2025-01-01")
    data_dir = write_dataset(
        tmp_path / "data",
        market_data=[
            unique_candle,
            duplicated_candle,
            duplicated_candle,
            duplicated_candle,
            next_year_candle,
        ],
    )
    store.adopt(Dataset(spark, data_dir), MARKET_DATA)
    report_columns = ("year", "rows_before", "rows_after", "repeated_candles", "files")
    assert values(lake.compact(store), *report_columns) == [
        (2024, 4, 2, 1, 1),
        (2025, 1, 1, 0, 1),
    ]
    assert values(lake.compact(store), *report_columns) == [
        (2024, 2, 2, 0, 1),
        (2025, 1, 1, 0, 1),
    ]
    assert_same_rows(
        collect_rows(store.market_data.read().select(*unique_candle)),
        [unique_candle, duplicated_candle, next_year_candle],
    )


def test_moving_mispartitioned_rows_rewrites_only_source_partitions(
    spark, store, tmp_path
):
    mispartitioned_candle = option_candle("2", 0)
    candles = [
        option_candle("1", 0),
        mispartitioned_candle,
        mispartitioned_candle,
        option_candle("3", 0, price_index="xyz_usd"),
    ]
    instruments = [
        instrument("1", price_index=None),
        instrument("2", price_index="abcde_usd"),
    ]
    data_dir = write_dataset(
        tmp_path / "data", market_data=candles, instruments=instruments
    )
    table = store.copy_in(
        Dataset(spark, data_dir), INSTRUMENTS, MARKET_DATA
    ).market_data
    original_files = values(
        table.read(with_file=True).filter("instrument_id = '3'"), "file"
    )
    assert [tuple(row) for row in lake.refile(store).collect()] == [
        ("abc_usd", "abcde_usd", 2024, 2, 1, 1)
    ]
    assert values(table.read(), "p_price_index") == [
        "abc_usd",
        "abcde_usd",
        "abcde_usd",
        "xyz_usd",
    ]
    assert (
        values(table.read(with_file=True).filter("instrument_id = '3'"), "file")
        == original_files
    )
    version = table.version()
    assert lake.refile(store).isEmpty()
    assert table.version() == version
