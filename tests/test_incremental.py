"""Incremental run cost scales with new data, and required archived responses are still found."""

from itertools import count
from random import Random

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from candlemill.jobs import index_candles
from candlemill.operators.overlaps import overlapping
from candlemill.plans import sql
from tests.support import (
    at,
    make_df,
    index_candle,
    kline_response,
    response,
    spoil,
    values,
)

MINUTES_PER_DAY = 1440


def currencies_response(response_id: int, *currencies: str, fetched=0) -> dict:
    return response(
        response_id,
        {"result": [{"currency": currency} for currency in currencies]},
        fetched,
    )


def test_single_day_reload_prunes_other_days_and_matches_full_repair(spark, store):
    existing_candles = [
        index_candle(MINUTES_PER_DAY * day + minute)
        for day in range(4)
        for minute in (1, 9)
    ]
    store.index_data.append(make_df(spark, "index_data", existing_candles))
    pages = [
        kline_response(
            day,
            [MINUTES_PER_DAY * day + minute for minute in (1, 3, 3.5)],
            fetched=MINUTES_PER_DAY * day + 9,
        )
        for day in range(4)
    ]
    pages += [
        kline_response(
            7, [MINUTES_PER_DAY - 1, MINUTES_PER_DAY], 2.0, fetched=MINUTES_PER_DAY
        ),
        kline_response(
            8,
            [2, MINUTES_PER_DAY + 3, MINUTES_PER_DAY + 4, 3 * MINUTES_PER_DAY],
            3.0,
            fetched=0,
        ),
    ]
    assert (
        index_candles.load(
            store, make_df(spark, "raw_klines", pages), at(9 * MINUTES_PER_DAY)
        ).written
        == 0
    )

    empty_df = make_df(spark, "raw_klines", [])
    ranges_df = spark.sql(
        f"SELECT 'ABCUSDT' AS index_name, 'spot' AS exchange, TIMESTAMP_NTZ '{at(MINUTES_PER_DAY)}' AS gap_start,"
        f" TIMESTAMP_NTZ '{at(2 * MINUTES_PER_DAY - 1)}' AS gap_end"
    )
    other_partitions = (
        "index_data/*/*/p_day=2024-06-0[134]",
        "archive/raw_klines/*/*/p_last_day=2024-06-0[134]/p_reach=0",
    )
    with spoil(store, *other_partitions):
        backfilled = values(
            index_candles.reload_ranges(store, empty_df, ranges_df).rows,
            "timestamp",
            "close",
        )
    assert backfilled == [
        (at(MINUTES_PER_DAY), 2.0),
        (at(MINUTES_PER_DAY + 3), 3.0),
        (at(MINUTES_PER_DAY + 4), 3.0),
    ]
    missing_ranges = values(
        store.table(index_candles.MISSING_RANGES).read(), "gap_start", "gap_end"
    )
    assert missing_ranges == [
        (at(MINUTES_PER_DAY + start), at(MINUTES_PER_DAY + end))
        for start, end in ((2, 2), (5, 8), (10, MINUTES_PER_DAY - 1))
    ]
    repaired = values(index_candles.repair_gaps(store, empty_df).rows, "timestamp")
    assert repaired == [
        at(minute)
        for minute in (
            2,
            3,
            MINUTES_PER_DAY - 1,
            2 * MINUTES_PER_DAY + 3,
            3 * MINUTES_PER_DAY,
            3 * MINUTES_PER_DAY + 3,
        )
    ]


def test_late_arriving_page_does_not_overwrite_newer_revision(spark, store):
    for page in (
        kline_response(2, [1, 2], 2.0, fetched=MINUTES_PER_DAY),
        kline_response(1, [0, 1], 1.0),
    ):
        changes_df = index_candles.merge_revisions(
            store, make_df(spark, "raw_klines", [page])
        )
    assert values(changes_df, "timestamp", "action") == [(at(0), "insert")]
    assert values(store.index_data.read(), "close") == [1.0, 2.0, 2.0]


def test_overlap_join_matches_brute_force(spark):
    rng = Random(31)

    def make_intervals(num_intervals: int, lengths: list[int]) -> list[tuple]:
        starts = [
            (rng.choice(["a", "a", "b", None]), rng.randrange(3000))
            for _ in range(num_intervals)
        ]
        return [(key, start, start + rng.choice(lengths)) for key, start in starts]

    rows = make_intervals(600, [0, 0, 5, 60])
    ranges = make_intervals(60, [0, 1, 9, 200])
    matched_df = overlapping(
        spark.createDataFrame(rows, "key string, low int, high int"),
        spark.createDataFrame(ranges, "key string, range_start int, range_end int"),
        ["key"],
        "low",
        "high",
    )
    expected = [
        (k, low, high)
        for k, low, high in rows
        if k
        and any(k == key and low <= end and high >= start for key, start, end in ranges)
    ]
    assert values(matched_df, "key", "low", "high") == sorted(expected)
