"""Edge-case tests for market queries, with hand-computed expected results."""

import math

import pytest

from candlemill.plans import markets, models
from tests.support import (
    at,
    index_candle,
    instrument,
    option_candle,
    volatility_point,
    tick,
    values,
)

MINUTES_PER_DAY = 1440


def test_snapshot_uses_price_as_of_candle_and_latest_overall_volatility(ask):
    result_df = ask(
        markets.option_snapshot,
        instruments=[
            instrument("1", expires=100),
            instrument("2", expires=-30, base_currency="abc"),
            instrument("3"),
        ],
        market_data=[
            option_candle("1", 5),
            *[option_candle("1", 10, None)] * 2,
            option_candle("2", 0, 3.0),
        ],
        index_prices=[
            tick(2, 10, 7.0),
            tick(1, 10, 6.0),
            tick(3, 10, None),
            tick(4, 10.1, 9.0),
        ],
        volatility_history=[
            volatility_point(2, 900, 50.0),
            volatility_point(1, 900, 40.0),
            volatility_point(3, 999, None),
        ],
    )
    assert values(
        result_df,
        "instrument_id",
        "close",
        "underlying_price",
        "implied_volatility",
        "maturity",
    ) == [
        ("1", None, 7.0, 0.5, 1.5),
        ("2", 3.0, None, None, -0.5),
    ]


def test_snapshot_history_uses_only_data_strictly_before_midnight(ask):
    result_df = ask(
        markets.option_snapshot_history,
        instruments=[
            instrument("1", expires=4 * MINUTES_PER_DAY),
            instrument("2", expires=None),
        ],
        market_data=[
            option_candle("1", 0, 2.0),
            option_candle("1", MINUTES_PER_DAY, None),
            option_candle("2", 0),
        ],
        index_prices=[tick(1, MINUTES_PER_DAY, 5.0)],
        volatility_history=[volatility_point(1, 2 * MINUTES_PER_DAY, 80.0)],
    )
    assert values(
        result_df,
        "as_of",
        "timestamp",
        "close",
        "underlying_price",
        "volatility",
        "maturity",
    ) == [
        (at(MINUTES_PER_DAY), at(0), 2.0, None, None, 72.0),
        (at(2 * MINUTES_PER_DAY), at(MINUTES_PER_DAY), None, 5.0, None, 48.0),
        (at(3 * MINUTES_PER_DAY), at(MINUTES_PER_DAY), None, 5.0, 0.8, 24.0),
    ]


def test_price_lookup_uses_live_price_for_requests_within_last_hour(ask):
    timestamps = [
        None,
        11,
        11.01,
        31,
        "2025-01-01 11:00",
        "2025-01-01 11:00:01",
        "2025-06-01",
    ]
    requests = [
        {"request_id": n, "price_index": "abc_usd", "ts": at(ts)}
        for n, ts in enumerate(timestamps)
    ]
    result_df = ask(
        markets.index_price_lookup,
        price_requests=[
            *requests,
            {"request_id": 7, "price_index": "ABC_USD", "ts": at(11)},
        ],
        index_data=[
            index_candle(10, 9.0, exchange="zulu"),
            index_candle(10, 1.0, high=5.0),
            index_candle(30, 3.0, low=None),
            index_candle(30, 4.0, exchange="zulu"),
        ],
        index_prices=[
            tick(1, "2025-01-01 12:00", 7.0),
            tick(2, "2025-01-01 12:00:01", 8.0),
        ],
    )
    expected_live = "live", 7.0, at("2025-01-01 12:00")
    assert values(result_df, "request_id", "source", "price", "price_time") == [
        (0, None, None, None),
        (1, "candle", 2.0, at(10)),
        (2, "candle", None, at(30)),
        (3, "candle", None, at(30)),
        (4, "candle", None, None),
        (5, *expected_live),
        (6, *expected_live),
        (7, "candle", None, None),
    ]


def test_settlement_uses_positive_prices_and_trades_up_to_expiry(ask):
    option_types = ["call", "put", None]
    result_df = ask(
        markets.expiry_settlement,
        instruments=[
            *(
                instrument(str(n), expires=10, option_type=option_type)
                for n, option_type in enumerate(option_types)
            ),
            instrument("3", expires="2025-01-01 12:00", price_index=None),
            instrument("4", expires="2025-01-01 12:01"),
        ],
        index_prices=[tick(1, -9000, 130.0), tick(2, 10, 0.0), tick(3, 11, 500.0)],
        market_data=[
            option_candle("0", 10, 2.0),
            option_candle("0", 11),
            option_candle("1", 5, volume=0.0),
        ],
    )
    assert values(
        result_df, "instrument_id", "settlement_price", "payoff", "last_trade_close"
    ) == [
        ("0", 130.0, 30.0, 2.0),
        ("1", 130.0, 0.0, None),
        ("2", 130.0, None, None),
        ("3", None, None, None),
    ]


def test_asof_join_uses_price_of_resolved_underlying(ask):
    result_df = ask(
        markets.option_underlying_asof,
        instruments=[instrument("1", price_index="abcde_usd")],
        market_data=[
            *(option_candle("1", minute) for minute in (0, 1, 1, 900)),
            option_candle("9", 1),
        ],
        index_prices=[
            tick(1, 1, 50.0, price_index="abcde_usd"),
            tick(2, 2, 0.0, price_index="abcde_usd"),
            tick(3, 0),
        ],
    )
    assert values(
        result_df,
        "instrument_id",
        "timestamp",
        "price_index",
        "underlying_price",
        "moneyness",
    ) == [
        ("1", at(0), "abcde_usd", None, None),
        ("1", at(1), "abcde_usd", 50.0, 2.0),
        ("1", at(900), "abcde_usd", 0.0, None),
        ("9", at(1), "abc_usd", 100.0, None),
    ]


def test_option_chain_breaks_ties_by_lexicographic_id_and_does_not_forward_fill(ask):
    candles = [
        ("9", 5, 2.0, 1.0),
        ("10", 5, 3.0, 2.0),
        ("10", 6, None, -1.0),
        ("7", MINUTES_PER_DAY, 4.0, 0.0),
    ]
    result_df = ask(
        markets.option_chain_daily,
        instruments=[
            instrument("9"),
            instrument("10"),
            instrument("7", option_type="put"),
        ],
        market_data=[option_candle(*args) for args in candles * 2],
    )
    assert values(
        result_df,
        "day",
        "call_close",
        "call_time",
        "call_volume",
        "put_close",
        "put_volume",
    ) == [
        (at(0).date(), 2.0, at(5), 3.0, None, 0.0),
        (at(MINUTES_PER_DAY).date(), None, None, 0.0, 4.0, 0.0),
    ]


def test_rolling_weekly_volume_spans_seven_calendar_days(ask):
    trades = [
        ("1", 0, 4.0),
        ("2", 1, 2.0),
        ("2", 6 * MINUTES_PER_DAY, 1.0),
        ("1", 7 * MINUTES_PER_DAY, 8.0),
        ("1", 8 * MINUTES_PER_DAY, 0.0),
    ]
    result_df = ask(
        markets.daily_option_volume,
        instruments=[instrument("1"), instrument("2", option_type="put")],
        market_data=[
            option_candle(instrument_id, minute, volume=volume)
            for instrument_id, minute, volume in trades * 2
        ],
    )
    assert values(result_df, "day", "put_call_ratio", "instruments", "week_volume") == [
        (at(0).date(), 0.5, 2, 6.0),
        (at(6 * MINUTES_PER_DAY).date(), None, 1, 7.0),
        (at(7 * MINUTES_PER_DAY).date(), 0.0, 1, 9.0),
    ]


def test_most_traded_options_report_share_of_total_volume_and_unique_ranks(ask):
    volumes = {"5": 5.0, "6": 1.0, "7": 1.0, "8": 1.0, "9": 1.0, "10": 1.0}
    result_df = ask(
        markets.most_traded_options,
        instruments=map(instrument, volumes),
        market_data=[
            option_candle(instrument_id, 0, volume=volume)
            for instrument_id, volume in volumes.items()
        ]
        * 2,
    )
    assert values(result_df, "place", "instrument_id", "volume_share") == [
        (1, "5", 0.5),
        (2, "10", 0.1),
        (3, "6", 0.1),
        (4, "7", 0.1),
        (5, "8", 0.1),
    ]


def test_realized_volatility_requires_30_returns_not_spanning_gaps(ask):
    def make_alternating_candles(index_name, minutes):
        return [
            index_candle(minute, math.exp(0.01 * (minute % 2)), index_name)
            for minute in minutes
        ]

    result_df = ask(
        markets.realized_volatility,
        index_data=make_alternating_candles("ABCUSDT", range(-1, 30)) * 2
        + make_alternating_candles("XYZUSDT", [*range(15), *range(16, 32)]),
        volatility_history=[
            volatility_point(1, 60, 55.0),
            volatility_point(2, MINUTES_PER_DAY, 99.0),
        ],
    )
    assert values(
        result_df, "index_name", "day", "return_count", "realized", "published"
    ) == [("ABCUSDT", at(0).date(), 30, pytest.approx(math.sqrt(525_600)), 55.0)]


def test_implied_forward_pairs_calls_and_puts_by_timestamp(ask):
    put = instrument("2", expires=4, option_type="put", instrument_type="reversed")
    calls = [
        ("9", 0, 9.0),
        ("9", 1, 30.0),
        ("10", 1, 99.0),
        ("9", 2, 34.0),
        ("9", 3.5, 1.0),
        ("9", 4, 1.0),
    ]
    result_df = ask(
        models.implied_forward_curve,
        instruments=[instrument("9", expires=4), instrument("10", expires=4), put],
        market_data=[
            *(option_candle(*args) for args in calls),
            *(option_candle("2", m, 0.25) for m in range(5)),
        ]
        * 2,
        index_prices=[tick(1, 1, 80.0), tick(2, 2, 0.0)],
    )
    assert values(result_df, "hour_start", "pairs", "forward_price", "spot_ratio") == [
        (at(0), 2, 112.0, pytest.approx(1.4))
    ]
