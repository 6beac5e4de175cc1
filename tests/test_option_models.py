"""Tests for pricing, implied volatility, smiles and surfaces on synthetic markets with known volatility."""

import math
from collections import defaultdict
from itertools import pairwise, product
from random import Random
from statistics import NormalDist

import numpy as np
import pytest

from candlemill.models import hedging, implied, surface
from candlemill.operators.snapshots import compute_greeks
from tests.support import (
    at,
    make_df,
    instrument,
    option_candle,
    volatility_point,
    tick,
    values,
)

MINUTES_PER_YEAR = 525_600
SPOT = 100.0


def black_scholes_price(option_type, strike, years, volatility, spot=SPOT):
    total_volatility = volatility * math.sqrt(years)
    d1 = math.log(spot / strike) / total_volatility + total_volatility / 2
    call_price = spot * NormalDist().cdf(d1) - strike * NormalDist().cdf(
        d1 - total_volatility
    )
    return call_price if option_type == "call" else call_price - spot + strike


def make_market_dfs(spark, candles, instruments, ticks):
    return (
        make_df(spark, "market_data", candles),
        make_df(spark, "instruments", instruments),
        make_df(spark, "index_prices", ticks),
    )


def make_option_chain(strikes, expiries):
    grid = enumerate(product(["call", "put"], strikes, expiries))
    return [
        instrument(
            str(n), expires=minutes, option_type=option_type, strike=float(strike)
        )
        for n, (option_type, strike, minutes) in grid
    ]


def years_to_expiry(option):
    return (
        (option["expiration_timestamp"] - at(0)).total_seconds() / 60 / MINUTES_PER_YEAR
    )


def make_trade(option, volatility):
    premium = black_scholes_price(
        option["option_type"], option["strike"], years_to_expiry(option), volatility
    )
    return option_candle(option["instrument_id"], 0, premium)


def test_greeks_match_finite_differences(spark):
    valid_options = make_option_chain([1, 90, 100, 130, 1e6], [600, 200_000])
    invalid_options = [
        instrument("a", strike=0.0),
        instrument("b", expires=0),
        instrument("c", option_type=None),
        instrument("d", price_index=None),
    ]
    ticks_df = make_df(
        spark,
        "index_prices",
        [tick(1, -9, 5.0), tick(2, -9, SPOT), tick(3, -1, 0.0), tick(4, 1, 7.0)],
    )
    points = [
        {"point_id": n, "base_currency": "ABC", "ts": at(n - 1), "volatility": v}
        for n, v in enumerate([80.0, None, 5.0])
    ]
    greeks_df = compute_greeks(
        make_df(spark, "instruments", valid_options + invalid_options),
        ticks_df,
        make_df(spark, "volatility_history", points),
        at(0),
    )
    rows_by_id = {row.instrument_id: row for row in greeks_df.collect()}
    assert len(rows_by_id) == len(valid_options)
    for option in valid_options:
        row, bump = rows_by_id[option["instrument_id"]], 1e-3
        pricing_args = option["option_type"], option["strike"], years_to_expiry(option)
        price_down, base_price, price_up = (
            black_scholes_price(*pricing_args, 0.8, SPOT + shift)
            for shift in (-bump, 0, bump)
        )
        assert row.model_price == pytest.approx(base_price, abs=1e-8)
        assert row.delta == pytest.approx((price_up - price_down) / 2 / bump, abs=1e-6)
        assert row.gamma == pytest.approx(
            (price_up - 2 * base_price + price_down) / bump**2,
            abs=1e-6 * max(1, option["strike"] / 1000),
        )
        assert row.vega == pytest.approx(
            (
                black_scholes_price(*pricing_args, 0.8 + bump)
                - black_scholes_price(*pricing_args, 0.8 - bump)
            )
            / 2
            / bump,
            abs=1e-4,
        )


def test_smile_matches_quadratic_least_squares_fit(spark):
    rng, candles, points = Random(6), [], []
    full_chain = make_option_chain(range(70, 140, 10), [100_000])
    two_strike_chain = [
        option | {"instrument_id": f"x{n}"}
        for n, option in enumerate(make_option_chain([100, 101] * 3, [50_000]))
    ]
    for option in full_chain + two_strike_chain:
        x = math.log(option["strike"] / SPOT)
        volatility = 0.7 - 0.2 * x + x * x + rng.gauss(0, 0.02)
        candles.append(make_trade(option, volatility))
        if option in full_chain and (
            x >= 0 if option["option_type"] == "call" else x <= 0
        ):
            points.append((x, volatility))
    [smile] = implied.fit_smiles(
        implied.get_last_hourly_trades(
            *make_market_dfs(
                spark, candles * 2, full_chain + two_strike_chain, [tick(1, 0)]
            )
        )
    ).collect()
    coefficients, [residual], *_ = np.polyfit(*zip(*points), 2, full=True)
    assert (smile.points, smile.strikes) == (8, 7)
    assert [smile.curvature, smile.slope, smile.level] == pytest.approx(
        list(coefficients), abs=1e-6
    )
    assert smile.rmse == pytest.approx(math.sqrt(residual / 8), abs=1e-6)


def true_volatility(option):
    k = math.log(option["strike"] / SPOT)
    theta = 0.6**2 * years_to_expiry(option)
    phi = 0.8 / theta**0.4 / (1 + theta) ** 0.6
    return 0.6 * math.sqrt(
        (1 - 0.3 * phi * k + math.sqrt((phi * k - 0.3) ** 2 + 1 - 0.09)) / 2
    )


def test_surface_prices_untraded_options(spark):
    options = make_option_chain(range(80, 125, 5), [20_000, 60_000, 150_000])
    holdout_ids = {
        option["instrument_id"]
        for option in options
        if option["strike"] % 10 or option["expiration_timestamp"] == at(60_000)
    }
    candles = [
        make_trade(option, true_volatility(option))
        for option in options
        if option["instrument_id"] not in holdout_ids
    ]
    # Inject one outlier price and add options that cannot be valued.
    candles[7]["close"] *= 2
    invalid_options = [
        instrument("a", strike=None),
        instrument("b", expires=None),
        instrument("c", price_index="no_ticks"),
    ]
    rows = surface.value_options(
        *make_market_dfs(spark, candles, options + invalid_options, [tick(1, 0)])
    ).collect()
    rows_by_id = {row.instrument_id: row for row in rows}
    assert len(rows) == len(options)
    assert {row.instrument_id for row in rows if not row.traded} == holdout_ids
    for option in options:
        assert rows_by_id[option["instrument_id"]].volatility == pytest.approx(
            true_volatility(option), abs=0.02
        )


def test_surface_is_arbitrage_free_even_when_quotes_are_not(spark):
    rng = Random(7)
    options = make_option_chain(range(60, 145, 5), [3000, 20_000, 21_000, 90_000])
    candles = [
        make_trade(option, rng.uniform(0.02, 0.1) / years_to_expiry(option) ** 0.7)
        for option in options
    ]
    by_expiry = defaultdict(list)
    by_strike = defaultdict(list)
    calls_df = surface.value_options(
        *make_market_dfs(spark, candles, options, [tick(1, 0)])
    ).filter("option_type = 'call'")
    for row in calls_df.orderBy("years", "strike").collect():
        by_expiry[row.years].append(row.model_price)
        by_strike[row.strike].append(row.model_price)
    assert len(by_expiry) == 4
    assert all(
        later >= earlier - 1e-9
        for prices in by_strike.values()
        for earlier, later in pairwise(prices)
    )
    assert all(
        max(np.diff(prices)) <= 1e-9 and min(np.diff(prices, 2)) >= -1e-9
        for prices in by_expiry.values()
    )


def test_days_without_quotes_forward_fill_surface_or_report_reason(spark):
    options = [
        option | {"creation_timestamp": None}
        for option in make_option_chain([90, 100, 110], [60_000])
    ]
    ticks = [tick(day, 1440 * day) for day in (-1, 0, 3)]
    valuations_df = surface.value_options(
        *make_market_dfs(
            spark, [make_trade(option, 0.6) for option in options], options, ticks
        )
    )
    assert values(
        valuations_df.selectExpr("*", "model_price > 0 AS valued"),
        "surface_age",
        "valued",
        "reason",
    ) == [
        row
        for row in [(None, None, "no_quotes_yet"), (0, True, None), (3, True, None)]
        for _ in options
    ]
    assert values(
        valuations_df.filter("surface_age = 3"), "volatility"
    ) == pytest.approx([0.6] * len(options), abs=0.01)


def test_surface_rmse_includes_all_quotes_in_same_cell(spark):
    options = [instrument(str(n), expires=60_000) for n in range(3)]
    candles = [
        make_trade(option, volatility)
        for option, volatility in zip(options, (0.5, 0.6, 0.7))
    ]
    valuations_df = surface.value_options(
        *make_market_dfs(spark, candles, options, [tick(1, 0)])
    )
    assert (
        values(valuations_df, "quotes", "rmse")
        == [(3, pytest.approx(math.sqrt(0.02 / 3), abs=1e-4))] * 3
    )


def test_hedges_rebalance_hourly_using_point_in_time_data(spark):
    options = [
        instrument("1", expires=180),
        instrument("2", expires=9000, option_type="put", instrument_type="reversed"),
        instrument("3", expires=30),
    ]
    candles = [
        option_candle(instrument_id, minute, minute / 1000)
        for instrument_id in "123"
        for minute in (10, 30, 40)
    ]
    ticks = [
        tick(1, 0),
        tick(2, 60, 100.5),
        tick(3, 60, 0.0),
        tick(4, 121, 101.0),
        tick(5, 211, 7.0),
    ]
    points = [
        volatility_point(1, 30, 80.0),
        volatility_point(3, 90, 60.0),
        volatility_point(2, 90, 9.0),
    ]
    volatility_df = make_df(spark, "volatility_history", points)
    market_state = {
        30: (100, 0.8),
        60: (100.5, 0.8),
        120: (100.5, 0.6),
        180: (101, 0.6),
        210: (101, 0.6),
    }

    def price_option(option_type, expiry, minute, shift=0.0):
        return black_scholes_price(
            option_type,
            100,
            (expiry - minute) / MINUTES_PER_YEAR,
            market_state[minute][1],
            market_state[minute][0] + shift,
        )

    def compute_hedge_gain(option_type, expiry, minutes):
        deltas = {
            m: (
                price_option(option_type, expiry, m, 1e-4)
                - price_option(option_type, expiry, m, -1e-4)
            )
            / 2e-4
            for m in minutes[:-1]
        }
        return sum(
            -deltas[start] * (market_state[end][0] - market_state[start][0])
            for start, end in pairwise(minutes)
        )

    call, put = sorted(
        hedging.backtest(
            *make_market_dfs(spark, candles * 2, options, ticks), volatility_df, at(210)
        ).collect()
    )
    assert (call[:3], put[:3]) == (("1", at(30), at(180)), ("2", at(30), at(210)))
    assert call[3:7] == pytest.approx(
        (0.03, 3, compute_hedge_gain("call", 180, [30, 60, 120, 180]), 1.0), abs=1e-6
    )
    assert put[3:7] == pytest.approx(
        (
            3.0,
            4,
            compute_hedge_gain("put", 9000, list(market_state)),
            price_option("put", 9000, 210),
        ),
        abs=1e-6,
    )
    assert put.profit == pytest.approx(put.exit_value - put.premium + put.hedge_gain)
