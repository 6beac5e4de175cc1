"""Check value at risk against a full revaluation of every option under every scenario."""

import math
from datetime import timedelta
from random import Random
from statistics import NormalDist, fmean

import pytest

from candlemill.plans import models
from candlemill.plans.trial import RUN_TIME
from tests.support import index_candle, instrument, volatility_point, collect_rows, tick


def black_scholes_price(
    option_type: str, spot: float, strike: float, hours: float
) -> float:
    sign = 1 if option_type == "call" else -1
    if hours <= 0:
        return max(sign * (spot - strike), 0)
    total_volatility = 0.6 * math.sqrt(hours / 8760)
    d1 = math.log(spot / strike) / total_volatility + total_volatility / 2
    return sign * (
        spot * NormalDist().cdf(sign * d1)
        - strike * NormalDist().cdf(sign * (d1 - total_volatility))
    )


def test_value_at_risk_matches_full_revaluation_with_gaps_ties_and_outliers(ask):
    rng, close, closes = Random(41), 100.0, {}
    for hour in range(12_000):
        close *= rng.lognormvariate(0, 0.01) * (
            rng.choice([0.5, 2]) if hour % 1000 == 7 else 1
        )
        if hour % 97:
            closes[hour] = close
    candles = [index_candle(60 * hour + 50, close) for hour, close in closes.items()]
    # None of these is the hourly close: an earlier candle, a later zero price, and ties broken by exchange and name.
    ignored_candles = [
        (49, 5.0),
        (51, 0.0),
        (50, 5.0, "ABCUSDT", "venue"),
        (50, 5.0, "abcusdt"),
    ]
    candles += [
        index_candle(60 * hour + minute, *args)
        for hour in range(1, 90)
        for minute, *args in ignored_candles
    ]
    option_specs = [
        (option_type, strike, hours)
        for option_type in ("call", "put")
        for strike in (98.0, 102.0)
        for hours in (0.5, 1, 2, 900)
    ]
    options = [
        instrument(
            str(i),
            expires=RUN_TIME + timedelta(hours=hours),
            option_type=option_type,
            strike=strike,
        )
        for i, (option_type, strike, hours) in enumerate(option_specs)
    ]
    options.append(instrument("99", expires="2026-01-01", price_index="xyz_usd"))
    market_tables = {
        "index_prices": [tick(1, 0), tick(2, 0, price_index="xyz_usd")],
        "volatility_history": [volatility_point(1, 0, 60)],
    }
    rows = collect_rows(
        ask(
            models.option_value_at_risk,
            instruments=options,
            index_data=candles + candles[:500],
            **market_tables,
        )
    )

    gross_returns = [
        close / closes[hour - 1] for hour, close in closes.items() if hour - 1 in closes
    ]
    assert len(rows) == len(option_specs)
    for row in rows:
        option_type, strike, hours = option_specs[int(row["instrument_id"])]
        base_price = black_scholes_price(option_type, 100, strike, hours)
        tail_losses = sorted(
            base_price
            - black_scholes_price(option_type, 100 * gross_return, strike, hours - 1)
            for gross_return in gross_returns
        )[-math.ceil(len(gross_returns) / 20) :]
        assert (row["underlying_price"], row["scenarios"]) == (100, len(gross_returns))
        assert row["value_at_risk"] == pytest.approx(tail_losses[0], abs=1e-6)
        assert row["expected_shortfall"] == pytest.approx(fmean(tail_losses), abs=4e-4)
