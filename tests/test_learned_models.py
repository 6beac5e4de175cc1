"""Tests for fitted models with no exact expected output, using synthetic ground truth and holdout hours."""

import math
from random import Random

import numpy as np
import pytest

from candlemill.models import anomalies, garch, liquidity, price_range
from candlemill.plans import models
from tests.support import (
    at,
    data_folder,
    make_df,
    index_candle,
    instrument,
    option_candle,
    collect_rows,
    values,
)


def test_garch_recovers_parameters_and_forecasts_from_last_state(spark):
    rng, variance, close, candles = Random(8), 1e-6, 100.0, []
    for hour in range(1000):
        returns = [rng.gauss(0, math.sqrt(variance)) for _ in range(60)]
        for minute, log_return in enumerate(returns):
            close *= math.exp(log_return)
            candles.append(index_candle(hour * 60 + minute, close))
        variance = 0.05e-6 + 0.55 * np.mean(np.square(returns)) + 0.4 * variance
    # Inject feed errors, then add a constant series and one that is too short to fit.
    candles[500]["close"], candles[900]["close"] = 2 * close, None
    edge_cases = [index_candle(m, 1.0, "FLAT") for m in range(900)] + [
        index_candle(m, 1 + m / 100, "SHORT") for m in range(3)
    ]
    fits = {
        row.index_name: row
        for row in garch.fit_garch(
            make_df(spark, "index_data", candles + edge_cases * 2)
        ).collect()
    }

    fit = fits["ABCUSDT"]
    assert (fit.alpha, fit.beta) == pytest.approx((0.55, 0.4), abs=0.06)
    assert fit.forecast_start == at(60_000) and fit.likelihood_gain > 100
    expected_variance = np.mean(
        [1e-6 + 0.95**step * (variance - 1e-6) for step in range(24)]
    )
    assert fit.forecast_volatility == pytest.approx(
        100 * math.sqrt(525_600 * expected_variance), rel=0.06
    )
    assert fits["FLAT"].forecast_volatility == 0
    assert fits["SHORT"].forecast_volatility == fits["SHORT"].long_run_volatility > 0


def test_garch_counts_all_returns_and_distinguishes_crashes_from_feed_errors(spark):
    rng = Random(11)
    random_walk = np.exp(np.cumsum([rng.gauss(0, 0.001) for _ in range(3000)]))
    # Each synthetic scenario scales the close by a factor at the given minutes.
    scenarios = {
        "calm": (1, []),
        "nine": (0.91, range(2950, 3000)),
        "fifteen": (0.85, range(2950, 3000)),
        "doubled": (2, [0, 1440, 2000, 2001, 2950, 2999]),
    }
    candles = [
        index_candle(minute, float(close * (factor if minute in minutes else 1)), name)
        for name, (factor, minutes) in scenarios.items()
        for minute, close in enumerate(random_walk)
    ]
    fits = garch.fit_garch(make_df(spark, "index_data", candles)).collect()
    forecasts = {row.index_name: row.forecast_volatility for row in fits}
    assert {row.return_count for row in fits} == {2999}
    assert forecasts["fifteen"] > forecasts["nine"] > 1.5 * forecasts["calm"]
    assert forecasts["doubled"] == pytest.approx(forecasts["calm"], rel=0.1)


def test_garch_preserves_returns_of_mostly_flat_series(spark):
    rng = Random(12)
    log_returns = {
        "flicker": [
            math.log(1.001) * {0: 1, 5: -1}.get(minute % 10, 0)
            for minute in range(3000)
        ],
        "sparse": [rng.gauss(0, 0.001) * (rng.random() < 0.4) for _ in range(3000)],
    }
    closes = {
        name: np.exp(np.cumsum(returns)).tolist()
        for name, returns in log_returns.items()
    }
    candles = [
        index_candle(minute, close, name)
        for name in closes
        for minute, close in enumerate(closes[name])
    ]
    for fit in garch.fit_garch(make_df(spark, "index_data", candles)).collect():
        realized_volatility = 100 * math.sqrt(
            525_600 * np.mean(np.square(log_returns[fit.index_name]))
        )
        assert fit.forecast_volatility == pytest.approx(realized_volatility, rel=0.05)


def test_detects_feed_errors_that_pass_validation(spark):
    rng, index_rows, option_rows = Random(9), [], []
    for candles, make_candle, sigma in (
        (index_rows, index_candle, 0.001),
        (option_rows, lambda minute: option_candle("1", minute), 0.02),
    ):
        close = 50.0
        for minute in range(2000):
            open_price = close
            close = close * rng.lognormvariate(0, sigma)
            candles.append(
                make_candle(minute)
                | {
                    "open": open_price,
                    "close": close,
                    "high": max(open_price, close),
                    "low": min(open_price, close),
                }
            )
        # Inject errors. The last is at midnight, so its adjacent candles fall on different days.
        for minute, columns in (
            (100, ["high", "close"]),
            (700, ["high"]),
            (1440, ["open", "high", "low", "close"]),
        ):
            candles[minute] |= {
                column: candles[minute][column] * 2 for column in columns
            }
    one_tick_move = [option_candle("2", m, 0.01) for m in range(50)] + [
        option_candle("2", 50, 0.02, open=0.01, low=0.01)
    ]
    instruments_df = make_df(spark, "instruments", [instrument("2", tick_size=0.01)])
    market_df = make_df(
        spark,
        "market_data",
        [*option_rows, *option_rows[:9], *one_tick_move, option_candle("3", 0, None)],
    )
    scored_df = anomalies.score_candles(
        market_df, make_df(spark, "index_data", index_rows), instruments_df
    )

    assert scored_df.count() == 4052
    assert values(scored_df.where("suspect"), "series", "timestamp", "signal") == [
        (series, at(minute), signal)
        for series in ("1", "ABCUSDT")
        for minute, signal in ((100, "body"), (700, "wick"), (1440, "jump"))
    ]
    assert values(scored_df.where("score IS NULL"), "series") == ["3"]


def test_range_forecast_is_null_without_unique_fit(spark):
    candles_df = make_df(
        spark, "index_data", [index_candle(minute, high=1.1) for minute in range(600)]
    )
    forecast_df = price_range.forecast_ranges(candles_df, at(480))
    assert values(forecast_df, "hour_start", "predicted", "training_rows") == [
        (at(480), None, 6),
        (at(540), None, 6),
    ]


def area_under_curve(rows):
    positive_scores, negative_scores = (
        np.array([row["probability"] for row in rows if row["traded_next"] is label])
        for label in (True, False)
    )
    return np.mean((np.sign(positive_scores[:, None] - negative_scores) + 1) / 2)


def test_trading_predictions_meet_auc_threshold_on_holdout(spark):
    rows = collect_rows(models.predict_option_trading(spark, data_folder("sf0.01")))
    assert len(rows) >= 500 and area_under_curve(rows) >= 0.8


def test_predictions_have_no_lookahead_bias(spark):
    rng = Random(10)
    candles = [
        option_candle(
            str(i),
            minute,
            volume=1.0 if rng.random() < i / 60 else rng.choice([0.0, None, -1.0]),
        )
        for i in range(20)
        for minute in rng.sample(range(1800), 90)
    ]
    truncated_candles = [row for row in candles if row["timestamp"] < at(1500)]
    full_df, truncated_df = (
        liquidity.predict_next_hour_trading(
            make_df(spark, "market_data", rows), at(1200)
        )
        for rows in (candles * 2, truncated_candles)
    )
    predictions = {
        (row.instrument_id, row.hour_start): row for row in full_df.collect()
    }
    for row in truncated_df.collect():
        assert row.probability == pytest.approx(
            predictions[row.instrument_id, row.hour_start].probability, abs=1e-6
        )
    traded_by_hour = {
        (row["instrument_id"], row["timestamp"].replace(minute=0)): False
        for row in candles
    }
    traded_by_hour |= {
        (row["instrument_id"], row["timestamp"].replace(minute=0)): True
        for row in candles
        if row["volume"] == 1
    }
    labels = {
        (instrument_id, hour): traded_by_hour.get(
            (instrument_id, hour + (at(60) - at(0))), False
        )
        for instrument_id, hour in traded_by_hour
        if hour >= at(1200)
    }
    assert {key: row.traded_next for key, row in predictions.items()} == labels


def test_probability_defaults_to_half_without_history(spark):
    predictions_df = liquidity.predict_next_hour_trading(
        make_df(spark, "market_data", [option_candle("1", 0)]), at(0)
    )
    assert values(predictions_df, "probability") == [0.5]


def test_liquidity_clusters_are_compact_and_ordered_by_volume(spark):
    tiers = models.cluster_option_liquidity(spark, data_folder("sf0.01")).toPandas()
    features = np.column_stack(
        [np.log(tiers.candles), tiers.traded_share, np.log1p(tiers.volume)]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[tiers.tier == tier].mean(axis=0) for tier in range(1, 5)]
    )
    distances = np.square(features[:, None] - centroids).sum(axis=2)
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])
    assert np.mean(distances.argmin(axis=1) + 1 == tiers.tier) >= 0.98
    assert (
        distances[np.arange(len(tiers)), tiers.tier - 1].sum()
        <= 0.45 * np.square(features).sum()
    )


@pytest.mark.parametrize(
    ("volumes", "expected"),
    [([], []), ([None, 0.0], [1, 1]), ([9.0, -1.0, 9.0], [2, 1, 2])],
)
def test_clustering_handles_fewer_distinct_points_than_tiers(spark, volumes, expected):
    candles = [
        option_candle(str(i), 0, volume=volume) for i, volume in enumerate(volumes)
    ]
    tiers_df = liquidity.cluster_liquidity_tiers(
        make_df(spark, "market_data", candles * 2)
    )
    assert [tier for _, tier in values(tiers_df, "instrument_id", "tier")] == expected
