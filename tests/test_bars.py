import pytest
from candlemill.operators.bars import (
    resample_ticks,
    resample,
    resample_options,
    with_bar_end,
)
from tests.support import at, make_df, index_candle, option_candle, values


@pytest.mark.parametrize("intervals", [["7m"], ["1H"], ["1m", ""], []])
def test_rejects_invalid_intervals(spark, intervals):
    with pytest.raises(ValueError):
        resample(make_df(spark, "index_data", []), intervals)


def test_bars_align_to_calendar_boundaries(spark):
    intervals = ["1M", "1w", "3d"]
    bars_df = with_bar_end(
        resample(
            make_df(spark, "index_data", [index_candle("2024-01-03 10:00")]), intervals
        ),
        intervals,
    )
    assert values(bars_df, "bar_interval", "bar_start", "bar_end") == [
        ("1M", at("2024-01-01"), at("2024-02-01")),
        ("1w", at("2024-01-01"), at("2024-01-08")),
        ("3d", at("2024-01-03"), at("2024-01-06")),
    ]


def test_option_bars_support_any_positive_resolution(spark):
    traded_candles = [option_candle("1", 0, 1.0, 1.0), option_candle("1", 14, 4.0, 2.0)]
    candles_df = make_df(
        spark,
        "market_data",
        [*traded_candles, *traded_candles, option_candle("1", 15, None, -1.0)],
    )
    bars_df = resample_options(candles_df, 15)
    assert values(
        bars_df, "bar_start", "close", "volume", "average_price", "candles"
    ) == [
        (at(0), 4.0, 3.0, 3.0, 2),
        (at(15), None, 0.0, None, 1),
    ]
    with pytest.raises(ValueError):
        resample_options(candles_df, 0)
