"""Edge-case tests for coverage and data quality queries, with hand-computed expected results."""

from functools import partial

from candlemill.plans import coverage, loads, streams
from tests.support import at, index_candle, instrument, option_candle, tick, values

MINUTES_PER_DAY = 1440


def test_outage_requires_gap_in_all_series_and_can_span_midnight(ask):
    observations = [("A", -3), ("A", -2), ("B", -2), ("B", 2.5), ("C", 2), ("D", 2)]
    result_df = ask(
        coverage.exchange_outages,
        index_data=[index_candle(minute, None, name) for name, minute in observations],
    )
    assert values(result_df, *result_df.columns) == [
        ("spot", at(-1), at(1), 3, 2, 3, 1)
    ]


def test_forward_fills_close_for_gaps_up_to_one_hour(ask):
    candles = [(0, 1.0), (0.5, 2.0), (30, None), (61, 3.0), (123, 4.0)]
    result_df = ask(
        coverage.fill_index_grid, index_data=[index_candle(*args) for args in candles]
    )
    assert values(result_df, "minute_start", "close", "filled", "age_minutes") == [
        (at(0), 2.0, False, 0),
        *((at(minute), 2.0, True, minute) for minute in range(1, 61)),
        (at(61), 3.0, False, 0),
        (at(123), 4.0, False, 0),
    ]


def test_daily_coverage_includes_empty_days_and_gaps_at_day_boundaries(ask):
    result_df = ask(
        coverage.index_daily_coverage,
        index_data=map(index_candle, [100, 100, 100.5, 400, 3 * MINUTES_PER_DAY - 1]),
    )
    assert values(
        result_df,
        "day",
        "present_minutes",
        "missing_minutes",
        "longest_gap",
        "repeated_rows",
    ) == [
        (at(0).date(), 2, 1438, 1039, 1),
        (at(MINUTES_PER_DAY).date(), 0, 1440, 1440, 0),
        (at(2 * MINUTES_PER_DAY).date(), 1, 1439, 1439, 0),
    ]


def test_is_complete_flag_requires_candle_at_expiry(ask):
    result_df = ask(
        coverage.option_load_coverage,
        instruments=[
            instrument(instrument_id, expires=9, is_complete=True)
            for instrument_id in "123"
        ],
        market_data=[
            *(option_candle("1", m) for m in (0, 0.5, 2, 9)),
            option_candle("2", 8.9),
            option_candle("9", 0),
        ],
    )
    assert values(
        result_df,
        "instrument_id",
        "minutes",
        "gaps",
        "longest_gap",
        "reaches_expiry",
        "flag_wrong",
    ) == [
        ("1", 3, 2, 6, True, False),
        ("2", 1, 0, 0, False, True),
        ("3", 0, 0, 0, False, True),
    ]


def test_candle_quality_rules_at_boundary_values(ask):
    result_df = ask(
        coverage.candle_quality_audit,
        instruments=[instrument("1", created=1.5, expires=9)],
        market_data=[
            *(option_candle("1", minute, volume=0.0) for minute in (0, 1, 1, 9, 9.5)),
            option_candle("1", 2, volume=None, high=None),
            option_candle("7", 3),
        ],
        index_data=[*[index_candle(4, low=0.0)] * 2, index_candle(5, low=1.5)],
    )
    assert values(result_df, "timestamp", "rules", "copies") == [
        (at(0), ["outside_life"], 1),
        (at(2), ["bad_volume", "null_price"], 1),
        (at(3), ["unknown_instrument"], 1),
        (at(4), ["nonpositive_price"], 2),
        (at(5), ["bad_range"], 1),
        (at(9.5), ["off_grid", "outside_life"], 1),
    ]


def test_spike_detection_requires_ten_positive_closes_in_preceding_30_minutes(ask):
    history = [index_candle(minute, 99.5 + minute % 2) for minute in range(10)]
    result_df = ask(
        coverage.index_price_spikes,
        index_data=[*history * 2, index_candle(30, 0.0), index_candle(31, 500.0)],
    )
    assert values(
        result_df, "timestamp", "median_close", "deviation", "history_candles"
    ) == [(at(30), 100.0, -1.0, 10)]


def test_basis_joins_candle_to_last_tick_in_same_minute(ask):
    result_df = ask(
        coverage.cross_venue_basis,
        index_data=[
            index_candle(*args)
            for args in [(0, 125.0), (1, 1.0), (2, 50.0), (3, 0.0), (60, 1.0)] * 2
        ],
        index_prices=[
            tick(1, 0.1, 7.0),
            tick(2, 0.9),
            tick(3, 0.95, 0.0),
            tick(4, 2),
            tick(5, 3),
        ],
    )
    assert values(
        result_df,
        "hour_start",
        "candles",
        "pairs",
        "mean_abs_basis",
        "min_basis",
        "max_basis",
    ) == [(at(0), 3, 2, 3750.0, -5000.0, 2500.0)]


def test_tick_size_step_applies_strictly_above_price_threshold(ask):
    steps = [
        {"above_price": threshold, "tick_size": size}
        for threshold, size in [(11.0, 5.0), (11.0, 2.0), (0.0, None)]
    ]
    result_df = ask(
        coverage.tick_size_violations,
        instruments=[
            instrument("1", tick_size=1.0, tick_size_steps=steps),
            instrument("2", tick_size=0.0),
        ],
        market_data=[
            *(
                option_candle("1", minute, close)
                for minute, close in enumerate([3.0005, 3.5, 11.0, 12.0, 15.0])
            ),
            option_candle("1", 9, 3.5, volume=0.0),
            option_candle("2", 0, 3.5),
        ],
    )
    assert values(result_df, "close", "effective_tick") == [(3.5, 1.0), (12.0, 5.0)]


def test_point_in_time_coverage_ignores_later_candles_even_in_same_minute(ask):
    candles = [
        index_candle(f"2024-01-01 {time}")
        for time in ("00:00", "00:59", "01:00", "01:02:30")
    ]
    timestamps = [
        "2023-01-01 00:04",
        "2024-01-01 00:00",
        "2024-01-01 01:02:10",
        "2024-01-01 01:02:30",
        "2025-01-01",
        None,
    ]
    requests = [
        {"request_id": n, "price_index": "abc_usd", "ts": at(ts)}
        for n, ts in enumerate(timestamps)
    ]
    result_df = ask(
        coverage.index_coverage_lookup, price_requests=requests, index_data=candles * 2
    )
    assert values(result_df, "request_id", "lag_minutes", "missing_points", "gaps") == [
        (0, None, 5, 1),
        (1, 0, 0, 0),
        (2, 2, 60, 2),
        (3, 0, 59, 2),
        (4, 366 * MINUTES_PER_DAY - 63, 1, 1),
    ]
    single_year_query = partial(
        coverage.index_coverage_lookup, index_name="ABCUSDT", year=2024
    )
    result_df = ask(
        single_year_query, index_data=[*candles, index_candle(0, index_name="XYZUSDT")]
    )
    assert values(result_df, "index_name", "year", "missing_points", "gaps") == [
        ("ABCUSDT", 2024, 366 * MINUTES_PER_DAY - 4, 3)
    ]


def test_latest_candle_preserves_nulls_and_last_trade_skips_them(ask):
    candles = [
        ("1", 0, 1.0, 1.0),
        ("1", 100, 2.0, 3.0),
        ("1", 200, 5.0, 0.0),
        ("1", 300, None, 4.0),
    ]
    candles.append(("2", 0, 6.0, None))
    result_df = ask(
        streams.stream_latest_candles,
        market_data=[option_candle(*args) for args in candles * 2],
    )
    assert values(result_df, *result_df.columns) == [
        ("1", at(0), at(300), None, 4.0, at(100), 2.0),
        ("2", at(0), at(0), 6.0, None, None, None),
    ]


def test_lake_deduplicates_candles_and_partitions_by_resolved_underlying(ask):
    result_df = ask(
        loads.build_market_lake,
        instruments=[
            instrument("1", price_index="abcde_usd"),
            instrument("2", price_index=None),
        ],
        market_data=[
            option_candle("1", 0),
            option_candle("2", 0, volume=2.0),
            option_candle("9", 0, volume=None),
        ]
        * 2,
        index_data=[
            index_candle("2023-12-31 23:59"),
            index_candle(0, index_name="ABCEUR"),
        ]
        * 2,
    )
    assert values(
        result_df,
        "p_instrument_type",
        "p_price_index",
        "p_year",
        "candles",
        "instruments",
        "volume",
    ) == [
        ("index", "abc_usd", 2023, 1, 0, None),
        ("index", "abceur", 2024, 1, 0, None),
        ("option", "abc_usd", 2024, 2, 2, 2.0),
        ("option", "abcde_usd", 2024, 1, 1, 1.0),
    ]
