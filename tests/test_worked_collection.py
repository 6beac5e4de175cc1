"""Edge-case tests for response, instrument and log queries, with hand-computed expected results.

All payloads and log lines are synthetic, and some are intentionally malformed.
"""

import json

import pytest

from candlemill.plans import loads, responses, run_log
from tests.support import (
    at,
    candle_response,
    index_candle,
    epoch_millis,
    option_candle,
    kline_response,
    response,
    values,
)

TRAILING_GARBAGE = [
    "}",
    "}<html>",
    ',"x":1',
    ',{"x":1}',
    "] junk",
    ",0] junk",
    ',"end":0}',
    "]",
]


def with_trailing_garbage(raw_response: dict) -> list[dict]:
    """Return a valid response with ID 0, followed by copies with trailing garbage after the JSON value."""
    suffixes = enumerate([" \n", *TRAILING_GARBAGE])
    return [
        raw_response | {"response_id": i, "payload": raw_response["payload"] + suffix}
        for i, suffix in suffixes
    ]


def test_page_audit_applies_verdict_precedence_and_profiles_only_timestamped_entries(
    ask,
):
    request = {"index_name": "A", "exchange": "e", "bar_interval": "1M"}
    entries = [
        [epoch_millis(2), 1, 1, 1, 1],
        [str(epoch_millis(1)), 1, "x", 1, 1],
        [None, 1],
        [],
    ]
    raw_responses = [
        response(1, None, **request | {"exchange": None, "bar_interval": "7m"}),
        response(2, None, **request | {"bar_interval": "1H"}),
        *(
            response(i, payload, **request)
            for i, payload in enumerate([[[1], 2], [], entries, [[]]], 3)
        ),
    ]
    result_df = ask(responses.index_page_audit, raw_klines=raw_responses * 2)
    metric_columns = "entries", "bars", "incomplete_bars", "last_timestamp", "ordered"
    assert values(result_df, "response_id", "verdict", *metric_columns) == [
        (1, "no_series", *[None] * 5),
        (2, "bad_interval", *[None] * 5),
        (3, "unreadable", *[None] * 5),
        (4, "empty", *[None] * 5),
        (5, "ok", 4, 2, 1, at(2), False),
        (6, "ok", 1, 0, 0, None, True),
    ]


def test_revisions_are_compared_numerically_in_fetch_order(ask):
    raw_responses = [
        candle_response(1, "1", [0], None, fetched=9),
        candle_response(2, "1", [0, 1], 2.0, fetched=5),
        candle_response(3, "1", [0, 1], "2.00", fetched=7),
    ]
    result_df = ask(responses.candle_revisions, raw_candles=raw_responses * 2)
    assert values(result_df, *result_df.columns) == [
        ("1", at(0), 3, 2, 2.0, 2.0, at(5), None, None, at(9))
    ]


def test_reconciliation_assigns_each_timestamp_to_exactly_one_category(ask):
    raw_responses = [
        candle_response(1, "1", [1, 2, 3, 5]),
        candle_response(2, "1", [3], None),
        candle_response(3, "2", [0]),
    ]
    stored_candles = [option_candle("1", minute) for minute in (0, 0, 1, 3)]
    result_df = ask(
        responses.reconcile_option_candles,
        raw_candles=raw_responses,
        market_data=stored_candles,
    )
    assert values(result_df, *result_df.columns) == [
        ("1", 1, 1, 1, 1, 1),
        ("2", 0, 0, 0, 0, 1),
    ]


def test_no_data_status_ends_failure_streak(ask):
    payloads = [
        None,
        {"status": "OK"},
        {"status": "no_data"},
        {"status": "ok"},
        "<html>",
    ]
    raw_responses = [
        response(i, payload, i, instrument_id="1") for i, payload in enumerate(payloads)
    ]
    result_df = ask(
        responses.fetch_failure_streaks,
        raw_candles=[*raw_responses * 2, response(9, None)],
    )
    assert values(result_df, *result_df.columns) == [
        (0, "1", at(0), at(1), 2, at(2)),
        (4, "1", at(4), at(4), 1, None),
    ]


def test_advancing_watermark_drops_late_candles(ask):
    first_round = at("2024-12-31 12:00")
    second_round = at("2024-12-31 18:00")
    raw_responses = [
        kline_response(1, [0, 1, 4], fetched=first_round),
        kline_response(2, [3, 4, 5, 5], fetched="2024-12-31 12:00:01"),
        kline_response(3, [9], fetched="2025-01-01 12:00:01"),
    ]
    result_df = ask(
        loads.incremental_index_rounds,
        raw_klines=raw_responses,
        index_data=[index_candle(1)],
    )
    assert values(result_df, *result_df.columns[2:]) == [
        (first_round, 1, 1, 1, at(4)),
        (second_round, 1, 1, 1, at(5)),
    ]


def make_log_lines(*entries: tuple) -> list[dict]:
    """Build log rows from (minute, seconds, written, failed, stages), plus duplicate, truncated and overlong lines."""
    lines = [
        f"{at(minute)}|{at(0)}|9:00:00|{at(minute)}|{at(minute)}|0:00:{seconds:02}"
        f"|{written}|{failed}|{json.dumps(stages)}"
        for minute, seconds, written, failed, stages in entries
    ]
    lines += [lines[0], lines[0][:-1], lines[0] + "}"]
    return [
        {"log_file": "a.csv", "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, 2)
    ]


def test_iteration_running_totals_are_ordered_by_start_time(ask):
    result_df = ask(
        run_log.run_iteration_stats,
        run_log=make_log_lines(
            (5, 30, 10, 1, {"a": [2, 1], "b": [3, 1]}), (1, 0, 5, 2, {})
        ),
    )
    assert values(result_df, "line_no", *result_df.columns[3:]) == [
        (2, 2, 30.0, 5.0, 30.0, 15, 3, 0.25, 20.0, 30.0),
        (3, 1, 0.0, 0.0, 0.0, 5, 2, 0.0, None, None),
    ]


def test_stage_shares_are_daily_and_null_for_zero_duration(ask):
    costs_by_minute = {
        0: {"a": [2, 1], "b": [3, 4]},
        1: {"a": [4, 11]},
        1440: {"a": [1, 0]},
    }
    log_lines = make_log_lines(
        *((minute, 9, 0, 0, costs) for minute, costs in costs_by_minute.items())
    )
    result_df = ask(run_log.run_stage_cost, run_log=log_lines)
    assert values(result_df, *result_df.columns) == [
        (at(0).date(), "a", 2, 12.0, 1.0, 6.0, 11.0, 3.0, 4.0, 0.75),
        (at(0).date(), "b", 1, 4.0, 4.0, 4.0, 4.0, 3.0, 3.0, 0.25),
        (at(1440).date(), "a", 1, 0.0, 0.0, 0.0, 0.0, 1.0, 1.0, None),
    ]


def test_cost_regression_requires_five_iterations_with_nonzero_duration(ask):
    entries = [(n, 3 + 4 * n, n, n, {}) for n in range(5)] + [(9, 0, 99, 0, {})]
    [fit] = ask(run_log.fit_run_cost, run_log=make_log_lines(*entries)).collect()
    assert fit[2:] == pytest.approx((5, 3, 2, 1))
    assert ask(run_log.fit_run_cost, run_log=make_log_lines(*entries[1:])).isEmpty()
