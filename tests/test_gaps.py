import pytest

from candlemill.functions.times import DAY, MINUTE
from candlemill.operators import gaps, high_water, index_pages, paging
from tests.support import (
    at,
    make_df,
    index_candle,
    instrument,
    option_candle,
    kline_response,
    values,
)


def make_index_series(spark, *times):
    return make_df(spark, "index_data", map(index_candle, times))


def test_gaps_are_inclusive_ranges(spark):
    candles_df = make_index_series(
        spark,
        "2024-01-01 00:05",
        "2024-01-01 00:06:30",
        "2024-01-01 00:10",
        "2024-01-01 00:10",
    )
    assert values(
        gaps.find_yearly_gaps(candles_df),
        "kind",
        "gap_start",
        "gap_end",
        "missing_points",
    ) == [
        ("head", at("2024-01-01 00:00"), at("2024-01-01 00:04"), 5),
        ("interior", at("2024-01-01 00:07"), at("2024-01-01 00:09"), 3),
        ("tail", at("2024-01-01 00:11"), at("2024-12-31 23:59"), 366 * 1440 - 11),
    ]
    assert values(gaps.find_yearly_gaps(candles_df, include_tail=False), "kind") == [
        "head",
        "interior",
    ]


def test_contiguous_rows_leave_no_gap_at_year_boundary(spark):
    gaps_df = gaps.find_yearly_gaps(
        make_index_series(spark, "1969-12-31 23:59", "1970-01-01 00:00")
    )
    assert values(gaps_df, "year", "kind") == [(1969, "head"), (1970, "tail")]


@pytest.mark.parametrize(
    ("times", "start_year", "expected"),
    [
        (["2022-12-31 23:59", "2023-12-30"], None, (2023, at("2023-12-30"), 1)),
        (
            ["2022-01-01", "2022-12-31 23:59", "2024-05-05"],
            None,
            (2023, at("2023-01-01"), 1),
        ),
        (["2022-12-31 23:58:59"], None, (2022, at("2022-12-31 23:58:59"), 0)),
        (["2022-12-31 23:59"], 2020, (2020, at("2020-01-01"), 0)),
        (["2021-03-03", "2022-12-31 23:59"], 2022, (2023, at("2023-01-01"), 1)),
    ],
)
def test_backfill_resumes_in_first_incomplete_year(spark, times, start_year, expected):
    resume_df = high_water.first_incomplete_year(
        make_index_series(spark, *times), start_year
    )
    assert values(resume_df, "resume_year", "resume_timestamp", "complete_years") == [
        expected
    ]


def test_progress_can_include_instruments_without_candles(spark):
    instruments_df = make_df(
        spark, "instruments", [instrument("1", expires=50), instrument("2", expires=90)]
    )
    watermarks_df = high_water.option_marks(
        make_df(spark, "market_data", [option_candle("1", 7), option_candle("9", 7)])
    )
    columns = ("position", "instrument_id", "max_timestamp")
    assert values(
        high_water.get_load_progress(instruments_df, watermarks_df), *columns
    ) == [(1, "1", at(7))]
    all_progress_df = high_water.get_load_progress(
        instruments_df, watermarks_df, include_unloaded=True
    )
    assert values(all_progress_df, *columns) == [(1, "2", None), (2, "1", at(7))]


def test_long_page_scan_stops_at_missing_page(spark):
    pages = [kline_response(i, [i * 10, i * 10 + 9]) for i in range(3000) if i != 2500]
    watermarks_df = high_water.series_marks(make_index_series(spark, 14))
    scan_df = paging.scan_contiguous_pages(
        index_pages.parse_pages(make_df(spark, "raw_klines", pages)), watermarks_df
    )
    assert values(scan_df, "start_mark", "safe_mark", "moves", "landed_until") == [
        (at(14), at(24_999), 2499, at(29_999))
    ]
