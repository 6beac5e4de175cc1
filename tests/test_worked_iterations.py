"""Test full iterations, exports and backlogs on small synthetic inputs, with hand-computed expected results."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
from candlemill.plans import loads, streams
from tests.support import (
    at,
    candle_response,
    index_candle,
    instrument,
    listing_record,
    listing_response,
    option_candle,
    kline_response,
    response,
    values,
    write_dataset,
)

BEFORE_MARK, MARK, LAST_MINUTE = (
    at(f"2024-12-31 23:{minute}") for minute in (57, 58, 59)
)
NEW_YEAR = at("2025-01-01")
RUN_TIME = at("2025-01-01 12:00")

# Option 1 has a duplicate candle and two left to load up to expiry, one of them revised later. Option 2 is loaded up to
# its expiry, 3 is newly listed, and 9 is unknown. The index page starts before the watermark and ends at the run time.
TABLES = {
    "instruments": [instrument("1", expires=3), instrument("2", expires=1)],
    "market_data": [
        option_candle(*args)
        for args in (("1", 0), ("1", 0), ("1", 1), ("2", 1), ("9", 0, None))
    ],
    "index_data": [index_candle(MARK)] * 2,
    "raw_currencies": [response(1, {"result": [{"currency": "ABC"}]})],
    "raw_instruments": [listing_response(1, [listing_record(1), listing_record(3)])],
    "raw_candles": [
        candle_response(1, "1", [3], 9.0, fetched=1),
        candle_response(2, "1", [1, 2, 3, 4], 2.0),
        candle_response(3, "3", [-1, 0], None),
        candle_response(4, "9", [5]),
    ],
    "raw_klines": [
        kline_response(1, [BEFORE_MARK, MARK, LAST_MINUTE, NEW_YEAR, RUN_TIME], 5.0)
    ],
}


def test_second_export_includes_new_and_corrected_candles_without_duplicates(ask):
    result_df = ask(loads.export_candle_files, **TABLES)
    assert values(result_df, *result_df.columns) == [
        ("index", "spot", "ABCUSDT", 2024, 3, 1, 0, 15.0, BEFORE_MARK, LAST_MINUTE),
        ("index", "spot", "ABCUSDT", 2025, 2, 0, 0, 10.0, NEW_YEAR, RUN_TIME),
        ("option", "optvenue", "1", 2024, 4, 2, 0, 6.0, at(0), at(3)),
        ("option", "optvenue", "2", 2024, 1, 1, 0, 1.0, at(1), at(1)),
        ("option", "optvenue", "9", 2024, 1, 1, 1, 0.0, at(0), at(0)),
    ]


def test_backlog_is_drained_in_multiple_batches_with_capped_rows_per_file(
    spark, tmp_path
):
    pages = [kline_response(i, range(100 * i, 100 * i + 150), i) for i in range(24)]
    result_df = streams.drain_index_backlog(
        spark, write_dataset(tmp_path, raw_klines=pages), batches=2, file_rows=100
    )
    assert values(result_df, "day", "candles", "last_timestamp", "last_close") == [
        (at(0).date(), 1440, at(1439), 14.0),
        (at(1440).date(), 1010, at(2449), 23.0),
    ]
    files = [Path(urlparse(file).path) for file in result_df.inputFiles()]
    assert max(pq.read_metadata(file).num_rows for file in files) == 100
    assert len(list(files[0].parents[3].glob("_versions/*/*.json"))) >= 2
