from pathlib import Path

import pytest

from candlemill.jobs import index_candles
from candlemill.jobs.targets import LakeTarget
from candlemill.operators.run_stats import parse_log_entries
from tests.support import (
    at,
    candle_response,
    make_df,
    listing_record,
    listing_response,
    epoch_millis,
    kline_response,
    response,
    values,
    write_dataset,
)


@pytest.fixture
def landed(tmp_path):
    return write_dataset(
        tmp_path / "landed",
        raw_currencies=[response(1, {"result": [{"currency": "ABC"}]})],
        raw_instruments=[
            listing_response(
                1, [listing_record(1, expiration_timestamp=epoch_millis(2))]
            )
        ],
        raw_candles=[
            candle_response(1, "1", [0, 1, 1, 2]),
            response(2, None, instrument_id="1"),
        ],
        raw_klines=[kline_response(1, [0, 1])],
    )


def read_log_lines(store) -> list[str]:
    return [
        line
        for file in Path(store.path, "log").glob("*.csv")
        for line in file.read_text().splitlines()
    ]


def test_switching_load_target_does_not_duplicate_index_candles(spark, store):
    for minutes, target in ((2, None), (4, LakeTarget(store)), (6, None)):
        raw_df = make_df(spark, "raw_klines", [kline_response(minutes, range(minutes))])
        assert index_candles.load(store, raw_df, at(60), target=target).written == 2
    assert store.sql("SELECT count(*) FROM {index_data}").first()[0] == 6
    assert index_candles.merge_revisions(store, raw_df).isEmpty()
