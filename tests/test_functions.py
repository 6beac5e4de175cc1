import math
from datetime import datetime, timedelta, timezone
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from candlemill.functions import keys, times
from candlemill.functions.black_scholes import normal_cdf
from candlemill.functions.payloads import parse_json_lenient
from candlemill.operators.option_responses import explode_candles, parse_responses
from candlemill.schemas import DOUBLE, OHLCV, STRING, build_schema
from tests.support import at, make_df, index_candle, option_candle, response, values

# DST edge cases: the first timestamp does not exist in America/New_York, and the second is ambiguous there.
TIMESTAMPS = [
    "2024-03-10 02:30:00",
    "2024-11-03 01:30:00.000001",
    "1969-12-31 23:59:59.5",
    "2024-12-31 23:59:59.999",
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
@pytest.mark.parametrize("unit", [times.MICROSECOND, times.MINUTE, 3 * times.DAY])
def test_epoch_arithmetic_ignores_session_time_zone(spark, configure, zone, unit):
    configure("spark.sql.session.timeZone", zone)
    df = make_df(spark, "index_data", map(index_candle, TIMESTAMPS)).select(
        "timestamp",
        times.to_epoch("timestamp", unit),
        times.floor_time("timestamp", unit),
        times.window_start("timestamp", unit),
        times.from_event_time(times.to_event_time("timestamp")),
    )
    for timestamp, epoch_units, floored, window_start, round_tripped in df.collect():
        assert epoch_units == (timestamp - times.EPOCH) // unit
        assert floored == window_start == times.EPOCH + epoch_units * unit
        assert round_tripped == timestamp


def test_timestamp_lit_converts_aware_datetime_to_utc(spark):
    noon = datetime(2025, 1, 1, 12, tzinfo=timezone(timedelta(hours=2)))
    assert spark.range(1).select(times.timestamp_lit(noon)).first()[0] == at(
        "2025-01-01 10:00"
    )


def test_data_ids_include_epoch_milliseconds(spark):
    option_df = make_df(spark, "market_data", [option_candle("77", "2024-01-01")])
    index_df = make_df(
        spark,
        "index_data",
        [index_candle("2024-01-01"), index_candle("2024-01-01", exchange=None)],
    )
    assert option_df.select(keys.option_data_id()).first()[0] == "77-1704067200000.0"
    assert values(index_df.select(keys.index_data_id().alias("id")), "id") == [
        None,
        "spot-ABCUSDT-1704067200000",
    ]


def test_derives_price_index_names(spark):
    from_symbols = [
        keys.price_index_from_symbol(F.lit(symbol))
        for symbol in ("ABCDEUSDT", "ABCEUR")
    ]
    inferred = keys.infer_option_price_index(F.lit("ABCDE_USDC-1JAN25"))
    assert tuple(spark.range(1).select(*from_symbols, inferred).first()) == (
        "abcde_usd",
        "abceur",
        "abc_usd",
    )


def test_parse_json_lenient_requires_complete_json_object(spark):
    # Synthetic payloads, most of them deliberately malformed.
    expected = {
        '{"status": "ok", "ticks": [1, null, 2e3]}': ("ok", [1.0, None, 2000.0]),
        ' {"ticks": ["1.5", "-2E-1"], "cost": {}}\n': (None, [1.5, -0.2]),
        '{"ticks": [true, "NaN", "Infinity", "1d", "", [1], {"a": 1}]}': (
            None,
            [None] * 7,
        ),
        '{"ticks": "[1]", "status": "ok"}': ("ok", None),
        '{"status": "ok"} and more': None,
        '{"status": "ok"}{"status": "ok"}': None,
        '{"status": "ok", "ticks": [1]': None,
        '{"status": "ok", "ticks": [NaN]}': None,
        "{'status': 'ok'}": None,
        '[{"status": "ok"}]': None,
        "null": None,
        "": None,
        None: None,
    }
    payloads_df = spark.createDataFrame(
        [(text,) for text in expected], "payload string"
    )
    parsed_df = payloads_df.select(
        "payload",
        parse_json_lenient(
            "payload", build_schema(status=STRING, ticks=ArrayType(DOUBLE))
        ),
    )
    assert {
        text: body and tuple(body) for text, body in parsed_df.collect()
    } == expected


def test_invalid_ticks_are_dropped_without_failing_job(spark):
    # Synthetic ticks: out-of-range timestamps, a malformed number, and two valid values in unusual formats.
    ticks = '[1e30, -1e30, 1e999, 99999999999999999999, "5\\u2028", 1.7171998e12, "-1"]'
    arrays = ", ".join(f'"{name}": {ticks}' for name in ["ticks", *OHLCV])
    payload = f'{{"status": "ok", {arrays}}}'
    responses_df = parse_responses(
        make_df(spark, "raw_candles", [response(1, payload, instrument_id="7")])
    )
    candles_df = explode_candles(responses_df).withColumn(
        "data_id", keys.option_data_id()
    )
    assert values(candles_df, "position", "data_id") == [
        (6, "7-1717199800000.0"),
        (7, "7--1.0"),
    ]


def test_normal_cdf_matches_stdlib(spark):
    points_df = spark.range(-500, 501).select((F.col("id") / 10).alias("x"))
    for x, value in points_df.select("x", normal_cdf(F.col("x"))).collect():
        assert math.isclose(value, NormalDist().cdf(x), abs_tol=1e-14)
