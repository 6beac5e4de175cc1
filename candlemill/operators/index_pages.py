"""Parse pages of index candles from spot exchanges: arrays of ``[time, open, high, low, close, ...]``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from candlemill.functions.intervals import INTERVALS, check_interval
from candlemill.functions.keys import index_data_id, price_index_from_symbol
from candlemill.functions.payloads import (
    evaluate_once,
    parse_json_lenient,
    timestamp_sql,
)
from candlemill.operators.ordering import first_per_key, last_per_key
from candlemill.operators.responses import (
    to_quarantine_rows,
    deduplicate_responses,
    with_time_bounds,
)
from candlemill.schemas import FETCH_ORDER, INDEX_KEY, DOUBLE, OHLC, SERIES_KEY

_REQUEST_COLUMNS = [*SERIES_KEY, "bar_interval"]
_REJECT_REASON_SQL = f"""
    CASE WHEN index_name IS NULL OR exchange IS NULL THEN 'no_series'
         WHEN bar_interval IS NULL OR bar_interval NOT IN {INTERVALS} THEN 'bad_interval'
         WHEN body IS NULL OR exists(body, entry -> entry IS NULL) THEN 'unreadable' END
"""


def parse_pages(raw_klines: DataFrame) -> DataFrame:
    """Deduplicate pages, parse each payload into ``body`` and set a reject ``reason`` on invalid pages."""
    parsed = evaluate_once(
        deduplicate_responses(raw_klines),
        "body",
        parse_json_lenient("payload", ArrayType(ArrayType(DOUBLE))),
    )
    return parsed.withColumn("reason", F.expr(_REJECT_REASON_SQL))


def read_timed_pages(raw_klines: DataFrame) -> DataFrame:
    """Run ``parse_pages`` and add the timestamps of each page's first and last bar."""
    return with_time_bounds(
        parse_pages(raw_klines), "transform(body, entry -> get(entry, 0))"
    )


def explode_bars(
    pages: DataFrame, interval: str | None = None, *passthrough_columns: str
) -> DataFrame:
    """Explode valid pages into one row per timestamped entry, optionally filtered by ``interval``.

    ``passthrough_columns`` are copied from the page. Bars are not deduplicated.
    """
    if interval is not None:
        pages = pages.filter(F.col("bar_interval") == check_interval(interval))
    entries = pages.filter("reason IS NULL").selectExpr(
        "*", "posexplode(body) AS (place, entry)"
    )
    bars = entries.selectExpr(
        "response_id",
        "place + 1 AS position",
        "fetched_at",
        *_REQUEST_COLUMNS,
        f"{timestamp_sql('get(entry, 0)')} AS timestamp",
        *(f"get(entry, {position}) AS {name}" for position, name in enumerate(OHLC, 1)),
        *passthrough_columns,
    )
    return bars.filter("timestamp IS NOT NULL")


def get_first_versions(bars: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the first fetched version of each candle, which is the one a store with a unique key accepts."""
    return first_per_key(bars, INDEX_KEY, FETCH_ORDER, **aggregates).withColumn(
        "data_id", index_data_id()
    )


def last_versions(bars: DataFrame) -> DataFrame:
    """Return the last fetched version of each candle, which holds its final values."""
    return last_per_key(bars.drop("data_id"), INDEX_KEY, FETCH_ORDER).withColumn(
        "data_id", index_data_id()
    )


def rejects(pages: DataFrame) -> DataFrame:
    """Return quarantine rows for invalid pages."""
    return to_quarantine_rows(pages.filter("reason IS NOT NULL"), _REQUEST_COLUMNS)


def to_market_data(index_candles: DataFrame) -> DataFrame:
    """Convert index candles to the market data schema used for options, with their underlying as price_index."""
    null_string = F.lit(None).cast("string")
    return index_candles.withColumns(
        {
            "price_index": price_index_from_symbol("index_name"),
            "instrument_type": F.lit("index"),
            "instrument_id": null_string,
            "instrument_name": null_string,
            "volume": F.lit(None).cast("double"),
        }
    )


def audit_pages(pages: DataFrame) -> DataFrame:
    """Report each page's validation status, with counts, time range and ordering for valid, non-empty pages."""
    statuses = pages.selectExpr(
        "response_id",
        "coalesce(reason, IF(array_size(body) = 0, 'empty', 'ok')) AS verdict",
        "IF(reason IS NULL AND array_size(body) > 0, body, NULL) AS body",
    )
    is_complete_sql = " AND ".join(
        f"get(entry, {position}) IS NOT NULL" for position in range(1, len(OHLC) + 1)
    )
    entry_time_sql = timestamp_sql("get(entry, 0)")
    return (
        statuses.withColumn(
            "timed", F.expr(f"filter(body, entry -> {entry_time_sql} IS NOT NULL)")
        )
        .withColumn("times", F.expr(f"transform(timed, entry -> {entry_time_sql})"))
        .selectExpr(
            "response_id",
            "verdict",
            "array_size(body) AS entries",
            "array_size(times) AS bars",
            f"array_size(filter(timed, entry -> NOT ({is_complete_sql}))) AS incomplete_bars",
            "array_min(times) AS first_timestamp",
            "array_max(times) AS last_timestamp",
            "array_size(filter(times, (time, place) -> time <= get(times, place - 1))) = 0 AS ordered",
        )
    )
