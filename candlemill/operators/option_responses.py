"""Parse the options exchange's candle responses, which hold parallel arrays of timestamps, prices and volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from candlemill.functions.keys import option_data_id, infer_option_price_index
from candlemill.functions.payloads import (
    evaluate_once,
    parse_json_lenient,
    timestamp_sql,
)
from candlemill.operators.ordering import with_running_aggregates
from candlemill.operators.responses import (
    to_quarantine_rows,
    deduplicate_responses,
    with_time_bounds,
)
from candlemill.schemas import DOUBLE, OHLCV, STRING, build_schema

OPTIONS_EXCHANGE = "optvenue"

# Error reason the exchange returns for a delisted instrument.
NOT_FOUND = "instrument not found"

_REQUEST_COLUMNS = ["instrument_name", "instrument_id"]
_ARRAY_FIELDS = ["ticks", *OHLCV]
_OUTCOME_SCHEMA = build_schema(
    status=STRING, error=build_schema(data=build_schema(reason=STRING))
)
_BODY_SCHEMA = build_schema(
    _OUTCOME_SCHEMA, **{name: ArrayType(DOUBLE) for name in _ARRAY_FIELDS}
)

_ARRAYS_ALIGNED_SQL = " AND ".join(
    f"array_size(body.ticks) = array_size(body.{name})" for name in OHLCV
)
_REJECT_REASON_SQL = f"""
    CASE WHEN instrument_id IS NULL THEN 'no_instrument'
         WHEN body IS NULL THEN 'unreadable'
         WHEN body.status = 'ok' THEN IF({_ARRAYS_ALIGNED_SQL}, NULL, 'ragged')
         WHEN body.error IS NOT NULL THEN 'error'
         WHEN body.status = 'no_data' THEN 'no_data'
         ELSE 'bad_status' END
"""
_REJECT_DETAIL_SQL = "CASE reason WHEN 'error' THEN body.error.data.reason WHEN 'bad_status' THEN body.status END"


def parse_responses(raw_candles: DataFrame) -> DataFrame:
    """Deduplicate responses and parse each payload into ``body``. Invalid ones get a ``reason`` and ``detail``."""
    parsed = evaluate_once(
        deduplicate_responses(raw_candles),
        "body",
        parse_json_lenient("payload", _BODY_SCHEMA),
    )
    return parsed.withColumn("reason", F.expr(_REJECT_REASON_SQL)).withColumn(
        "detail", F.expr(_REJECT_DETAIL_SQL)
    )


def read_timed_responses(raw_candles: DataFrame) -> DataFrame:
    """Apply ``parse_responses`` and add the timestamps of each response's first and last candle."""
    return with_time_bounds(parse_responses(raw_candles), "body.ticks")


def _explode_arrays(responses: DataFrame, *extra_columns: str) -> DataFrame:
    ticks = responses.filter("reason IS NULL").selectExpr(
        "*", "posexplode(body.ticks) AS (place, tick)"
    )
    return ticks.selectExpr(
        "response_id",
        "place + 1 AS position",
        "fetched_at",
        "instrument_id",
        "instrument_name",
        f"{timestamp_sql('tick')} AS timestamp",
        *(f"body.{name}[place] AS {name}" for name in OHLCV),
        *extra_columns,
    )


def explode_candles(responses: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode valid responses into one row per timestamped candle, with ``extra_columns``. Duplicates are kept."""
    return _explode_arrays(responses, *extra_columns).filter("timestamp IS NOT NULL")


def rejects(responses: DataFrame) -> DataFrame:
    """Return quarantine rows for invalid responses and for candles without a valid timestamp."""
    response_rejects = to_quarantine_rows(
        responses.filter("reason IS NOT NULL"), _REQUEST_COLUMNS, detail="detail"
    )
    invalid_candles = _explode_arrays(responses).filter("timestamp IS NULL")
    payload_sql = f"to_json(struct({', '.join(OHLCV)}))"
    return response_rejects.union(
        to_quarantine_rows(
            invalid_candles,
            _REQUEST_COLUMNS,
            position="position",
            reason="'no_tick'",
            payload=payload_sql,
        )
    )


def to_market_data(candles: DataFrame, exchange: str = OPTIONS_EXCHANGE) -> DataFrame:
    """Convert candles to market data rows. The input needs ``instrument_name`` and a nullable ``price_index``."""
    inferred_price_index = infer_option_price_index("instrument_name")
    return candles.withColumns(
        {
            "data_id": option_data_id(),
            "exchange": F.lit(exchange),
            "price_index": F.coalesce("price_index", inferred_price_index),
            "instrument_type": F.lit("option"),
            "index_name": F.lit(None).cast("string"),
        }
    )


def classify_outcomes(raw_candles: DataFrame) -> DataFrame:
    """Classify each response as 'ok', 'no_data' or 'failed', without parsing its arrays or deduplicating."""
    parsed = evaluate_once(
        raw_candles, "body", parse_json_lenient("payload", build_schema(status=STRING))
    )
    outcome_sql = (
        "IF(body.status IN ('ok', 'no_data'), body.status, 'failed') AS outcome"
    )
    return parsed.selectExpr("response_id", "instrument_id", "fetched_at", outcome_sql)


def summarize_not_found_errors(raw_candles: DataFrame) -> DataFrame:
    """Return the count and latest fetch time of "instrument not found" errors per ``instrument_name``."""
    return (
        evaluate_once(
            raw_candles.filter("instrument_name IS NOT NULL"),
            "body",
            parse_json_lenient("payload", _OUTCOME_SCHEMA),
        )
        .filter(F.col("body.error.data.reason") == NOT_FOUND)
        .groupBy("instrument_name")
        .agg(
            F.count_distinct("response_id").alias("refusals"),
            F.max("fetched_at").alias("refused_at"),
        )
    )


def find_failure_streaks(raw_candles: DataFrame) -> DataFrame:
    """Find streaks of consecutive failed requests per instrument by grouping failures on their next success."""
    requests = classify_outcomes(
        raw_candles.filter("instrument_id IS NOT NULL")
    ).distinct()
    success = F.expr("IF(outcome != 'failed', struct(fetched_at, response_id), NULL)")
    order = ["fetched_at", "response_id"]
    requests = with_running_aggregates(
        requests, ["instrument_id"], order, later={"recovery": ("min", success)}
    )
    streaks = (
        requests.filter("outcome = 'failed'")
        .groupBy("instrument_id", "recovery")
        .agg(
            F.expr(
                "min_by(response_id, (fetched_at, response_id)) AS first_response_id"
            ),
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            F.count("*").alias("failures"),
        )
    )
    recovered_at = F.col("recovery.fetched_at").alias("recovered_at")
    return streaks.select(
        "first_response_id",
        "instrument_id",
        "started_at",
        "ended_at",
        "failures",
        recovered_at,
    )
