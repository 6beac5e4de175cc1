"""Data quality jobs that validate responses, stored candles and log lines and persist the results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from candlemill.operators import option_responses, quality, run_stats
from candlemill.schemas import (
    LONG,
    DOUBLE,
    PRICE_FIELDS,
    TABLE_SCHEMAS,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from candlemill.sources.layouts import TableLayout
from candlemill.sources.store import Store
from candlemill.sources.table import Written

REJECTED_RESPONSES = TableLayout(
    "rejected_candle_responses",
    build_schema(TABLE_SCHEMAS["raw_candles"], reason=STRING, detail=STRING),
)

INVALID_CANDLES = TableLayout(
    "quarantine/candles",
    build_schema(
        build_schema(
            source=STRING, exchange=STRING, series=STRING, timestamp=TIMESTAMP_NTZ
        ),
        PRICE_FIELDS,
        volume=DOUBLE,
        rules=ArrayType(STRING),
        copies=LONG,
    ),
)

LOG_ENTRIES = TableLayout(
    "run_log_entries",
    build_schema(
        log_file=STRING,
        line_no=LONG,
        log_timestamp=TIMESTAMP_NTZ,
        session_start=TIMESTAMP_NTZ,
        iteration_start=TIMESTAMP_NTZ,
        iteration_end=TIMESTAMP_NTZ,
        running_seconds=DOUBLE,
        duration_seconds=DOUBLE,
        data_written=LONG,
        data_failed=LONG,
        stages=ArrayType(build_schema(stage=STRING, mib=DOUBLE, seconds=DOUBLE)),
    ),
)

MALFORMED_LOG_LINES = TableLayout(
    "quarantine/run_log", build_schema(TABLE_SCHEMAS["run_log"], reason=STRING)
)


def audit_responses(store: Store, raw_candles_df: DataFrame) -> Written:
    """Write rejected option responses in their raw form, with the rejection reason."""
    rejected_df = option_responses.parse_responses(raw_candles_df).filter(
        "reason IS NOT NULL"
    )
    return store.table(REJECTED_RESPONSES).replace(rejected_df)


def audit_candles(store: Store) -> Written:
    """Copy stored candles that violate a data quality rule to a quarantine table. Source tables are unchanged."""
    candles_df = store.market_data.read()
    options_df = candles_df.filter("instrument_id IS NOT NULL")
    indexes_df = store.index_data.read().unionByName(
        candles_df.filter("instrument_id IS NULL"), allowMissingColumns=True
    )
    return store.table(INVALID_CANDLES).replace(
        quality.find_rule_violations(options_df, indexes_df, store.instruments.read())
    )


def ingest_log(store: Store, lines_df: DataFrame) -> Written:
    """Parse log lines into a table of typed entries and quarantine malformed lines."""
    write_result = store.table(LOG_ENTRIES).replace(
        run_stats.parse_log_entries(lines_df)
    )
    store.table(MALFORMED_LOG_LINES).replace(
        run_stats.find_rejected_lines(lines_df, write_result.rows)
    )
    return write_result
