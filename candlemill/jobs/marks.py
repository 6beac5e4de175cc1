"""Watermarks persisted alongside the candles, so that loads can find them without a full scan.

They are summary tables (``sources.summaries``), refreshed incrementally after appends and compactions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from candlemill.operators.high_water import option_marks, series_marks
from candlemill.schemas import STRING, TIMESTAMP_NTZ, build_schema
from candlemill.sources.layouts import (
    INDEX_ROW_FILTER,
    OPTION_ROW_FILTER,
    TableLayout,
    index_layout,
)
from candlemill.sources.store import Store
from candlemill.sources.summaries import refresh_summary
from candlemill.sources.table import Table

OPTION_WATERMARKS = TableLayout(
    "marks/options", build_schema(instrument_id=STRING, max_timestamp=TIMESTAMP_NTZ)
)
_SERIES_WATERMARK_SCHEMA = build_schema(
    index_name=STRING, exchange=STRING, mark=TIMESTAMP_NTZ
)
_LAKE_WATERMARKS = TableLayout("marks/lake_series", _SERIES_WATERMARK_SCHEMA)


def _get_current_watermarks(
    marks: Table,
    candles: Table,
    row_filter: str,
    summarize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    *key, _ = marks.layout.schema.names
    return refresh_summary(
        marks,
        candles,
        lambda df: df.filter(row_filter).select(*key, "timestamp"),
        summarize,
    )


def get_option_watermarks(store: Store) -> DataFrame:
    """Return the latest stored timestamp (``max_timestamp``) per instrument_id."""
    return _get_current_watermarks(
        store.table(OPTION_WATERMARKS),
        store.market_data,
        OPTION_ROW_FILTER,
        option_marks,
    )


def get_index_watermarks(store: Store, interval: str = "1m") -> DataFrame:
    """Return the latest stored timestamp (``mark``) per index series for the given interval."""
    candles = store.table(index_layout(interval))
    return _get_current_watermarks(
        store.table(
            TableLayout(f"marks/{candles.layout.name}", _SERIES_WATERMARK_SCHEMA)
        ),
        candles,
        "true",
        series_marks,
    )


def get_lake_watermarks(store: Store) -> DataFrame:
    """Return the watermark (``mark``) per index series stored in ``market_data`` in lake mode."""
    return _get_current_watermarks(
        store.table(_LAKE_WATERMARKS), store.market_data, INDEX_ROW_FILTER, series_marks
    )


def is_lake_mode(store: Store) -> bool:
    """Return whether any job has ever loaded this store in lake mode."""
    return store.table(_LAKE_WATERMARKS).version().number > 0


def enter_lake_mode(store: Store) -> None:
    """Initialize an empty lake watermark table, so that later loads also check ``market_data`` for index candles."""
    if not is_lake_mode(store):
        store.table(_LAKE_WATERMARKS).adopt()
