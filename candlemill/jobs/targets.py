"""Write targets for the collector's instruments and candles: the store's tables, a single lake table, or a database.

All targets share the same load logic, which reads a target's instruments and watermarks and appends the new rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame

from candlemill.jobs import marks
from candlemill.jobs.loading import AppendResult
from candlemill.operators import index_pages
from candlemill.operators.high_water import series_marks
from candlemill.operators.instruments import (
    changed_flags,
    new_instruments,
    with_current_status,
)
from candlemill.sources.layouts import INSTRUMENTS, index_layout
from candlemill.sources.store import Store


class Target(Protocol):
    """A destination for instruments and candles.

    Each candle's ``offers`` column holds its row count before deduplication. Appends report the sum in ``totals``.
    """

    def instruments(self) -> DataFrame: ...

    def option_marks(self) -> DataFrame: ...

    def series_marks(self) -> DataFrame: ...

    def add_instruments(
        self, listed: DataFrame, extra_fields: Sequence[str] = ()
    ) -> int:
        """Insert new instruments and return the count. The ``extras`` keys in ``extra_fields`` become columns."""

    def update_status(self, as_of: date) -> object:
        """Flag instruments that expired before the ``as_of`` date, and those that are fully loaded."""

    def append_options(self, candles: DataFrame) -> AppendResult: ...

    def append_indexes(self, candles: DataFrame) -> AppendResult: ...


@dataclass(frozen=True)
class StoreTarget:
    """A target backed by the store's own tables, for index candles of a single ``interval``."""

    store: Store
    interval: str = "1m"

    def instruments(self) -> DataFrame:
        return self.store.instruments.read().selectExpr(*INSTRUMENTS.columns)

    def option_marks(self) -> DataFrame:
        return marks.get_option_watermarks(self.store)

    def series_marks(self) -> DataFrame:
        if self.interval == "1m" and marks.is_lake_mode(self.store):
            return LakeTarget(self.store).series_marks()
        return marks.get_index_watermarks(self.store, self.interval)

    def add_instruments(
        self, listed: DataFrame, extra_fields: Sequence[str] = ()
    ) -> int:
        find_new_rows = partial(
            new_instruments, listed=listed, extra_fields=extra_fields
        )
        return self.store.instruments.insert(find_new_rows, extra_fields)

    def update_status(self, as_of: date) -> int:
        apply_status = partial(
            with_current_status, marks=self.option_marks(), as_of=as_of
        )
        return self.store.instruments.merge(
            partial(changed_flags, change=apply_status), ["instrument_id"]
        )

    def append_options(self, candles: DataFrame) -> AppendResult:
        return self.store.market_data.append(candles, totals=["offers"])

    def append_indexes(self, candles: DataFrame) -> AppendResult:
        return self.store.table(index_layout(self.interval)).append(
            candles, totals=["offers"]
        )


class LakeTarget(StoreTarget):
    """A lake mode target that writes one-minute index candles to ``market_data`` and derives their watermarks from it."""

    def series_marks(self) -> DataFrame:
        """Combine watermarks from both candle tables, so that a store that switched modes doesn't reload candles."""
        lake_watermarks = marks.get_lake_watermarks(self.store)
        if not self.store.index_data.version().number:
            return lake_watermarks
        return series_marks(
            lake_watermarks.union(
                marks.get_index_watermarks(self.store)
            ).withColumnRenamed("mark", "timestamp")
        )

    def append_indexes(self, candles: DataFrame) -> AppendResult:
        return self.store.market_data.append(
            index_pages.to_market_data(candles), totals=["offers"]
        )
