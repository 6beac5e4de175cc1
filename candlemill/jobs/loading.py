"""Shared helpers for candle loads: deduplication against stored data, and load reporting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from candlemill.operators.presence import bitmap_anti_join
from candlemill.schemas import RANGE_COLUMNS
from candlemill.sources.pruning import prune_to_matching_days


class AppendResult(Protocol):
    """The result of a write: the submitted rows, the number stored, and any requested column totals."""

    rows: DataFrame
    count: int
    totals: Mapping[str, int]


@dataclass(frozen=True)
class LoadReport:
    """A load's append result, with counts of input rows not written and of quarantined records."""

    appended: AppendResult
    failed: int = 0
    quarantined: int = 0

    @property
    def written(self) -> int:
        return self.appended.count

    @property
    def rows(self) -> DataFrame:
        """The appended rows, read back from disk."""
        return self.appended.rows


def filter_in_range(candles: DataFrame) -> DataFrame:
    """Keep candles with a timestamp between their range_start and range_end, and drop both range columns."""
    return candles.filter("timestamp BETWEEN range_start AND range_end").drop(
        *RANGE_COLUMNS
    )


def get_existing_candles(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str], *columns: str
) -> DataFrame:
    """Return the key and ``columns`` of one stored candle for each key that also appears in ``incoming``.

    Only the days in ``incoming``, which should be cached or materialized, are read. ``stored`` is the left side of the
    join, so it isn't shuffled when the incoming keys are small enough for Spark to broadcast.
    """
    candidates = prune_to_matching_days(stored, incoming).select(*key, *columns)
    return candidates.join(
        incoming.select(*key), list(key), "left_semi"
    ).dropDuplicates(list(key))


def get_new_candles(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return incoming candles whose key is not stored, using an anti join on hourly bitmaps of the matching days only."""
    return bitmap_anti_join(
        incoming,
        prune_to_matching_days(stored, incoming),
        [name for name in key if name != "timestamp"],
    )
