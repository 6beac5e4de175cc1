"""Lookup joins that enrich candles with instrument or series attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def look_up(
    candles: DataFrame,
    lookup_df: DataFrame,
    how: str = "inner",
    key: Sequence[str] = ("instrument_id",),
) -> DataFrame:
    """Join ``lookup_df``, which has one row per non-null key, to candles that may be skewed on the join key.

    Spark broadcasts ``lookup_df`` if it is small enough. Otherwise it splits a skewed key across tasks, unless a
    downstream aggregation could reuse the join's partitioning, in which case one task processes the whole key. A
    null-safe join has no reusable partitioning, so skewed keys are always split and rows are partially aggregated
    before the aggregation's own shuffle.
    """
    key_aliases = {name: f"_fact_{name}" for name in key}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return candles.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())
