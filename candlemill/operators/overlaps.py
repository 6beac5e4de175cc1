"""An interval-overlap semi-join that avoids generating row pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.operators.ordering import with_running_aggregates


def overlapping(
    rows: DataFrame,
    ranges: DataFrame,
    key: Sequence[str],
    start_column: str,
    end_column: str,
) -> DataFrame:
    """Return rows whose interval overlaps a range (range_start, range_end) with the same key. Bounds are inclusive.

    Among the ranges that start at or before a row's end, only the latest range_end matters. That is a running
    maximum, so the cost is that of a sort, regardless of the number or length of the intervals per key.
    Rows and ranges with a null key or bound never match.
    """
    range_starts = ranges.selectExpr(
        *key, "range_start AS _time", "false AS _is_row", "range_end AS _end"
    ).dropna()
    row_ends = rows.dropna(subset=[*key, start_column, end_column]).selectExpr(
        "*", f"{end_column} AS _time", "true AS _is_row"
    )
    events = row_ends.unionByName(range_starts, allowMissingColumns=True)
    with_max_end = with_running_aggregates(
        events, key, ["_time", "_is_row"], earlier={"_reached": ("max", "_end")}
    )
    return with_max_end.filter(
        F.col("_is_row") & (F.col("_reached") >= F.col(start_column))
    ).select(*rows.columns)
