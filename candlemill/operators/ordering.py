"""Order-dependent operations that tolerate data skew: a hot key is never processed by a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.session import materialize

# Maps each kind of running aggregate to its aggregate function and a null-safe merge of two partial results.
_RUNNING_AGGREGATES = {
    "sum": (F.sum, lambda a, b: F.coalesce(a + b, a, b)),
    "max": (F.max, F.greatest),
    "min": (F.min, F.least),
}

RunningAggregateSpec = Mapping[str, tuple[str, Column | str]]


def _select_one_per_key(
    agg_func, rows: DataFrame, key: Sequence[str], order: Sequence[str], extra_aggs
) -> DataFrame:
    value_columns_sql = ", ".join(name for name in rows.columns if name not in key)
    selected_row = agg_func(
        F.expr(f"struct({value_columns_sql})"), F.struct(*order)
    ).alias("_row")
    grouped = rows.groupBy(*key).agg(
        selected_row, *(value.alias(name) for name, value in extra_aggs.items())
    )
    return grouped.select(*key, "_row.*", *extra_aggs)


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the first row per key with all its columns, plus any ``extra_aggs``. Uses map-side aggregation."""
    return _select_one_per_key(F.min_by, rows, key, order, extra_aggs)


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the last row per key with all its columns, plus any ``extra_aggs``. Uses map-side aggregation."""
    return _select_one_per_key(F.max_by, rows, key, order, extra_aggs)


def with_running_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    earlier: RunningAggregateSpec | None = None,
    later: RunningAggregateSpec | None = None,
) -> DataFrame:
    """Add a sum, max or min over all strictly earlier or later rows of the same key; null if there are none.

    ``earlier`` and ``later`` map each new column to ``(kind, value)``. Use the maximum of ``struct(time, x)``
    to forward-fill ``x``. Keys must not be null.

    Rows are range-partitioned into roughly equal partitions, so a hot key spans many. They are only sorted within a
    partition, and one partial aggregate per key and partition accounts for the rows in other partitions.
    """
    specs = [(name, *spec, F.asc) for name, spec in (earlier or {}).items()]
    specs += [(name, *spec, F.desc) for name, spec in (later or {}).items()]
    rows = materialize(
        rows.repartitionByRange(*key, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partition_key = [*key, "_range"]

    def build_preceding_window(
        partition_by: Sequence[str], order_by: Sequence[str], direction
    ):
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        return window.rowsBetween(Window.unboundedPreceding, -1)

    partial_aggs = []
    cross_partition_aggs = {}
    local_aggs = {}
    merged_aggs = {}
    for name, kind, value, direction in specs:
        agg_func, merge_func = _RUNNING_AGGREGATES[kind]
        partial_column = f"_outside_{name}"
        partial_aggs.append(agg_func(value).alias(partial_column))
        cross_partition_aggs[partial_column] = agg_func(partial_column).over(
            build_preceding_window(key, ["_range"], direction)
        )
        local_aggs[name] = agg_func(value).over(
            build_preceding_window(partition_key, order, direction)
        )
        merged_aggs[name] = merge_func(F.col(partial_column), F.col(name))

    summaries = (
        rows.groupBy(*partition_key)
        .agg(*partial_aggs)
        .withColumns(cross_partition_aggs)
    )
    return (
        rows.withColumns(local_aggs)
        .join(summaries, partition_key)
        .withColumns(merged_aggs)
        .drop("_range", *cross_partition_aggs)
    )


def with_global_row_number(
    rows: DataFrame, order: Sequence[Column], name: str = "position"
) -> DataFrame:
    """Add a 1-based row number in a total ``order``, avoiding the single partition that a global window needs.

    Rows are sorted into range partitions and numbered within each. Only one summary row per partition is collected.
    """
    helper_columns = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    rows = materialize(rows.orderBy(*order).withColumns(helper_columns))
    partition_stats = sorted(
        rows.groupBy("_range").agg(F.count("*"), F.min("_serial")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for (partition_id, _, min_id), start in zip(
        partition_stats, accumulate((r[1] for r in partition_stats), initial=1)
    ):
        offsets[partition_id] = start - min_id
    row_number = F.expr(
        f"_serial + array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )
    return rows.withColumn(name, row_number).drop(*helper_columns)
