"""Schemas, partitioning and sort orders of the store's tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StructType

from candlemill import schemas
from candlemill.functions.intervals import check_interval
from candlemill.schemas import INT, SERIES_KEY, STRING, quoted, build_schema

INSTRUMENT_BUCKETS = 8


@dataclass(frozen=True)
class TableLayout:
    """A table's name, schema, partitioning and sort order.

    ``partitions`` maps each partition column to its type and the SQL that derives it. Files are sorted by the SQL
    expressions in ``clustering`` and then by ``order``, so that readers can skip most Parquet pages. ``added``
    lists the string columns added through schema evolution; they are null for rows that lack them.
    """

    name: str
    schema: StructType
    partitions: Mapping[str, tuple[DataType, str]] = field(default_factory=dict)
    order: Sequence[str] = ()
    clustering: Sequence[str] = ()
    added: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        """The quoted names of all non-partition columns."""
        return [quoted(name) for name in (*self.schema.names, *self.added)]

    @property
    def filing(self) -> list[str]:
        """The SQL expressions that derive the partition columns."""
        return [f"{sql} AS {name}" for name, (_, sql) in self.partitions.items()]

    def conform(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Select and cast the table's columns by name, and derive its partition columns."""
        cast_exprs = [
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in self.schema
        ]
        added_exprs = [
            f"string({quoted(name) if name in df.columns else 'NULL'}) AS {quoted(name)}"
            for name in self.added
        ]
        return df.selectExpr(*cast_exprs, *added_exprs, *self.filing, *extra_cols)

    def arrange(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Apply ``conform``, then rebalance and sort the rows for writing."""
        cluster_cols = self._clusters
        # Rebalancing writes one file per small partition and splits a skewed one across tasks. Shuffling by the
        # clustering columns too would make every task write a file for nearly every partition.
        df = (
            self.conform(df, *extra_cols)
            .hint("rebalance", *self.partitions)
            .withColumns(cluster_cols)
        )
        sort_cols = [*self.partitions, *cluster_cols, *self.order]
        return (df.sortWithinPartitions(*sort_cols) if sort_cols else df).drop(
            *cluster_cols
        )

    def arrange_once_each(self, df: DataFrame, *extra_keys: str) -> DataFrame:
        """Like ``arrange``, but also deduplicate, using one shuffle and one sort. ``df`` is evaluated twice.

        Range partitioning balances the tasks, so the file count is roughly partitions plus tasks. Rows that differ
        only in the ``extra_keys`` columns are all kept, with ``_repeats`` set to 1 on all but the first.
        """
        cluster_cols = self._clusters
        sort_cols = [
            *self.partitions,
            *cluster_cols,
            *(self.order or self.schema.names[:1]),
        ]
        other_cols = [
            quoted(name)
            for name in (*self.schema.names, *self.added)
            if name not in sort_cols
        ]
        window = Window.partitionBy(*sort_cols, *other_cols).orderBy(
            *(extra_keys or sort_cols[:1])
        )
        partitioned_df = (
            self.conform(df, *extra_keys)
            .withColumns(cluster_cols)
            .repartitionByRange(*sort_cols)
        )
        rank_cols = {
            "_number": F.row_number().over(window),
            "_first": F.rank().over(window) if extra_keys else F.lit(1),
        }
        deduped_df = (
            partitioned_df.withColumns(rank_cols)
            .filter("_number = _first")
            .sortWithinPartitions(*sort_cols)
        )
        return deduped_df.selectExpr(
            *self.columns, *self.partitions, "int(_number > 1) AS _repeats"
        )

    @property
    def _clusters(self) -> dict[str, Column]:
        return {f"_cluster{i}": F.expr(sql) for i, sql in enumerate(self.clustering)}

    @property
    def stored_schema(self) -> StructType:
        partition_types = {
            name: data_type for name, (data_type, _) in self.partitions.items()
        }
        return build_schema(
            self.schema, **dict.fromkeys(self.added, STRING), **partition_types
        )


def daily_layout(
    name: str, schema: StructType, time_expr: str, order: Sequence[str] = ()
) -> TableLayout:
    """Build a layout partitioned by the date of ``time_expr``, so that a change rewrites only the affected days."""
    return TableLayout(
        name, schema, {"p_day": (DateType(), f"date({time_expr})")}, order
    )


def yearly_layout(
    name: str, schema: StructType, time_col: str = "timestamp"
) -> TableLayout:
    """Build a layout for index series, partitioned by year and then by day."""
    day_partitions = daily_layout(name, schema, time_col).partitions
    return TableLayout(
        name,
        schema,
        {"year": (INT, f"year({time_col})"), **day_partitions},
        [*SERIES_KEY, time_col],
    )


def index_layout(interval: str) -> TableLayout:
    """Build the index candle layout for an interval. Each has its own table, and so its own high-water marks."""
    # "1M" and "1m" would collide on case-insensitive file systems.
    suffix = (
        "" if check_interval(interval) == "1m" else f"_{interval.replace('M', 'month')}"
    )
    return yearly_layout(f"index_data{suffix}", schemas.INDEX_DATA)


def bucket_layout(name: str, schema: StructType) -> TableLayout:
    """Build a layout hash-partitioned by instrument_id, so that changing one instrument rewrites only its bucket."""
    return TableLayout(
        name,
        schema,
        {"p_bucket": (INT, f"pmod(hash(instrument_id), {INSTRUMENT_BUCKETS})")},
    )


INSTRUMENTS = bucket_layout("instruments", schemas.INSTRUMENTS)

# index_name is null for options. It identifies the series of the index candles that lake mode also stores here.
MARKET_DATA = TableLayout(
    "market_data",
    build_schema(schemas.MARKET_DATA, index_name=STRING),
    partitions={
        "p_exchange": (STRING, "exchange"),
        "p_price_index": (STRING, "price_index"),
        "p_year": (INT, "year(timestamp)"),
        "p_instrument_type": (STRING, "instrument_type"),
    },
    order=["data_id"],
    clustering=["date(timestamp)"],
)

# Predicates that select the option candles and the index candles in market_data.
OPTION_ROW_FILTER = "instrument_id IS NOT NULL"
INDEX_ROW_FILTER = "p_instrument_type = 'index' AND instrument_id IS NULL"

INDEX_DATA = index_layout("1m")
