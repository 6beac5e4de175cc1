"""Table-level jobs for the partitioned candle table: lake mode, compaction and partition correction."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill import schemas
from candlemill.functions.times import day_of, timestamp_lit
from candlemill.jobs import marks
from candlemill.jobs.archive import INDEX_PAGES, ResponseBatch
from candlemill.jobs.loading import LoadReport, get_new_candles
from candlemill.operators import index_pages
from candlemill.operators.copies import collapse_frequent_duplicates
from candlemill.operators.instruments import (
    find_price_index_mismatches,
    with_canonical_price_index,
)
from candlemill.schemas import INDEX_KEY, OPTION_KEY
from candlemill.session import cached
from candlemill.sources.compaction import SizeTiers, merge_fragments
from candlemill.sources.layouts import MARKET_DATA
from candlemill.sources.store import Store
from candlemill.sources.table import Written

PARTITION_COLUMNS = list(MARKET_DATA.partitions)


def build_lake(
    store: Store, market_data: DataFrame, index_data: DataFrame, instruments: DataFrame
) -> Written:
    """Write deduplicated option and index candles to a single table, under their canonical price_index."""
    options = collapse_frequent_duplicates(
        market_data.select(*schemas.MARKET_DATA.names)
    )
    indexes = index_pages.to_market_data(
        collapse_frequent_duplicates(index_data.select(*schemas.INDEX_DATA.names))
    )
    options = options.withColumn("filed_under", F.col("price_index"))
    needs_lookup = _needs_price_index_lookup(market_data, instruments)
    corrected = with_canonical_price_index(options.filter(needs_lookup), instruments)
    candles = (
        options.filter(~needs_lookup)
        .unionByName(corrected)
        .unionByName(indexes, allowMissingColumns=True)
    )
    marks.enter_lake_mode(store)
    return store.market_data.replace_once_each(candles, "filed_under")


def _needs_price_index_lookup(candles: DataFrame, instruments: DataFrame) -> Column:
    """Return a predicate for price_index values that are null or have any mismatch. Other rows can skip the join."""
    index_assignments = candles.select("instrument_id", "price_index").distinct()
    mismatched_indexes = [
        name
        for name, in find_price_index_mismatches(index_assignments, instruments)
        .select("price_index")
        .distinct()
        .collect()
    ]
    return F.col("price_index").isNull() | F.col("price_index").isin(mismatched_indexes)


def describe_partitions(lake: DataFrame) -> DataFrame:
    """Return summary statistics for each partition."""
    return lake.groupBy(*PARTITION_COLUMNS).agg(
        F.count("*").alias("candles"),
        F.count_distinct("instrument_id").alias("instruments"),
        F.sum("volume").alias("volume"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def load_index_candles(
    store: Store, raw_klines: DataFrame, until: datetime | None = None
) -> LoadReport:
    """Append all incoming one-minute bars that are not yet stored to ``market_data``, regardless of their age."""
    store.check_readable(MARKET_DATA)
    marks.enter_lake_mode(store)
    table = store.market_data

    def append(delivery: ResponseBatch) -> tuple[Written, int]:
        bars = index_pages.explode_bars(delivery.given, "1m")
        if until is not None:
            bars = bars.filter(F.col("timestamp") < timestamp_lit(until))
        with cached(
            index_pages.get_first_versions(bars, offers=F.count("*"))
        ) as incoming:
            new_candles = get_new_candles(store.index_candles(), incoming, INDEX_KEY)
            return (
                table.append(index_pages.to_market_data(new_candles)),
                incoming.agg(F.sum("offers")).first()[0] or 0,
            )

    (appended, input_count), quarantined = INDEX_PAGES.feed(store, raw_klines, append)
    return LoadReport(appended, input_count - appended.count, quarantined)


def compact(store: Store, tiers: SizeTiers = SizeTiers()) -> DataFrame:
    """Compact only partitions that have duplicates or are fragmented, and report before/after counts per partition."""
    table = store.market_data
    before = table.read()
    table.compact()
    merge_fragments(table, tiers)
    key = [*PARTITION_COLUMNS, *OPTION_KEY, "index_name"]
    # Nearly every key is unique, so shuffle into manageable partitions before aggregating.
    candles = collapse_frequent_duplicates(before.select(*key)).withColumn(
        "day", day_of("timestamp")
    )
    repartitioned = candles.repartition("instrument_id", "index_name", "day")
    key_counts = repartitioned.groupBy(*key, "day").agg(F.sum("_copies").alias("count"))
    stats_before = key_counts.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("count").alias("rows_before"),
        F.expr("count_if(count > 1) AS repeated_candles"),
    )
    stats_after = (
        table.read(with_file=True)
        .groupBy(*PARTITION_COLUMNS)
        .agg(F.count("*").alias("rows_after"), F.count_distinct("file").alias("files"))
    )
    partition_aliases = (
        f"{name} AS {name.removeprefix('p_')}" for name in PARTITION_COLUMNS
    )
    return stats_before.join(stats_after, PARTITION_COLUMNS, "left").selectExpr(
        *partition_aliases, "rows_before", "rows_after", "repeated_candles", "files"
    )


def refile(store: Store) -> DataFrame:
    """Move candles to their instrument's price_index partition, and report the moves per year.

    Only partitions with a price_index mismatch are rewritten, and all moves are committed atomically.
    """
    table = store.market_data
    instruments = store.instruments.read()
    before = table.read()
    table.rewrite(
        lambda df: find_price_index_mismatches(df, instruments),
        lambda df: with_canonical_price_index(df, instruments),
    )
    group_columns = [
        F.col("p_price_index").alias("old_price_index"),
        F.col("p_year").alias("year"),
    ]
    moves = (
        find_price_index_mismatches(before, instruments)
        .groupBy(*group_columns, "new_price_index")
        .agg(
            F.count("*").alias("moved_rows"),
            F.count_distinct("instrument_id").alias("instruments"),
        )
    )
    remaining_counts = (
        table.read().groupBy(*group_columns).agg(F.count("*").alias("rows_left"))
    )
    return moves.join(remaining_counts, ["old_price_index", "year"], "left").selectExpr(
        "old_price_index",
        "new_price_index",
        "year",
        "moved_rows",
        "instruments",
        "coalesce(rows_left, 0) AS rows_left",
    )
