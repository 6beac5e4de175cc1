"""Queries that load or rewrite candles in a sandbox store and report what was written."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.times import HOUR
from candlemill.jobs import database as database_jobs
from candlemill.jobs import index_candles, lake, option_candles
from candlemill.jobs.archive import (
    TIME_BOUND_COLUMNS,
    INDEX_PAGES,
    OPTION_RESPONSES,
    Source,
)
from candlemill.jobs.database import write_index_candles, write_options
from candlemill.jobs.exports import export_candles
from candlemill.operators import gaps
from candlemill.operators.presence import build_presence_bitmap
from candlemill.plans.trial import RUN_TIME, open_sandbox_database, create_sandbox_store
from candlemill.schemas import (
    INDEX_KEY,
    OHLC,
    OHLCV,
    OPTION_KEY,
    SERIES_KEY,
    STRING,
    build_schema,
)
from candlemill.session import materialize, new_scratch_path, run_concurrently
from candlemill.sources.compaction import merge_fragments
from candlemill.sources.database import Database
from candlemill.sources.dataset import Dataset
from candlemill.sources.layouts import INDEX_DATA, INSTRUMENTS, MARKET_DATA
from candlemill.streaming.replay import count_cutoffs_before

# Example constraints that a target candle table might enforce.
TARGET_CONSTRAINTS = (
    'CONSTRAINT known_instrument FOREIGN KEY ("instrument_id") REFERENCES instruments ("instrument_id")',
    'CONSTRAINT positive_close CHECK ("close" IS NOT NULL AND "close" > 0)',
    'CONSTRAINT high_not_below_low CHECK ("high" >= "low")',
    'CONSTRAINT volume_not_negative CHECK ("volume" >= 0)',
)


def response_time_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all candle responses and pages, and list each with its time range and partition values."""
    data = Dataset(spark, data_dir)
    store = create_sandbox_store(data)

    def archive_source(source: Source) -> DataFrame:
        source.feed(store, data[source.name], lambda _: None)
        partition_exprs = (
            "p_fetched AS fetch_day",
            "p_last_day AS last_day",
            "p_reach AS reach_days",
        )
        return (
            source.archive(store)
            .read()
            .selectExpr(
                f"'{source.name}' AS source",
                "response_id",
                *TIME_BOUND_COLUMNS,
                *partition_exprs,
            )
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark,
            partial(archive_source, OPTION_RESPONSES),
            partial(archive_source, INDEX_PAGES),
        ),
    )


def load_option_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append raw candles for each incompletely loaded option, from its high-water mark up to its expiry."""
    data = Dataset(spark, data_dir)
    report = option_candles.load(
        create_sandbox_store(data, INSTRUMENTS, MARKET_DATA), data["raw_candles"]
    )
    metadata_cols = [
        "data_id",
        "instrument_name",
        "exchange",
        "price_index",
        "instrument_type",
        "p_year",
    ]
    return report.rows.select(*OPTION_KEY, *metadata_cols, *OHLCV)


def append_option_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the store from all raw option candles, and count written and rejected rows per instrument."""
    data = Dataset(spark, data_dir)
    return option_candles.backfill(
        create_sandbox_store(data, MARKET_DATA), data["raw_candles"]
    )


def load_index_candles(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    interval: str = "1m",
) -> DataFrame:
    """Append raw index candles newer than each series' high-water mark."""
    data = Dataset(spark, data_dir)
    report = index_candles.load(
        create_sandbox_store(data, INDEX_DATA), data["raw_klines"], run_time, interval
    )
    return report.rows.select(*INDEX_KEY, "data_id", "year", *OHLC)


def load_index_into_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append raw index candles to the partitioned table that holds the option candles."""
    data = Dataset(spark, data_dir)
    report = lake.load_index_candles(
        create_sandbox_store(data, MARKET_DATA), data["raw_klines"]
    )
    metadata_cols = ["data_id", "price_index", "instrument_type", "p_year"]
    return report.rows.select(
        *INDEX_KEY, *metadata_cols, *OHLC, "instrument_id", "volume"
    )


def incremental_index_rounds(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    loads: int = 5,
    every: timedelta = 6 * HOUR,
) -> DataFrame:
    """Run periodic incremental index loads up to ``run_time``, and report data skipped by the high-water mark."""
    data = Dataset(spark, data_dir)
    cutoffs = [run_time - every * offset for offset in range(loads)]
    report = index_candles.load_by_cutoff(
        create_sandbox_store(data, INDEX_DATA), data["raw_klines"], cutoffs
    )
    return report.withColumnRenamed("cutoff", "round_end")


def repair_index_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill gaps below each index series' high-water mark from raw pages."""
    data = Dataset(spark, data_dir)
    appended = index_candles.repair_gaps(
        create_sandbox_store(data, INDEX_DATA), data["raw_klines"]
    )
    return appended.rows.select(*INDEX_KEY, "data_id", *OHLC)


def reload_index_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload only the detected gap ranges from raw pages, and report how much of each gap was filled."""
    data = Dataset(spark, data_dir)
    store = create_sandbox_store(data, INDEX_DATA)
    gap_ranges = materialize(gaps.find_interior_gaps(data["index_data"]))
    reloaded = index_candles.reload_ranges(store, data["raw_klines"], gap_ranges).rows
    remaining_gaps = gaps.find_gaps_in_ranges(
        gaps.expand_to_whole_minutes(gap_ranges),
        build_presence_bitmap(reloaded, SERIES_KEY),
    ).groupBy(*SERIES_KEY, F.col("range_start").alias("gap_start"))
    totals = remaining_gaps.agg(
        F.sum("missing_points").alias("points_left"), F.count("*").alias("gaps_left")
    )
    return (
        gap_ranges.join(totals, [*SERIES_KEY, "gap_start"], "left")
        .fillna(0)
        .selectExpr(
            *SERIES_KEY,
            "gap_start",
            "gap_end",
            "missing_points",
            "missing_points - points_left AS filled",
            "gaps_left",
        )
    )


def upsert_revised_index_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each raw index candle into the store."""
    data = Dataset(spark, data_dir)
    return index_candles.merge_revisions(
        create_sandbox_store(data).copy_in(data, INDEX_DATA), data["raw_klines"]
    )


def maintain_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly index bars, merge the raw candles into them, and return the bars that changed."""
    data = Dataset(spark, data_dir)
    store = create_sandbox_store(data, INDEX_DATA)
    join_keys = index_candles.BAR_KEY
    counts_before = index_candles.build_hourly_bars(store).rows.selectExpr(
        *join_keys, "candles AS had"
    )
    index_candles.extend_hourly_bars(store, data["raw_klines"])
    bars = (
        store.table(index_candles.HOURLY_BARS)
        .read()
        .join(counts_before, join_keys, "left")
    )
    return bars.filter("NOT had <=> candles").selectExpr(
        *join_keys,
        "nvl2(had, 'update', 'insert') AS action",
        *OHLC,
        "candles",
        "candles - coalesce(had, 0) AS added",
    )


def write_index_database(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Insert the index candles into one keyed table per year. Defaults to an in-process database."""
    index_data = Dataset(spark, data_dir)["index_data"]
    with open_sandbox_database(spark, database) as target:
        return materialize(write_index_candles(index_data, target))


def write_option_database(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Insert instruments and option candles into keyed tables. Defaults to an in-process database."""
    data = Dataset(spark, data_dir)
    with open_sandbox_database(spark, database) as target:
        return materialize(
            write_options(data["instruments"], data["market_data"], target)
        )


def load_database_with_refusals(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Load option candles into a table with constraints, and report the rejected rows.

    If ``market_data`` does not exist, insert the instrument IDs and create it with ``TARGET_CONSTRAINTS``.
    """
    data = Dataset(spark, data_dir)
    with open_sandbox_database(spark, database) as target:
        if database_jobs.MARKET_DATA.name not in target.table_names():
            instrument_id_table = replace(
                database_jobs.INSTRUMENTS, schema=build_schema(instrument_id=STRING)
            )
            target.insert_new(instrument_id_table, data["instruments"])
            target.create(database_jobs.MARKET_DATA, *TARGET_CONSTRAINTS)
        return materialize(
            database_jobs.write_option_candles_with_report(
                data["market_data"], target, create_sandbox_store(data)
            )
        )


def _summarize_exported_series(exports: dict[str, DataFrame]) -> DataFrame:
    common_cols = ["exchange", "timestamp", "close"]
    options = exports[MARKET_DATA.name].selectExpr(
        "'option' AS source", "instrument_id AS series", *common_cols
    )
    candles = options.union(
        exports[INDEX_DATA.name].selectExpr("'index'", "index_name", *common_cols)
    )
    return candles.groupBy(
        "source", "exchange", "series", F.year("timestamp").alias("year")
    ).agg(
        F.expr("count(*) AS candles"),
        F.expr("count_if(close IS NULL) AS null_closes"),
        F.expr("sum(IF(close > 0, close, 0)) AS close_sum"),
        F.expr("min(timestamp) AS first_timestamp"),
        F.expr("max(timestamp) AS last_timestamp"),
    )


def export_candle_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export candles as plain Parquet, re-export after a load, upsert and compaction, and summarize the output."""
    data = Dataset(spark, data_dir)
    store = create_sandbox_store(data, INSTRUMENTS, MARKET_DATA, INDEX_DATA)
    export_dir = new_scratch_path(spark, "export")
    join_keys = ["source", "exchange", "series", "year"]
    counts_before = materialize(
        _summarize_exported_series(export_candles(store, export_dir)).selectExpr(
            *join_keys, "candles AS had"
        )
    )
    option_candles.load(store, data["raw_candles"])
    index_candles.merge_revisions(store, data["raw_klines"])
    store.market_data.compact()
    return (
        _summarize_exported_series(export_candles(store, export_dir))
        .join(counts_before, join_keys, "left")
        .withColumn("candles_before", F.zeroifnull("had"))
        .select(
            *join_keys,
            "candles",
            "candles_before",
            "null_closes",
            "close_sum",
            "first_timestamp",
            "last_timestamp",
        )
    )


def build_market_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write option and index candles to one partitioned table, and list its partitions."""
    data = Dataset(spark, data_dir)
    written = lake.build_lake(
        create_sandbox_store(data),
        data["market_data"],
        data["index_data"],
        data["instruments"],
    )
    return lake.describe_partitions(written.rows)


def compact_market_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the option candles, removing duplicates left by redelivered batches."""
    return lake.compact(create_sandbox_store(Dataset(spark, data_dir), MARKET_DATA))


def merge_index_fragments(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    loads: int = 4,
    every: timedelta = HOUR,
) -> DataFrame:
    """Append index candles with one batch per recent interval, and report size-tiered compaction results per day."""
    data = Dataset(spark, data_dir)
    table = create_sandbox_store(data).index_data
    batch_id_col = count_cutoffs_before(
        "timestamp", [run_time - every * offset for offset in range(1, loads + 1)]
    )
    for batch_id in range(loads + 1):
        table.append(data["index_data"].filter(batch_id_col == batch_id))
    rows_before = table.read(with_file=True).selectExpr(
        "p_day AS day", "file", "false AS is_after"
    )
    merge_fragments(table)
    combined = rows_before.union(
        table.read(with_file=True).selectExpr("p_day", "file", "true")
    )
    file_row_counts = combined.groupBy("day", "file").agg(
        F.expr("count_if(NOT is_after) AS had"), F.expr("count_if(is_after) AS has")
    )
    return file_row_counts.groupBy("day").agg(
        F.expr("sum(had) AS rows_before"),
        F.expr("sum(has) AS rows_after"),
        F.expr("count_if(had > 0) AS files_before"),
        F.expr("count_if(has > 0) AS files_after"),
        F.expr("sum(IF(had = 0, has, 0)) AS rows_rewritten"),
    )


def repair_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move option candles whose price index was inferred from three letters to their instrument's correct partition."""
    data = Dataset(spark, data_dir)
    return lake.refile(
        create_sandbox_store(data, INSTRUMENTS).copy_in(data, MARKET_DATA)
    )
