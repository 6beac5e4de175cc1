"""Queries that replay whole tables through a streaming job and return its output table.

The job is stopped after every delivery and restarted from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.times import HOUR, to_epoch
from candlemill.plans.trial import create_sandbox_store
from candlemill.schemas import INDEX_KEY, OHLC, OHLCV, OPTION_KEY, SERIES_KEY
from candlemill.session import new_scratch_path
from candlemill.sources.dataset import Dataset
from candlemill.sources.files import list_data_files
from candlemill.sources.layouts import INSTRUMENTS, MARKET_DATA
from candlemill.sources.store import Store
from candlemill.sources.table import MAX_ROWS_PER_FILE
from candlemill.streaming import loads, monitors, ticks
from candlemill.streaming.replay import BatchFeeder, Replay
from candlemill.streaming.sinks import run_available_now

DEFAULT_DELIVERIES = 3


def stream_load_option_candles(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Load option candles as responses land and return the appended rows."""
    dataset = Dataset(spark, data_dir)
    store = create_sandbox_store(dataset, INSTRUMENTS, MARKET_DATA)
    replay = Replay(spark, deliveries)
    initial_version = store.market_data.version()
    replay.run(
        loads.load_option_candles(
            replay.in_order(dataset["raw_candles"], "fetched_at"), store
        )
    )
    return store.market_data.written_since(initial_version).select(
        *OPTION_KEY, "data_id", "price_index", *OHLCV
    )


def stream_upsert_index_candles(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Upsert index candles from out-of-order pages, letting newer fetches replace incomplete bars."""
    dataset = Dataset(spark, data_dir)
    store = create_sandbox_store(dataset)
    replay = Replay(spark, deliveries)
    replay.run(
        loads.upsert_index_candles(
            replay.out_of_order(dataset["raw_klines"], "response_id"), store
        )
    )
    candles = store.table(loads.CURRENT_INDEX_CANDLES).read()
    return candles.select(*INDEX_KEY, "data_id", *OHLC, "response_id", "fetched_at")


def drain_index_backlog(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_DELIVERIES,
    file_rows: int = MAX_ROWS_PER_FILE,
) -> DataFrame:
    """Process a backlog of index pages in size-limited micro-batches and summarize candles by series and day.

    All pages land at once. Each micro-batch is limited to their total bytes divided by ``batches``, and each output
    file to ``file_rows`` rows. Neither limit affects the result.
    """
    backlog = BatchFeeder(spark)
    num_files = batches * max(spark.sparkContext.defaultParallelism, 4)
    backlog.hold(
        "raw_klines",
        Dataset(spark, data_dir)["raw_klines"].repartition(num_files, "response_id"),
        F.lit(0),
    )
    backlog.land(0)
    total_bytes = (
        list_data_files(spark, backlog.landed.path("raw_klines"))
        .agg(F.sum("bytes"))
        .first()[0]
        or 0
    )
    store = Store(spark, new_scratch_path(spark, "store"), file_rows=file_rows)
    run_available_now(
        spark,
        loads.upsert_index_candles(
            backlog.landed.stream("raw_klines", max_bytes=total_bytes // batches), store
        ),
    )
    daily_groups = (
        store.table(loads.CURRENT_INDEX_CANDLES)
        .read()
        .groupBy(*SERIES_KEY, F.col("p_day").alias("day"))
    )
    return daily_groups.agg(
        F.count("*").alias("candles"),
        F.max("timestamp").alias("last_timestamp"),
        F.max_by("close", "timestamp").alias("last_close"),
    )


def stream_instrument_upsert(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Upsert instruments from out-of-order listings, preserving the collector's status columns."""
    dataset = Dataset(spark, data_dir)
    store = create_sandbox_store(dataset, INSTRUMENTS)
    replay = Replay(spark, deliveries)
    replay.run(
        loads.upsert_instruments(
            replay.out_of_order(dataset["raw_instruments"], "response_id"), store
        )
    )
    return loads.read_listed_instruments(store)


def stream_minute_bars(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Build one-minute bars from the tick stream, dropping duplicates and quarantining late ticks."""
    dataset = Dataset(spark, data_dir)
    store = create_sandbox_store(dataset)
    replay = Replay(spark, deliveries)
    replay.run(
        ticks.build_minute_bars(
            replay.in_order(dataset["index_prices"], "received_at"), store
        )
    )
    return ticks.read_minute_bars(store)


def stream_option_index_join(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Join the stream of traded option candles with the tick stream to attach a recent underlying price."""
    dataset = Dataset(spark, data_dir)
    store = create_sandbox_store(dataset, INSTRUMENTS)
    replay = Replay(spark, deliveries)
    prices = replay.in_order(dataset["index_prices"], "ts")
    candles = replay.in_order(
        dataset["market_data"].select(*OPTION_KEY, "price_index", "close", "volume"),
        "timestamp",
    )
    replay.run(ticks.attach_underlying_prices(candles, prices, store))
    return ticks.read_priced_trades(store)


def stream_latest_candles(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Track each option's high-water mark, latest close and last trade from out-of-order candles."""
    dataset = Dataset(spark, data_dir)
    store = create_sandbox_store(dataset)
    replay = Replay(spark, deliveries)
    stored_candles = dataset["market_data"].select(*OPTION_KEY, "close", "volume")
    candles = replay.out_of_order(
        stored_candles, "instrument_id", to_epoch("timestamp", HOUR)
    )
    replay.run(monitors.track_latest_candles(candles, store))
    return (
        store.table(monitors.LATEST_CANDLES)
        .read()
        .select(*monitors.LATEST_CANDLES.schema.names)
    )


def stream_index_gaps(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Track open index gaps from out-of-order candles."""
    dataset = Dataset(spark, data_dir)
    store = create_sandbox_store(dataset)
    replay = Replay(spark, deliveries)
    candles = replay.out_of_order(
        dataset["index_data"].select(*INDEX_KEY),
        *SERIES_KEY,
        to_epoch("timestamp", HOUR),
    )
    replay.run(monitors.track_index_gaps(candles, store))
    return monitors.read_open_gaps(store)


def stream_fetch_health(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Monitor and alert on the candle request failure rate over a one-hour sliding window."""
    dataset = Dataset(spark, data_dir)
    store = create_sandbox_store(dataset)
    replay = Replay(spark, deliveries)
    replay.run(
        monitors.watch_fetch_health(
            replay.in_order(dataset["raw_candles"], "fetched_at"), store
        )
    )
    return (
        store.table(monitors.FETCH_HEALTH)
        .read()
        .select(*monitors.FETCH_HEALTH.schema.names)
    )
