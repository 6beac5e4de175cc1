"""Streams over index price ticks: minute bars and recent underlying prices for option trades.

Both append results once they are final and keep pending rows in a small table that every batch overwrites.
Reading the two tables together gives the complete result at any time, including the most recent minutes.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from candlemill.functions.times import (
    MINUTE,
    SECOND,
    format_duration,
    from_event_time,
    timestamp_lit,
    interval_lit,
    to_event_time,
)
from candlemill.jobs.loading import get_new_candles
from candlemill.operators.asof import with_underlying_price
from candlemill.operators.bars import tick_bar_aggregates
from candlemill.operators.instruments import with_canonical_price_index
from candlemill.schemas import (
    LONG,
    DOUBLE,
    OPTION_KEY,
    PRICE_FIELDS,
    TABLE_SCHEMAS,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from candlemill.session import cached, run_concurrently
from candlemill.sources.layouts import TableLayout, daily_layout
from candlemill.sources.store import Store
from candlemill.streaming.sinks import foreach_batch_writer

_BAR_SCHEMA = build_schema(
    build_schema(price_index=STRING, bar_start=TIMESTAMP_NTZ), PRICE_FIELDS, ticks=LONG
)
FINISHED_BARS = daily_layout(
    "minute_bars", _BAR_SCHEMA, "bar_start", order=["price_index", "bar_start"]
)
OPEN_BARS = TableLayout("open_minute_bars", _BAR_SCHEMA)
LATE_TICKS = daily_layout("late_ticks", TABLE_SCHEMAS["index_prices"], "received_at")

PRICED_TRADES = daily_layout(
    "priced_trades",
    build_schema(
        instrument_id=STRING,
        timestamp=TIMESTAMP_NTZ,
        price_index=STRING,
        close=DOUBLE,
        underlying_price=DOUBLE,
        price_time=TIMESTAMP_NTZ,
    ),
    "timestamp",
)
# Buffers trades awaiting ticks, and the ticks (null instrument_id) that these or later trades may need.
PENDING_EVENTS = TableLayout(
    "waiting_trades_and_ticks",
    build_schema(
        instrument_id=STRING,
        tick_id=LONG,
        price_index=STRING,
        ts=TIMESTAMP_NTZ,
        price=DOUBLE,
    ),
)
# The latest event time seen in each stream, including rows without a trade or a price.
HIGH_WATER_MARKS = TableLayout(
    "trade_and_tick_clocks", build_schema(candles=TIMESTAMP_NTZ, ticks=TIMESTAMP_NTZ)
)

MAX_PRICE_AGE = 5 * MINUTE


def build_minute_bars(
    ticks: DataFrame, store: Store, late_after: timedelta = 10 * MINUTE
) -> DataStreamWriter:
    """Build minute bars from ticks arriving in ``received_at`` order, dropping duplicates and quarantining late ticks.

    A tick is late if it was received more than ``late_after`` after its event time. Lateness depends only on the tick,
    so the bars are independent of micro-batch boundaries.
    """
    # Spark uses the minimum of the two watermarks. The one on received_at stops a future-dated tick
    # from closing bars early. Rows exactly on a watermark are dropped, hence the extra second.
    watermark_delay = format_duration(late_after + SECOND)
    deadline = F.col("ts") + interval_lit(late_after)
    on_time_ticks = (
        ticks.filter(F.col("price").isNotNull() & (F.col("received_at") <= deadline))
        .withColumn("event_time", to_event_time("ts"))
        .withWatermark("event_time", watermark_delay)
    )
    late_ticks = (
        ticks.withColumns(
            {
                "late_tick": F.struct(*LATE_TICKS.schema.names),
                "event_time": to_event_time("received_at"),
            }
        )
        .withWatermark("event_time", watermark_delay)
        .filter(F.col("event_time") > to_event_time(deadline))
    )
    updates = (
        on_time_ticks.unionByName(late_ticks, allowMissingColumns=True)
        .dropDuplicates(["tick_id", "event_time"])
        .groupBy(
            "price_index", F.window("event_time", format_duration(MINUTE)), "late_tick"
        )
        .agg(*tick_bar_aggregates(), F.max("received_at").alias("received_at"))
        .withColumn("bar_start", from_event_time("window.start"))
    )

    def write_batch(batch: DataFrame, label: str) -> None:
        with cached(batch.drop("window")) as cached_batch:
            _write_bars(store, cached_batch, label, late_after)

    return foreach_batch_writer(updates, store, "minute_bars", write_batch)


def _write_bars(
    store: Store, batch: DataFrame, label: str, late_after: timedelta
) -> None:
    # A stateful batch must be fully evaluated to commit its state, even on replay.
    max_received_at, late_count = batch.agg(
        F.max("received_at"), F.count("late_tick")
    ).first()
    open_bars_table = store.table(OPEN_BARS)
    if max_received_at is None or open_bars_table.version().label == label:
        return
    updated_bars = batch.filter("late_tick IS NULL").select(*_BAR_SCHEMA.names)
    bars = (
        open_bars_table.read()
        .join(updated_bars, ["price_index", "bar_start"], "left_anti")
        .unionByName(updated_bars)
    )
    is_finished = F.col("bar_start") <= timestamp_lit(
        max_received_at - late_after - MINUTE
    )
    append_tasks = [
        partial(store.table(FINISHED_BARS).append, bars.filter(is_finished), label)
    ]
    if late_count:
        late_ticks = batch.filter("late_tick IS NOT NULL").select("late_tick.*")
        append_tasks.append(partial(store.table(LATE_TICKS).append, late_ticks, label))
    run_concurrently(store.spark, *append_tasks)
    open_bars_table.replace(bars.filter(~is_finished), label)


def read_minute_bars(store: Store) -> DataFrame:
    """Return the finished bars together with the current state of the open bars."""
    return (
        store.table(FINISHED_BARS)
        .read()
        .select(*_BAR_SCHEMA.names)
        .union(store.table(OPEN_BARS).read())
    )


def _price_trades(events: DataFrame) -> DataFrame:
    trades = events.filter("instrument_id IS NOT NULL").selectExpr(
        "instrument_id", "ts AS timestamp", "price_index", "price AS close"
    )
    priced_trades = with_underlying_price(
        trades.distinct(),
        events.filter("instrument_id IS NULL"),
        "timestamp",
        crowded=True,
    )
    is_fresh = F.col("price_time") >= F.col("timestamp") - interval_lit(MAX_PRICE_AGE)
    fresh_price_cols = {
        name: F.when(is_fresh, F.col(name))
        for name in ("underlying_price", "price_time")
    }
    return priced_trades.withColumns(fresh_price_cols).select(
        *PRICED_TRADES.schema.names
    )


def price_trade_batch(store: Store, batch: DataFrame, label: str) -> None:
    """Process a ``build_market_events`` batch: write trades below both high-water marks and buffer events still needed."""
    pending_table, high_water_table, priced_table = map(
        store.table, (PENDING_EVENTS, HIGH_WATER_MARKS, PRICED_TRADES)
    )
    if pending_table.version().label == label:
        return
    event_times = batch.selectExpr(
        "nvl2(instrument_id, ts, NULL)", "nvl2(tick_id, ts, NULL)"
    )
    max_exprs = [F.max(name).alias(name) for name in HIGH_WATER_MARKS.schema.names]
    high_water_marks = tuple(
        high_water_table.update(
            lambda existing: existing.union(event_times).agg(*max_exprs)
        ).rows.first()
    )
    trades = with_canonical_price_index(
        batch.filter("volume > 0"), store.instruments.read()
    )
    incoming = trades.unionByName(
        batch.filter("instrument_id IS NULL AND price IS NOT NULL")
    ).drop("volume")
    with cached(pending_table.read().unionByName(incoming)) as events:
        should_retain = F.lit(True)
        if None not in high_water_marks:
            watermark = timestamp_lit(min(high_water_marks))
            with cached(
                _price_trades(events.filter(F.col("ts") < watermark))
            ) as finalized_trades:
                priced_table.append(
                    get_new_candles(priced_table.read(), finalized_trades, OPTION_KEY),
                    label,
                )
            is_tick = F.col("instrument_id").isNull()
            should_retain = F.col("ts") >= F.when(
                is_tick, watermark - interval_lit(MAX_PRICE_AGE)
            ).otherwise(watermark)
        pending_table.replace(events.filter(should_retain), label)


def build_market_events(market_data: DataFrame, ticks: DataFrame) -> DataFrame:
    """Union option candles and ticks into one event stream. Ticks have a null instrument_id."""
    candles = market_data.selectExpr(
        "instrument_id", "price_index", "timestamp AS ts", "close AS price", "volume"
    )
    return candles.unionByName(ticks.drop("received_at"), allowMissingColumns=True)


def attach_underlying_prices(
    market_data: DataFrame, ticks: DataFrame, store: Store
) -> DataStreamWriter:
    """Enrich each traded option candle with the latest index price in the five minutes up to its timestamp, if any.

    Each stream should be in event-time order; either may run ahead. A trade that arrives behind both high-water marks
    is still written once, but its ticks may have been evicted. A stream-stream join would pair every trade with every
    recent tick of its underlying before picking one. A per-batch as-of lookup avoids that fan-out.
    """
    return foreach_batch_writer(
        build_market_events(market_data, ticks),
        store,
        "priced_trades",
        partial(price_trade_batch, store),
    )


def read_priced_trades(store: Store) -> DataFrame:
    """Return the finalized trades, plus the pending trades priced from the ticks received so far."""
    finalized_trades = (
        store.table(PRICED_TRADES).read().select(*PRICED_TRADES.schema.names)
    )
    return finalized_trades.union(_price_trades(store.table(PENDING_EVENTS).read()))
