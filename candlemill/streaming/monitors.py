"""Streams that monitor data collection: latest candles, open gaps and failing requests.

They use no watermark, so late rows are never dropped. Each table is partitioned by day, and a batch rewrites only the
partitions it changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from candlemill.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    format_duration,
    day_start,
    to_epoch,
)
from candlemill.operators.option_responses import classify_outcomes
from candlemill.operators.presence import (
    gap_columns,
    bitmask_agg,
    find_present_runs,
    with_slots,
)
from candlemill.schemas import (
    BOOLEAN,
    LONG,
    DOUBLE,
    SERIES_KEY,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from candlemill.session import cached
from candlemill.sources.layouts import daily_layout
from candlemill.sources.pruning import collect_distinct_days, prune_to_days
from candlemill.sources.store import Store
from candlemill.streaming.sinks import foreach_batch_writer

# Options that no longer trade remain in the partition of their last day.
LATEST_CANDLES = daily_layout(
    "latest_candles",
    build_schema(
        instrument_id=STRING,
        min_timestamp=TIMESTAMP_NTZ,
        max_timestamp=TIMESTAMP_NTZ,
        close=DOUBLE,
        volume=DOUBLE,
        last_trade_time=TIMESTAMP_NTZ,
        last_trade_close=DOUBLE,
    ),
    "max_timestamp",
)

# Ranges of missing minutes for each day on which a series has candles. The range before the day's first candle has a
# null start, and the one after its last a null end; ``read_open_gaps`` merges these across day boundaries.
OPEN_GAPS = daily_layout(
    "open_index_gaps",
    build_schema(
        index_name=STRING,
        exchange=STRING,
        day=TIMESTAMP_NTZ,
        first_absent=LONG,
        last_absent=LONG,
    ),
    "day",
)

FETCH_OUTCOMES = daily_layout(
    "fetch_outcomes",
    build_schema(response_id=LONG, fetched_at=TIMESTAMP_NTZ, outcome=STRING),
    "fetched_at",
)
FETCH_HEALTH = daily_layout(
    "fetch_health",
    build_schema(
        window_start=TIMESTAMP_NTZ,
        responses=LONG,
        ok=LONG,
        no_data=LONG,
        failed=LONG,
        alert=BOOLEAN,
    ),
    "window_start",
)

_SERIES_DAY_KEY = [*SERIES_KEY, "day"]
_MASKS_PER_DAY = DAY // HOUR


def _merge_candle_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("instrument_id").agg(
        F.min("min_timestamp").alias("min_timestamp"),
        F.max("max_timestamp").alias("max_timestamp"),
        F.max_by("close", "max_timestamp").alias("close"),
        F.max_by("volume", "max_timestamp").alias("volume"),
        F.max("last_trade_time").alias("last_trade_time"),
        F.max_by("last_trade_close", "last_trade_time").alias("last_trade_close"),
    )


def update_latest_candles(store: Store, market_data: DataFrame) -> None:
    """Merge candles into the per-instrument summaries. The merge is order-independent and idempotent."""
    summaries = market_data.selectExpr(
        "instrument_id",
        "timestamp AS min_timestamp",
        "timestamp AS max_timestamp",
        "close",
        "volume",
        "IF(volume > 0 AND close IS NOT NULL, timestamp, NULL) AS last_trade_time",
        "close AS last_trade_close",
    )
    with cached(_merge_candle_summaries(summaries)) as latest:
        store.table(LATEST_CANDLES).upsert(
            latest, ["instrument_id"], resolve=_merge_candle_summaries
        )


def track_latest_candles(market_data: DataFrame, store: Store) -> DataStreamWriter:
    """Track each option's time range, latest candle and last trade, regardless of arrival order."""
    candles = market_data.select("instrument_id", "timestamp", "close", "volume")
    return foreach_batch_writer(
        candles,
        store,
        "latest_candles",
        lambda batch, _: update_latest_candles(store, batch),
    )


def build_daily_bitmasks(index_data: DataFrame) -> DataFrame:
    """Aggregate each series and day into ``masks``: one bitmask per hour, marking the minutes that have a candle."""
    masks = F.array(
        *(
            bitmask_agg(f"pmod(word, {_MASKS_PER_DAY}) = {hour}")
            for hour in range(_MASKS_PER_DAY)
        )
    )
    return (
        with_slots(index_data)
        .groupBy(*SERIES_KEY, day_start("timestamp").alias("day"))
        .agg(masks.alias("masks"))
    )


def update_index_gaps(store: Store, daily_bitmasks: DataFrame) -> None:
    """Replace the stored gaps for the given ``build_daily_bitmasks`` rows, reading only those days' partitions."""
    hourly_masks = daily_bitmasks.select(
        *_SERIES_DAY_KEY, F.posexplode("masks").alias("hour", "mask")
    ).filter("mask != 0")
    runs = find_present_runs(
        hourly_masks.withColumn("word", to_epoch("day", HOUR) + F.col("hour")),
        _SERIES_DAY_KEY,
    )
    adjacent_gaps_expr = """
        stack(2, previous_slot + 1, first_slot - 1, previous_slot IS NULL OR first_slot - previous_slot > 1,
                 last_slot + 1, NULL, is_final
        ) AS (first_absent, last_absent, is_gap)
    """
    with cached(
        runs.selectExpr(*_SERIES_DAY_KEY, adjacent_gaps_expr).filter("is_gap")
    ) as gaps:
        store.table(OPEN_GAPS).upsert(gaps, _SERIES_DAY_KEY, time="day")


def track_index_gaps(index_data: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain the table of open gaps. A late candle shrinks, splits or closes the gap it falls in.

    Spark's state store holds the daily bitmasks, 24 integers per series and day. Candles are partially aggregated
    before the shuffle, and each batch emits only the days for which it has candles.
    """
    daily_bitmasks = build_daily_bitmasks(index_data.select(*SERIES_KEY, "timestamp"))
    return foreach_batch_writer(
        daily_bitmasks,
        store,
        "index_day_masks",
        lambda batch, _: update_index_gaps(store, batch),
    )


def read_open_gaps(store: Store) -> DataFrame:
    """Return the currently open gaps, merging those that span day boundaries."""
    daily_gaps = store.table(OPEN_GAPS).read().select(*OPEN_GAPS.schema.names)
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("day", "first_absent")
    # A day's trailing gap ends where the leading gap of the series' next stored day ends.
    cross_day_gaps = daily_gaps.filter(
        "first_absent IS NULL OR last_absent IS NULL"
    ).withColumn("last_absent", F.lead("last_absent").over(series_window))
    gaps = (
        daily_gaps.union(cross_day_gaps)
        .filter("first_absent <= last_absent")
        .withColumns(gap_columns())
    )
    return gaps.select(*SERIES_KEY, "gap_start", "gap_end", "missing_points")


def update_fetch_health(
    store: Store,
    raw_candles: DataFrame,
    min_responses: int = 5,
    max_failed_percent: int = 20,
) -> None:
    """Record the outcome of each new response and recompute the counts for the affected windows."""
    outcomes_table = store.table(FETCH_OUTCOMES)
    window_start = F.window(
        "fetched_at", format_duration(HOUR), format_duration(15 * MINUTE)
    )["start"].alias("window_start")
    should_alert = (F.col("responses") >= min_responses) & (
        F.col("failed") * 100 > F.col("responses") * max_failed_percent
    )
    with cached(
        classify_outcomes(raw_candles).select(*FETCH_OUTCOMES.schema.names).distinct()
    ) as incoming:
        time_bounds = F.expr(
            "explode(array(fetched_at - INTERVAL 1 HOUR, fetched_at + INTERVAL 1 HOUR))"
        )
        days = collect_distinct_days(incoming.select(time_bounds.alias("timestamp")))
        outcomes_table.append(
            incoming.join(
                prune_to_days(outcomes_table.read(), days, "fetched_at"),
                "response_id",
                "left_anti",
            )
        )
        counts = (
            prune_to_days(outcomes_table.read(), days, "fetched_at")
            .groupBy(window_start)
            .agg(
                F.count("*").alias("responses"),
                *(
                    F.count_if(F.col("outcome") == outcome).alias(outcome)
                    for outcome in ("ok", "no_data", "failed")
                ),
            )
        )
        affected_windows = counts.join(
            incoming.select(window_start).distinct(), "window_start", "left_semi"
        )
        with cached(affected_windows.withColumn("alert", should_alert)) as updates:
            store.table(FETCH_HEALTH).upsert(
                updates, ["window_start"], time="window_start"
            )


def watch_fetch_health(
    raw_candles: DataFrame,
    store: Store,
    min_responses: int = 5,
    max_failed_percent: int = 20,
) -> DataStreamWriter:
    """Count candle request outcomes in one-hour windows sliding every 15 minutes, and alert on a high failure rate.

    A window is written as soon as it changes, so alerts don't wait for the window to close. Each response is counted
    once, no matter how late it or a duplicate arrives.
    """

    def process_batch(batch: DataFrame, _: str) -> None:
        update_fetch_health(store, batch, min_responses, max_failed_percent)

    return foreach_batch_writer(raw_candles, store, "fetch_health", process_batch)
