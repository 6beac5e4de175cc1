"""Jobs that load and correct index candles and maintain the tables derived from them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill import schemas
from candlemill.functions.intervals import check_interval
from candlemill.functions.keys import index_data_id
from candlemill.functions.times import HOUR, floor_time, timestamp_lit
from candlemill.jobs import marks
from candlemill.jobs.archive import INDEX_PAGES, ResponseBatch
from candlemill.jobs.loading import (
    AppendResult,
    LoadReport,
    get_existing_candles,
    filter_in_range,
    get_new_candles,
)
from candlemill.jobs.spans import load_open_ranges
from candlemill.jobs.targets import StoreTarget, Target
from candlemill.operators import gaps, index_pages
from candlemill.operators.bars import resample
from candlemill.operators.high_water import (
    filter_after_high_water_marks,
    with_series_ranges,
)
from candlemill.operators.ordering import first_per_key, last_per_key
from candlemill.operators.overlaps import overlapping
from candlemill.operators.presence import build_presence_bitmap
from candlemill.operators.watchlist import Watchlist
from candlemill.schemas import (
    FETCH_ORDER,
    INDEX_KEY,
    LONG,
    OHLC,
    PRICE_FIELDS,
    RANGE_COLUMNS,
    SERIES_KEY,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from candlemill.session import cached, materialize
from candlemill.sources.layouts import TableLayout, yearly_layout
from candlemill.sources.pruning import prune_to_matching_days, prune_to_ranges
from candlemill.sources.store import Store
from candlemill.sources.table import Table, Written

MISSING_RANGES = TableLayout(
    "index_missing_ranges",
    build_schema(
        index_name=STRING,
        exchange=STRING,
        gap_start=TIMESTAMP_NTZ,
        gap_end=TIMESTAMP_NTZ,
        missing_points=LONG,
    ),
)

BAR_KEY = [*SERIES_KEY, "bar_start"]
_BAR_SCHEMA = build_schema(
    build_schema(index_name=STRING, exchange=STRING, bar_start=TIMESTAMP_NTZ),
    PRICE_FIELDS,
    candles=LONG,
)
HOURLY_BARS = yearly_layout("index_hourly_bars", _BAR_SCHEMA, "bar_start")


def _append_missing(store: Store, candles: DataFrame) -> Written:
    """Append one-minute candles to ``index_data``, or to ``market_data`` if the store has ever run in lake mode."""
    if marks.is_lake_mode(store):
        return store.market_data.append(index_pages.to_market_data(candles))
    return store.index_data.append(candles)


def _append_after_watermarks(target: Target, bars: DataFrame) -> AppendResult:
    new_bars = filter_after_high_water_marks(bars, target.series_marks())
    return target.append_indexes(
        index_pages.get_first_versions(new_bars, offers=F.count("*"))
    )


def load(
    store: Store,
    raw_klines: DataFrame,
    until: datetime,
    interval: str = "1m",
    target: Target | None = None,
    watchlist: Watchlist = Watchlist(),
) -> LoadReport:
    """Append the bars after each watched series' watermark and before ``until``, for all series at once.

    ``failed`` counts the duplicates among them. ``target`` defaults to the store's table for the interval; other
    targets support one-minute candles only. Skipped pages remain in the archive for a later load.
    """
    if check_interval(interval) != "1m" and target:
        raise ValueError(f"only the store has a table for the interval {interval}")
    target, should_load = target or StoreTarget(store, interval), F.col(
        "is_watched"
    ) & (F.col("bar_interval") == interval)

    def append(pages: DataFrame) -> AppendResult:
        bars = filter_in_range(
            index_pages.explode_bars(pages, interval, *RANGE_COLUMNS)
        )
        return target.append_indexes(
            index_pages.get_first_versions(bars, offers=F.count("*"))
        )

    def process_batch(delivery: ResponseBatch) -> AppendResult:
        watermarks = target.series_marks()
        return load_open_ranges(
            delivery,
            lambda df: with_series_ranges(
                watchlist.flagged(df), watermarks, until, should_load
            ),
            append,
        )

    appended, quarantined = INDEX_PAGES.feed(store, raw_klines, process_batch)
    return LoadReport(appended, appended.totals["offers"] - appended.count, quarantined)


def load_by_cutoff(
    store: Store, raw_klines: DataFrame, cutoffs: Sequence[datetime]
) -> DataFrame:
    """Run one load per cutoff on the pages fetched since the previous cutoff, and return a load report.

    For each series and ``cutoff``, the report counts the candles appended (``written``), already stored (``known``)
    and dropped for arriving behind the watermark (``shut_out``). ``mark`` is the watermark after the load.
    """
    cutoffs = sorted(cutoffs)
    cutoff_col = F.coalesce(
        *(
            F.when(F.col("fetched_at") <= timestamp_lit(cutoff), timestamp_lit(cutoff))
            for cutoff in cutoffs
        )
    )
    bars = index_pages.explode_bars(
        index_pages.parse_pages(raw_klines), "1m"
    ).withColumn("cutoff", cutoff_col)
    bars = materialize(bars.filter("cutoff IS NOT NULL"))

    stored = store.index_candles().select(
        *INDEX_KEY, "year", "p_day", timestamp_lit(datetime.min).alias("stored_at")
    )
    for cutoff in cutoffs:
        appended = _append_after_watermarks(
            StoreTarget(store), bars.filter(F.col("cutoff") == timestamp_lit(cutoff))
        )
        stored = stored.union(
            appended.rows.select(*INDEX_KEY, "year", "p_day", timestamp_lit(cutoff))
        )

    incoming_keys = bars.select(*INDEX_KEY, "cutoff").distinct()
    candles = incoming_keys.join(
        get_existing_candles(stored, bars, INDEX_KEY, "stored_at"), INDEX_KEY, "left"
    )
    outcomes = candles.selectExpr(*SERIES_KEY, "cutoff", "stored_at", "true AS taken")
    inserts = stored.selectExpr(*SERIES_KEY, "stored_at AS cutoff", "timestamp")
    load_stats = (
        outcomes.unionByName(inserts, allowMissingColumns=True)
        .groupBy(*SERIES_KEY, "cutoff")
        .agg(
            F.expr("count_if(stored_at = cutoff) AS written"),
            F.expr("count_if(stored_at < cutoff) AS known"),
            F.expr("count_if(taken AND stored_at IS NULL) AS shut_out"),
            F.expr("max(timestamp) AS mark"),
        )
    )
    watermark = F.max("mark").over(Window.partitionBy(*SERIES_KEY).orderBy("cutoff"))
    return load_stats.withColumn("mark", watermark).filter(
        "written + known + shut_out > 0"
    )


def repair_gaps(store: Store, raw_klines: DataFrame) -> Written:
    """Backfill missing minutes before each series' watermark from new and archived pages, and record remaining gaps."""

    def process_batch(delivery: ResponseBatch) -> Written:
        presence_bitmap = materialize(
            build_presence_bitmap(store.index_candles(), SERIES_KEY)
        )
        return _fill_gaps(
            delivery,
            materialize(gaps.find_empty_ranges(presence_bitmap)),
            presence_bitmap,
        )

    appended, _ = INDEX_PAGES.feed(store, raw_klines, process_batch)
    store.table(MISSING_RANGES).replace(gaps.find_interior_gaps(store.index_candles()))
    return appended


def reload_ranges(
    store: Store, raw_klines: DataFrame, requested_ranges: DataFrame
) -> Written:
    """Backfill like ``repair_gaps``, but only from gap_start through gap_end for the series in ``requested_ranges``.

    The ranges can come from a gap report or cover any period, such as a day. Only stored candles and archived pages
    near them are read. The missing ranges table is overwritten with the gaps that remain in these ranges.
    """
    ranges = materialize(gaps.expand_to_whole_minutes(requested_ranges))
    stored = prune_to_ranges(store.index_candles(), ranges).select(*INDEX_KEY)
    appended, _ = INDEX_PAGES.feed(
        store,
        raw_klines,
        lambda delivery: _fill_gaps(
            delivery, ranges, build_presence_bitmap(stored, SERIES_KEY)
        ),
    )
    presence_bitmap = build_presence_bitmap(
        stored.union(appended.rows.select(*INDEX_KEY)), SERIES_KEY
    )
    store.table(MISSING_RANGES).replace(
        gaps.find_gaps_in_ranges(ranges, presence_bitmap)
        .drop(*RANGE_COLUMNS)
        .distinct()
    )
    return appended


def _fill_gaps(
    delivery: ResponseBatch, ranges: DataFrame, presence_bitmap: DataFrame
) -> Written:
    """Append the first bar for each minute in ``ranges`` that is before the watermark and not in ``presence_bitmap``."""
    pages = delivery.overlapping(ranges.withColumn("bar_interval", F.lit("1m")))
    missing_bars = gaps.filter_bars_in_gaps(
        index_pages.explode_bars(pages),
        presence_bitmap,
        StoreTarget(delivery.store).series_marks(),
    )
    backfill_bars = overlapping(
        first_per_key(missing_bars, [*SERIES_KEY, "slot"], FETCH_ORDER),
        ranges,
        SERIES_KEY,
        "timestamp",
        "timestamp",
    )
    return _append_missing(
        delivery.store, backfill_bars.withColumn("data_id", index_data_id())
    )


def _get_latest_versions(delivery: ResponseBatch) -> DataFrame:
    """Return the last fetched version of each one-minute candle in the batch, which may come from an archived page."""
    incoming_pages = delivery.given.filter(
        "bar_interval = '1m' AND first_time IS NOT NULL"
    )
    pages = incoming_pages.withColumn("is_given", F.lit(True))
    if delivery.version.paths:
        ranges = incoming_pages.selectExpr(
            *INDEX_PAGES.key, "first_time AS range_start", "last_time AS range_end"
        )
        archived_pages = delivery.overlapping(ranges).join(
            incoming_pages, "response_id", "left_anti"
        )
        pages = pages.unionByName(archived_pages.withColumn("is_given", F.lit(False)))
    bars = index_pages.explode_bars(pages, None, "is_given")
    latest = last_per_key(
        bars, INDEX_KEY, FETCH_ORDER, is_offered=F.bool_or("is_given")
    ).filter("is_offered")
    return materialize(
        latest.withColumn("data_id", index_data_id()).select(*schemas.INDEX_DATA.names)
    )


def merge_revisions(store: Store, raw_klines: DataFrame) -> DataFrame:
    """Upsert the last fetched version of each candle in the input pages, and read back the changed rows.

    A series' latest candle is usually stored before its minute closes, and the incremental load never
    updates it. ``action`` is 'insert' or 'update', and ``old_close`` is the close price before an update.

    Each candle is updated in the table that holds it. If a store has index candles in both tables and the job fails
    between the two upserts, the next run applies the remaining changes.
    """
    latest, _ = INDEX_PAGES.feed(store, raw_klines, _get_latest_versions)
    existing = get_existing_candles(
        store.index_candles(), latest, INDEX_KEY, "in_lake", *OHLC
    )
    existing = existing.select(*INDEX_KEY, "in_lake", F.struct(*OHLC).alias("old"))
    changes = materialize(
        latest.join(existing, INDEX_KEY, "left").filter(
            ~F.struct(*OHLC).eqNullSafe(F.col("old"))
        )
    )
    in_lake = F.coalesce("in_lake", F.lit(marks.is_lake_mode(store)))

    def upsert(table: Table, df: DataFrame) -> DataFrame:
        return table.upsert(df, INDEX_KEY, time="timestamp").rows.select(
            *INDEX_KEY, *OHLC
        )

    written = upsert(store.index_data, changes.filter(~in_lake))
    written = written.union(
        upsert(store.market_data, index_pages.to_market_data(changes.filter(in_lake)))
    )
    return written.join(changes.select(*INDEX_KEY, "old"), INDEX_KEY).selectExpr(
        *INDEX_KEY,
        "IF(old IS NULL, 'insert', 'update') AS action",
        *OHLC,
        "old.close AS old_close",
    )


def build_hourly_bars(store: Store) -> Written:
    """Rebuild the hourly bars from all stored index candles."""
    return store.table(HOURLY_BARS).replace(resample(store.index_candles(), ["1h"]))


def extend_hourly_bars(store: Store, raw_klines: DataFrame) -> Written:
    """Append new and late-arriving candles, and rebuild only the affected hourly bars.

    Bars are written first, so if the job fails between the two writes, the next run reprocesses the same candles.
    """

    def extract_candles(delivery: ResponseBatch) -> DataFrame:
        bars = index_pages.explode_bars(delivery.given, "1m")
        return materialize(
            index_pages.get_first_versions(bars).select(*schemas.INDEX_DATA.names)
        )

    stored = store.index_candles()
    incoming, _ = INDEX_PAGES.feed(store, raw_klines, extract_candles)
    new_candles = materialize(
        get_new_candles(stored, incoming, INDEX_KEY).withColumn(
            "bar_start", floor_time("timestamp", HOUR)
        )
    )
    same_day_candles = prune_to_matching_days(stored, new_candles).withColumn(
        "bar_start", floor_time("timestamp", HOUR)
    )
    same_bar_candles = same_day_candles.join(
        new_candles.select(*BAR_KEY).distinct(), BAR_KEY, "left_semi"
    ).select(*new_candles.columns)
    with cached(resample(new_candles.union(same_bar_candles), ["1h"])) as rebuilt_bars:
        store.table(HOURLY_BARS).upsert(rebuilt_bars, BAR_KEY, time="bar_start")
    return _append_missing(store, new_candles)
