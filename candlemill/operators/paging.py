"""Pagination of index series: plan backfill requests and advance high-water marks over landed pages.

Both are greedy scans in which each step depends on the previous one. Spark first reduces the candles to a few
numbers per gap or page start. A task then streams through those in order with a single cursor.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, islice

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlemill.functions.times import MICROSECOND, MINUTE, from_epoch, to_epoch
from candlemill.operators.index_pages import explode_bars
from candlemill.operators.presence import find_gaps, build_presence_bitmap
from candlemill.schemas import INT, LONG, SERIES_KEY, STRING, build_schema

# Pickle this module's functions by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of candles a spot exchange returns per request.
PAGE_MINUTES = 500

_ROWS_PER_BATCH = 10_000

SeriesScanner = Callable[[Iterable[tuple]], Iterator[tuple]]


def _scan_each_series(
    rows: DataFrame, order: str, scanner: SeriesScanner, output_schema: StructType
) -> DataFrame:
    """Apply ``scanner`` to the non-key columns of each series' sorted rows. The key columns must come first."""
    schema = build_schema(
        build_schema(index_name=STRING, exchange=STRING), output_schema
    )
    key_length = len(SERIES_KEY)

    def scan_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records = (
            row for batch in batches for row in batch.itertuples(index=False, name=None)
        )
        by_series = groupby(records, lambda row: row[:key_length])
        results = (
            key + result
            for key, group in by_series
            for result in scanner(row[key_length:] for row in group)
        )
        while batch := list(islice(results, _ROWS_PER_BATCH)):
            yield pd.DataFrame(batch, columns=schema.names)

    return (
        rows.repartition(*SERIES_KEY)
        .sortWithinPartitions(*SERIES_KEY, order)
        .mapInPandas(scan_partition, schema)
    )


def _plan_page_requests(missing_ranges: Iterable[tuple], page: int) -> Iterator[tuple]:
    request_no = 0
    page_start = None
    missing_points = 0
    for minute, gap_end in missing_ranges:
        while minute <= gap_end:
            if page_start is None or minute >= page_start + page:
                if request_no:
                    yield request_no, page_start, missing_points
                request_no = request_no + 1
                page_start = minute
                missing_points = 0
            next_minute = min(gap_end + 1, page_start + page)
            missing_points = missing_points + next_minute - minute
            minute = next_minute
    yield request_no, page_start, missing_points


def build_backfill_plan(
    index_data: DataFrame, page_minutes: int = PAGE_MINUTES
) -> DataFrame:
    """Plan the fewest page requests that cover every gap. Each starts at the first missing minute not yet covered."""
    if page_minutes < 1:
        raise ValueError("a page must hold at least one minute")
    gaps = find_gaps(build_presence_bitmap(index_data, SERIES_KEY), SERIES_KEY)
    output_schema = build_schema(
        request_no=LONG, request_start=LONG, missing_points=INT
    )
    plan = _scan_each_series(
        gaps,
        "first_absent",
        partial(_plan_page_requests, page=page_minutes),
        output_schema,
    )
    return plan.withColumn("request_start", from_epoch("request_start", MINUTE))


def _advance_cursor(pages: Iterable[tuple], step: int) -> Iterator[tuple]:
    start_mark, move_count = None, 0
    for origin, page_start, page_end in pages:
        if start_mark is None:
            start_mark = origin
            cursor = origin
            safe_mark = origin
            landed_until = page_end
        if page_start > cursor + step and safe_mark > cursor:
            cursor, move_count = safe_mark, move_count + 1
        if page_start <= cursor + step:
            safe_mark = max(safe_mark, page_end)
        landed_until = max(landed_until, page_end)
    yield start_mark, safe_mark, move_count + (safe_mark > cursor), landed_until


def scan_contiguous_pages(pages: DataFrame, marks: DataFrame) -> DataFrame:
    """Compute how far each high-water mark can advance over contiguous pages of minute bars without skipping a page."""
    page_bounds = (
        explode_bars(pages, "1m")
        .groupBy(*SERIES_KEY, "response_id")
        .agg(F.min("timestamp").alias("begins"), F.max("timestamp").alias("ends"))
    )
    # Among pages that share a start time, or start before the mark, only the one that ends latest matters.
    page_ranges = (
        page_bounds.join(marks, SERIES_KEY, "left")
        .groupBy(
            *SERIES_KEY,
            to_epoch(F.coalesce("mark", "begins"), MICROSECOND).alias("origin"),
            to_epoch(F.greatest("mark", "begins"), MICROSECOND).alias("first"),
        )
        .agg(to_epoch(F.max("ends"), MICROSECOND).alias("last"))
    )
    output_schema = build_schema(
        start_mark=LONG, safe_mark=LONG, moves=LONG, landed_until=LONG
    )
    advanced_marks = _scan_each_series(
        page_ranges,
        "first",
        partial(_advance_cursor, step=MINUTE // MICROSECOND),
        output_schema,
    )
    timestamp_columns = ("start_mark", "safe_mark", "landed_until")
    return advanced_marks.withColumns(
        {name: from_epoch(name, MICROSECOND) for name in timestamp_columns}
    )
