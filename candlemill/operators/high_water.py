"""High-water marks and resume points for incremental loads of options and index series.

Candles are always aggregated to one row per key before joining.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.times import (
    MICROSECOND,
    MINUTE,
    SECOND,
    elapsed,
    timestamp_lit,
    interval_lit,
    to_epoch,
    year_start,
)
from candlemill.operators.lookups import look_up
from candlemill.operators.ordering import with_global_row_number
from candlemill.schemas import RANGE_COLUMNS, SERIES_KEY


def option_marks(market_data: DataFrame) -> DataFrame:
    """Return the latest stored candle timestamp per instrument_id as ``max_timestamp``."""
    return market_data.groupBy("instrument_id").agg(
        F.max("timestamp").alias("max_timestamp")
    )


def series_marks(index_data: DataFrame) -> DataFrame:
    """Return the latest stored candle timestamp per index series as ``mark``."""
    return index_data.groupBy(*SERIES_KEY).agg(F.max("timestamp").alias("mark"))


def filter_after_high_water_marks(bars: DataFrame, marks: DataFrame) -> DataFrame:
    """Return index bars after their series' high-water mark, keeping all bars for series without one."""
    return (
        look_up(bars, marks, "left", SERIES_KEY)
        .filter("mark IS NULL OR timestamp > mark")
        .drop("mark")
    )


def get_load_progress(
    instruments: DataFrame, marks: DataFrame, include_unloaded: bool = False
) -> DataFrame:
    """Return instruments with their high-water marks, numbered by descending expiry."""
    attributes = instruments.select(
        "instrument_id",
        "instrument_name",
        "is_active",
        "creation_timestamp",
        "expiration_timestamp",
    )
    progress = attributes.join(
        marks, "instrument_id", "left" if include_unloaded else "inner"
    )
    return with_global_row_number(
        progress, [F.desc_nulls_first("expiration_timestamp"), F.asc("instrument_id")]
    )


def get_pending_ranges(instruments: DataFrame, marks: DataFrame) -> DataFrame:
    """Return each instrument's inclusive range to load, from after its high-water mark (or from creation) to expiry."""
    bounds = {
        "cold_start": F.col("max_timestamp").isNull(),
        "range_start": F.coalesce(
            F.col("max_timestamp") + interval_lit(MINUTE), "creation_timestamp"
        ),
        "range_end": F.col("expiration_timestamp"),
    }
    ranges = instruments.join(marks, "instrument_id", "left").withColumns(bounds)
    return ranges.select(
        "instrument_id", "instrument_name", "price_index", "is_active", *bounds
    )


def with_option_ranges(df: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add each row's instrument name, price_index and pending range. All are null if the instrument is not due."""
    range_lookup = ranges.select(
        "instrument_id", "instrument_name", "price_index", *RANGE_COLUMNS
    )
    return look_up(df.drop("instrument_name"), range_lookup, "left")


def with_series_ranges(
    df: DataFrame, marks: DataFrame, until: datetime, is_due: Column
) -> DataFrame:
    """Add the series' pending range to ``is_due`` rows: after the high-water mark, if any, and before ``until``."""
    start = F.coalesce(
        F.col("mark") + interval_lit(MICROSECOND), timestamp_lit(datetime.min)
    )
    bounds = {
        "range_start": F.when(is_due, start),
        "range_end": F.when(is_due, timestamp_lit(until - MICROSECOND)),
    }
    return look_up(df, marks, "left", SERIES_KEY).withColumns(bounds).drop("mark")


def build_fetch_plan(ranges: DataFrame) -> DataFrame:
    """Convert pending ranges to request parameters. The exchange expects whole seconds expressed in milliseconds."""
    plan = ranges.select(
        "instrument_id",
        "instrument_name",
        "is_active",
        "cold_start",
        (to_epoch("range_start", SECOND) * 1000).alias("start_ms"),
        (to_epoch("range_end", SECOND) * 1000).alias("end_ms"),
    )
    return plan.withColumn("needed", F.expr("coalesce(start_ms <= end_ms, false)"))


def _compute_yearly_spans(index_data: DataFrame) -> DataFrame:
    return index_data.groupBy(*SERIES_KEY, F.year("timestamp").alias("year")).agg(
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def compute_yearly_high_water_marks(index_data: DataFrame, now: datetime) -> DataFrame:
    """Return time ranges per series and year. The latest year holds the high-water mark and its lag behind ``now``."""
    is_latest_year = F.col("year") == F.max("year").over(
        Window.partitionBy(*SERIES_KEY)
    )
    lag = F.when(
        F.col("is_mark"), F.floor(elapsed("last_timestamp", timestamp_lit(now), MINUTE))
    )
    return (
        _compute_yearly_spans(index_data)
        .withColumn("is_mark", is_latest_year)
        .withColumn("lag_minutes", lag)
    )


def first_incomplete_year(
    index_data: DataFrame, start_year: int | None = None, step: timedelta = MINUTE
) -> DataFrame:
    """Find each series' backfill resume point: the first year that is missing its final candle.

    The search starts at ``start_year``, which defaults to the series' first stored year. Gaps within a year are
    ignored here and covered by the gap report.
    """
    first_year = (
        F.min("year").over(Window.partitionBy(*SERIES_KEY))
        if start_year is None
        else F.lit(start_year)
    )
    yearly_spans = _compute_yearly_spans(index_data).withColumn(
        "first_year", first_year
    )
    # The resume year can only be the first year, a stored year, or the year after a stored year.
    candidates = yearly_spans.selectExpr(
        *SERIES_KEY,
        "first_year",
        "stack(3, first_year, NULL, year, last_timestamp, year + 1, NULL) AS (year, reached)",
    )
    incomplete_years = (
        candidates.filter("year >= first_year")
        .groupBy(*SERIES_KEY, "first_year", "year")
        .agg(F.max("reached").alias("reached"))
        .withColumn("reached", F.coalesce("reached", year_start("year")))
        .filter(F.col("reached") < year_start(F.col("year") + 1) - interval_lit(step))
    )
    return incomplete_years.groupBy(*SERIES_KEY).agg(
        F.min("year").alias("resume_year"),
        F.min("reached").alias("resume_timestamp"),
        F.expr("min(year - first_year) AS complete_years"),
    )
