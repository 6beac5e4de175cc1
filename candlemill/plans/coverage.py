"""Completeness and data quality queries for stored candles."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.keys import price_index_from_symbol
from candlemill.functions.times import timestamp_lit
from candlemill.jobs import audits
from candlemill.operators import gaps, high_water, paging, quality
from candlemill.operators.coverage_lookup import get_coverage_as_of
from candlemill.plans.trial import RUN_TIME, create_sandbox_store
from candlemill.sources.dataset import Dataset
from candlemill.sources.layouts import INDEX_DATA, INSTRUMENTS, MARKET_DATA


def find_index_gaps(
    spark: SparkSession,
    data_dir: str,
    index_name: str | None = None,
    exchange: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Find missing minute ranges per index series and year, with optional filters."""
    return gaps.find_yearly_gaps(
        Dataset(spark, data_dir).index_series(index_name, exchange, year)
    )


def first_incomplete_year(
    spark: SparkSession,
    data_dir: str,
    index_name: str | None = None,
    exchange: str | None = None,
    start_year: int | None = None,
) -> DataFrame:
    """Find the year and timestamp from which each index series' historical load must resume."""
    return high_water.first_incomplete_year(
        Dataset(spark, data_dir).index_series(index_name, exchange), start_year
    )


def index_high_water(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    index_name: str | None = None,
    exchange: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Report each index series' stored time range per year and its lag, with optional filters."""
    return high_water.compute_yearly_high_water_marks(
        Dataset(spark, data_dir).index_series(index_name, exchange, year), run_time
    )


def index_coverage_lookup(
    spark: SparkSession,
    data_dir: str,
    index_name: str | None = None,
    exchange: str | None = None,
    at: datetime | None = None,
    year: int | None = None,
) -> DataFrame:
    """Report each requested series' high-water mark and missing data for that year, as of the request time.

    If given, ``at`` (or else the end of ``year``) replaces the ``price_requests`` table with request 0 for all
    series. ``index_name`` and ``exchange`` filter the series.
    """
    data = Dataset(spark, data_dir)
    candles = data.index_series(index_name, exchange)
    if at is None and year is None:
        return get_coverage_as_of(data["price_requests"], candles)
    request_cols = {
        "request_id": F.lit(0).cast("long"),
        "ts": timestamp_lit(at or datetime.max.replace(year=year)),
    }
    price_indexes = candles.select(
        price_index_from_symbol("index_name").alias("price_index")
    ).distinct()
    return get_coverage_as_of(price_indexes.withColumns(request_cols), candles)


def index_backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the fewest 500-minute page requests that cover all gaps in each index series."""
    return paging.build_backfill_plan(Dataset(spark, data_dir)["index_data"])


def index_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily completeness for each index series, including days with no data."""
    return gaps.compute_daily_coverage(Dataset(spark, data_dir)["index_data"])


def exchange_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps that affect an entire exchange rather than individual series."""
    return gaps.find_exchange_outages(Dataset(spark, data_dir)["index_data"])


def fill_index_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each index series on a regular minute grid, forward-filling the close across gaps of up to an hour."""
    return gaps.forward_fill_gaps(Dataset(spark, data_dir)["index_data"])


def option_load_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each option's lifetime coverage and gaps, and check its completion flag against the stored data."""
    data = Dataset(spark, data_dir)
    return gaps.compute_option_coverage(data["instruments"], data["market_data"])


def candle_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write stored candles that violate a data quality rule to a quarantine table, and return them."""
    quarantined = audits.audit_candles(
        create_sandbox_store(
            Dataset(spark, data_dir), INSTRUMENTS, MARKET_DATA, INDEX_DATA
        )
    )
    return quarantined.rows.select(
        "source", "exchange", "series", "timestamp", "rules", "copies"
    )


def index_price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find index candles whose close deviates by more than 2% from the median of the preceding 30 minutes."""
    return quality.find_price_spikes(Dataset(spark, data_dir)["index_data"])


def cross_venue_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly basis between spot index candles and the options exchange's index price."""
    data = Dataset(spark, data_dir)
    return quality.compute_hourly_basis(data["index_data"], data["index_prices"])


def tick_size_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find traded option candles whose close violates the instrument's tiered tick size."""
    data = Dataset(spark, data_dir)
    return quality.find_off_tick_trades(data["market_data"], data["instruments"])
