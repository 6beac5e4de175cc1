"""Queries that normalize and audit raw candle responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlemill.functions.keys import index_data_id, option_data_id
from candlemill.jobs import audits
from candlemill.operators import index_pages, option_responses, paging, quality
from candlemill.operators.high_water import series_marks
from candlemill.plans.trial import create_sandbox_store
from candlemill.schemas import OHLC, OHLCV, SERIES_KEY
from candlemill.sources.dataset import Dataset


def _load_landed_candles(data: Dataset) -> DataFrame:
    return option_responses.explode_candles(
        option_responses.parse_responses(data["raw_candles"])
    )


def normalize_option_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid option responses into one typed row per candle, including its key."""
    candles = _load_landed_candles(Dataset(spark, data_dir)).withColumn(
        "data_id", option_data_id()
    )
    return candles.select(
        "response_id",
        "position",
        "data_id",
        "instrument_id",
        "instrument_name",
        "timestamp",
        *OHLCV,
    )


def normalize_index_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid index pages into one typed row per bar, including its key."""
    bars = index_pages.explode_bars(
        index_pages.parse_pages(Dataset(spark, data_dir)["raw_klines"])
    )
    keyed_bars = bars.withColumn("data_id", index_data_id())
    return keyed_bars.select(
        "response_id",
        "position",
        "data_id",
        *SERIES_KEY,
        "bar_interval",
        "timestamp",
        *OHLC,
    )


def candle_response_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected option responses to a table and return them with their rejection reasons."""
    dataset = Dataset(spark, data_dir)
    rejected = audits.audit_responses(
        create_sandbox_store(dataset), dataset["raw_candles"]
    )
    return rejected.rows.select(
        "response_id", "instrument_id", "fetched_at", "reason", "detail"
    )


def index_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result and time range of each index page."""
    return index_pages.audit_pages(
        index_pages.parse_pages(Dataset(spark, data_dir)["raw_klines"])
    )


def index_page_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how far each series' high-water mark can advance without skipping a missing page."""
    dataset = Dataset(spark, data_dir)
    return paging.scan_contiguous_pages(
        index_pages.parse_pages(dataset["raw_klines"]),
        series_marks(dataset["index_data"]),
    )


def candle_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find option candles whose values changed between fetches."""
    return quality.find_revisions(_load_landed_candles(Dataset(spark, data_dir)))


def reconcile_option_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile landed candles with stored ones, reporting matching, mismatched, pending and missed per instrument."""
    dataset = Dataset(spark, data_dir)
    return quality.reconcile(_load_landed_candles(dataset), dataset["market_data"])


def fetch_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of failed candle requests per instrument, with their recovery times."""
    return option_responses.find_failure_streaks(
        Dataset(spark, data_dir)["raw_candles"]
    )
