"""Queries on the collectors' run logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.jobs import audits
from candlemill.models.run_cost import fit_runtime_regression
from candlemill.operators import run_stats
from candlemill.plans.trial import create_sandbox_store
from candlemill.sources.dataset import Dataset


def ingest_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load log lines into a typed table, quarantine malformed lines, and return the parsed entries."""
    dataset = Dataset(spark, data_dir)
    entries = audits.ingest_log(create_sandbox_store(dataset), dataset["run_log"])
    return entries.rows.withColumn("stages", F.col("stages.stage"))


def run_iteration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute throughput, memory usage and running totals for each iteration."""
    return run_stats.compute_iteration_stats(
        run_stats.parse_log_entries(Dataset(spark, data_dir)["run_log"])
    )


def run_stage_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily runtime and memory usage by stage."""
    return run_stats.compute_stage_cost(
        run_stats.parse_log_entries(Dataset(spark, data_dir)["run_log"])
    )


def fit_run_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate an iteration's fixed overhead and per-row runtime for each session."""
    return fit_runtime_regression(
        run_stats.parse_log_entries(Dataset(spark, data_dir)["run_log"])
    )
