"""Shared helpers for the built-in queries: a default run time, and sandbox stores and databases."""

from __future__ import annotations

from contextlib import AbstractContextManager, nullcontext
from datetime import datetime

from pyspark.sql import SparkSession

from candlemill.session import new_scratch_path
from candlemill.sources.database import Database
from candlemill.sources.dataset import Dataset
from candlemill.sources.layouts import TableLayout
from candlemill.sources.store import Store

# Queries never read the system clock, so they are reproducible. This is "now" unless the caller overrides it.
RUN_TIME = datetime(2025, 1, 1, 12)


def create_sandbox_store(dataset: Dataset, *layouts: TableLayout) -> Store:
    """Create a store in the shared directory with writable copies of the dataset tables given by ``layouts``."""
    return Store(dataset.spark, new_scratch_path(dataset.spark, "store")).adopt(
        dataset, *layouts
    )


def open_sandbox_database(
    spark: SparkSession, database: Database | None
) -> AbstractContextManager[Database]:
    """Return a context manager for ``database``, or for a temporary in-process database if none is given."""
    return nullcontext(database) if database else Database.in_process(spark)
