"""Estimate the fixed overhead and per-row runtime of collector iterations for capacity planning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.operators.run_stats import SESSION_KEY


def fit_runtime_regression(entries: DataFrame, min_iterations: int = 5) -> DataFrame:
    """Fit a linear regression of iteration duration, in seconds, on rows processed for each session."""
    observations = entries.filter("duration_seconds > 0").selectExpr(
        *SESSION_KEY, "duration_seconds AS y", "double(data_written) + data_failed AS x"
    )
    fits = observations.groupBy(*SESSION_KEY).agg(
        F.expr("count(*) AS iterations"),
        F.expr("regr_intercept(y, x) AS base_seconds"),
        F.expr("regr_slope(y, x) AS seconds_per_row"),
        F.expr(
            "IF(min(y) < max(y) AND min(x) < max(x), regr_r2(y, x), NULL) AS r_squared"
        ),
        F.expr("min(x) < max(x) AS varies"),
    )
    return fits.filter(F.col("varies") & (F.col("iterations") >= min_iterations)).drop(
        "varies"
    )
