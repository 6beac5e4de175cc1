"""Fit a GARCH(1, 1) model to each index series and forecast the next day's volatility.

Minute returns within an hour share one conditional variance::

    variance(next hour) = omega + alpha * mean squared return(this hour) + beta * variance(this hour)

Their Gaussian likelihood then depends only on each hour's count and mean square. Spark aggregates all returns to
these two sufficient statistics, so a series is fitted to its full history from at most 8,784 rows per year.

Outliers are capped rather than dropped. A return far larger than is typical for its day is capped according to how
much of it persists, so a crash counts in full, while a bad print that the next candles reverse counts only as a large
return.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.times import HOUR, MINUTE, from_epoch, interval_lit, to_epoch
from candlemill.models.search import refine_grid_search
from candlemill.operators.periods import partition_by_day
from candlemill.operators.volatility import annualized_volatility
from candlemill.schemas import INDEX_KEY, SERIES_KEY
from candlemill.session import repartition_for_compute

# Pickle this module's functions by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_PERSISTENCE = 0.999
_FORECAST_HOURS = 24
# A return is capped at its persistent component plus this multiple of the day's median absolute return. Zero returns
# are excluded from the median, since they are the majority when the price step is coarse.
_FULL_WEIGHT = 8
# Number of closes on each side of a return used to measure its persistent component.
_WITNESSES = 3
_FIT_SCHEMA = (
    "index_name string, exchange string, return_count long, omega double, alpha double, beta double, "
    "likelihood_gain double, long_run double, next_hour long, forecast double"
)


def _fit_series(hours: pd.DataFrame) -> pd.DataFrame:
    hours = hours.sort_values("hour")
    counts = hours["returns"].to_numpy()
    mean_squares = hours["mean_square"].to_numpy()
    gaps = np.diff(hours["hour"], prepend=hours["hour"].iloc[0] - 1) - 1
    long_run_variance = np.average(mean_squares, weights=counts)

    def evaluate(persistence, reaction):
        """Return twice the negative log-likelihood and the next variance, both relative to the long-run baseline."""
        persistence = persistence * _MAX_PERSISTENCE
        variance, loss = np.ones_like(persistence), 0
        for count, mean_square, gap_hours in zip(
            counts, mean_squares / (long_run_variance or 1), gaps
        ):
            if gap_hours:
                variance = 1 + persistence**gap_hours * (variance - 1)
            loss = loss + count * (
                np.log(variance) + mean_square / variance - mean_square
            )
            variance = 1 + persistence * (
                variance + reaction * (mean_square - variance) - 1
            )
        return loss, variance

    best_params = refine_grid_search(lambda *params: evaluate(*params)[0], 2, points=15)
    loss, next_variance = evaluate(*best_params)
    persistence = best_params[0] * _MAX_PERSISTENCE
    reaction = best_params[1]
    mean_decay = np.mean(persistence ** np.arange(_FORECAST_HOURS))
    return (
        hours[SERIES_KEY]
        .head(1)
        .assign(
            return_count=counts.sum(),
            omega=long_run_variance * (1 - persistence),
            alpha=persistence * reaction,
            beta=persistence * (1 - reaction),
            likelihood_gain=-loss / 2,
            long_run=long_run_variance,
            next_hour=hours["hour"].iloc[-1] + 1,
            forecast=long_run_variance * (1 + (next_variance - 1) * mean_decay),
        )
    )


def _compute_weighted_squared_returns(index_data: DataFrame) -> DataFrame:
    """Compute ``square``, the squared capped log return, for each candle with a predecessor exactly a minute earlier."""
    closes = partition_by_day(
        index_data.where("close > 0").select(*INDEX_KEY, "close"),
        SERIES_KEY,
        before=HOUR,
        after=HOUR,
    )
    day_window = Window.partitionBy(*SERIES_KEY, "day", "offset")
    ordered_window = day_window.orderBy("timestamp")
    lags = [
        F.lag(F.log("close"), step + 1).over(ordered_window)
        for step in range(_WITNESSES)
    ]
    leads = [
        F.lead(F.log("close"), step).over(ordered_window) for step in range(_WITNESSES)
    ]
    is_consecutive = F.lag("timestamp").over(ordered_window) + interval_lit(
        MINUTE
    ) == F.col("timestamp")
    # At either end of a series, a single close is not enough to confirm that a move persists.
    has_enough_closes = lags[1].isNotNull() & leads[1].isNotNull()
    persistent_move = F.least(
        *(F.abs(later - earlier) for earlier in lags for later in leads)
    )
    abs_return = F.when(is_consecutive, F.abs(leads[0] - lags[0]))
    move_cols = {
        "size": abs_return,
        "lasting": F.when(has_enough_closes, persistent_move).otherwise(0),
    }
    cap = F.col("lasting") + _FULL_WEIGHT * F.median(F.nullifzero("size")).over(
        day_window
    )
    returns = closes.withColumns(move_cols).where("size IS NOT NULL")
    return returns.withColumn("square", F.least("size", cap) ** 2).where("is_own")


def fit_garch(index_data: DataFrame) -> DataFrame:
    """Return each series' fitted parameters and annualized volatility, in percent, for the day after its last hour.

    ``likelihood_gain`` is the log-likelihood improvement over a constant-variance model; for a short series it shows
    how weakly the parameters are identified. Across data gaps, the variance reverts towards its mean.
    """
    hourly_stats = (
        _compute_weighted_squared_returns(index_data)
        .groupBy(*SERIES_KEY, to_epoch("timestamp", HOUR).alias("hour"))
        .agg(F.count("*").alias("returns"), F.avg("square").alias("mean_square"))
    )
    fits = (
        repartition_for_compute(hourly_stats, *SERIES_KEY)
        .groupBy(*SERIES_KEY)
        .applyInPandas(_fit_series, _FIT_SCHEMA)
    )
    return fits.withColumns(
        {
            "long_run_volatility": annualized_volatility("long_run"),
            "forecast_start": from_epoch("next_hour", HOUR),
            "forecast_volatility": annualized_volatility("forecast"),
        }
    ).drop("long_run", "next_hour", "forecast")
