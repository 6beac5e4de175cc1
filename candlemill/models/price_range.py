"""Forecast the hourly price range of each index series with an AR(2) model."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.times import HOUR, timestamp_lit, interval_lit
from candlemill.models.least_squares import fit_plane
from candlemill.operators.bars import resample
from candlemill.schemas import SERIES_KEY
from candlemill.session import materialize


def forecast_ranges(
    index_data: DataFrame, train_before: datetime, min_candles: int = 30
) -> DataFrame:
    """Return the actual and predicted ``ln(ln(high / low))`` for each hour from ``train_before`` onward.

    A single linear model, pooled across all series, is trained on the hours before that cutoff. Hours with fewer
    than ``min_candles`` valid candles are excluded. Predictions are null if the fit has no unique solution.
    """
    hourly_ranges = (
        resample(index_data.filter("low > 0 AND high > low"), ["1h"])
        .filter(F.col("candles") >= min_candles)
        .selectExpr(
            *SERIES_KEY, "bar_start AS hour_start", "ln(ln(high / low)) AS actual"
        )
    )
    window = Window.partitionBy(*SERIES_KEY).orderBy("hour_start")
    lag_columns = {
        "last": F.lag("actual").over(window),
        "second_last": F.lag("actual", 2).over(window),
        "unbroken": F.lag("hour_start", 2).over(window)
        == F.col("hour_start") - interval_lit(2 * HOUR),
    }
    examples = materialize(hourly_ranges.withColumns(lag_columns).filter("unbroken"))
    is_train = F.col("hour_start") < timestamp_lit(train_before)
    fit = fit_plane(
        examples.filter(is_train), [], "actual", "last", "second_last"
    ).first()
    predicted = F.lit(None).cast("double")
    if fit.is_unique:
        predicted = (
            fit.intercept
            + fit.slope_a * F.col("last")
            + fit.slope_b * F.col("second_last")
        )
    forecast_columns = {
        "predicted": predicted,
        "training_rows": F.lit(fit.points).cast("long"),
    }
    return (
        examples.filter(~is_train)
        .withColumns(forecast_columns)
        .select(*SERIES_KEY, "hour_start", "actual", *forecast_columns)
    )
