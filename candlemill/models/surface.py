"""Daily volatility surfaces per underlying, free of static arbitrage.

The surface is SSVI (Gatheral and Jacquier, 2014). Total implied variance at log moneyness k is::

    theta / 2 * (1 + rho * phi * k + sqrt((phi * k + rho) ** 2 + 1 - rho ** 2))
    phi = eta / (theta ** gamma * (1 + theta) ** (1 - gamma))

where theta is an expiry's at-the-money total variance. There is no calendar arbitrage if theta is non-decreasing
in time to expiry, and no butterfly arbitrage if gamma <= 1/2 and eta * (1 + |rho|) <= 2. The search is
constrained to parameters that meet these conditions.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.black_scholes import with_model_values
from candlemill.functions.times import YEAR, day_of, elapsed
from candlemill.models.implied import get_last_hourly_trades, select_smile_points
from candlemill.models.search import refine_grid_search
from candlemill.operators.asof import get_latest_prices
from candlemill.operators.lookups import look_up
from candlemill.session import materialize, repartition_for_compute

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SURFACE_KEY = ["price_index", "day"]
_SLICE_KEY = [*_SURFACE_KEY, "expiration_timestamp"]
_FIT_SCHEMA = "price_index string, day date, terms array<double>, thetas array<double>, rho double, eta double, gamma double"

# Quotes are binned into log-moneyness cells of this width to bound the input size of each calibration.
_CELL_WIDTH = 0.01
# Volatility residuals above this threshold are penalised linearly, so outliers can't distort the surface.
_OUTLIER_THRESHOLD = 0.02
_MAX_RHO = 0.99
_LEVEL_STEPS = 4


def _total_variance(k, theta, rho, phi, sqrt=np.sqrt):
    shifted = phi * k + rho
    return theta / 2 * (1 + rho * phi * k + sqrt(shifted * shifted + 1 - rho * rho))


def _phi(theta, eta, gamma):
    return eta / (theta**gamma * (1 + theta) ** (1 - gamma))


def _to_ssvi_params(skew: np.ndarray, wings: np.ndarray, decay: np.ndarray) -> tuple:
    """Map unit-cube coordinates to arbitrage-free SSVI parameters (rho, eta, gamma)."""
    rho = _MAX_RHO * (2 * skew - 1)
    return rho, wings * 2 / (1 + np.abs(rho)), decay / 2


def _fit_isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Fit a weighted isotonic regression to each row using the max-min formula."""
    fitted = np.zeros_like(values)
    for start in range(len(weights)):
        means = np.cumsum(values[:, start:] * weights[start:], axis=1) / np.cumsum(
            weights[start:]
        )
        suffix_min = np.minimum.accumulate(means[:, ::-1], axis=1)[:, ::-1]
        fitted[:, start:] = np.maximum(fitted[:, start:], suffix_min)
    return fitted


def _calibrate_surface(cells: pd.DataFrame) -> pd.DataFrame:
    """Calibrate one surface and return its ``terms`` (years to each traded expiry), ``thetas`` and shape parameters."""
    k = cells["log_strike"].to_numpy()
    market_vols = cells["volatility"].to_numpy()
    years = cells.groupby("expiration_timestamp")["years"].transform("mean").to_numpy()
    weights = np.sqrt(cells["quotes"].to_numpy())
    terms, term_index = np.unique(years, return_inverse=True)
    term_weights = np.eye(len(terms))[term_index] * weights[:, None]

    def compute_model_vols(theta, coords):
        rho, eta, gamma = _to_ssvi_params(*coords[:, :, None])
        return np.sqrt(
            _total_variance(
                k, theta[:, term_index], rho, _phi(theta, eta, gamma)[:, term_index]
            )
            / years
        )

    def fit_thetas(coords):
        initial_theta = (
            market_vols @ term_weights / term_weights.sum(axis=0)
        ) ** 2 * terms
        theta = np.tile(initial_theta, (coords.shape[1], 1))
        for _ in range(_LEVEL_STEPS):
            model_vols = compute_model_vols(theta, coords)
            robust_weights = model_vols / np.hypot(
                model_vols - market_vols, _OUTLIER_THRESHOLD
            )
            theta *= (
                (robust_weights * market_vols)
                @ term_weights
                / ((robust_weights * model_vols) @ term_weights)
            ) ** 2
        return _fit_isotonic(theta, term_weights.sum(axis=0) / terms**2)

    def compute_residuals(coords):
        return compute_model_vols(fit_thetas(coords), coords) - market_vols

    best = refine_grid_search(
        lambda *coords: np.hypot(
            compute_residuals(np.array(coords)), _OUTLIER_THRESHOLD
        )
        @ weights,
        3,
        points=5,
    )[:, None]
    rho, eta, gamma = _to_ssvi_params(*best[:, 0])
    return (
        cells[_SURFACE_KEY]
        .head(1)
        .assign(
            terms=[terms], thetas=[fit_thetas(best)[0]], rho=rho, eta=eta, gamma=gamma
        )
    )


def _with_volatility(df: DataFrame, log_strike: Column) -> DataFrame:
    """Add ``theta``, ``phi`` and ``volatility`` by evaluating each row's surface at its ``years`` to expiry.

    Total variance is interpolated linearly between traded expiries and extrapolated at constant volatility.
    """
    years = F.col("years")
    next_index = F.expr("size(filter(terms, term -> term < years))")
    prev_term, prev_theta = (
        F.zeroifnull(F.get(name, next_index - 1)) for name in ("terms", "thetas")
    )
    slope = (F.get("thetas", next_index) - prev_theta) / (
        F.get("terms", next_index) - prev_term
    )
    theta = prev_theta + F.coalesce(slope, F.try_divide(prev_theta, prev_term)) * (
        years - prev_term
    )
    variance = _total_variance(log_strike, *map(F.col, ("theta", "rho", "phi")), F.sqrt)
    return (
        df.withColumn("theta", theta)
        .withColumn("phi", _phi(*map(F.col, ("theta", "eta", "gamma"))))
        .withColumn("volatility", F.sqrt(variance / years))
    )


def _get_live_options_at_close(instruments: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return the options active at each day's last tick, with that tick's price and their years to expiry."""
    valid_ticks = ticks.where("price > 0")
    closes = get_latest_prices(valid_ticks, day_of("ts").alias("day"))
    tick_date_ranges = valid_ticks.groupBy("price_index").agg(
        day_of(F.min("ts")).alias("first"), day_of(F.max("ts")).alias("last")
    )
    active_range = {
        "first": F.greatest("first", day_of("creation_timestamp")),
        "last": F.least("last", day_of("expiration_timestamp")),
    }
    return (
        instruments.where(
            "option_type IN ('call', 'put') AND strike > 0 AND expiration_timestamp IS NOT NULL"
        )
        .join(tick_date_ranges, "price_index")
        .withColumns(active_range)
        .where("first <= last")
        .withColumn("day", F.explode(F.sequence("first", "last")))
        .join(closes, _SURFACE_KEY)
        .where(
            "price_time < expiration_timestamp AND (creation_timestamp IS NULL OR creation_timestamp <= price_time)"
        )
        .withColumn("years", elapsed("price_time", "expiration_timestamp", YEAR))
        .select(
            "instrument_id",
            *_SLICE_KEY,
            "option_type",
            "strike",
            "underlying_price",
            "years",
        )
    )


def calibrate(points: DataFrame) -> DataFrame:
    """Calibrate a surface per underlying and day, with its number of ``quotes`` and the ``rmse`` across them.

    ``points`` has price_index, day, expiration_timestamp, years, log_strike and implied_volatility, and is read twice.
    """
    cells = points.groupBy(
        *_SLICE_KEY, F.rint(F.col("log_strike") / _CELL_WIDTH).alias("cell")
    ).agg(
        F.count("*").alias("quotes"),
        F.avg("years").alias("years"),
        F.avg("log_strike").alias("log_strike"),
        F.percentile_approx("implied_volatility", 0.5).alias("volatility"),
    )
    fits = materialize(
        repartition_for_compute(cells, *_SURFACE_KEY)
        .groupBy(*_SURFACE_KEY)
        .applyInPandas(_calibrate_surface, _FIT_SCHEMA)
    )
    fit_metrics = (
        _with_volatility(look_up(points, fits, key=_SURFACE_KEY), F.col("log_strike"))
        .groupBy(*_SURFACE_KEY)
        .agg(
            F.count("*").alias("quotes"),
            F.expr("sqrt(avg(pow(volatility - implied_volatility, 2))) AS rmse"),
        )
    )
    return fits.join(fit_metrics, _SURFACE_KEY)


def _get_latest_surfaces(days: DataFrame, surfaces: DataFrame) -> DataFrame:
    """Forward-fill each underlying's surfaces and add ``surface_age`` in days. Both are null before the first fit."""
    fit = F.struct(
        *surfaces.drop(*_SURFACE_KEY).columns, F.col("day").alias("fitted_on")
    ).alias("fit")
    latest_fit = F.last("fit", ignorenulls=True).over(
        Window.partitionBy("price_index").orderBy("day")
    )
    return (
        days.join(surfaces.select(*_SURFACE_KEY, fit), _SURFACE_KEY, "full")
        .withColumn("fit", latest_fit)
        .select(
            *_SURFACE_KEY,
            "fit.*",
            F.date_diff("day", "fit.fitted_on").alias("surface_age"),
        )
    )


def value_options(
    market_data: DataFrame, instruments: DataFrame, ticks: DataFrame
) -> DataFrame:
    """Return every active option's volatility and USD value at each daily close, whether or not it ``traded``.

    Days without usable quotes fall back to the underlying's latest surface, which is ``surface_age`` days old.
    Before the first surface, the values are null and ``reason`` is 'no_quotes_yet'.
    """
    trades = materialize(
        get_last_hourly_trades(market_data, instruments, ticks).withColumn(
            "day", day_of("timestamp")
        )
    )
    points = materialize(
        select_smile_points(trades).select(
            *_SLICE_KEY, "years", "log_strike", "implied_volatility"
        )
    )
    active_options = materialize(_get_live_options_at_close(instruments, ticks))
    surfaces = _get_latest_surfaces(
        active_options.select(*_SURFACE_KEY).distinct(), calibrate(points)
    )
    traded_flags = trades.selectExpr(
        "instrument_id", "day", "true AS traded"
    ).distinct()
    options = (
        active_options.join(surfaces, _SURFACE_KEY)
        .join(traded_flags, ["instrument_id", "day"], "left")
        .fillna({"traded": False})
    )
    return with_model_values(
        _with_volatility(options, F.expr("ln(strike / underlying_price)"))
    ).selectExpr(
        *active_options.columns,
        "traded",
        "volatility",
        "IF(volatility IS NULL, NULL, model_price) AS model_price",
        *("theta", "rho", "phi", "quotes", "rmse", "surface_age"),
        "IF(surface_age IS NULL, 'no_quotes_yet', NULL) AS reason",
    )
