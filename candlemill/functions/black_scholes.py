"""Black-Scholes pricing and implied volatility for European options, assuming no interest or dividends."""

from __future__ import annotations

import math
import sys
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_VOLATILITY = 0.01
MAX_VOLATILITY = 5.0
_BISECTION_ITERATIONS = 34

# Hart (1968) approximates the normal tail probability beyond x as exp(-x * x / 2) * P(x) / Q(x). Highest power first.
_TAIL_P = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
_TAIL_Q = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)
# Beyond this many standard deviations, the tail probability underflows to zero in double precision.
_TAIL_CUTOFF = 40.0


def _evaluate_polynomial(coefficients, x):
    return reduce(lambda acc, coefficient: acc * x + coefficient, coefficients)


def _tail_probability(x, exp):
    return (
        exp(x * x * -0.5)
        * _evaluate_polynomial(_TAIL_P, x)
        / _evaluate_polynomial(_TAIL_Q, x)
    )


def normal_cdf(x: Column) -> Column:
    """Return the standard normal CDF, accurate to about 1e-15. Spark has no built-in equivalent."""
    tail = _tail_probability(F.least(F.abs(x), F.lit(_TAIL_CUTOFF)), F.exp)
    return F.when(x > 0, 1 - tail).when(x <= 0, tail)


def with_model_values(options_df: DataFrame) -> DataFrame:
    """Add model_price, delta, gamma and vega (per 1.0 of volatility), in dollars per coin.

    Requires option_type and positive underlying_price, strike, years and volatility columns.
    """
    intermediate_cols = {
        "_side": F.expr("IF(option_type = 'call', 1, -1)"),
        "_spread": F.expr("volatility * sqrt(years)"),
    }
    d1 = F.expr("ln(underlying_price / strike) / _spread + _spread / 2")
    distribution_cols = {
        "_coin": normal_cdf(F.expr("_side * _d1")),
        "_cash": normal_cdf(F.expr("_side * (_d1 - _spread)")),
        "_density": F.expr("exp(-_d1 * _d1 / 2)") / math.sqrt(2 * math.pi),
    }
    output_cols = {
        "model_price": F.expr(
            "greatest(_side * (underlying_price * _coin - strike * _cash), 0)"
        ),
        "delta": F.expr("_side * _coin"),
        "gamma": F.expr("_density / (underlying_price * _spread)"),
        "vega": F.expr("underlying_price * _density * sqrt(years)"),
    }
    priced_df = (
        options_df.withColumns(intermediate_cols)
        .withColumn("_d1", d1)
        .withColumns(distribution_cols)
        .withColumns(output_cols)
    )
    return priced_df.drop(*intermediate_cols, "_d1", *distribution_cols)


def _normal_cdf_numpy(x: np.ndarray) -> np.ndarray:
    tail = _tail_probability(np.minimum(np.abs(x), _TAIL_CUTOFF), np.exp)
    return np.where(x > 0, 1 - tail, tail)


def _solve_implied_volatility(
    is_call: pd.Series, strike: pd.Series, premium: pd.Series, years: pd.Series
) -> pd.Series:
    """Solve a batch by vectorised bisection. Strike and premium are normalised by the underlying price."""
    sign = np.where(is_call, 1.0, -1.0)
    strike, premium, sqrt_years = (
        strike.to_numpy(),
        premium.to_numpy(),
        np.sqrt(years.to_numpy()),
    )
    log_strike = np.log(strike)

    def compute_price(volatility):
        total_volatility = volatility * sqrt_years
        d1 = total_volatility / 2 - log_strike / total_volatility
        return sign * (
            _normal_cdf_numpy(sign * d1)
            - strike * _normal_cdf_numpy(sign * (d1 - total_volatility))
        )

    is_solvable = (compute_price(MIN_VOLATILITY) <= premium) & (
        premium <= compute_price(MAX_VOLATILITY)
    )
    lower_bound = np.full(len(premium), MIN_VOLATILITY)
    width = MAX_VOLATILITY - MIN_VOLATILITY
    for _ in range(_BISECTION_ITERATIONS):
        width /= 2
        lower_bound += width * (compute_price(lower_bound + width) < premium)
    return pd.Series(np.where(is_solvable, lower_bound + width / 2, np.nan))


def implied_volatility(
    is_call: Column, spot: Column, strike: Column, premium: Column, years: Column
) -> Column:
    """Return the volatility implied by ``premium``, or null if there is no solution between 1% and 500%."""
    # Marked nondeterministic only so that a filter on the result doesn't evaluate the UDF twice.
    solver_udf = F.pandas_udf(_solve_implied_volatility, "double").asNondeterministic()
    return solver_udf(is_call, strike / spot, premium / spot, years)
