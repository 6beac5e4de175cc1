"""Ordinary least squares from moments, which Spark aggregates in a single pass regardless of group size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Two predictors are treated as collinear if their squared correlation is within this tolerance of 1.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_plane(
    df: DataFrame, key: Sequence[str], y: str, a: str, b: str, **extra_aggs: Column
) -> DataFrame:
    """Fit ``y = intercept + slope_a * a + slope_b * b`` per key and return the coefficients, ``points`` and ``rmse``.

    If the system is rank-deficient, ``is_unique`` is false and the returned solution prefers ``a`` as the predictor.
    """

    def variance(name: str) -> Column:
        # Floating-point error can give a constant column a small nonzero variance.
        return F.when(F.min(name) < F.max(name), F.var_pop(name)).otherwise(0)

    variables = {"y": y, "a": a, "b": b}
    moments = df.groupBy(*key).agg(
        F.count("*").alias("points"),
        *(F.avg(name).alias(f"mean_{symbol}") for symbol, name in variables.items()),
        *(variance(name).alias(symbol + symbol) for symbol, name in variables.items()),
        F.covar_pop(a, b).alias("ab"),
        F.covar_pop(a, y).alias("ya"),
        F.covar_pop(b, y).alias("yb"),
        *(agg.alias(name) for name, agg in extra_aggs.items()),
    )
    fits = (
        moments.withColumn("determinant", F.expr("aa * bb - ab * ab"))
        .withColumn(
            "is_unique",
            F.expr(
                f"coalesce(determinant > {_COLLINEARITY_TOLERANCE} * aa * bb, false)"
            ),
        )
        .selectExpr(
            "*",
            "IF(is_unique, (ya * bb - yb * ab) / determinant, IF(aa > 0, ya / aa, 0)) AS slope_a",
            "IF(is_unique, (yb * aa - ya * ab) / determinant, IF(aa = 0 AND bb > 0, yb / bb, 0)) AS slope_b",
        )
    )
    return fits.selectExpr(
        *key,
        "points",
        *extra_aggs,
        "mean_y - slope_a * mean_a - slope_b * mean_b AS intercept",
        "slope_a",
        "slope_b",
        "sqrt(greatest(yy - slope_a * ya - slope_b * yb, 0)) AS rmse",
        "is_unique",
    )
