"""Option liquidity models: tier clustering and next-hour trade prediction."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.times import HOUR, from_epoch, timestamp_lit
from candlemill.operators.periods import partition_by_day
from candlemill.operators.presence import (
    BITS_PER_WORD,
    bitmask_agg,
    build_presence_bitmap,
)
from candlemill.session import materialize

_SEED = 1
_LOOKBACK_HOURS = (3, 24)


def build_trading_profiles(market_data: DataFrame) -> DataFrame:
    """Return each instrument's distinct candle count, fraction of candles with trades, and total volume."""
    return (
        partition_by_day(
            market_data.select("instrument_id", "timestamp", "volume"),
            ["instrument_id"],
        )
        .groupBy("instrument_id")
        .agg(
            F.expr("count(*) AS candles"),
            F.expr("count_if(volume > 0) / count(*) AS traded_share"),
            F.expr("sum(greatest(volume, 0)) AS volume"),
        )
    )


def cluster_liquidity_tiers(market_data: DataFrame, num_tiers: int = 4) -> DataFrame:
    """Cluster the instruments' standardised profiles with k-means. Tier 1 has the lowest volume."""
    profiles = materialize(build_trading_profiles(market_data))
    features = [F.log("candles"), F.col("traded_share"), F.log1p("volume")]
    stats = profiles.select(
        *(F.struct(F.avg(f), F.stddev_pop(f), F.min(f) < F.max(f)) for f in features)
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev, has_variance) in zip(features, stats)
        if has_variance
    ]
    if not scaled_features:
        return profiles.withColumn("tier", F.lit(1))
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    clustered_df = (
        KMeans(k=num_tiers, seed=_SEED, maxIter=100, tol=0.005)
        .fit(features_df)
        .transform(features_df)
    )
    cluster_volumes = (
        clustered_df.groupBy("prediction")
        .agg(F.avg(features[-1]).alias("mean"))
        .collect()
    )
    cluster_order = [
        row.prediction
        for row in sorted(cluster_volumes, key=lambda row: (row.mean, row.prediction))
    ]
    tier = F.array_position(F.lit(cluster_order), F.col("prediction")).cast("int")
    return clustered_df.select(*profiles.columns, tier.alias("tier"))


def _build_hourly_examples(market_data: DataFrame) -> DataFrame:
    """Build one example per instrument and hour with candles. Only the label, ``traded_next``, uses future data."""
    hourly_bitmaps = build_presence_bitmap(
        market_data, ["instrument_id"], bitmask_agg("volume > 0").alias("trades")
    )
    window = Window.partitionBy("instrument_id").orderBy("word")
    traded_minutes = F.bit_count("trades")
    hour = F.col("word")
    age_hours = hour - F.min(hour).over(window)
    features = [
        F.log1p(traded_minutes),
        F.log(F.bit_count("mask")),
        F.getbit("mask", F.lit(BITS_PER_WORD - 1)),
        F.length(F.bin("trades")) / BITS_PER_WORD,
        *(
            F.log1p(
                F.sum(traded_minutes).over(window.rangeBetween(-lookback, 0))
                - traded_minutes
            )
            for lookback in _LOOKBACK_HOURS
        ),
        F.log((F.sum(traded_minutes).over(window) + 1) / (age_hours + 1)),
        F.count("*").over(window) / (age_hours + 2),
        F.log1p(age_hours),
        F.log(F.coalesce(hour - F.lag(hour).over(window), F.lit(max(_LOOKBACK_HOURS)))),
    ]
    traded_next = F.lead(hour).over(window).eqNullSafe(hour + 1) & (
        F.lead("trades").over(window) != 0
    )
    return hourly_bitmaps.select(
        "instrument_id",
        from_epoch(hour, HOUR).alias("hour_start"),
        traded_next.alias("traded_next"),
        F.array(*features).alias("features"),
    )


def predict_next_hour_trading(
    market_data: DataFrame, predict_from: datetime
) -> DataFrame:
    """Predict the probability of a trade in the next hour, per instrument and hour from ``predict_from`` onward.

    The logistic regression is trained only on hours whose label was known before ``predict_from``.
    """
    examples = materialize(_build_hourly_examples(market_data))
    train_df = examples.filter(F.col("hour_start") < timestamp_lit(predict_from - HOUR))
    train_df = train_df.select(
        array_to_vector("features").alias("features"),
        F.col("traded_next").cast("double").alias("label"),
    )
    scoring_df = examples.filter(F.col("hour_start") >= timestamp_lit(predict_from))
    train_count, positive_count = train_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if 0 < positive_count < train_count:
        model = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4).fit(train_df)
        # Score with a column expression to stay within codegen and avoid serializing the model to executors.
        terms = (
            F.col("features")[i] * float(weight)
            for i, weight in enumerate(model.coefficients.toArray())
        )
        probability = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    else:
        # Fall back to the Laplace-smoothed base rate if the training set is empty or has a single class.
        probability = F.lit((positive_count + 1) / (train_count + 2))
    return scoring_df.select(
        "instrument_id", "hour_start", "traded_next", probability.alias("probability")
    )
