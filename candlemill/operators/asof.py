"""Backward and forward as-of joins for point-in-time lookups."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.keys import price_index_from_symbol
from candlemill.functions.times import (
    HOUR,
    MINUTE,
    timestamp_lit,
    interval_lit,
    to_epoch,
)
from candlemill.session import materialize


def asof_join(
    rows: DataFrame,
    quotes: DataFrame,
    key: str,
    at: str,
    quote_time: str,
    forward: bool = False,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Left join each row to the latest quote for its key at or before ``at``, with no staleness limit.

    With ``forward``, match the first quote at or after ``at``. Quotes with the same key and timestamp are ordered
    by the tie-breaker columns in ``ties``.

    To avoid a range join and split hot keys, rows and quotes are unioned and sorted within hourly buckets. One
    summary row per bucket propagates the nearest quote across buckets. Use ``asof_lookup`` if the data can be
    skewed on a single timestamp.
    """
    value_columns = [name for name in quotes.columns if name not in (key, quote_time)]
    left_df = rows.select(
        key, at, F.struct(*(name for name in rows.columns if name != at)).alias("_row")
    )
    right_df = quotes.dropna(subset=[key, quote_time]).withColumnRenamed(quote_time, at)
    # The timeline is used twice, and Spark reuses its shuffle only if both branches need the same rows and columns.
    # Keep the bucket key non-nullable, or the join would push a null filter down into just one branch.
    bucket_key = {
        "_key": F.expr(f"coalesce(string({key}), '')"),
        "_hour": F.coalesce(to_epoch(at, HOUR), F.lit(0)),
    }
    timeline = (
        right_df.unionByName(left_df, allowMissingColumns=True)
        .withColumns(bucket_key)
        .repartition(*bucket_key)
    )

    quote_order = F.when(
        F.col("_row").isNull(), F.struct(at, *ties) if ties else F.col(at)
    )
    quote_columns = {quote_time: at} | {name: name for name in value_columns}
    direction, nearest_by = (F.desc, F.min_by) if forward else (F.asc, F.max_by)
    cross_bucket_window = (
        Window.partitionBy("_key")
        .orderBy(direction("_hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_quotes = (
        timeline.groupBy(*bucket_key)
        .agg(
            *(
                nearest_by(source, quote_order).alias(name)
                for name, source in quote_columns.items()
            )
        )
        .select(
            *bucket_key,
            nearest_by(F.struct(*quote_columns), quote_time)
            .over(cross_bucket_window)
            .alias("_carried"),
        )
    )
    # Sort quotes before rows with the same timestamp so that exact matches are included.
    bucket_window = Window.partitionBy(*bucket_key).orderBy(
        direction(at), F.col("_row").isNotNull()
    )
    bucket_match = nearest_by(
        F.struct(
            *(F.col(source).alias(name) for name, source in quote_columns.items())
        ),
        quote_order,
    )
    match = F.expr(
        f"IF(_row.{key} IS NULL OR {at} IS NULL, NULL, coalesce(_met, _carried))"
    )
    return (
        timeline.withColumn(
            "_met",
            bucket_match.over(bucket_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .filter("_row IS NOT NULL")
        .join(carryover_quotes.hint("merge"), list(bucket_key), "left")
        .withColumn("_match", match)
        .select(at, "_row.*", "_match.*")
    )


def asof_lookup(
    rows: DataFrame,
    quotes: DataFrame,
    key: str,
    at: str,
    quote_time: str,
    forward: bool = False,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Run ``asof_join`` for rows skewed on a few timestamps, such as option expiries. Reads ``rows`` twice.

    Each distinct key and timestamp is looked up once, then joined back with an equi-join, whose skew Spark handles.
    """
    matches = asof_join(
        rows.select(key, at).distinct(), quotes, key, at, quote_time, forward, ties
    )
    return rows.join(matches, [key, at], "left")


def with_underlying_price(
    rows: DataFrame, ticks: DataFrame, at: str, crowded: bool = False
) -> DataFrame:
    """Add underlying_price and price_time from the latest non-null price for each row's price_index as of ``at``."""
    prices = (
        ticks.filter("price IS NOT NULL")
        .groupBy("price_index", F.col("ts").alias("price_time"))
        .agg(F.max_by("price", "tick_id").alias("underlying_price"))
    )
    return (asof_lookup if crowded else asof_join)(
        rows, prices, "price_index", at, "price_time"
    )


def with_published_volatility(
    rows: DataFrame, history: DataFrame, at: str
) -> DataFrame:
    """Add the latest ``published`` volatility, in percent, and ``published_at`` per base_currency as of ``at``."""
    points = history.filter("volatility IS NOT NULL").selectExpr(
        "base_currency", "ts AS published_at", "point_id", "volatility AS published"
    )
    return asof_lookup(
        rows, points, "base_currency", at, "published_at", ties=["point_id"]
    ).drop("point_id")


def get_latest_prices(ticks: DataFrame, *period: Column) -> DataFrame:
    """Return the latest non-null underlying_price and its price_time per price_index and optional ``period``."""
    return (
        ticks.filter("price IS NOT NULL")
        .groupBy("price_index", *period)
        .agg(
            F.expr("max_by(price, (ts, tick_id)) AS underlying_price"),
            F.max("ts").alias("price_time"),
        )
    )


def get_latest_volatility(history: DataFrame, *period: Column) -> DataFrame:
    """Return the latest ``published`` volatility, in percent, per base_currency and optional ``period``."""
    return (
        history.filter("volatility IS NOT NULL")
        .groupBy("base_currency", *period)
        .agg(F.expr("max_by(volatility, (ts, point_id)) AS published"))
    )


def resolve_price_requests(
    requests: DataFrame,
    ticks: DataFrame,
    index_candles: DataFrame,
    now: datetime,
    max_live_age: timedelta = HOUR,
) -> DataFrame:
    """Resolve recent requests with the live price and historical requests from spot candles.

    A historical request gets the OHLC mean of the first candle at or after its timestamp minus one minute. Ties
    between exchanges go to the first by name. To limit the sort, the as-of join includes only distinct historical
    timestamps and the candles of the requested symbols.
    """
    is_live = F.col("ts") > timestamp_lit(now - max_live_age)
    bounded_requests = requests.withColumn(
        "earliest", F.col("ts") - interval_lit(MINUTE)
    )
    lookup_keys = materialize(
        bounded_requests.filter(~is_live).select("price_index", "earliest").distinct()
    )
    candles = index_candles.select(
        price_index_from_symbol("index_name").alias("price_index"),
        F.col("timestamp").alias("candle_time"),
        F.expr("(open + high + low + close) / 4 AS mean_price"),
        "exchange",
        "index_name",
    ).join(
        materialize(lookup_keys.select("price_index").distinct()),
        "price_index",
        "left_semi",
    )
    matches = asof_join(
        lookup_keys,
        candles,
        "price_index",
        "earliest",
        "candle_time",
        True,
        ["exchange", "index_name"],
    )
    joined_df = bounded_requests.join(matches, lookup_keys.columns, "left")

    def choose_by_age(live: Column, historical: Column) -> Column:
        return F.when(is_live, live).when(~is_live, historical)

    return joined_df.join(
        get_latest_prices(ticks.filter(F.col("ts") <= timestamp_lit(now))),
        "price_index",
        "left",
    ).select(
        "request_id",
        choose_by_age(F.lit("live"), F.lit("candle")).alias("source"),
        choose_by_age(F.col("underlying_price"), F.col("mean_price")).alias("price"),
        choose_by_age(F.col("price_time"), F.col("candle_time")).alias("price_time"),
    )
