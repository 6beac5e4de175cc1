"""One-hour value at risk (VaR) and expected shortfall for options, by historical simulation.

An option's price is monotonic in the underlying price, so its worst scenarios are the underlying's lowest returns for
a call and highest returns for a put. Scenarios are therefore ranked once per underlying instead of once per option.

The price is also convex, and its delta varies by at most 1. The error from pricing a bucket of scenarios at its mean
is therefore at most a quarter of the bucket's width times its share of the tail. The tail is bucketed to keep that
error below 4e-6 of the underlying price, so each option needs at most a few hundred valuations regardless of history
length. VaR itself is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.black_scholes import with_model_values
from candlemill.functions.keys import price_index_from_symbol
from candlemill.functions.times import HOUR, YEAR, to_epoch
from candlemill.operators.lookups import look_up
from candlemill.schemas import SERIES_KEY

_TAIL_SHARES = 128
_BUCKET_WIDTH = 1e-3
_SIDE_KEY = ["price_index", "option_type"]


def build_hourly_scenarios(index_data: DataFrame) -> DataFrame:
    """Compute ``move`` per underlying and hour: the hour's last positive close divided by the previous hour's.

    Timestamp ties are broken by exchange, then index name, in ascending order.
    """
    hour = to_epoch("timestamp", HOUR).alias("hour")
    series_closes = (
        index_data.filter("close > 0")
        .groupBy(*SERIES_KEY, hour)
        .agg(
            F.max("timestamp").alias("latest"),
            F.max_by("close", "timestamp").alias("close"),
        )
    )
    closes = series_closes.groupBy(
        price_index_from_symbol("index_name").alias("price_index"), "hour"
    ).agg(
        F.expr(
            "min_by(close, (TIMESTAMP_NTZ '1970-01-01' - latest, exchange, index_name)) AS close"
        )
    )
    window = Window.partitionBy("price_index").orderBy("hour")
    gross_return = F.when(
        F.lag("hour").over(window) == F.col("hour") - 1,
        F.col("close") / F.lag("close").over(window),
    )
    return closes.select("price_index", "hour", gross_return.alias("move")).filter(
        "move IS NOT NULL"
    )


def select_tail_scenarios(scenarios: DataFrame, tail_divisor: int) -> DataFrame:
    """Bucket the worst ``1 / tail_divisor`` of scenarios per underlying and option type.

    Returns the total ``scenarios`` count and ``points``, which holds each bucket's mean move with its share of the
    tail as the weight. An extra zero-weight point holds the VaR scenario, the least severe move in the tail.
    """
    scenarios_by_side = scenarios.selectExpr(
        "price_index",
        "move",
        "stack(2, 'call', move, 'put', -move) AS (option_type, gain)",
    )
    window = Window.partitionBy(*_SIDE_KEY)
    tail = (
        scenarios_by_side.withColumns(
            {
                "rank": F.row_number().over(window.orderBy("gain")),
                "scenarios": F.count("*").over(window),
            }
        )
        .withColumn(
            "size", F.expr(f"(scenarios + {tail_divisor - 1}) div {tail_divisor}")
        )
        .filter("rank <= size")
    )
    bucket_key = F.expr(f"(rank - 1L) * {_TAIL_SHARES} div size"), F.rint(
        F.col("move") / _BUCKET_WIDTH
    )
    buckets = tail.groupBy(*_SIDE_KEY, "scenarios", *bucket_key).agg(
        F.expr(
            "named_struct('move', avg(move), 'weight', count(*) / max(size)) AS point"
        ),
        F.expr("max(rank) AS rank"),
        F.expr("max_by(move, rank) AS mildest"),
    )
    cutoff_point = "named_struct('move', max_by(mildest, rank), 'weight', 0D)"
    return buckets.groupBy(*_SIDE_KEY, "scenarios").agg(
        F.expr(f"array_append(collect_list(point), {cutoff_point}) AS points")
    )


def value_at_risk(
    priced_options: DataFrame,
    instruments: DataFrame,
    index_data: DataFrame,
    tail_divisor: int = 20,
) -> DataFrame:
    """Compute one-hour VaR and expected shortfall, per unit of underlying, for ``snapshots.compute_greeks`` rows.

    The tail is the worst ``1 / tail_divisor`` of scenarios, rounded up. ``value_at_risk`` is its smallest loss and
    ``expected_shortfall`` its mean loss. Volatility is held constant, and options expiring within the hour are valued
    at their payoff. Options whose underlying has no history are omitted.
    """
    options = priced_options.join(
        instruments.select("instrument_id", *_SIDE_KEY, "strike"), "instrument_id"
    )
    shocks = look_up(
        options,
        select_tail_scenarios(build_hourly_scenarios(index_data), tail_divisor),
        key=_SIDE_KEY,
    ).selectExpr(
        *(
            "instrument_id",
            "option_type",
            "strike",
            "volatility",
            "scenarios",
            "inline(points)",
        ),
        *(
            "underlying_price AS spot",
            "model_price AS worth",
            f"years - {HOUR / YEAR:.17e} AS years_left",
        ),
    )
    shocked_inputs = {
        "underlying_price": F.expr("spot * move"),
        "years": F.expr("IF(years_left > 0, years_left, NULL)"),
    }
    payoff = (
        "greatest(IF(option_type = 'call', 1, -1) * (underlying_price - strike), 0)"
    )
    losses = with_model_values(shocks.withColumns(shocked_inputs)).withColumn(
        "loss", F.expr(f"worth - IF(years_left > 0, model_price, {payoff})")
    )
    return losses.groupBy(
        "instrument_id", F.col("spot").alias("underlying_price"), "scenarios"
    ).agg(
        F.expr("max(IF(weight = 0, loss, NULL)) AS value_at_risk"),
        F.expr("sum(weight * loss) AS expected_shortfall"),
    )
