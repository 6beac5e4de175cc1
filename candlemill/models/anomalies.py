"""Detect anomalous candles by scoring each one against the baseline price move of its series.

A doubled price passes the static validation rules, but triggers one of three signals: a large ``body``, a long
``wick``, or a ``jump`` from the previous candle that the next candle reverses. A series' baseline is the geometric mean
of its candles' largest moves, which is robust to a few outliers. Flat candles are uninformative and are excluded.
Sparse series are shrunk towards their peers: the options on the same underlying, or the indexes on the same exchange.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.times import HOUR, MINUTE, to_epoch
from candlemill.operators.instruments import with_canonical_price_index
from candlemill.operators.periods import partition_by_day
from candlemill.schemas import OHLC
from candlemill.session import materialize

_SERIES_KEY = ["source", "exchange", "series"]

# Lower bound on the price step, relative to the price.
_MIN_PRICE_STEP = 3e-4
# Candles further apart than this are treated as unrelated and are not compared.
_NEIGHBOUR_WINDOW = HOUR
# Weight of the peer mean, as an equivalent number of the series' own observations.
_SHRINKAGE_WEIGHT = 10


def _compute_largest_moves(
    market_data: DataFrame, index_data: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Return each distinct candle's largest ``move`` and price ``step`` as log ratios, with the move's ``signal``."""
    price_exprs = [f"IF({name} > 0, {name}, NULL) AS {name}" for name in OHLC]
    key_exprs = [
        "'option' AS source",
        "exchange",
        "instrument_id AS series",
        "price_index AS peers",
    ]
    enriched = with_canonical_price_index(market_data, instruments, "tick_size")
    options = enriched.selectExpr(*key_exprs, "tick_size", "timestamp", *price_exprs)
    indexes = index_data.selectExpr(
        "'index'",
        "exchange",
        "index_name",
        "exchange",
        "NULL",
        "timestamp",
        *price_exprs,
    )
    series_cols = [*_SERIES_KEY, "peers"]
    ordered_window = Window.partitionBy(*series_cols, "day").orderBy("timestamp")

    def scaled_log_return(
        price_col: str, neighbour_col: str, shift: Callable[[str], Column]
    ) -> Column:
        # Price moves scale with the square root of time, so scale down a move across a data gap.
        minutes = F.abs(F.col("minute") - shift("minute").over(ordered_window))
        move = F.log(
            F.col(price_col) / shift(neighbour_col).over(ordered_window)
        ) / F.sqrt(F.greatest(minutes, F.lit(1)))
        return F.when(minutes <= _NEIGHBOUR_WINDOW // MINUTE, move)

    largest_move_expr = """
        greatest(
            struct(abs(ln(close / open)) AS move, 'body' AS signal),
            struct(greatest(abs(ln(high / greatest(open, close))), abs(ln(low / least(open, close)))) AS move,
                   'wick' AS signal),
            struct(IF(away * back > 0, least(abs(away), abs(back)), NULL) AS move, 'jump' AS signal))
    """
    step_expr = (
        f"greatest(tick_size / least({', '.join(OHLC)}), {_MIN_PRICE_STEP}) AS step"
    )
    return (
        partition_by_day(
            options.union(indexes),
            series_cols,
            _NEIGHBOUR_WINDOW,
            _NEIGHBOUR_WINDOW,
            whole=True,
        )
        .withColumn("minute", to_epoch("timestamp", MINUTE))
        .withColumns(
            {
                "away": scaled_log_return("open", "close", F.lag),
                "back": scaled_log_return("close", "open", F.lead),
            }
        )
        .filter("is_own")
        .withColumn("largest", F.expr(largest_move_expr))
        .selectExpr(*series_cols, "timestamp", "largest.*", step_expr)
    )


def _estimate_baseline_moves(moves: DataFrame) -> DataFrame:
    """Estimate the baseline ``normal_move`` of each series, shrunk towards the peer mean."""
    aggregations = [F.expr("sum(ln(move)) AS total"), F.expr("count(*) AS moves")]
    series_stats = materialize(
        moves.filter("move > 0").groupBy(*_SERIES_KEY, "peers").agg(*aggregations)
    )
    peer_stats = series_stats.groupBy("source", "peers").agg(
        F.expr("sum(total) / sum(moves) AS peer_mean")
    )
    baseline_expr = f"exp((total + {_SHRINKAGE_WEIGHT} * peer_mean) / (moves + {_SHRINKAGE_WEIGHT})) AS normal_move"
    return series_stats.join(peer_stats, ["source", "peers"]).selectExpr(
        *_SERIES_KEY, "peers", baseline_expr
    )


def score_candles(
    market_data: DataFrame,
    index_data: DataFrame,
    instruments: DataFrame,
    threshold: float = 12.0,
) -> DataFrame:
    """Return an anomaly ``score`` for each distinct candle: largest move / (baseline move + one price step).

    ``suspect`` flags scores above ``threshold``. A candle with too few positive prices has a null score; the static
    validation rules catch it instead.
    """
    moves = materialize(_compute_largest_moves(market_data, index_data, instruments))
    scored = moves.join(
        _estimate_baseline_moves(moves), [*_SERIES_KEY, "peers"], "left"
    ).selectExpr(
        *_SERIES_KEY,
        "timestamp",
        "IF(move > 0, signal, NULL) AS signal",
        "move",
        "normal_move",
        "move / (coalesce(normal_move, 0) + step) AS score",
    )
    return scored.withColumn("suspect", (F.col("score") > threshold).eqNullSafe(True))
