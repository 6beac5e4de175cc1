"""Find the most correlated peers of each index series on the same exchange.

An exact result requires comparing all pairs, which is done without a row-level cross join. Each exchange's series
are split into blocks sized to fit task memory. For each tile (a pair of blocks), a task accumulates matrix products
period by period and emits only the top-k peers per series. These candidates are then ranked for the global top-k.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import attrgetter

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.times import HOUR, to_epoch
from candlemill.schemas import SERIES_KEY
from candlemill.session import materialize, repartition_for_compute

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_HOURS_PER_ROW = 1024
_RANK_DECIMALS = 9
# Memory per series pair in a tile: six sums, their increments and the correlation's intermediate arrays.
_BYTES_PER_PAIR = 192
_TILE_KEY = ["exchange", "left_block", "right_block", "size"]
# A variance this small relative to the sum of squares is rounding error, so the series is treated as constant.
_ZERO_VARIANCE_TOLERANCE = 1e-13
_CANDIDATE_SCHEMA = "exchange string, index_name string, peer_name string, hours long, correlation double, score double"


def _compute_moments(
    rows: Iterable, left_block: int, right_block: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the series names of both blocks and their pairwise moments over overlapping hours.

    The moments are the count, sums, sums of squares and sum of products. ``rows`` must be sorted by period; only
    one period is held in memory at a time.
    """
    names = np.empty((2, size), object)
    moments = np.zeros((6, size, size))
    for _, period_rows in groupby(rows, attrgetter("period")):
        values, present = np.zeros((2, 2, size, _HOURS_PER_ROW))
        for row in period_rows:
            for side in np.flatnonzero(
                [row.block == left_block, row.block == right_block]
            ):
                indices = side, row.seat, row.places
                names[side, row.seat], values[indices], present[indices] = (
                    row.index_name,
                    row.returns,
                    1,
                )
        x = values[0]
        has_x = present[0]
        y = values[1].T
        has_y = present[1].T
        moments += [
            has_x @ has_y,
            x @ has_y,
            has_x @ y,
            (x * x) @ has_y,
            has_x @ (y * y),
            x @ y,
        ]
    return names, moments


def _find_top_peers_in_tile(
    key: tuple, rows: Iterable, top: int, min_hours: int
) -> pd.DataFrame:
    exchange, left_block, right_block, size = key
    (left, right), (hours, sum_x, sum_y, sum_xx, sum_yy, sum_xy) = _compute_moments(
        rows, left_block, right_block, size
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_xx - sum_x * sum_x / hours
        sq_dev_y = sum_yy - sum_y * sum_y / hours
        correlation = np.clip(
            (sum_xy - sum_x * sum_y / hours) / np.sqrt(sq_dev_x * sq_dev_y), -1, 1
        )
    has_variance = (sq_dev_x > _ZERO_VARIANCE_TOLERANCE * sum_xx) & (
        sq_dev_y > _ZERO_VARIANCE_TOLERANCE * sum_yy
    )
    is_valid_pair = has_variance & (hours >= min_hours) & (left[:, None] != right)
    score = np.where(is_valid_pair, correlation.round(_RANK_DECIMALS), -np.inf)

    def select_top_peers(
        index_names, peer_names, hours, correlation, score
    ) -> pd.DataFrame:
        # Series within a block are ordered by name, so a stable sort breaks ties by name.
        top_indices = np.argsort(-score, axis=1, kind="stable")[:, :top]
        indices = (
            np.repeat(np.arange(len(index_names)), top_indices.shape[1]),
            top_indices.ravel(),
        )
        candidates = {
            "exchange": exchange,
            "index_name": index_names[indices[0]],
            "peer_name": peer_names[indices[1]],
            "hours": hours[indices].astype(np.int64),
            "correlation": correlation[indices],
            "score": score[indices],
        }
        return pd.DataFrame(candidates)[np.isfinite(candidates["score"])]

    results = [select_top_peers(left, right, hours, correlation, score)]
    if left_block != right_block:
        results.append(select_top_peers(right, left, hours.T, correlation.T, score.T))
    return pd.concat(results)


def compute_hourly_returns(index_data: DataFrame) -> DataFrame:
    """Compute log returns between the last positive closes of consecutive hours."""
    closes = (
        index_data.where("close > 0")
        .groupBy(*SERIES_KEY, to_epoch("timestamp", HOUR).alias("hour"))
        .agg(F.max_by("close", "timestamp").alias("close"))
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("hour")
    is_consecutive = F.lag("hour").over(series_window) == F.col("hour") - 1
    log_return = F.when(
        is_consecutive, F.log(F.col("close") / F.lag("close").over(series_window))
    )
    return closes.withColumn("log_return", log_return).where("log_return IS NOT NULL")


def find_most_correlated_peers(
    index_data: DataFrame,
    top: int = 3,
    min_hours: int = 4,
    block_size: int | None = None,
    task_bytes: int = 512 << 20,
) -> DataFrame:
    """Return each series' ``top`` peers by Pearson correlation of hourly returns over overlapping hours.

    ``block_size`` defaults to the largest size that fits in ``task_bytes``. Neither setting affects the result.
    """
    block_size = block_size or math.isqrt(task_bytes // _BYTES_PER_PAIR)
    packed_returns = materialize(
        compute_hourly_returns(index_data)
        .withColumn("place", F.pmod("hour", _HOURS_PER_ROW).cast("short"))
        .groupBy(*SERIES_KEY, F.expr("hour - place AS period"))
        .agg(F.collect_list(F.struct("place", "log_return")).alias("points"))
        .selectExpr(
            *SERIES_KEY,
            "period",
            "points.place AS places",
            "points.log_return AS returns",
        )
    )
    exchange_window = Window.partitionBy("exchange")
    numbering_columns = {
        "number": F.row_number().over(exchange_window.orderBy("index_name")) - 1,
        "peers": F.count("*").over(exchange_window),
    }
    numbered_series = (
        packed_returns.select(*SERIES_KEY).distinct().withColumns(numbering_columns)
    )
    tiles = (
        packed_returns.join(numbered_series, SERIES_KEY)
        .selectExpr(
            "*", f"number div {block_size} AS block", f"number % {block_size} AS seat"
        )
        .selectExpr("*", f"least(peers, {block_size}) AS size")
        .selectExpr("*", f"explode(sequence(0, (peers - 1) div {block_size})) AS other")
        .selectExpr(
            "*",
            "least(block, other) AS left_block",
            "greatest(block, other) AS right_block",
        )
    )

    def find_candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples())
        return (
            _find_top_peers_in_tile(key, tile, top, min_hours)
            for key, tile in groupby(rows, attrgetter(*_TILE_KEY))
        )

    candidates = (
        repartition_for_compute(tiles, *_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "period")
        .mapInPandas(find_candidates, _CANDIDATE_SCHEMA)
    )
    rank = F.row_number().over(
        Window.partitionBy(*SERIES_KEY).orderBy(F.desc("score"), "peer_name")
    )
    ranked = candidates.withColumn("place", rank).where(F.col("place") <= top)
    return ranked.select(
        "exchange", "index_name", "place", "peer_name", "hours", "correlation"
    )
