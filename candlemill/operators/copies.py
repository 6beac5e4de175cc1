"""Skew mitigation for exact duplicate rows.

Candle tables have few duplicates, so pre-aggregating every row before a shuffle saves little and causes spills.
Only heavily duplicated rows are worth collapsing, because they would otherwise create straggler tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.schemas import quoted

_SAMPLE_FRACTION = 0.001
_MIN_SAMPLED_DUPLICATES = 10
_MAX_HEAVY_HITTERS = 1000


def collapse_frequent_duplicates(df: DataFrame) -> DataFrame:
    """Collapse heavily duplicated rows and add ``_copies``, the number of input rows each output row represents.

    Heavy hitters are detected by sampling. Other rows pass through, so sums of ``_copies`` are always exact.
    """
    columns = [quoted(name) for name in df.columns]
    fingerprint = F.xxhash64(*columns)
    sample_counts = (
        df.sample(_SAMPLE_FRACTION, seed=0)
        .select(fingerprint.alias("fingerprint"))
        .groupBy("fingerprint")
        .count()
    )
    heavy_hitters = (
        sample_counts.filter(F.col("count") >= _MIN_SAMPLED_DUPLICATES)
        .orderBy(F.desc("count"))
        .limit(_MAX_HEAVY_HITTERS)
        .collect()
    )
    if not heavy_hitters:
        return df.selectExpr("*", "1L AS _copies")
    is_heavy_hitter = fingerprint.isin([row.fingerprint for row in heavy_hitters])
    collapsed_df = (
        df.filter(is_heavy_hitter).groupBy(*columns).agg(F.count("*").alias("_copies"))
    )
    return collapsed_df.union(df.filter(~is_heavy_hitter).selectExpr("*", "1L"))
