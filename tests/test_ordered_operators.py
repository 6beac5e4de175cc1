"""Operators that partition ordered data must match a single sequential pass."""

from random import Random

import pytest
from pyspark.sql import functions as F

from candlemill.functions.times import DAY, HOUR
from candlemill.operators.asof import asof_join, asof_lookup
from candlemill.operators.ordering import (
    with_global_row_number,
    with_running_aggregates,
)
from candlemill.operators.periods import partition_by_day, collect_period_rows
from candlemill.schemas import SERIES_KEY
from tests.support import at, make_df, index_candle, values


@pytest.mark.parametrize("join", [asof_join, asof_lookup])
@pytest.mark.parametrize("forward", [False, True])
def test_asof_matches_nearest_quote_at_any_distance(spark, join, forward):
    rng = Random(1)
    timestamps = [
        at(rng.choice([0, 60, 600, 100_000]) + rng.randrange(-3, 4)) for _ in range(40)
    ]
    quotes = {
        (key, time): rng.choice([None, rng.random()])
        for key in ("a", "", None)
        for time in rng.sample(timestamps, 6)
    }
    left_rows = [
        (row_id, rng.choice(["a", "", "b", None]), rng.choice([*timestamps, None]))
        for row_id in range(300)
    ]

    def find_nearest_quote(key, time):
        if key is None or time is None:
            return None, None
        candidates = [
            (t, price)
            for (k, t), price in quotes.items()
            if k == key and (t >= time if forward else t <= time)
        ]
        return (min if forward else max)(candidates, default=(None, None))

    left_df = spark.createDataFrame(
        left_rows, "serial int, name string, time timestamp_ntz"
    )
    quotes_df = spark.createDataFrame(
        [(*key, price) for key, price in quotes.items()],
        "name string, quoted timestamp_ntz, price double",
    )
    joined_df = join(left_df, quotes_df, "name", "time", "quoted", forward)
    assert values(joined_df, "serial", "name", "time", "quoted", "price") == [
        (*row, *find_nearest_quote(*row[1:])) for row in left_rows
    ]


def test_running_aggregates_span_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = Random(2)
    records = [
        (rng.choice("aab"), position, rng.choice([None, None, position % 7]))
        for position in range(0, 900, 7)
    ]
    rows = with_running_aggregates(
        spark.createDataFrame(records, "name string, place int, amount int"),
        ["name"],
        ["place"],
        earlier={"total": ("sum", "amount"), "most": ("max", "amount")},
        later={"least": ("min", "amount")},
    ).collect()
    assert len(rows) == len(records)
    for row in rows:
        group = [
            (position, amount)
            for name, position, amount in records
            if name == row.name and amount is not None
        ]
        preceding = [a for position, a in group if position < row.place]
        following = [a for position, a in group if position > row.place]
        assert row.total == (sum(preceding) if preceding else None)
        assert (row.most, row.least) == (
            max(preceding, default=None),
            min(following, default=None),
        )


@pytest.mark.parametrize("count", [0, 1, 500])
def test_global_row_numbers_are_contiguous_across_partitions(spark, configure, count):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = with_global_row_number(
        spark.range(count).repartition(5), [F.desc("id")]
    )
    assert values(numbered_df, "id", "position") == [
        (i, count - i) for i in range(count)
    ]


def test_partition_by_day_deduplicates_and_replicates_boundary_rows(spark):
    candles_df = make_df(
        spark, "index_data", [index_candle(minute) for minute in (-61, -60, 59, 60, 60)]
    )
    partitioned_df = partition_by_day(candles_df, SERIES_KEY, before=HOUR, after=HOUR)
    yesterday, today = at(-1).date(), at(0).date()
    assert values(partitioned_df.filter("is_own"), "timestamp") == [
        at(-61),
        at(-60),
        at(59),
        at(60),
    ]
    assert values(partitioned_df.filter("NOT is_own"), "timestamp", "day") == [
        (at(-60), today),
        (at(59), yesterday),
    ]
    with pytest.raises(ValueError):
        partition_by_day(candles_df, SERIES_KEY, before=2 * DAY)


def test_collected_set_size_is_bounded_for_unaligned_timestamps(spark):
    candles_df = make_df(
        spark, "index_data", [index_candle(i / 20) for i in range(1200)] * 2
    )
    sizes_df = collect_period_rows(candles_df, SERIES_KEY).select(
        F.size("rows").alias("size")
    )
    assert values(sizes_df, "size") == [60] * 20
