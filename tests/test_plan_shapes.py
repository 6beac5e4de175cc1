"""Tests for the physical plan properties that let jobs scale to large tables."""

import re

import pytest

from candlemill.jobs.loading import get_new_candles
from candlemill.operators.lookups import look_up
from candlemill.schemas import INDEX_KEY
from candlemill.sources.pruning import prune_to_matching_days, during
from tests.shuffles import count_shuffled_rows
from tests.support import at, executed_plan, make_df, index_candle, values


def operators_above_scans(plan: str, scan_substring: str) -> list[list[str]]:
    """Return the operator path from scan to root for each file scan whose line contains ``scan_substring``."""
    nodes = [
        (match.start(), match[0])
        for line in plan.splitlines()
        if (match := re.search(r"[*\w].*", line))
    ]
    paths = []
    for scan_index in (
        i
        for i, (_, text) in enumerate(nodes)
        if "FileScan" in text and scan_substring in text
    ):
        path = [nodes[scan_index]]
        for node in reversed(nodes[:scan_index]):
            path += [node] if node[0] < path[-1][0] else []
        paths.append([re.search(r"[A-Za-z]+", text)[0] for _, text in path])
    return paths


def test_skew_join_applies_when_followed_by_aggregation_on_join_key(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    candles_df = spark.range(60_000).selectExpr(
        "string(IF(id % 10 = 0, id % 997, 7)) AS instrument_id", "rand(1) AS close"
    )
    instruments_df = spark.range(997).selectExpr(
        "string(id) AS instrument_id", "id AS strike"
    )
    assert "skew=true" in executed_plan(
        look_up(candles_df, instruments_df)
        .groupBy("instrument_id")
        .max("close", "strike")
    )


def test_time_range_filter_prunes_year_partitions(spark, store):
    store.index_data.append(
        make_df(spark, "index_data", [index_candle("2023-01-01"), index_candle(0)])
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*year",
        executed_plan(during(store.index_data.read(), at(0), at(5))),
    )


def test_late_candle_adds_only_one_day_to_key_lookup(spark, store, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    times = [
        "2022-03-01 23:59:59.999",
        "2022-03-02",
        "2023-07-07",
        "2024-05-31 23:59",
        "2024-06-01 17:00",
    ]
    unpartitioned_df = make_df(spark, "index_data", map(index_candle, times))
    incoming_df = make_df(
        spark, "index_data", [index_candle("2022-03-01 08:00"), index_candle(0)]
    )
    for existing_df in (
        unpartitioned_df,
        store.index_data.append(unpartitioned_df).rows,
    ):
        assert values(
            prune_to_matching_days(existing_df, incoming_df), "timestamp"
        ) == [at(times[0]), at(times[-1])]
    assert re.search(
        r"PartitionFilters: \[[^]]*p_day.*PushedFilters: \[Or",
        executed_plan(prune_to_matching_days(existing_df, incoming_df)),
    )


def test_pruning_is_exact_for_many_noncontiguous_days(spark):
    existing_df, incoming_df = (
        make_df(spark, "index_data", map(index_candle, range(0, 90 * 1440, step)))
        for step in (1440, 2880)
    )
    assert values(
        prune_to_matching_days(existing_df, incoming_df), "timestamp"
    ) == values(incoming_df, "timestamp")


def test_key_lookup_aggregates_existing_candles_by_hour_before_shuffle(
    spark, configure, tmp_path
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    existing_times = [0, 59, "2024-06-01 00:01:30", "1969-12-31 23:59"]
    new_times = ["2024-06-01 00:01:31", 1201, 1201]
    existing_df = make_df(
        spark, "index_data", map(index_candle, [*existing_times, *range(1201)])
    )
    new_df = get_new_candles(
        existing_df,
        make_df(spark, "index_data", map(index_candle, existing_times + new_times)),
        INDEX_KEY,
    )
    assert count_shuffled_rows(spark, tmp_path, new_df.collect) < 300
    assert sorted(row.timestamp for row in new_df.collect()) == list(map(at, new_times))
