"""Tests for counting duplicates without pre-aggregating every candle before the shuffle."""

from candlemill.jobs import lake
from candlemill.operators.copies import collapse_frequent_duplicates
from tests.support import executed_plan, make_df, option_candle, values


def test_collapses_only_frequent_duplicates(spark):
    df = spark.range(50_004).selectExpr("IF(id < 4, id div 2, NULL) AS `a.b`")
    assert values(collapse_frequent_duplicates(df), "`a.b`", "_copies") == [
        (None, 50_000),
        (0, 1),
        (0, 1),
        (1, 1),
        (1, 1),
    ]


def test_compaction_report_aggregates_candles_only_after_shuffle(spark, store):
    store.market_data.copy_in(
        make_df(
            spark,
            "market_data",
            [option_candle("1", minute) for minute in (0, 0, 0, 1)],
        )
    )
    report_df = lake.compact(store).select(
        "rows_before", "rows_after", "repeated_candles"
    )
    plan_above_scan = executed_plan(report_df).split("FileScan")[0]
    assert plan_above_scan.rindex("Aggregate") < plan_above_scan.rindex("Exchange")
    assert report_df.collect() == [(4, 2, 1)]
