"""The lake build shuffles each candle once, unless its price index is ambiguous."""

from candlemill.jobs import lake
from tests.shuffles import count_shuffled_rows
from tests.support import make_df, index_candle, instrument, option_candle, values


def test_only_candles_with_ambiguous_price_index_are_shuffled_twice(
    spark, store, configure, tmp_path
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    valid_candles = [option_candle("1", minute) for minute in (0, *range(1000))]
    ambiguous_candles = [
        option_candle(instrument_id, 0, price_index=price_index)
        for instrument_id in "23"
        for price_index in ("wxy_usd", "wxy_usd", None)
    ]
    tables = (
        make_df(spark, "market_data", valid_candles + ambiguous_candles),
        make_df(
            spark,
            "index_data",
            [index_candle(0), index_candle(0), index_candle(0, None)],
        ),
        make_df(
            spark,
            "instruments",
            [
                instrument("1", price_index="abc_usd"),
                instrument("2", price_index="wxyz_usd"),
            ],
        ),
    )
    assert (
        1000
        < count_shuffled_rows(spark, tmp_path, lambda: lake.build_lake(store, *tables))
        < 1200
    )
    counts_df = store.market_data.read().groupBy("instrument_id", "price_index").count()
    assert values(counts_df, *counts_df.columns) == [
        (None, "abc_usd", 2),
        ("1", "abc_usd", 1000),
        ("2", "wxyz_usd", 2),
        ("3", None, 1),
        ("3", "wxy_usd", 1),
    ]
    assert store.market_data.version().copy_free == []
