"""Tests for database mode, using an in-process database that needs no server."""

import math
from dataclasses import replace
from unittest.mock import Mock

import pytest

from candlemill.jobs import database as jobs
from candlemill.schemas import INDEX_DATA, INDEX_KEY, LONG, build_schema
from candlemill.sources import database as sink
from candlemill.sources.database import Database, KeyedTable
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    index_candle,
    instrument,
    option_candle,
    collect_rows,
    values,
)


@pytest.fixture
def database(spark):
    with Database.in_process(spark) as db:
        yield db


def test_writing_index_candles_is_idempotent(spark, database):
    candles = [
        index_candle("2024-12-31 23:59:59.999", None),
        *[index_candle("2025-01-01")] * 3,
    ]
    candles_df = make_df(spark, "index_data", candles)
    for batch_df in (candles_df, candles_df.select(*reversed(candles_df.columns))):
        report_df = jobs.write_index_candles(batch_df, database)
        assert values(report_df, "table_name", "written", "failed", "null_closes") == [
            ("index_data_2024", 1, 0, 1),
            ("index_data_2025", 1, 2, 0),
        ]


def test_retried_write_skips_committed_rows_and_inserts_the_rest(
    spark, database, monkeypatch
):
    table = KeyedTable("candles", INDEX_DATA, INDEX_KEY, during=(at(0), at(99)))
    candles = [index_candle(minute) for minute in range(100)]
    database.insert_new(table, make_df(spark, "index_data", candles[:10]))
    # Report the table as newly created to simulate a task that is retried after committing.
    original_create = Database.create
    monkeypatch.setattr(
        Database, "create", lambda *args: original_create(*args) or True
    )
    database.insert_new(table, make_df(spark, "index_data", candles))
    assert_same_rows(collect_rows(database.read(table)), candles)


def test_existing_instruments_and_option_candles_are_not_overwritten(spark, database):
    steps = [{"above_price": 1.0, "tick_size": 0.5}]
    jobs.write_instruments(
        make_df(
            spark,
            "instruments",
            [instrument("1", is_complete=True, tick_size_steps=steps)],
        ),
        database,
    )
    stored_instruments_df = jobs.write_instruments(
        make_df(spark, "instruments", [instrument("1"), instrument("2")]), database
    )
    assert values(
        stored_instruments_df, "instrument_id", "is_complete", "tick_size_steps"
    ) == [
        ("1", True, '[{"above_price":1.0,"tick_size":0.5}]'),
        ("2", False, None),
    ]
    candles = [option_candle("1", 0, volume=None), option_candle("1", 1)]
    for batch in (candles[:1], candles * 2):
        stored_candles_df = jobs.write_option_candles(
            make_df(spark, "market_data", batch), database
        )
    assert_same_rows(collect_rows(stored_candles_df), candles)


def test_preserves_long_and_non_ascii_strings(spark, database):
    name = "é😀" * 20_000
    jobs.write_option_candles(
        make_df(spark, "market_data", [option_candle("1", -5)]), database
    )
    instruments_df = make_df(
        spark,
        "instruments",
        [instrument("1", instrument_name=name, tick_size_steps=[])],
    )
    candles_df = make_df(
        spark, "market_data", [option_candle("1", 0, instrument_name=name)] * 2
    )
    for _ in range(2):
        report_df = jobs.write_options(instruments_df, candles_df, database)
        assert values(
            report_df, "instrument_name", "tick_size_steps", "written", "failed"
        ) == [(name, [], 1, 1)]
    assert values(
        jobs.write_option_candles(candles_df, database), "instrument_name"
    ) == [name]


@pytest.mark.parametrize("statement_rows", [7, 1000])
def test_rejected_rows_are_quarantined_once_without_reading_existing_keys(
    spark, store, database, monkeypatch, statement_rows
):
    database = replace(database, statement_rows=statement_rows, key_length=9)
    database.create(jobs.MARKET_DATA, 'CONSTRAINT positive_close CHECK ("close" > 0)')
    invalid_minutes = {0, 57, 199, *range(100, 130)}
    candles = [
        option_candle("1", minute, -1.0 if minute in invalid_minutes else 1.0)
        for minute in range(200)
    ]
    unsupported_candles = [
        option_candle("1234567890", 0),
        option_candle("2", 0) | {"close": math.inf},
    ]
    with monkeypatch.context() as patch:
        patch.delattr(Database, "read")
        batches = [
            make_df(spark, "market_data", rows)
            for rows in (candles[50:150], candles * 2 + unsupported_candles)
        ]
        inserted_counts = [
            jobs.insert_candles(batch_df, database, jobs.MARKET_DATA, store)[0][1]
            for batch_df in batches
        ]
    assert inserted_counts == [69, 98]
    assert_same_rows(
        collect_rows(database.read(jobs.MARKET_DATA)),
        [candle for candle in candles if candle["close"] > 0],
    )
    rejected_rows = values(
        jobs.get_quarantine_table(store, jobs.MARKET_DATA).read(),
        "instrument_id",
        "timestamp",
        "reason",
    )
    assert [
        (time, "POSITIVE_CLOSE" in reason) for _, time, reason in rejected_rows[:-2]
    ] == [(at(m), True) for m in sorted(invalid_minutes)]
    assert [row[2] for row in rejected_rows[-2:]] == [
        "instrument_id is too long for a key",
        "close is not a finite number",
    ]
    assert database.table_names() == ["market_data"]


@pytest.mark.parametrize(
    "bad, most_statements", [([], 7), ([9_000], 40), (range(300), 440)]
)
def test_insert_batch_size_grows_on_success_and_shrinks_on_rejection(
    spark, database, monkeypatch, bad, most_statements
):
    database = replace(database, connections=1)
    table = KeyedTable("sizes", build_schema(id=LONG, size=LONG), ["id"])
    database.create(table, 'CHECK ("size" > 0)')
    execute_spy = Mock(wraps=sink._execute_update)
    df = spark.range(20_000)
    monkeypatch.setattr(sink, "_execute_update", execute_spy)
    result = database.insert_new(
        table, df.withColumn("size", (~df["id"].isin(*bad, -1)).cast("long"))
    )
    assert execute_spy.call_count <= most_statements
    assert result.inserted == 20_000 - len(bad)
    assert (values(result.refused.select("row.id"), "id") if bad else []) == list(bad)
    assert values(database.read(table), "id") == sorted(set(range(20_000)) - set(bad))


def test_warns_about_rejected_rows_when_no_store_is_given(spark, database):
    instruments_df = make_df(
        spark, "instruments", [instrument("1"), instrument("2", strike=math.nan)]
    )
    with pytest.warns(UserWarning, match="refused 1 rows"):
        assert values(
            jobs.write_instruments(instruments_df, database), "instrument_id"
        ) == ["1"]
