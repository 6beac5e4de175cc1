from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from candlemill.jobs import marks
from candlemill.schemas import INDEX_KEY, OPTION_KEY
from candlemill.sources.dataset import Dataset
from candlemill.sources.layouts import INDEX_DATA
from candlemill.sources.store import Store
from tests.support import (
    at,
    make_df,
    index_candle,
    option_candle,
    values,
    write_dataset,
)


def candles(spark, *times, close=1.0):
    return make_df(spark, "index_data", [index_candle(time, close) for time in times])


def test_store_requires_output_path(spark):
    with pytest.raises(ValueError, match="output path"):
        Store(spark, None)


def test_missing_table_reads_as_empty_with_full_schema(spark, store):
    empty_df = store.index_data.read()
    assert empty_df.count() == 0
    assert empty_df.dtypes == store.index_data.append(candles(spark, 0)).rows.dtypes


def test_append_resolves_columns_by_name_and_writes_partitioned_snappy_parquet(
    spark, store
):
    df = candles(spark, "2024-12-31 23:59", "2025-01-01")
    write_result = store.index_data.append(df.select(*reversed(df.columns)))
    files = sorted(Path(store.path).rglob("*.parquet"))
    assert write_result.count == 2
    assert values(write_result.rows, "index_name", "year") == [
        ("ABCUSDT", 2024),
        ("ABCUSDT", 2025),
    ]
    assert [file.parts[-3:-1] for file in files] == [
        ("year=2024", "p_day=2024-12-31"),
        ("year=2025", "p_day=2025-01-01"),
    ]
    assert (
        pq.ParquetFile(files[0]).metadata.row_group(0).column(0).compression == "SNAPPY"
    )


def test_task_failure_during_write_leaves_table_unchanged(spark, store):
    store.index_data.append(candles(spark, 0))
    failing_df = candles(spark, 1, 2).withColumn(
        "close", F.expr("IF(minute(timestamp) = 2, raise_error('lost'), close)")
    )
    with pytest.raises(Exception, match="lost"):
        store.index_data.replace(failing_df)
    assert values(store.index_data.read(), "timestamp") == [at(0)]


def test_write_failing_audit_is_not_committed_and_is_listed_as_unused(spark, store):
    def assert_no_null_closes(table_name, df):
        assert df.filter("close IS NULL").isEmpty(), table_name

    audited_table = Store(spark, store.path, assert_no_null_closes).index_data
    audited_table.append(candles(spark, 0))
    with pytest.raises(AssertionError, match="index_data"):
        audited_table.append(candles(spark, 1, close=None))
    assert values(store.index_data.read(), "timestamp") == [at(0)]
    assert len(store.index_data.unused_folders()) == 1


def test_reads_have_snapshot_isolation(spark, store):
    store.index_data.append(candles(spark, 0))
    snapshot_df = store.index_data.read()
    store.index_data.replace(snapshot_df.withColumn("close", F.lit(2.0)))
    assert (values(snapshot_df, "close"), values(store.index_data.read(), "close")) == (
        [1.0],
        [2.0],
    )


def test_append_fails_on_concurrent_commit(spark, store):
    conflicting_store = Store(
        spark, store.path, lambda *_: store.index_data.append(candles(spark, 1))
    )
    with pytest.raises(RuntimeError, match="another job"):
        conflicting_store.index_data.append(candles(spark, 2))
    assert values(store.index_data.read(), "timestamp") == [at(1)]


def test_update_does_not_drop_concurrently_appended_rows(spark, store):
    def append_during_update(df):
        store.index_data.append(candles(spark, 1))
        return df

    with pytest.raises(RuntimeError, match="another job"):
        store.index_data.update(append_during_update)
    assert values(store.index_data.read(), "timestamp") == [at(1)]


def test_compacting_shallow_clone_leaves_source_store_unchanged(spark, store, tmp_path):
    for time in ("2023-01-01", "2024-01-01"):
        store.index_data.append(candles(spark, time, time))
    cloned_store = Store(spark, str(tmp_path / "trial")).adopt(
        Dataset(spark, store.path), INDEX_DATA
    )
    assert values(cloned_store.index_data.compact().rows, "year") == [2023, 2024]
    assert store.index_data.read().count() == 4


def test_append_is_idempotent_for_replayed_label(spark, store):
    counts = [
        store.index_data.append(candles(spark, 0), label).count
        for label in ("a", "a", "b")
    ]
    assert counts == [1, 0, 1]


def test_upsert_rewrites_only_affected_partitions(spark, store):
    def make_market_df(close, *underlyings):
        records = [
            option_candle(name, 0, close, price_index=name) for name in underlyings
        ]
        return make_df(spark, "market_data", records).withColumn(
            "index_name", F.lit(None)
        )

    table = store.market_data
    edge_case_names = ["007", "a b+c", "a/b=%20*", "{x}"]
    table.append(make_market_df(1.0, *edge_case_names, "kept"))
    unaffected_files = values(
        table.read(with_file=True).filter("price_index = 'kept'"), "file"
    )
    for name in edge_case_names:
        assert table.upsert(make_market_df(2.0, name), OPTION_KEY).count == 1
    assert values(table.read(), "close", "p_price_index") == [
        (1.0, "kept"),
        *((2.0, name) for name in edge_case_names),
    ]
    assert (
        values(table.read(with_file=True).filter("price_index = 'kept'"), "file")
        == unaffected_files
    )


def test_upsert_on_adopted_table_rewrites_only_affected_partitions_and_tracks_folders(
    spark, store, tmp_path
):
    existing_rows = [index_candle(time) for time in ("2022-01-01", "2023-01-01", 0, 1)]
    table = store.adopt(
        Dataset(spark, write_dataset(tmp_path / "data", index_data=existing_rows)),
        INDEX_DATA,
    ).index_data
    assert (table.upsert(candles(spark), INDEX_KEY).count, table.version().number) == (
        0,
        1,
    )
    table.append(candles(spark, 2, "2025-01-01"))
    for close in (5.0, 6.0):
        assert (
            table.upsert(
                candles(spark, 1, close=close), INDEX_KEY, time="timestamp"
            ).count
            == 3
        )
    folders = [path.partition("/")[2] for path in table.version().paths]
    assert folders == ["year=2025/p_day=2025-01-01", ""]
    cloned_table = (
        Store(spark, str(tmp_path / "copy"))
        .adopt(Dataset(spark, store.path), INDEX_DATA)
        .index_data
    )
    assert (
        values(table.read(), "close")
        == values(cloned_table.read(), "close")
        == [1.0] * 5 + [6.0]
    )


def test_version_numbers_continue_past_1000(spark, store):
    table = store.index_data
    table.folder.create_text("_versions/0000000/999.json", '{"number": 999}')
    table.folder.make_folder("_versions/0000001")
    for minute in range(2):
        table.append(candles(spark, minute))
    assert (table.version().number, table.read().count()) == (1001, 2)


def test_writes_do_not_modify_adopted_dataset(spark, store, tmp_path):
    dataset = Dataset(
        spark,
        write_dataset(tmp_path / "data", index_data=[index_candle(0), index_candle(1)]),
    )
    table = store.adopt(dataset, INDEX_DATA).index_data
    table.append(candles(spark, 2))
    table.upsert(candles(spark, 1, close=5.0), INDEX_KEY)
    assert values(table.read(), "timestamp", "close") == [
        (at(0), 1.0),
        (at(1), 5.0),
        (at(2), 1.0),
    ]
    assert values(dataset["index_data"], "close") == [1.0, 1.0]
    for initialize_table in (store.adopt, store.copy_in):
        with pytest.raises(ValueError, match="already exists"):
            initialize_table(dataset, INDEX_DATA)


def test_sql_binds_parameters(spark, store):
    store.index_data.append(candles(spark, 0, 1))
    statement = "SELECT count(*) FROM {index_data} WHERE index_name = :name"
    assert [
        store.sql(statement, name=name).first()[0] for name in ("ABCUSDT", "' OR ''='")
    ] == [2, 0]


def test_watermarks_scan_only_new_files_and_reset_after_overwrite(spark, store):
    store.index_data.append(candles(spark, 5))
    assert values(marks.get_index_watermarks(store), "mark") == [at(5)]
    for file in Path(store.path, "index_data").rglob("*.parquet"):
        file.write_text("made up: reading this would fail")
    store.index_data.append(candles(spark, 3))
    assert values(marks.get_index_watermarks(store), "mark") == [at(5)]
    store.index_data.append(candles(spark, 8))
    assert values(marks.get_index_watermarks(store), "mark") == [at(8)]
    store.index_data.replace(candles(spark, 2))
    assert values(marks.get_index_watermarks(store), "mark") == [at(2)]
