"""Tests for exports, verified with an external engine (DuckDB) that reads every Parquet file under a directory."""

from pathlib import Path

import duckdb
import pytest

from candlemill.jobs import lake
from candlemill.jobs.exports import export_candles, export_table
from candlemill.schemas import INDEX_KEY
from candlemill.sources.files import Folder
from tests.support import at, make_df, index_candle, instrument, option_candle


def read_exported_rows(table_dir: Path, columns: str) -> list[tuple]:
    with duckdb.connect() as connection:
        return connection.sql(
            f"SELECT {columns} FROM '{table_dir}/**/*.parquet' ORDER BY ALL"
        ).fetchall()


def test_incremental_export_overwrites_only_changed_partitions(spark, store, tmp_path):
    export_dir = tmp_path / "export"
    old_date = "2023-05-05"
    store.instruments.replace(
        make_df(spark, "instruments", [instrument("1", price_index="a b/c")])
    )
    store.market_data.copy_in(
        make_df(spark, "market_data", [option_candle("1", 0)] * 2)
    )
    store.index_data.copy_in(
        make_df(
            spark,
            "index_data",
            [index_candle(old_date), index_candle(0), index_candle(1)],
        )
    )
    export_candles(store, str(export_dir))
    assert read_exported_rows(
        export_dir / "market_data", "p_price_index, timestamp"
    ) == [("abc_usd", at(0))]
    original_files = list(export_dir.glob("index_data/year=2023/*/*.parquet"))

    lake.refile(store)
    store.market_data.compact()
    store.index_data.upsert(
        make_df(spark, "index_data", [index_candle(1, None)]), INDEX_KEY
    )
    versions = store.market_data.version(), store.index_data.version()
    for _ in range(2):
        export_candles(store, str(export_dir))
        assert read_exported_rows(
            export_dir / "market_data", "p_price_index, timestamp"
        ) == [("a b/c", at(0))]
        assert read_exported_rows(export_dir / "index_data", "timestamp, close") == [
            (at(old_date), 1.0),
            (at(0), 1.0),
            (at(1), None),
        ]
    assert spark.read.parquet(str(export_dir / "market_data")).count() == 1
    assert (
        list(export_dir.glob("index_data/year=2023/*/*.parquet"))
        == original_files
        != []
    )
    assert (store.market_data.version(), store.index_data.version()) == versions


def test_export_requires_output_path_and_rejects_non_export_directories(
    store, tmp_path
):
    with pytest.raises(ValueError, match="output path"):
        export_candles(store, "")
    assert [
        df.count() for df in export_candles(store, str(tmp_path / "empty")).values()
    ] == [0, 0]
    (tmp_path / "other/market_data").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="not an export"):
        export_candles(store, str(tmp_path / "other"))


def test_export_appends_candles_once_and_recovers_from_interruption(
    spark, store, tmp_path
):
    class FailingFolder(Folder):
        def create_text(self, name, text):
            raise InterruptedError

    def append_and_export(*minutes, folder_cls=Folder):
        if minutes:
            store.index_data.append(
                make_df(spark, "index_data", map(index_candle, minutes))
            )
        export_table(store.index_data, folder_cls(spark, str(tmp_path / "export")))
        return read_exported_rows(tmp_path / "export/index_data", "minute(timestamp)")

    append_and_export(0)
    [first_file] = tmp_path.glob("export/index_data/*/*/*.parquet")
    assert append_and_export(1, 1, 1442) == [(0,), (1,), (2,)] and first_file.exists()
    with pytest.raises(InterruptedError):
        append_and_export(3, folder_cls=FailingFolder)
    assert append_and_export() == [(0,), (1,), (2,), (3,)]
    assert append_and_export(0, 4) == [(0,), (1,), (2,), (3,), (4,)]
