"""Tests that compaction rewrites only fragmented or duplicated data and causes no downstream work for the rest."""

from pathlib import Path

import pytest
from candlemill.jobs.exports import export_table
from candlemill.plans import loads
from candlemill.sources.files import Folder
from tests.shuffles import count_shuffled_rows
from tests.support import at, make_df, index_candle, values, write_dataset

OLD_DAY = "2023-05-05"


def append(table, *times):
    return table.append(
        make_df(
            table.spark,
            "index_data",
            [index_candle(time, hash(time) / 7) for time in times],
        )
    )


def list_files(table, condition: str) -> list[str]:
    return sorted(set(values(table.read(with_file=True).filter(condition), "file")))


def test_rewrites_only_most_recently_loaded_day(ask):
    times = [OLD_DAY, *(f"2025-01-01 {hour:02}:30" for hour in range(7, 12))]
    report_df = ask(loads.merge_index_fragments, index_data=map(index_candle, times))
    assert values(report_df, *report_df.columns[1:]) == [
        (1, 1, 1, 1, 0),
        (5, 5, 5, 1, 5),
    ]


def test_deduplication_shuffles_once_and_export_avoids_shuffle(spark, store, tmp_path):
    table = store.index_data
    export_dir = Folder(spark, str(tmp_path / "export"))
    data_dir = write_dataset(
        tmp_path / "plain",
        index_data=[index_candle(time) for time in (OLD_DAY, OLD_DAY, *range(1000))],
    )
    table.adopt(f"{data_dir}/index_data.parquet")
    assert 1000 < count_shuffled_rows(spark, tmp_path, table.compact) < 1100
    table.append(make_df(spark, "index_data", [index_candle(OLD_DAY)]))
    assert (
        count_shuffled_rows(spark, tmp_path, lambda: export_table(table, export_dir))
        < 10
    )
    exported_df = spark.read.parquet(f"{export_dir.path}/index_data")
    assert values(exported_df, "timestamp") == [
        at(time) for time in (OLD_DAY, *range(1000))
    ]
