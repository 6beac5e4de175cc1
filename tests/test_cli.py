import pytest

from candlemill.cli import main
from candlemill.plans.catalog import discover_queries
from candlemill.sources.database import Database
from candlemill.streaming.monitors import read_open_gaps
from tests.support import (
    at,
    make_df,
    index_candle,
    listing_record,
    listing_response,
    kline_response,
    values,
    write_dataset,
)


def test_lists_every_query_with_summary(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(discover_queries())


def test_rejects_unknown_query():
    with pytest.raises(SystemExit):
        main(["query", "nothing", "anywhere"])


def test_import_collect_repair_and_query_end_to_end(spark, store, tmp_path):
    data_dir = write_dataset(
        tmp_path / "data",
        index_data=[index_candle(0), index_candle(3)],
        raw_klines=[kline_response(1, range(9))],
    )
    main(
        [
            "query",
            "first_incomplete_year",
            data_dir,
            "--output",
            str(tmp_path / "resume"),
        ]
    )
    main(["import", data_dir, store.path])
    main(["collect", data_dir, store.path, "--run-time", at(6).isoformat()])
    main(["repair", "index-gaps", data_dir, store.path])
    main(["upkeep", "ingest-log", store.path, "--output", str(tmp_path / "log")])
    main(["query", "index_high_water", store.path, "--output", str(tmp_path / "marks")])
    statement = "SELECT timestamp FROM {index_data} WHERE exchange = :venue"
    main(
        [
            "sql",
            store.path,
            statement,
            "--set",
            "venue",
            "spot",
            "--output",
            str(tmp_path / "answer"),
        ]
    )

    assert values(spark.read.parquet(str(tmp_path / "resume")), "resume_timestamp") == [
        at(3)
    ]
    assert values(spark.read.parquet(str(tmp_path / "marks")), "last_timestamp") == [
        at(5)
    ]
    assert values(spark.read.parquet(str(tmp_path / "log")), "data_written") == [2]
    assert values(spark.read.parquet(str(tmp_path / "answer")), "timestamp") == [
        at(minute) for minute in range(6)
    ]


def test_query_accepts_parameters(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path / "data", index_data=[index_candle("2023-01-01"), index_candle(0)]
    )
    query_args = [
        "--set",
        "run_time",
        at(7).isoformat(),
        "--set",
        "year",
        "2024",
        "--set",
        "index_name",
        "ABCUSDT",
    ]
    main(
        [
            "query",
            "index_high_water",
            data_dir,
            *query_args,
            "--output",
            str(tmp_path / "marks"),
        ]
    )
    assert values(
        spark.read.parquet(str(tmp_path / "marks")), "year", "lag_minutes"
    ) == [(2024, 7)]
    main(
        [
            "query",
            "resample_index_bars",
            data_dir,
            "--set",
            "intervals",
            "1h,1d",
            "--output",
            str(tmp_path / "bars"),
        ]
    )
    assert set(values(spark.read.parquet(str(tmp_path / "bars")), "bar_interval")) == {
        "1h",
        "1d",
    }
    with pytest.raises(SystemExit, match="run_time"):
        main(["query", "index_high_water", data_dir, "--set", "colour", "red"])


def test_stream_processes_available_files(spark, store, tmp_path):
    make_df(spark, "index_data", [index_candle(0), index_candle(3)]).write.parquet(
        str(tmp_path / "index_data.parquet")
    )
    main(["stream", "index-gaps", str(tmp_path), store.path, "--max-files", "1"])
    assert values(read_open_gaps(store), "missing_points") == [2]


def test_exports_to_files_and_database(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path / "data",
        index_data=[index_candle(0)] * 2,
        raw_instruments=[listing_response(1, [listing_record(7)])],
    )
    main(["export", data_dir, str(tmp_path)])
    with Database.in_process(spark) as database:
        main(["database", data_dir, database.url, "--output", str(tmp_path / "report")])
    assert values(
        spark.read.parquet(str(tmp_path / "instruments")), "instrument_id"
    ) == ["7"]
    assert values(
        spark.read.parquet(str(tmp_path / "report")), "written", "failed"
    ) == [(1, 1)]
