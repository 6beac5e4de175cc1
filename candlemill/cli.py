"""Collect, keep and analyse option and index candles."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from itertools import islice
from types import NoneType, UnionType
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from candlemill.functions.times import DAY, MINUTE, timestamp_lit
from candlemill.jobs import (
    audits,
    database,
    index_candles,
    instruments,
    lake,
    option_candles,
)
from candlemill.jobs.collector import STAGES, collect, polling
from candlemill.jobs.exports import export_candles
from candlemill.jobs.named_tables import NamedTables
from candlemill.jobs.targets import StoreTarget
from candlemill.jobs.upkeep import merge_all_fragments
from candlemill.jobs.usage import stage_usage
from candlemill.operators.option_responses import summarize_not_found_errors
from candlemill.plans.catalog import discover_queries
from candlemill.session import build_session
from candlemill.sources.compaction import SizeTiers, merge_fragments
from candlemill.sources.database import Database
from candlemill.sources.dataset import Dataset
from candlemill.sources.landing import newly_landed
from candlemill.sources.layouts import INDEX_DATA, INSTRUMENTS, MARKET_DATA
from candlemill.sources.run_log import read_log_files
from candlemill.sources.store import Store
from candlemill.sources.table import MAX_ROWS_PER_FILE, Written
from candlemill.streaming import loads, monitors, ticks
from candlemill.streaming.sinks import run_available_now

# Each repair, and the landed table that it takes.
REPAIR_JOBS: dict[
    str, tuple[Callable[[Store, DataFrame], DataFrame | Written], str]
] = {
    "backfill-options": (option_candles.backfill, "raw_candles"),
    "backfill-lake": (
        lambda store, pages: lake.load_index_candles(store, pages).rows,
        "raw_klines",
    ),
    "index-gaps": (index_candles.repair_gaps, "raw_klines"),
    "index-revisions": (index_candles.merge_revisions, "raw_klines"),
    "hourly-bars": (index_candles.extend_hourly_bars, "raw_klines"),
    "not-found": (
        lambda store, responses: instruments.mark_not_found(
            store, summarize_not_found_errors(responses)
        ).rows,
        "raw_candles",
    ),
}

MAINTENANCE_JOBS: dict[str, Callable[[Store], DataFrame | Written]] = {
    "audit": audits.audit_candles,
    "merge-fragments": lambda store: store.spark.createDataFrame(
        list(merge_all_fragments(store).items()), "table string, rows_rewritten long"
    ),
    "compact-options": lake.compact,
    "compact-indexes": lambda store: store.index_data.compact(),
    "compact-minute-bars": lambda store: merge_fragments(
        store.table(ticks.FINISHED_BARS)
    ),
    "compact-late-ticks": lambda store: merge_fragments(store.table(ticks.LATE_TICKS)),
    "compact-priced-trades": lambda store: merge_fragments(
        store.table(ticks.PRICED_TRADES)
    ),
    "compact-fetch-outcomes": lambda store: merge_fragments(
        store.table(monitors.FETCH_OUTCOMES)
    ),
    "refile": lake.refile,
    "stage-usage": stage_usage,
    "hourly-bars": index_candles.build_hourly_bars,
    "ingest-log": lambda store: audits.ingest_log(
        store, read_log_files(store.spark, f"{store.path}/log")
    ),
}

# Each stream, and the landed tables that it reads.
STREAMING_JOBS: dict[str, tuple[Callable[..., DataStreamWriter], Sequence[str]]] = {
    "option-candles": (loads.load_option_candles, ["raw_candles"]),
    "index-candles": (loads.upsert_index_candles, ["raw_klines"]),
    "instruments": (loads.upsert_instruments, ["raw_instruments"]),
    "minute-bars": (ticks.build_minute_bars, ["index_prices"]),
    "priced-trades": (ticks.attach_underlying_prices, ["market_data", "index_prices"]),
    "latest-candles": (monitors.track_latest_candles, ["market_data"]),
    "index-gaps": (monitors.track_index_gaps, ["index_data"]),
    "fetch-health": (monitors.watch_fetch_health, ["raw_candles"]),
}


def _output_result(result: DataFrame | Written, output: str | None) -> None:
    rows = result.rows if isinstance(result, Written) else result
    if output:
        rows.write.parquet(output)
    else:
        rows.show(truncate=False)


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start a store from a dataset's instruments and candles."""
    store = Store(spark, args.store)
    fill = store.adopt if args.in_place else store.copy_in
    fill(Dataset(spark, args.dataset), INSTRUMENTS, MARKET_DATA, INDEX_DATA)


def _collect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one collector iteration, or keep polling, and print the last log line."""
    run_time = args.run_time or datetime.now(UTC)
    if args.pause is not None:
        run_time = islice(polling(timedelta(seconds=args.pause)), args.iterations)
    entries = collect(
        spark,
        args.landed,
        args.store,
        run_time,
        lake_mode=args.lake_mode,
        database=Database(spark, args.database) if args.database else None,
        exchange=args.exchange,
        symbols=args.symbols,
        keep_extra_fields=args.keep_extra_fields,
        compaction=SizeTiers() if args.compact else None,
        stages=args.stages,
        file_rows=args.file_rows,
    )
    print(entries[-1].line)


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Correct the store from responses that the collector passes over, in the files new to this repair."""
    (job, table), landed, store = (
        REPAIR_JOBS[args.name],
        Dataset(spark, args.landed),
        Store(spark, args.store),
    )
    with newly_landed(store, landed, args.name, table) as [new]:
        # Which refusal of an instrument was the last can only be told from all of them.
        _output_result(
            job(store, landed[table] if args.all or args.name == "not-found" else new),
            args.output,
        )


def _reload(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fill the index gaps of one day, or those of a gap report, reading nothing else."""
    store = Store(spark, args.store)
    if args.day:
        day = {
            "gap_start": timestamp_lit(args.day),
            "gap_end": timestamp_lit(args.day + DAY - MINUTE),
        }
        wanted = StoreTarget(store).series_marks().withColumns(day)
    else:
        wanted = spark.read.parquet(args.gaps)
    # Whatever is archived serves the collector and a reload alike, so they share their ledger of files.
    with newly_landed(
        store, Dataset(spark, args.landed), "load_index_candles", "raw_klines"
    ) as [new]:
        _output_result(index_candles.reload_ranges(store, new, wanted), args.output)


def _upkeep(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check or reorganise the store."""
    _output_result(MAINTENANCE_JOBS[args.name](Store(spark, args.store)), args.output)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job over what has landed since it last ran."""
    job, tables = STREAMING_JOBS[args.name]
    streams = [
        Dataset(spark, args.landed).stream(table, args.max_files, args.max_bytes)
        for table in tables
    ]
    writer = job(*streams, Store(spark, args.store, file_rows=args.file_rows))
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(spark, writer)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the listed options as plain Parquet to a new folder named instruments."""
    instruments.export_files(
        Dataset(spark, args.landed)["raw_instruments"], args.folder
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring a plain partitioned Parquet copy of the store's candles up to date, for other engines."""
    export_candles(Store(spark, args.store), args.folder)


def _database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Insert a dataset's instruments and candles into the database at a JDBC URL."""
    data = Dataset(spark, args.dataset)
    target = Database(spark, args.url)
    store = Store(spark, args.quarantine) if args.quarantine else None
    database.write_instruments(data["instruments"], target, store)
    database.write_option_candles(data["market_data"], target, store)
    _output_result(
        database.write_index_candles(data["index_data"], target, store), args.output
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a dataset."""
    query = discover_queries()[args.name]
    readers = {
        datetime: datetime.fromisoformat,
        timedelta: lambda minutes: timedelta(minutes=float(minutes)),
        Sequence[str]: lambda text: text.split(","),
        Database: lambda url: Database(spark, url),
    }
    hints, parameters = get_type_hints(query), {}
    known = list(inspect.signature(query).parameters)[2:]
    for name, text in args.set:
        if name not in known:
            raise SystemExit(
                f"{args.name} has no parameter {name}; it takes: {', '.join(known) or 'none'}"
            )
        [kind] = (
            set(get_args(hints[name])) - {NoneType}
            if isinstance(hints[name], UnionType)
            else [hints[name]]
        )
        parameters[name] = readers.get(kind, kind)(text)
    _output_result(query(spark, args.dataset, **parameters), args.output)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run SQL on the store's instruments, market_data and index_data."""
    store = Store(spark, args.store)
    if not any(
        f"{{{layout.name}}}" in args.statement
        for layout in (INSTRUMENTS, MARKET_DATA, INDEX_DATA)
    ):
        NamedTables(store).publish()
    _output_result(store.sql(args.statement, **dict(args.set)), args.output)


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="candlemill", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")

    def command(
        run: Callable, *arguments: str, names: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"),
            help=_get_doc_summary(run),
            description=_get_doc_summary(run),
        )
        added.set_defaults(run=run)
        if names:
            added.add_argument(
                "name", choices=names, metavar="name", help=", ".join(names)
            )
        for argument in arguments:
            added.add_argument(argument)
        return added

    importing = command(_import, "dataset", "store")
    importing.add_argument(
        "--in-place",
        action="store_true",
        help="read the dataset where it lies; copy nothing",
    )
    collecting = command(_collect, "landed", "store")
    timing = collecting.add_mutually_exclusive_group()
    timing.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="UTC; by default the current time",
    )
    timing.add_argument(
        "--pause",
        type=float,
        metavar="SECONDS",
        help="keep polling, with this pause in between",
    )
    collecting.add_argument("--iterations", type=int, help="stop polling after so many")
    collecting.add_argument(
        "--exchange", help="load index candles of this exchange only"
    )
    collecting.add_argument(
        "--symbols", nargs="+", help="load index candles of these symbols only"
    )
    collecting.add_argument(
        "--stages",
        nargs="+",
        choices=list(STAGES),
        default=list(STAGES),
        help="run only these",
    )
    collecting.add_argument(
        "--keep-extra-fields",
        action="store_true",
        help="add a column for each new listed field",
    )
    collecting.add_argument(
        "--compact", action="store_true", help="merge small writes after each iteration"
    )
    collecting.add_argument(
        "--lake-mode",
        action="store_true",
        help="keep index candles in the options' table",
    )
    collecting.add_argument(
        "--database",
        metavar="JDBC_URL",
        help="keep instruments and candles in this database",
    )
    streaming = command(_stream, "landed", "store", names=list(STREAMING_JOBS))
    streaming.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '1 minute'",
    )
    batching = streaming.add_mutually_exclusive_group()
    batching.add_argument(
        "--max-files", type=int, help="work off a backlog in batches of this many files"
    )
    batching.add_argument(
        "--max-bytes", type=int, help="work off a backlog in batches of this many bytes"
    )
    for writing in (collecting, streaming):
        writing.add_argument(
            "--file-rows",
            type=int,
            default=MAX_ROWS_PER_FILE,
            help="write no file of more rows than this",
        )
    repairing = command(_repair, "landed", "store", names=list(REPAIR_JOBS))
    repairing.add_argument(
        "--all", action="store_true", help="take all landed files again"
    )
    reloading = command(_reload, "landed", "store")
    ranges = reloading.add_mutually_exclusive_group(required=True)
    ranges.add_argument(
        "--day", type=datetime.fromisoformat, help="this day of all stored series"
    )
    ranges.add_argument(
        "--gaps",
        metavar="FOLDER",
        help="Parquet rows of index_name, exchange, gap_start and gap_end",
    )
    copying = command(_database, "dataset", "url")
    copying.add_argument(
        "--quarantine",
        metavar="STORE",
        help="keep the rows that the database refuses here",
    )
    command(_export, "landed", "folder")
    command(_publish, "store", "folder")
    sql = command(_sql, "store", "statement")
    query = command(_query, "dataset", names=list(discover_queries()))
    for taking, meaning in (
        (sql, "bind :NAME"),
        (query, "a parameter; lists with commas, lengths of time in minutes"),
    ):
        taking.add_argument(
            "--set",
            nargs=2,
            action="append",
            default=[],
            metavar=("NAME", "VALUE"),
            help=meaning,
        )
    for reporting in (
        sql,
        query,
        copying,
        repairing,
        reloading,
        command(_upkeep, "store", names=list(MAINTENANCE_JOBS)),
    ):
        reporting.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(arguments)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:30} {_get_doc_summary(query)}")
    else:
        args.run(SparkSession.getActiveSession() or build_session(), args)
