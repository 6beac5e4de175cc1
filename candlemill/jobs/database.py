"""Database mode: store instruments and candles in keyed relational tables.

Rows with duplicate keys are skipped. Rows that the database rejects for any other reason are quarantined in a store,
along with the rejection reason, and the load continues.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlemill import schemas
from candlemill.jobs.loading import get_new_candles
from candlemill.operators import high_water
from candlemill.operators.instruments import (
    changed_flags,
    new_instruments,
    with_current_status,
    with_steps_as_json,
)
from candlemill.schemas import INDEX_KEY, OPTION_KEY, SERIES_KEY, STRING, build_schema
from candlemill.session import materialize, create_empty_df
from candlemill.sources.database import Database, KeyedTable
from candlemill.sources.layouts import TableLayout
from candlemill.sources.pruning import during
from candlemill.sources.store import Store
from candlemill.sources.table import Table, Written

_TICK_STEPS_COLUMN = "tick_size_steps"
_FLAG_COLUMNS = ["is_active", "is_complete"]
_FLAT_INSTRUMENTS_SCHEMA = build_schema(
    **{
        f.name: STRING if f.name == _TICK_STEPS_COLUMN else f.dataType
        for f in schemas.INSTRUMENTS
    }
)

INSTRUMENTS = KeyedTable("instruments", _FLAT_INSTRUMENTS_SCHEMA, ["instrument_id"])
MARKET_DATA = KeyedTable("market_data", schemas.MARKET_DATA, OPTION_KEY)
# Template for the yearly ``index_data_<year>`` tables.
INDEX_DATA = KeyedTable("index_data", schemas.INDEX_DATA, INDEX_KEY)


def get_quarantine_table(store: Store, table: KeyedTable) -> Table:
    """Return the quarantine table for ``INSTRUMENTS``, ``MARKET_DATA`` or ``INDEX_DATA``.

    It holds one row per rejected key, with the rejection reason.
    """
    layout = TableLayout(
        f"quarantine/database/{table.name}",
        build_schema(table.schema, reason=STRING),
        order=table.key[-1:],
    )
    return store.table(layout)


def insert_candles(
    candles: DataFrame,
    database: Database,
    table: KeyedTable,
    store: Store | None = None,
) -> list[tuple[KeyedTable, int]]:
    """Insert new candles into ``MARKET_DATA`` or ``INDEX_DATA`` and quarantine rejected rows in ``store``.

    Returns a (table, inserted row count) pair for each target table, with ``during`` set to the time range of its input.
    """
    table_name_col = _year_table_name() if table is INDEX_DATA else F.lit(table.name)
    results = []
    for table_name, start, end in sorted(
        candles.groupBy(table_name_col)
        .agg(F.min("timestamp"), F.max("timestamp"))
        .collect()
    ):
        target_table = replace(table, name=table_name, during=(start, end))
        result = database.insert_new(
            target_table,
            during(candles, start, end).select(*table.schema.names).distinct(),
        )
        _quarantine_rows(result.refused, table, store)
        results.append((target_table, result.inserted))
    return results


def _quarantine_rows(
    rejected: DataFrame | None, table: KeyedTable, store: Store | None
) -> None:
    if rejected is None:
        return
    if store is None:
        warnings.warn(
            f"{table.name} refused {rejected.count()} rows, one with: {rejected.first().reason}",
            stacklevel=2,
        )
        return
    quarantine = get_quarantine_table(store, table)
    key = list(table.key)
    rows = rejected.select(
        *(f"row.{name}" for name in table.schema.names), "reason"
    ).dropDuplicates(key)
    existing = quarantine.read()
    quarantine.append(
        get_new_candles(existing, rows, key)
        if "timestamp" in key
        else rows.join(existing, key, "left_anti")
    )


def _year_table_name() -> Column:
    return F.concat(F.lit("index_data_"), F.year("timestamp")).alias("table_name")


def _union_all(
    database: Database, schema: StructType, dfs: list[DataFrame]
) -> DataFrame:
    return (
        reduce(DataFrame.unionByName, dfs)
        if dfs
        else create_empty_df(database.spark, schema)
    )


def _insert_and_read(
    candles: DataFrame, database: Database, table: KeyedTable, store: Store | None
) -> DataFrame:
    results = insert_candles(candles, database, table, store)
    return _union_all(
        database,
        table.schema,
        [database.read(target_table) for target_table, _ in results],
    )


def _insert_instruments(
    instruments: DataFrame, database: Database, table: KeyedTable, store: Store | None
) -> int:
    result = database.insert_new(table, with_steps_as_json(instruments))
    _quarantine_rows(result.refused, INSTRUMENTS, store)
    return result.inserted


def write_instruments(
    instruments: DataFrame, database: Database, store: Store | None = None
) -> DataFrame:
    """Insert new instruments into the ``instruments`` table and read it back."""
    _insert_instruments(instruments, database, INSTRUMENTS, store)
    return database.read(INSTRUMENTS)


def read_instruments(database: Database, with_added_columns: bool = False) -> DataFrame:
    """Read the ``instruments`` table, creating it if needed, and parse the tick size steps."""
    database.create(INSTRUMENTS)
    added_columns = [
        name
        for name in database.columns(INSTRUMENTS)
        if with_added_columns and name not in _FLAT_INSTRUMENTS_SCHEMA.names
    ]
    instruments = database.read(
        replace(
            INSTRUMENTS,
            schema=build_schema(
                _FLAT_INSTRUMENTS_SCHEMA, **dict.fromkeys(added_columns, STRING)
            ),
        )
    )
    return instruments.withColumn(
        _TICK_STEPS_COLUMN,
        F.from_json(
            _TICK_STEPS_COLUMN, schemas.INSTRUMENTS[_TICK_STEPS_COLUMN].dataType
        ),
    )


def write_option_candles(
    market_data: DataFrame, database: Database, store: Store | None = None
) -> DataFrame:
    """Insert new candles into the ``market_data`` table and read back the input's time range."""
    return _insert_and_read(market_data, database, MARKET_DATA, store)


def write_option_candles_with_report(
    market_data: DataFrame, database: Database, store: Store
) -> DataFrame:
    """Insert option candles and report input, stored and failed row counts per instrument.

    ``refused`` counts the failed rows that the database rejected.
    """
    key = "instrument_id"
    stored_stats = (
        write_option_candles(market_data, database, store)
        .groupBy(key)
        .agg(*_stored_aggregates())
    )
    rejected_stats = (
        get_quarantine_table(store, MARKET_DATA)
        .read()
        .groupBy(key)
        .agg(F.count("*").alias("refused"), F.min("timestamp").alias("first_refused"))
    )
    input_counts = market_data.groupBy(key).agg(F.count("*").alias("offered"))
    report = (
        input_counts.join(stored_stats, key, "left")
        .join(rejected_stats, key, "left")
        .fillna(0, ["written", "refused"])
    )
    failed_expr = "greatest(offered - written, 0) AS failed"
    return report.selectExpr(
        key,
        "offered",
        "written",
        failed_expr,
        "refused",
        "first_refused",
        "last_timestamp",
    )


def write_options(
    instruments: DataFrame,
    market_data: DataFrame,
    database: Database,
    store: Store | None = None,
) -> DataFrame:
    """Insert instruments and option candles, and return a report row for each instrument in either table.

    ``written`` counts the candles stored within the input's time range after the insert. ``failed`` counts the input
    rows in excess of that.
    """
    write_instruments(instruments, database, store)
    stored_stats = (
        write_option_candles(market_data, database, store)
        .groupBy("instrument_id")
        .agg(*_stored_aggregates(), F.max_by("close", "timestamp").alias("last_close"))
    )
    input_counts = market_data.groupBy("instrument_id").agg(
        F.count("*").alias("offered")
    )
    instrument_columns = [
        "instrument_id",
        "instrument_name",
        "strike",
        "expiration_timestamp",
        *_FLAG_COLUMNS,
        _TICK_STEPS_COLUMN,
    ]
    stored_instruments = read_instruments(database).select(*instrument_columns)
    report = stored_instruments.join(
        stored_stats.join(input_counts, "instrument_id", "left"),
        "instrument_id",
        "full",
    )
    return _build_write_report(report, instrument_columns, "last_close")


def write_index_candles(
    index_data: DataFrame, database: Database, store: Store | None = None
) -> DataFrame:
    """Insert candles into the ``index_data_<year>`` tables and report per-series counts, as in ``write_options``."""
    stored = _insert_and_read(index_data, database, INDEX_DATA, store)
    input_counts = index_data.groupBy(_year_table_name(), *SERIES_KEY).agg(
        F.count("*").alias("offered")
    )
    stored_stats = stored.groupBy(_year_table_name(), *SERIES_KEY).agg(
        *_stored_aggregates()
    )
    key = ["table_name", *SERIES_KEY]
    return _build_write_report(input_counts.join(stored_stats, key, "left"), key)


def _stored_aggregates() -> list[Column]:
    agg_exprs = (
        "count(*) AS written",
        "count_if(close IS NULL) AS null_closes",
        "max(timestamp) AS last_timestamp",
    )
    return list(map(F.expr, agg_exprs))


def _build_write_report(
    report: DataFrame, leading_columns: list[str], *trailing_columns: str
) -> DataFrame:
    failed_expr = "greatest(offered - written, 0) AS failed"
    filled = report.fillna(0, ["offered", "written", "null_closes"])
    return filled.selectExpr(
        *leading_columns,
        "written",
        failed_expr,
        "null_closes",
        "last_timestamp",
        *trailing_columns,
    )


@dataclass(frozen=True)
class DatabaseTarget:
    """A collector ``Target`` backed by a relational database. Watermarks are computed in the database.

    Rows are committed in batches, so an interrupted load could advance a watermark past unwritten candles. To prevent
    this, each load is staged in a ``pending`` table in ``store``, which is flushed before watermarks are read again.
    Candles that the database rejects count as failed.
    """

    database: Database
    store: Store

    def instruments(self) -> DataFrame:
        return read_instruments(self.database)

    def option_candles(self) -> DataFrame:
        """Return all stored option candles."""
        return self._read(schemas.MARKET_DATA, self._option_tables())

    def index_candles(self) -> DataFrame:
        """Return the candles from all yearly tables, with a ``table_name`` column."""
        return self._read(schemas.INDEX_DATA, self._index_tables()).select(
            "*", _year_table_name()
        )

    def option_marks(self) -> DataFrame:
        self._finish(MARKET_DATA)
        return high_water.option_marks(
            self._latest(schemas.MARKET_DATA, self._option_tables())
        )

    def series_marks(self) -> DataFrame:
        self._finish(INDEX_DATA)
        return high_water.series_marks(
            self._latest(schemas.INDEX_DATA, self._index_tables())
        )

    def add_instruments(
        self, listed: DataFrame, extra_fields: Sequence[str] = ()
    ) -> int:
        new_rows = materialize(
            new_instruments(self.instruments(), listed, extra_fields)
        )
        return _insert_instruments(
            new_rows,
            self.database,
            self.database.widen(INSTRUMENTS, extra_fields),
            self.store,
        )

    def update_status(self, as_of: date) -> None:
        apply_status = partial(
            with_current_status, marks=self.option_marks(), as_of=as_of
        )
        changes = changed_flags(self.instruments(), apply_status).select(
            "instrument_id", *_FLAG_COLUMNS
        )
        self.database.update(INSTRUMENTS, materialize(changes))

    def append_options(self, candles: DataFrame) -> Written:
        return self._append(MARKET_DATA, candles)

    def append_indexes(self, candles: DataFrame) -> Written:
        return self._append(INDEX_DATA, candles)

    def _pending(self, table: KeyedTable) -> Table:
        return self.store.table(TableLayout(f"pending/{table.name}", table.schema))

    def _append(self, table: KeyedTable, candles: DataFrame) -> Written:
        staged = self._pending(table).append(candles, totals=["offers"])
        return replace(staged, count=self._finish(table))

    def _finish(self, table: KeyedTable) -> int:
        """Flush pending candles to the database and return the number inserted."""
        pending = self._pending(table)
        if not pending.version().paths:
            return 0
        results = insert_candles(pending.read(), self.database, table, self.store)
        pending.replace(create_empty_df(self.store.spark, table.schema))
        return sum(inserted for _, inserted in results)

    def _option_tables(self) -> list[KeyedTable]:
        return [MARKET_DATA] if MARKET_DATA.name in self.database.table_names() else []

    def _index_tables(self) -> list[KeyedTable]:
        table_names = (
            name
            for name in self.database.table_names()
            if re.fullmatch(r"index_data_\d+", name)
        )
        return [replace(INDEX_DATA, name=name) for name in table_names]

    def _read(self, schema: StructType, tables: list[KeyedTable]) -> DataFrame:
        return _union_all(
            self.database,
            schema,
            [self.database.read(self.database.spanned(table)) for table in tables],
        )

    def _latest(self, schema: StructType, tables: list[KeyedTable]) -> DataFrame:
        return _union_all(
            self.database, schema, list(map(self.database.latest, tables))
        )
