"""JDBC access to relational tables with primary keys.

Tasks write to a staging table, and the database inserts the rows with new keys into the target, so existing keys are
never read into Spark. Statements are atomic, so a rejected batch is split recursively until the invalid rows are
isolated and all others are inserted. The driver only sends row numbers for this, never row data.

The batch size doubles after a success and halves after a rejection. A clean load therefore needs few statements, and a
load with many rejected rows loses little work to rollbacks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial
from itertools import pairwise

from py4j.java_gateway import JavaObject
from py4j.protocol import (
    CALL_COMMAND_NAME,
    END_COMMAND_PART,
    Py4JJavaError,
    get_return_value,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from candlemill.operators.ordering import with_global_row_number
from candlemill.schemas import (
    BOOLEAN,
    LONG,
    DOUBLE,
    STRING,
    TIMESTAMP_NTZ,
    quoted,
    build_schema,
)
from candlemill.session import is_local, materialize, run_concurrently

_SQL_TYPES = {
    DOUBLE: "DOUBLE PRECISION",
    LONG: "BIGINT",
    BOOLEAN: "BOOLEAN",
    TIMESTAMP_NTZ: "TIMESTAMP",
}
# Disable predicate pushdown so Spark compares strings exactly, regardless of the database's collation.
_JDBC_READ_OPTIONS = {
    "preferTimestampNTZ": "true",
    "fetchsize": "10000",
    "pushDownPredicate": "false",
}
_JDBC_WRITE_OPTIONS = {"batchsize": "10000", "isolationLevel": "READ_COMMITTED"}
_MAX_WRITE_ATTEMPTS = 3
# SQLSTATE classes for row-level errors: invalid data, constraint or check option violations, and trigger errors.
_REJECT_SQLSTATE_CLASSES = ("22", "23", "27", "38", "44", "45", "P0")
_INITIAL_RANGE_SIZE = 256
_SPLIT_FACTOR = 4


@dataclass(frozen=True)
class KeyedTable:
    """A table with a primary key. For candle tables, ``during`` is the inclusive timestamp range to read."""

    name: str
    schema: StructType
    key: Sequence[str]
    during: tuple[datetime, datetime] | None = None


@dataclass(frozen=True)
class InsertResult:
    """The inserted row count and any rejects. ``refused`` holds each rejected ``row`` with its ``reason``."""

    inserted: int
    refused: DataFrame | None = None


@dataclass(frozen=True)
class Database:
    """A client for a JDBC URL and its ``properties`` (user, password, ...). ``connections`` limits parallelism.

    In tables created by this class, string key columns are VARCHAR(``key_length``) and other string columns are
    unbounded, regardless of the initial data. Each insert from staging covers up to ``statement_rows`` rows. Columns
    are matched by name, ignoring their case in the database.
    """

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    key_length: int = 32_000
    statement_rows: int = 16_384

    @classmethod
    @contextmanager
    def in_process(cls, spark: SparkSession) -> Iterator[Database]:
        """Yield a temporary in-memory Derby database. Requires local mode, but no server or port."""
        if not is_local(spark):
            raise ValueError(
                "executors can't reach an in-process database; pass a connection"
            )
        # Derby would otherwise leave a log file in the working directory.
        java = spark.sparkContext._jvm.java
        java.lang.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        url = f"jdbc:derby:memory:candles{uuid.uuid4().hex}"
        try:
            yield cls(spark, f"{url};create=true", connections=4)
        finally:
            # Derby raises an exception even when the drop succeeds.
            with suppress(Py4JJavaError):
                java.sql.DriverManager.getConnection(f"{url};drop=true")

    def execute(self, statement: str) -> None:
        """Run a statement that returns no rows."""
        with self._connect() as connection:
            connection.createStatement().executeUpdate(statement)

    def table_names(self) -> list[str]:
        """Return all table names, lowercased and sorted."""
        with self._connect() as connection:
            result_set = connection.getMetaData().getTables(
                None, connection.getSchema(), "%", None
            )
            names = []
            while result_set.next():
                names.append(result_set.getString("TABLE_NAME").lower())
            return sorted(names)

    def columns(self, table: KeyedTable) -> dict[str, str]:
        """Map the lowercase name of each column in the database table to its quoted SQL identifier."""
        with self._connect() as connection:
            metadata = connection.prepareStatement(
                f"SELECT * FROM {table.name}"
            ).getMetaData()
            names = [
                metadata.getColumnName(i + 1) for i in range(metadata.getColumnCount())
            ]
        return {name.lower(): _quote_identifier(name) for name in names}

    def create(self, table: KeyedTable, *constraints: str) -> bool:
        """Create the table with any extra SQL ``constraints`` unless it exists. Return whether it was created."""
        if table.name in self.table_names():
            return False
        column_defs = (
            self._column(column, column.name in table.key) for column in table.schema
        )
        primary_key = f"CONSTRAINT {table.name}_key PRIMARY KEY ({', '.join(map(_quote_identifier, table.key))})"
        self.execute(
            f"CREATE TABLE {table.name} ({', '.join([*column_defs, primary_key, *constraints])})"
        )
        return True

    def widen(self, table: KeyedTable, names: Sequence[str]) -> KeyedTable:
        """Add any missing ``names`` as string columns and return the table with its extended schema."""
        for name in sorted(set(names) - self.columns(table).keys()):
            self.execute(
                f"ALTER TABLE {table.name} ADD COLUMN {self._column(StructField(name, STRING), False)}"
            )
        return replace(
            table, schema=build_schema(table.schema, **dict.fromkeys(names, STRING))
        )

    def read(self, table: KeyedTable) -> DataFrame:
        """Read the table. If ``table.during`` is set, read only that time range, with one partition per connection."""
        names = table.schema.names
        db_columns = self.columns(table)
        predicates = None
        if table.during:
            (min_ts, max_ts), ts_column = table.during, f"c{names.index('timestamp')}"
            starts = sorted(
                {
                    min_ts + (max_ts - min_ts) * i / self.connections
                    for i in range(self.connections)
                }
            )
            ends = [*(f"< '{start}'" for start in starts[1:]), f"<= '{max_ts}'"]
            predicates = [
                f"{ts_column} >= '{start}' AND {ts_column} {end}"
                for start, end in zip(starts, ends)
            ]
        return self._select(
            {name: db_columns[name] for name in names}, table.name, predicates
        )

    def spanned(self, table: KeyedTable) -> KeyedTable:
        """Return the candle table with ``during`` set to its full timestamp range."""
        ts_column = self.columns(table)["timestamp"]
        min_ts, max_ts = self._select(
            {"first": f"MIN({ts_column})", "last": f"MAX({ts_column})"}, table.name
        ).first()
        return replace(table, during=(min_ts, max_ts) if min_ts else None)

    def latest(self, table: KeyedTable) -> DataFrame:
        """Return the key of each series' latest candle, aggregating in the database to avoid transferring candles."""
        db_columns = self.columns(table)
        series_columns = {
            name: db_columns[name] for name in table.key if name != "timestamp"
        }
        grouped_source = f"{table.name} GROUP BY {', '.join(series_columns.values())}"
        return self._select(
            series_columns | {"timestamp": f"MAX({db_columns['timestamp']})"},
            grouped_source,
        )

    def update(self, table: KeyedTable, updates_df: DataFrame) -> None:
        """Update rows that match on the key with the non-key columns of ``updates_df``, in a single statement."""
        db_columns = self.columns(table)
        with self._staged(updates_df, table.key) as staging:
            join_condition = " AND ".join(
                f"changed.{_quote_identifier(name)} = {table.name}.{db_columns[name]}"
                for name in table.key
            )
            match_clause = f"FROM {staging.name} changed WHERE {join_condition}"
            update_columns = updates_df.drop(*table.key).columns
            assignments = ", ".join(
                f"{db_columns[name]} = (SELECT changed.{_quote_identifier(name)} {match_clause})"
                for name in update_columns
            )
            self.execute(
                f"UPDATE {table.name} SET {assignments} WHERE EXISTS (SELECT 1 {match_clause})"
            )

    def insert_new(self, table: KeyedTable, rows: DataFrame) -> InsertResult:
        """Insert rows whose key is not yet in the table. An existing table keeps its schema and constraints.

        A rejected row does not prevent other rows from being inserted. Rows with an existing key are skipped rather
        than rejected, so the write is idempotent.
        """
        rows = rows.select(*map(quoted, table.schema.names))
        if not self.create(table):
            return self._insert_absent(table, rows)
        # A new table has no rows or extra constraints, so tasks can write to it directly.
        try:
            self._write(table, rows)
            rejected_df = None
        except Py4JJavaError:
            rejected_df = self._insert_absent(table, rows).refused
        return InsertResult(
            self._select({"rows": "COUNT(*)"}, table.name).first()[0], rejected_df
        )

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _insert_absent(self, table: KeyedTable, rows: DataFrame) -> InsertResult:
        aliases = {name: f"c{i}" for i, name in enumerate(table.schema.names)}
        key = [aliases[name] for name in table.key]
        numbered_df = with_global_row_number(
            rows.toDF(*aliases.values()), list(map(F.col, key)), "serial"
        )
        validation_errors = (
            self._flaw(column, F.col(aliases[column.name]), column.name in table.key)
            for column in table.schema
        )
        numbered_df = numbered_df.withColumn("flaw", F.coalesce(*validation_errors))
        total_count, invalid_count = numbered_df.agg(
            F.count("*"), F.count("flaw")
        ).first()
        if not total_count:
            return InsertResult(0)
        boundaries = [
            1 + total_count * i // self.connections for i in range(self.connections + 1)
        ]
        row_ranges = [
            range(start, end) for start, end in pairwise(boundaries) if start < end
        ]
        with (
            self._staged(
                numbered_df.filter("flaw IS NULL").drop("flaw"), ["serial", *key]
            ) as staging,
            self._scratch(
                build_schema(serial=LONG, reason=STRING), ["serial"]
            ) as rejects_table,
        ):
            insert_sql = self._move_statement(table, staging, aliases)
            counts = run_concurrently(
                self.spark,
                *(
                    partial(self._move, insert_sql, rejects_table, row_range)
                    for row_range in row_ranges
                ),
            )
            inserted_count, rejected_count = map(sum, zip(*counts))
            if not rejected_count and not invalid_count:
                return InsertResult(inserted_count)
            predicates = [
                f"c0 BETWEEN {row_range[0]} AND {row_range[-1]}"
                for row_range in row_ranges
            ]
            outcomes_df = numbered_df.join(
                self._select(
                    self.columns(rejects_table), rejects_table.name, predicates
                ),
                "serial",
                "left",
            )
            row = F.struct(
                *(F.col(alias).alias(name) for name, alias in aliases.items())
            )
            outcomes_df = outcomes_df.select(
                row.alias("row"), F.coalesce("flaw", "reason").alias("reason")
            )
            return InsertResult(
                inserted_count, materialize(outcomes_df.filter("reason IS NOT NULL"))
            )

    def _flaw(self, column: StructField, value: Column, is_key: bool) -> Column:
        """Return the validation error that prevents a value from being staged, or null if there is none."""
        reason = F.when(
            value.isNull() & F.lit(is_key), f"{column.name} is null in a key"
        )
        if column.dataType == STRING and is_key:
            length = (
                F.octet_length(F.encode(value, "UTF-16BE")) / 2
                if self._is_derby
                else F.length(value)
            )
            reason = reason.when(
                length > self.key_length, f"{column.name} is too long for a key"
            )
        if column.dataType == STRING and self.url.startswith("jdbc:postgresql:"):
            reason = reason.when(
                value.contains("\0"), f"{column.name} has a zero character"
            )
        if column.dataType == DOUBLE and self._is_derby:
            reason = reason.when(
                F.isnan(value - value), f"{column.name} is not a finite number"
            )
        return reason

    def _move_statement(
        self, table: KeyedTable, staging: KeyedTable, places: Mapping[str, str]
    ) -> str:
        """Build a parameterized INSERT for a range of staged row numbers, skipping existing keys."""
        db_columns = self.columns(table)
        staging_columns = {
            name: f"offered.{_quote_identifier(alias)}"
            for name, alias in places.items()
        }
        join_condition = " AND ".join(
            f"stored.{db_columns[name]} = {staging_columns[name]}" for name in table.key
        )
        # Derby plans without the parameter values, so it needs hints to avoid scanning both tables on every execution.
        index_hint, join_hint = (
            f"--DERBY-PROPERTIES {hint}\n" if self._is_derby else ""
            for hint in (f"constraint={staging.name}_key", "joinStrategy=NESTEDLOOP")
        )
        return (
            f"INSERT INTO {table.name} ({', '.join(db_columns[name] for name in places)}) "
            f"SELECT {', '.join(staging_columns.values())} FROM {staging.name} offered {index_hint}"
            f'WHERE offered."serial" BETWEEN ? AND ? '
            f"AND NOT EXISTS (SELECT 1 FROM {table.name} stored {join_hint}WHERE {join_condition})"
        )

    def _move(
        self, statement: str, rejects_table: KeyedTable, row_numbers: range
    ) -> tuple[int, int]:
        """Insert staged rows, recording rejections in ``rejects_table``. Return the inserted and rejected counts."""
        inserted_count = rejected_count = 0
        with self._connect() as connection:
            insert_stmt = connection.prepareStatement(statement)
            reject_stmt = connection.prepareStatement(
                f"INSERT INTO {rejects_table.name} VALUES (?, ?)"
            )

            def insert_batch(rows: range) -> bool:
                """Insert a batch, splitting and retrying it if rejected. Return whether the first attempt succeeded."""
                nonlocal inserted_count, rejected_count
                insert_stmt.setLong(1, rows[0])
                insert_stmt.setLong(2, rows[-1])
                try:
                    inserted_count += _execute_update(insert_stmt)
                    return True
                except Py4JJavaError as error:
                    sql_exception = error.java_exception
                    if not (sql_exception.getSQLState() or "").startswith(
                        _REJECT_SQLSTATE_CLASSES
                    ):
                        raise
                if len(rows) > 1:
                    for sub_batch in _parts(rows, -(-len(rows) // _SPLIT_FACTOR)):
                        insert_batch(sub_batch)
                else:
                    reject_stmt.setLong(1, rows[0])
                    reject_stmt.setString(2, sql_exception.getMessage())
                    rejected_count += reject_stmt.executeUpdate()
                return False

            batch_size = min(_INITIAL_RANGE_SIZE, self.statement_rows)
            while row_numbers:
                batch, row_numbers = row_numbers[:batch_size], row_numbers[batch_size:]
                batch_size = (
                    min(2 * batch_size, self.statement_rows)
                    if insert_batch(batch)
                    else max(batch_size // 2, 1)
                )
        return inserted_count, rejected_count

    @contextmanager
    def _scratch(self, schema: StructType, key: Sequence[str]) -> Iterator[KeyedTable]:
        """Create a uniquely named scratch table and drop it on exit."""
        table = KeyedTable(f"staging_{uuid.uuid4().hex}", schema, key)
        self.create(table)
        try:
            yield table
        finally:
            self.execute(f"DROP TABLE {table.name}")

    @contextmanager
    def _staged(self, rows: DataFrame, key: Sequence[str]) -> Iterator[KeyedTable]:
        """Yield a temporary staging table loaded with ``rows``.

        If executor loss causes a task to be retried after it has committed, the retry violates the primary key. The
        whole write is then retried on a new table.
        """
        for attempts_left in reversed(range(_MAX_WRITE_ATTEMPTS)):
            with self._scratch(rows.schema, key) as table:
                try:
                    self._write(table, rows)
                except Py4JJavaError:
                    if attempts_left:
                        continue
                    raise
                yield table
                return

    def _write(self, table: KeyedTable, rows: DataFrame) -> None:
        # Range-partition by key to avoid index page contention between writers.
        sorted_df = rows.repartitionByRange(
            self.connections, *table.key
        ).sortWithinPartitions(*table.key)
        sorted_df.write.jdbc(
            self.url, table.name, "append", {**self.properties, **_JDBC_WRITE_OPTIONS}
        )

    def _select(
        self,
        expressions: Mapping[str, str],
        source: str,
        predicates: list[str] | None = None,
    ) -> DataFrame:
        """Select named SQL ``expressions`` from ``source``. Partition ``predicates`` refer to them as c0, c1, etc."""
        select_list = ", ".join(
            f"{expr} AS c{i}" for i, expr in enumerate(expressions.values())
        )
        query = f"(SELECT {select_list} FROM {source}) answer"
        properties = {**self.properties, **_JDBC_READ_OPTIONS}
        return self.spark.read.jdbc(
            self.url, query, predicates=predicates, properties=properties
        ).toDF(*expressions)

    def _column(self, column: StructField, is_key: bool) -> str:
        string_type = (
            f"VARCHAR({self.key_length})"
            if is_key
            else "CLOB" if self._is_derby else "TEXT"
        )
        sql_type = (_SQL_TYPES | {STRING: string_type})[column.dataType]
        return f"{_quote_identifier(column.name)} {sql_type}{' NOT NULL' if is_key else ''}"

    @contextmanager
    def _connect(self) -> Iterator:
        java = self.spark.sparkContext._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            yield connection


def _execute_update(statement: JavaObject) -> int:
    """Run a prepared statement, bypassing PySpark's exception conversion, which costs far more than a rejection."""
    client = statement._gateway_client
    target_id = statement._target_id
    response = client.send_command(
        f"{CALL_COMMAND_NAME}{target_id}\nexecuteUpdate\n{END_COMMAND_PART}"
    )
    return get_return_value(response, client, target_id, "executeUpdate")


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _parts(whole: range, size: int) -> Iterator[range]:
    return (whole[start : start + size] for start in range(0, len(whole), size))
