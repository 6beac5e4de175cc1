"""Directories of input tables for queries: raw responses, feeds, plain Parquet copies of candles, or a store."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlemill.functions.keys import price_index_from_symbol
from candlemill.schemas import TABLE_SCHEMAS
from candlemill.sources.files import Folder
from candlemill.sources.layouts import (
    INDEX_DATA,
    INDEX_ROW_FILTER,
    INSTRUMENTS,
    MARKET_DATA,
    OPTION_ROW_FILTER,
)
from candlemill.sources.pruning import during
from candlemill.sources.table import Table

_STORE_LAYOUTS = {
    layout.name: layout for layout in (INSTRUMENTS, MARKET_DATA, INDEX_DATA)
}


@dataclass(frozen=True)
class Dataset:
    """A read-only view of a directory in which each table is a file or subdirectory named ``<table>.parquet``.

    A store directory is also a valid dataset: its instrument and candle tables take precedence over plain Parquet
    files. Index candles that lake mode writes to ``market_data`` are exposed as ``index_data``.
    """

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def __getitem__(self, table: str) -> DataFrame:
        """Read the table with its declared schema."""
        return _union_parts(self._parts(table), table)

    def index_series(
        self,
        index_name: str | None = None,
        exchange: str | None = None,
        year: int | None = None,
    ) -> DataFrame:
        """Read ``index_data`` filtered by the given values, with partition pruning when reading from a store."""
        dfs = []
        for df in self._parts("index_data"):
            filters = {}
            if index_name is not None:
                filters |= {
                    "index_name": index_name,
                    "p_price_index": price_index_from_symbol(F.lit(index_name)),
                }
            if exchange is not None:
                filters |= {"exchange": exchange, "p_exchange": exchange}
            for name in sorted(filters.keys() & df.columns):
                df = df.filter(F.col(name) == filters[name])
            dfs.append(
                during(df, datetime(year, 1, 1), datetime.max.replace(year=year))
                if year
                else df
            )
        return _union_parts(dfs, "index_data")

    def locations(self, table: str) -> list[str] | None:
        """Return the table's current data paths, or None if they also contain rows from another table."""
        lake_table = (
            self._stored("market_data")
            if table in ("market_data", "index_data")
            else None
        )
        if lake_table and not lake_table.read().filter(INDEX_ROW_FILTER).isEmpty():
            return None
        store_table = self._stored(table)
        return store_table.locations() if store_table else [self.path(table)]

    def stream(
        self, table: str, max_files: int | None = None, max_bytes: int | None = None
    ) -> DataFrame:
        """Stream the files that land in the table's directory using ``read_file_stream``.

        For a store table, the stream includes every row ever written, so rewritten rows are emitted again.
        """
        sources, has_plain_files = self._holders(table)
        dfs = (
            [
                read_file_stream(
                    self.spark,
                    self.path(table),
                    TABLE_SCHEMAS[table],
                    max_files,
                    max_bytes,
                )
            ]
            if has_plain_files
            else []
        )
        for store_table, condition in sources:
            # A streaming source only accepts a single file if its path is a glob pattern.
            for path in (
                *(
                    f"{location[:-1]}[{location[-1]}]"
                    for location in store_table.version(1).adopted
                ),
                store_table.folder.path,
            ):
                stream_df = read_file_stream(
                    self.spark, path, store_table.layout.schema, max_files, max_bytes
                )
                dfs.append(store_table.layout.conform(stream_df).filter(condition))
        return _union_parts(dfs, table)

    def _stored(self, table: str) -> Table | None:
        store_table = (
            Table(self.spark, str(self.folder), _STORE_LAYOUTS[table])
            if table in _STORE_LAYOUTS
            else None
        )
        return store_table if store_table and store_table.version().number else None

    def _holders(self, table: str) -> tuple[list[tuple[Table, str]], bool]:
        """Return the store tables backing ``table`` with their SQL filters, and whether to read plain Parquet files."""
        primary_table = self._stored(table)
        lake_table = self._stored("market_data") if table == "index_data" else None
        sources = [
            (primary_table, OPTION_ROW_FILTER if table == "market_data" else "true"),
            (lake_table, INDEX_ROW_FILTER),
        ]
        has_plain_files = not primary_table and (
            not lake_table
            or Folder(self.spark, str(self.folder)).exists(f"{table}.parquet")
        )
        return [
            (store_table, condition)
            for store_table, condition in sources
            if store_table
        ], has_plain_files

    def _parts(self, table: str) -> list[DataFrame]:
        """Return one DataFrame per source of the table, including that source's partition columns."""
        sources, has_plain_files = self._holders(table)
        dfs = [
            store_table.read().filter(condition) for store_table, condition in sources
        ]
        if has_plain_files:
            dfs.append(
                self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(
                    self.path(table), recursiveFileLookup=True
                )
            )
        return dfs


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files: int | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories, oldest first.

    Micro-batches are limited by either ``max_files`` or ``max_bytes``. A file over ``max_bytes`` gets its own batch.
    """
    if max_files and max_bytes:
        raise ValueError("bound a batch either by files or by bytes")
    trigger_limits = {"maxFilesPerTrigger": max_files, "maxBytesPerTrigger": max_bytes}
    reader = spark.readStream.schema(schema).options(
        **{name: limit for name, limit in trigger_limits.items() if limit}
    )
    return reader.parquet(path, recursiveFileLookup=True)


def _union_parts(dfs: list[DataFrame], table: str) -> DataFrame:
    return reduce(
        DataFrame.union, (df.selectExpr(*TABLE_SCHEMAS[table].names) for df in dfs)
    )
