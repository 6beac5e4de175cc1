"""The data store: instruments, candles, and the auxiliary tables that jobs maintain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.schemas import INT, LONG, STRING, TIMESTAMP_NTZ, build_schema
from candlemill.sources.dataset import Dataset
from candlemill.sources.layouts import (
    INDEX_DATA,
    INDEX_ROW_FILTER,
    INSTRUMENTS,
    MARKET_DATA,
    TableLayout,
)
from candlemill.sources.table import MAX_ROWS_PER_FILE, AuditHook, Table

# position is 0 when a whole response is quarantined, otherwise the position of the rejected element in its payload.
QUARANTINE = build_schema(
    response_id=LONG,
    position=INT,
    fetched_at=TIMESTAMP_NTZ,
    request=STRING,
    reason=STRING,
    detail=STRING,
    payload=STRING,
)


class UnreadableTableError(RuntimeError):
    """A stored table is corrupt or inaccessible."""


class Store:
    """All tables under one root path, on any file system that Spark supports. ``file_rows`` caps the rows per file."""

    def __init__(
        self,
        spark: SparkSession,
        path: str | None,
        audit: AuditHook | None = None,
        file_rows: int = MAX_ROWS_PER_FILE,
    ):
        if not path:
            raise ValueError("an output path is required")
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._audit = audit
        self._file_rows = file_rows

    def table(self, layout: TableLayout) -> Table:
        return Table(self.spark, self.path, layout, self._audit, self._file_rows)

    @property
    def instruments(self) -> Table:
        return self.table(INSTRUMENTS)

    @property
    def market_data(self) -> Table:
        return self.table(MARKET_DATA)

    @property
    def index_data(self) -> Table:
        return self.table(INDEX_DATA)

    def index_candles(self) -> DataFrame:
        """Union the one-minute index candles in ``index_data`` with those in ``market_data``, flagged ``in_lake``."""
        index_df = self.index_data.read().selectExpr("*", "false AS in_lake")
        lake_exprs = "p_year AS year", "date(timestamp) AS p_day", "true AS in_lake"
        return index_df.union(
            self.market_data.read()
            .filter(INDEX_ROW_FILTER)
            .selectExpr(*INDEX_DATA.schema.names, *lake_exprs)
        )

    def quarantine(self, source: str) -> Table:
        """Return the quarantine table for the landing table named ``source``."""
        return self.table(TableLayout(f"quarantine/{source}", QUARANTINE))

    def set_aside(self, source: str, rejected_df: DataFrame) -> int:
        """Append the rejected records that aren't already quarantined, and return their count."""
        table = self.quarantine(source)
        if table.version().paths:
            min_id, max_id = rejected_df.agg(
                F.min("response_id"), F.max("response_id")
            ).first()
            if min_id is None:
                return 0
            existing_df = table.read().filter(
                F.col("response_id").between(min_id, max_id)
            )
            rejected_df = rejected_df.join(
                existing_df, ["response_id", "position"], "left_anti"
            )
        return table.append(rejected_df).count

    def adopt(self, dataset: Dataset, *layouts: TableLayout) -> Store:
        """Create tables that reference a dataset's files in place. Writes go to the store, never to the dataset.

        A table whose files also contain unrelated rows is copied instead.
        """
        for layout in layouts:
            if (paths := dataset.locations(layout.name)) is None:
                self.copy_in(dataset, layout)
            else:
                self.table(layout).adopt(*paths)
        return self

    def copy_in(self, dataset: Dataset, *layouts: TableLayout) -> Store:
        """Copy tables from a dataset into the store, using the store's partitioning."""
        for layout in layouts:
            self.table(layout).copy_in(dataset[layout.name])
        return self

    def check_readable(self, *layouts: TableLayout) -> None:
        """Read one row from each table, so that a job fails before writing if the store is unreadable."""
        for layout in layouts:
            try:
                self.table(layout).read().isEmpty()
            except Exception as error:
                raise UnreadableTableError(
                    f"{layout.name} in {self.path} is unreadable"
                ) from error

    def sql(self, statement: str, **parameters: object) -> DataFrame:
        """Query ``{instruments}``, ``{market_data}`` and ``{index_data}``, binding ``:name`` parameter markers."""
        layouts = [
            layout
            for layout in (INSTRUMENTS, MARKET_DATA, INDEX_DATA)
            if f"{{{layout.name}}}" in statement
        ]
        tables = {layout.name: self.table(layout).read() for layout in layouts}
        if INDEX_DATA.name in tables:
            tables[INDEX_DATA.name] = self.index_candles().drop("in_lake")
        return self.spark.sql(statement, args=parameters, **tables)
