"""Partitioned Parquet tables with atomic commits.

A plain append that fails halfway leaves some files visible, which would advance a high-water mark past candles
that were never written; a plain overwrite deletes files that are being read. So Spark writes each change to its own
batch folder, and a small version manifest then lists the folders that make up the table::

    market_data/batch=<id>/p_exchange=.../p_price_index=.../p_year=.../p_instrument_type=.../*.parquet
    market_data/_versions/0000000/007.json

A commit appends rows, or overwrites whole partitions or the whole table. Files are never deleted, so a DataFrame
remains a snapshot of the version it was read from. A table supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property, reduce
from itertools import pairwise
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from candlemill.operators.copies import collapse_frequent_duplicates
from candlemill.schemas import STRING, build_schema
from candlemill.session import WRITE_OPTIONS, cached, create_empty_df
from candlemill.sources.files import Folder
from candlemill.sources.layouts import TableLayout
from candlemill.sources.pruning import collect_distinct_days, prune_to_days

Transform = Callable[[DataFrame], DataFrame]
AuditHook = Callable[[str, DataFrame], None]

# Default row limit per file. A store can override it.
MAX_ROWS_PER_FILE = 5_000_000

_BATCH_PREFIX = "batch="
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableVersion:
    """The manifest of a table snapshot: its managed folders, and the external (``adopted``) paths it reads in place.

    A folder is a whole batch or one of its partitions. ``moved`` lists the partitions whose external rows have been
    replaced, and ``columns`` the columns added to the layout. A compaction has the same rows as the previous version,
    except that duplicates may be removed. ``copy_free`` lists the batches known to contain no duplicates.
    """

    number: int = 0
    paths: list[str] = field(default_factory=list)
    adopted: list[str] = field(default_factory=list)
    moved: list[str] = field(default_factory=list)
    label: str | None = None
    columns: list[str] = field(default_factory=list)
    is_compaction: bool = False
    copy_free: list[str] = field(default_factory=list)

    def extends(self, base: TableVersion) -> bool:
        """Return whether this version is append-only relative to ``base``."""
        return (self.adopted, self.moved) == (base.adopted, base.moved) and set(
            base.paths
        ) <= set(self.paths)

    def followed_by(
        self, is_compaction: bool = False, **changes: object
    ) -> TableVersion:
        return replace(
            self, number=self.number + 1, is_compaction=is_compaction, **changes
        )

    def only(self, paths: Iterable[str]) -> TableVersion:
        """Return a version with only the given folders and the same columns."""
        return TableVersion(paths=sorted(paths), columns=self.columns)


@dataclass
class Written:
    """The result of a write: the row count, the requested totals and the written rows."""

    table: Table
    part: TableVersion = field(default_factory=TableVersion)
    count: int = 0
    totals: Mapping[str, int] = field(default_factory=dict)

    @cached_property
    def rows(self) -> DataFrame:
        """The written rows, read back from disk."""
        return self.table.read(self.part)


class Table:
    """A versioned table under ``root``. ``audit`` checks every write before it commits, and aborts it by raising."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layout: TableLayout,
        audit: AuditHook | None = None,
        file_rows: int = MAX_ROWS_PER_FILE,
    ):
        self.spark = spark
        self.layout = layout
        self.folder = Folder(spark, f"{root}/{layout.name}")
        self.write_options = {**WRITE_OPTIONS, "maxRecordsPerFile": file_rows}
        self._audit = audit

    @property
    def fixed_names(self) -> list[str]:
        """Reserved names that added columns can't use."""
        return [*self.layout.stored_schema.names, _BATCH_PREFIX.removesuffix("=")]

    def layout_at(self, version: TableVersion) -> TableLayout:
        return replace(self.layout, added=version.columns)

    def version(self, number: int | None = None) -> TableVersion:
        """Load a version, by default the current one. A table that was never written is at version 0."""
        if number is None and (latest_shard := self.folder.last_name("_versions/*")):
            # An interrupted writer may have left the latest folder empty.
            latest_file = self.folder.last_name(f"_versions/{latest_shard}/*.json")
            number = int(latest_shard) * 1000 + (
                int(latest_file.removesuffix(".json")) if latest_file else -1
            )
        return (
            TableVersion(
                **json.loads(self.folder.read_text(_version_file_path(number)))
            )
            if (number or 0) > 0
            else TableVersion()
        )

    def read(
        self, version: TableVersion | None = None, with_file: bool = False
    ) -> DataFrame:
        """Read the rows with their partition columns and optionally their ``file``. A missing table reads as empty."""
        version = version or self.version()
        layout = self.layout_at(version)
        extra_cols = ["_metadata.file_path AS file"] if with_file else []
        schema, dfs = layout.stored_schema, []
        if version.adopted:
            external_df = self.spark.read.schema(layout.schema).parquet(
                *version.adopted, recursiveFileLookup=True
            )
            external_df = layout.conform(external_df, *extra_cols)
            dfs.append(
                external_df.filter(~self._partition().isin(version.moved))
                if version.moved
                else external_df
            )
        if version.paths:
            reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
            managed_df = reader.parquet(
                *(f"{self.folder.path}/{path}" for path in version.paths)
            )
            dfs.append(
                managed_df.selectExpr(*layout.columns, *layout.partitions, *extra_cols)
            )
        if not dfs:
            return create_empty_df(
                self.spark, build_schema(schema, file=STRING) if with_file else schema
            )
        return reduce(DataFrame.union, dfs)

    def written_since(
        self, start_version: TableVersion, end_version: TableVersion | None = None
    ) -> DataFrame | None:
        """Read the rows appended after ``start_version`` from their original batch folders.

        Intervening compactions are ignored. Returns None if rows were replaced or those folders no longer exist.
        """
        end_version = end_version or self.version()
        if end_version.extends(start_version):
            return self.read(
                end_version.only(set(end_version.paths) - set(start_version.paths))
            )
        paths = set()
        for previous, current in pairwise(
            map(self.version, range(start_version.number, end_version.number + 1))
        ):
            if not current.is_compaction:
                if not current.extends(previous):
                    return None
                paths |= set(current.paths) - set(previous.paths)
        return (
            self.read(end_version.only(paths))
            if all(map(self.folder.exists, paths))
            else None
        )

    def locations(self) -> list[str] | None:
        """Return the full data paths, or None if they also contain rows that have been replaced."""
        version = self.version()
        return (
            None
            if version.moved
            else [
                *version.adopted,
                *(f"{self.folder.path}/{path}" for path in version.paths),
            ]
        )

    def partition_folders(self, paths: Iterable[str]) -> list[str]:
        """Return a version's folders, with each whole batch expanded into its partition folders."""
        partition_glob = "".join(f"/{name}=*" for name in self.layout.partitions)
        return [
            folder
            for path in paths
            for folder in (
                [path] if "/" in path else self.folder.matches(path + partition_glob)
            )
        ]

    def adopt(self, *paths: str) -> None:
        """Create the table as a writable shallow clone of Parquet files. The files must not change afterwards."""
        self._require_new()
        self._publish(
            TableVersion(1, adopted=[Folder(self.spark, path).path for path in paths])
        )

    def copy_in(self, rows: DataFrame) -> None:
        """Create the table from a copy of ``rows``, using its own partitioning. Missing columns are null."""
        self._require_new()
        self.replace(
            rows.unionByName(
                create_empty_df(self.spark, self.layout.schema),
                allowMissingColumns=True,
            )
        )

    def append(
        self, rows: DataFrame, label: str | None = None, totals: Sequence[str] = ()
    ) -> Written:
        """Append rows. A write with the same ``label`` as the previous one is skipped, making replays idempotent.

        ``totals`` lists extra columns of ``rows`` that are summed during the write but not stored.
        """
        base = self.version()
        if label is not None and label == base.label:
            return Written(self)
        result = self._write(base, rows, totals)
        if result.count or not base.number:
            self._publish(
                base.followed_by(paths=[*base.paths, *result.part.paths], label=label)
            )
        return result

    def insert(self, find_missing: Transform, columns: Sequence[str] = ()) -> int:
        """Insert the rows returned by ``find_missing(rows)``, and return their count.

        Existing files aren't rewritten, and no data is written if there are no new rows. The string ``columns`` are
        added to the schema in the same commit, even if no rows are inserted.
        """
        current = self.version()
        base = replace(
            current, columns=list(dict.fromkeys([*current.columns, *columns]))
        )
        with cached(find_missing(self.read(current))) as new_df:
            result = self._write(base, new_df) if new_df.count() else Written(self)
        if result.count or base != current or not base.number:
            self._publish(base.followed_by(paths=[*base.paths, *result.part.paths]))
        return result.count

    def update(self, change: Transform) -> Written:
        """Overwrite the table with the result of applying ``change`` to its rows."""
        base = self.version()
        return self._supersede(base, change(self.read(base)), base.label)

    def replace(self, rows: DataFrame, label: str | None = None) -> Written:
        """Overwrite the table with ``rows``."""
        return self._supersede(self.version(), rows, label)

    def replace_once_each(self, rows: DataFrame, *extra_keys: str) -> Written:
        """Overwrite the table with deduplicated ``rows``. Rows that differ in ``extra_keys`` aren't duplicates."""
        base = self.version()
        result = self._write_once_each(base, rows, *extra_keys)
        self._publish(replace(result.part, number=base.number + 1))
        return result

    def compact(self) -> Written:
        """Deduplicate and rewrite the partitions that contain duplicates or external rows. Others are untouched."""
        base, folders = self.version(), []
        columns = self.layout_at(base).columns
        if base.paths:
            hash_counts_df = (
                self.read(base.only(base.paths))
                .groupBy(*self.layout.partitions, F.xxhash64(*columns))
                .count()
            )
            external_partitions = self._partitions(self.read(replace(base, paths=[])))
            folders = self._folders(
                base,
                self._partitions(hash_counts_df.filter("count > 1"))
                | external_partitions,
            )
        if not folders and not base.adopted:
            return Written(self)
        rows = collapse_frequent_duplicates(
            self.read(replace(base, paths=folders)).select(*columns)
        )
        result = self._write_once_each(base, rows)
        return self._exchange(
            base, folders, result, adopted=[], moved=[], is_compaction=True
        )

    def fold(self, base: TableVersion, folders: Sequence[str]) -> Written:
        """Compact a subset of a version's ``partition_folders`` into one folder per partition."""
        return self._exchange(
            base,
            folders,
            self._write(base, self.read(base.only(folders))),
            is_compaction=True,
        )

    def rewrite(self, find_affected: Transform, change: Transform) -> Written:
        """Overwrite the partitions in which ``find_affected`` selects any row with ``change`` applied to their rows.

        Other partitions are untouched, except for any rows that ``change`` adds to them. If no partition is rewritten
        and no row is added, the table keeps its version.
        """
        base = self.version()
        return self._rewrite(
            base, self._partitions(find_affected(self.read(base))), change
        )

    def merge(self, find_changes: Transform, key_cols: Sequence[str]) -> int:
        """Merge the new and updated rows returned by ``find_changes(rows)``, and return their count.

        ``key_cols`` must determine the partition. Only affected partitions are rewritten, and no data is written if
        there are no changes. Columns missing from the changes keep their existing values.
        """
        base, key_cols = self.version(), list(key_cols)
        with cached(find_changes(self.read(base))) as changes_df:
            partition_counts = dict(
                changes_df.selectExpr(*self.layout.filing)
                .groupBy(self._partition())
                .count()
                .collect()
            )

            def apply_changes(rows: DataFrame) -> DataFrame:
                rows = rows.drop(*self.layout.partitions)
                preserved_df = rows.drop(*set(changes_df.columns) - set(key_cols))
                merged_df = (
                    changes_df.join(preserved_df, key_cols, "left")
                    if len(preserved_df.columns) > len(key_cols)
                    else changes_df
                )
                unchanged_df = rows.join(
                    changes_df.select(*key_cols), key_cols, "left_anti"
                )
                return unchanged_df.unionByName(merged_df.drop(*self.layout.partitions))

            if partition_counts:
                self._rewrite(base, set(partition_counts), apply_changes)
            elif not base.number:
                self._publish(base.followed_by())
        return sum(partition_counts.values())

    def upsert(
        self,
        rows: DataFrame,
        key_cols: Sequence[str],
        resolve: Transform | None = None,
        time: str | None = None,
    ) -> Written:
        """Insert rows, replacing existing rows with the same key. ``rows`` is evaluated multiple times.

        If given, ``resolve`` receives the union of existing and new rows and returns the rows to keep. ``time`` names
        a timestamp column in the key, which limits the search for matches to the days present in ``rows``.
        """
        key_cols, rows = list(key_cols), self.layout.conform(rows)
        days = collect_distinct_days(rows, time) if time else None
        if days == []:
            return Written(self)

        def apply_upsert(existing_df: DataFrame) -> DataFrame:
            if resolve:
                return resolve(existing_df.unionByName(rows))
            return existing_df.join(rows, key_cols, "left_anti").unionByName(rows)

        def find_affected(existing_df: DataFrame) -> DataFrame:
            return (
                prune_to_days(existing_df, days, time) if time else existing_df
            ).join(rows, key_cols, "left_semi")

        return self.rewrite(find_affected, apply_upsert)

    def unused_folders(self) -> list[str]:
        """List the folders of superseded or failed writes, for a retention policy to delete while no job is running."""
        active_batches = {path.split("/")[0] for path in self.version().paths}
        all_batches = [
            *self.folder.matches(f"{_BATCH_PREFIX}*"),
            *self.folder.matches(f"_audited/{_BATCH_PREFIX}*"),
        ]
        return [
            f"{self.folder.path}/{name}"
            for name in all_batches
            if name not in active_batches
        ]

    def _require_new(self) -> None:
        if self.version().number:
            raise ValueError(f"{self.layout.name} already exists in {self.folder.path}")

    def _supersede(
        self, base: TableVersion, rows: DataFrame, label: str | None
    ) -> Written:
        result = self._write(base, rows)
        self._publish(replace(result.part, number=base.number + 1, label=label))
        return result

    def _rewrite(
        self, base: TableVersion, partitions: set[str], change: Transform
    ) -> Written:
        folders = self._folders(base, partitions)
        moved = sorted({*base.moved, *partitions}) if base.adopted else []
        rows = self.read(base.only(folders))
        if moved != base.moved:
            rows = rows.union(
                self.read(replace(base, paths=[])).filter(
                    self._partition().isin(partitions)
                )
            )
        return self._exchange(
            base, folders, self._write(base, change(rows)), moved=moved
        )

    def _exchange(
        self,
        base: TableVersion,
        folders: Sequence[str],
        result: Written,
        **changes: object,
    ) -> Written:
        """Commit ``result`` in place of ``folders``. A partially replaced batch is expanded into partition folders."""
        removed_folders = set(folders)
        affected_batches = {folder.split("/")[0] for folder in folders}
        expanded_paths = [
            folder
            for path in base.paths
            for folder in (
                self.partition_folders([path]) if path in affected_batches else [path]
            )
        ]
        paths = [
            *(path for path in expanded_paths if path not in removed_folders),
            *result.part.paths,
        ]
        deduped_batches = {*base.copy_free, *result.part.copy_free} & {
            path.split("/")[0] for path in paths
        }
        next_version = base.followed_by(
            paths=paths, copy_free=sorted(deduped_batches), **changes
        )
        if result.count or not next_version.extends(base) or not base.number:
            self._publish(next_version)
        return result

    def _partition(self) -> Column:
        """Build a string key from a row's partition values. Colliding partitions are simply rewritten together."""
        return F.concat_ws(
            "/", *(F.col(name).cast("string") for name in self.layout.partitions)
        )

    def _partitions(self, rows: DataFrame) -> set[str]:
        return {key for key, in rows.select(self._partition()).distinct().collect()}

    def _folders(self, base: TableVersion, partitions: set[str]) -> list[str]:
        folders = self.partition_folders(base.paths) if partitions else []
        return [
            folder for folder in folders if _parse_partition_key(folder) in partitions
        ]

    def _write(
        self, base: TableVersion, rows: DataFrame, totals: Sequence[str] = ()
    ) -> Written:
        return self._write_arranged(
            base, self.layout_at(base).arrange(rows, *totals), totals
        )

    def _write_once_each(
        self, base: TableVersion, rows: DataFrame, *extra_keys: str
    ) -> Written:
        result = self._write_arranged(
            base,
            self.layout_at(base).arrange_once_each(rows, *extra_keys),
            ["_repeats"],
        )
        deduped_batches = [] if result.totals["_repeats"] else result.part.paths
        return Written(
            self, replace(result.part, copy_free=deduped_batches), result.count
        )

    def _write_arranged(
        self, base: TableVersion, rows: DataFrame, totals: Sequence[str]
    ) -> Written:
        path = f"{_BATCH_PREFIX}b{uuid.uuid4().hex}"
        # Stage the batch until it passes its audit, so that file streams reading the table don't pick it up.
        write_path = f"_audited/{path}" if self._audit else path
        observation = Observation()
        sum_exprs = [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in totals]
        rows = rows.observe(observation, F.expr("count(*) AS count"), *sum_exprs)
        writer = rows.drop(*totals).write.options(**self.write_options)
        writer.parquet(
            f"{self.folder.path}/{write_path}", partitionBy=list(self.layout.partitions)
        )
        metrics = observation.get
        if self._audit:
            self._audit(
                self.layout.name,
                self.read(base.only([write_path] if metrics["count"] else [])),
            )
            self.folder.move(write_path, path)
        return Written(
            self,
            base.only([path] if metrics["count"] else []),
            metrics["count"],
            metrics,
        )

    def _publish(self, version: TableVersion) -> None:
        try:
            self.folder.create_text(
                _version_file_path(version.number), json.dumps(asdict(version))
            )
        except FileExistsError as error:
            raise RuntimeError(
                f"another job changed {self.layout.name} during this write"
            ) from error


def _parse_partition_key(folder: str) -> str:
    """Parse a partition folder's path into the key that ``Table._partition`` produces for its rows."""
    values = (unquote(segment.partition("=")[2]) for segment in folder.split("/")[1:])
    return "/".join(value for value in values if value != _NULL_PARTITION)


def _version_file_path(number: int) -> str:
    """Return a version's manifest path, sharded 1,000 per folder so that finding the latest never lists them all."""
    return f"_versions/{number // 1000:07d}/{number % 1000:03d}.json"
