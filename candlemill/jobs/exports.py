"""Export the store's candles as plain partitioned Parquet, for readers that don't support its table versioning."""

from __future__ import annotations

import json
import uuid
from collections import Counter
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlemill.operators.copies import collapse_frequent_duplicates
from candlemill.session import materialize
from candlemill.sources.files import Folder
from candlemill.sources.store import Store
from candlemill.sources.table import Table, TableVersion

# A task sorts its rows by partition unless it can keep one writer open per partition.
_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_CONCURRENT_WRITERS = 40


def export_candles(store: Store, output_path: str | None) -> dict[str, DataFrame]:
    """Incrementally export ``market_data`` and ``index_data`` to folders under ``output_path`` and read them back.

    Each folder holds the deduplicated candles, partitioned like the source table. Later exports write only changed
    partitions, or only the new candles if the changes were append-only. Replaced data is moved to ``_superseded``,
    outside both folders, for a retention policy to clean up. Rerun an interrupted export to recover.
    Raises FileExistsError if a destination folder exists but was not created by an export.
    """
    if not output_path:
        raise ValueError("an output path is required")
    output = Folder(store.spark, str(output_path))
    exported = {}
    for table in (store.market_data, store.index_data):
        name = table.layout.name
        schema = export_table(table, output)
        exported[name] = store.spark.read.schema(schema).parquet(
            f"{output.path}/{name}"
        )
    return exported


def export_table(table: Table, output: Folder) -> StructType:
    """Export one table to its folder under ``output``, as in ``export_candles``, and return the exported schema."""
    name, current = table.layout.name, table.version()
    layout = table.layout_at(current)
    manifest_dir = f"_exports/{name}"
    if output.exists(name) and not output.exists(manifest_dir):
        raise FileExistsError(f"{output.path}/{name} is not an export")
    output.make_folder(manifest_dir)
    last_export_id = output.last_name(f"{manifest_dir}/*")
    last_manifest = (
        json.loads(output.read_text(f"{manifest_dir}/{last_export_id}"))
        if last_export_id
        else {}
    )
    manifest = {"table": table.folder.path, "version": current.number}
    if last_manifest == manifest:
        return layout.stored_schema

    export_id = f"{int(last_export_id or 0) + 1:010d}"
    run_id = uuid.uuid4().hex
    start_marker = f"_begun/{name}/{export_id}"
    staging_dir = f"_drafts/{run_id}"
    previous = (
        table.version(last_manifest["version"])
        if last_manifest.get("table") == table.folder.path
        else None
    )
    # An export interrupted while moving files leaves partitions in an inconsistent state, so appending is unsafe.
    if (
        previous
        and not output.exists(start_marker)
        and (appended := _find_appended_folders(table, previous, current))
    ):
        _write_once_each(
            table, current, table.read(appended), f"{output.path}/{staging_dir}/{name}"
        )
        files = output.matches(
            f"{staging_dir}/{name}{'/*' * len(layout.partitions)}/*.parquet"
        )
        updated_paths = [file.removeprefix(f"{staging_dir}/") for file in files]
    else:
        changed = _find_changed_partitions(table, previous, current)
        _write_partitions(
            table, current, changed, f"{output.path}/{staging_dir}/{name}"
        )
        updated_paths = (
            [name]
            if changed is None
            else sorted(f"{name}/{partition}" for partition in changed)
        )

    output.make_folder(start_marker)
    for path in updated_paths:
        if output.exists(path):
            output.move(path, f"_superseded/{run_id}/{path}")
        if output.exists(f"{staging_dir}/{path}"):
            output.move(f"{staging_dir}/{path}", path)
    output.create_text(f"{manifest_dir}/{export_id}", json.dumps(manifest))
    return layout.stored_schema


def _partition(folder: str) -> str:
    return folder.partition("/")[2]


def _find_changed_partitions(
    table: Table, previous: TableVersion | None, current: TableVersion
) -> set[str] | None:
    """Return the partitions with added or removed folders, or None if a full export is needed."""
    if not previous or (previous.adopted, previous.moved) != (
        current.adopted,
        current.moved,
    ):
        return None
    return set(
        map(
            _partition,
            set(table.partition_folders(current.paths))
            ^ set(table.partition_folders(previous.paths)),
        )
    )


def _find_appended_folders(
    table: Table, previous: TableVersion, current: TableVersion
) -> TableVersion | None:
    """Return ``current`` restricted to the folders appended since ``previous``.

    Returns None if the changes are not append-only or may duplicate existing rows. Duplicates have the same values in
    the sort columns, so only a hash of those columns is compared.
    """
    if not current.extends(previous):
        return None
    appended = current.only(set(current.paths) - set(previous.paths))
    affected_partitions = set(map(_partition, table.partition_folders(appended.paths)))
    existing = replace(
        current,
        paths=[
            path
            for path in table.partition_folders(previous.paths)
            if _partition(path) in affected_partitions
        ],
    )
    fingerprint = F.xxhash64(*(table.layout.order or table.layout.columns)).alias(
        "fingerprint"
    )
    old_hashes, new_hashes = (
        table.read(version).select(fingerprint) for version in (existing, appended)
    )
    return (
        appended
        if old_hashes.join(new_hashes, "fingerprint", "left_semi").isEmpty()
        else None
    )


def _write_partitions(
    table: Table, version: TableVersion, partitions: set[str] | None, path: str
) -> None:
    """Write the given partitions, or all if None. Those from a single duplicate-free write skip the shuffle and sort."""
    folders = [
        folder
        for folder in table.partition_folders(version.paths)
        if partitions is None or _partition(folder) in partitions
    ]
    folder_counts = Counter(map(_partition, folders))
    unfragmented_folders = (
        []
        if version.adopted
        else [folder for folder in folders if folder_counts[_partition(folder)] == 1]
    )
    deduplicated_folders = {
        folder
        for folder in unfragmented_folders
        if folder.partition("/")[0] in version.copy_free
    }

    df = table.read(version.only(set(folders) - deduplicated_folders))
    if version.adopted:
        adopted = table.read(replace(version, paths=[]))
        if partitions is not None:
            partition_values = materialize(
                df.select(*table.layout.partitions).distinct()
            )
            adopted = adopted.join(
                partition_values, partition_values.columns, "left_semi"
            )
        df = df.unionByName(adopted)
    _write_once_each(table, version, df, path)
    if deduplicated_folders:
        original_max_writers = table.spark.conf.get(_MAX_WRITERS_CONF)
        table.spark.conf.set(_MAX_WRITERS_CONF, _MAX_CONCURRENT_WRITERS)
        try:
            _write(table, table.read(version.only(deduplicated_folders)), path)
        finally:
            table.spark.conf.set(_MAX_WRITERS_CONF, original_max_writers)


def _write_once_each(
    table: Table, version: TableVersion, df: DataFrame, path: str
) -> None:
    layout = table.layout_at(version)
    _write(
        table,
        layout.arrange_once_each(
            collapse_frequent_duplicates(df.select(*layout.columns))
        ).drop("_repeats"),
        path,
    )


def _write(table: Table, df: DataFrame, path: str) -> None:
    df.write.options(**table.write_options).parquet(
        path, "append", list(table.layout.partitions)
    )
