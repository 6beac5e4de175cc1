"""Session helpers for the corpus operators: shipping code to executors and size-checked broadcast joins."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Iterator
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.session import materialize, new_scratch_path
from candlemill.sources.files import Folder

BATCH_BYTES = 2 << 20
BROADCAST_BYTES = 8 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE = "candlemill"
_ARCHIVE = f"{_PACKAGE}-{uuid.uuid4().hex}.zip"


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers once and limit Arrow batches to ``BATCH_BYTES``.

    Worker memory then scales with the batch size or the longest text, whichever is larger, rather than the partition
    size. The batch limit is a session config, so a value already set by the caller is preserved.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(BATCH_BYTES))
    if any(path.endswith(_ARCHIVE) for path in spark.sparkContext.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_module_sources(resources.files(_PACKAGE), _PACKAGE):
            archive.writestr(name, source)
    folder = Folder(spark, new_scratch_path(spark, "code"))
    folder.create_bytes(_ARCHIVE, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{_ARCHIVE}")


def _iter_module_sources(folder: Traversable, name: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{name}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{name}/{entry.name}", entry.read_bytes()


def lookup_table(rows: DataFrame, row_bytes: str = "32") -> DataFrame:
    """Materialize ``rows`` as a lookup table for joining to texts, which are expensive to shuffle.

    ``row_bytes`` is a SQL expression for the size of a row. Tables of up to ``BROADCAST_BYTES`` get a broadcast hint.
    Larger tables are returned without one: Spark broadcasts them if the session's own threshold allows, and otherwise
    uses a shuffle join and splits skewed keys.
    """
    lookup_df = materialize(rows)
    total_bytes = lookup_df.agg(F.sum(F.expr(row_bytes))).first()[0] or 0
    return F.broadcast(lookup_df) if total_bytes <= BROADCAST_BYTES else lookup_df
