"""Write web pages to WARC archives, and read archives back with tolerance for corruption.

Tasks stream the archives through Arrow's file systems, so the folder may be on a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import re
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from candlemill.llm.columns import sanitize_text
from candlemill.llm.runtime import BATCH_BYTES, lookup_table, prepare_workers
from candlemill.llm.warc_records import (
    CorruptRange,
    Record,
    TolerantWarcReader,
    serialize_record,
)
from candlemill.session import materialize
from candlemill.sources.files import Folder

# The profile that WARC 1.1 defines for a revisit whose payload equals that of an earlier record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_ROW_BYTES = 1024
_ENTRY_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "start_byte": pa.int64(),
        "end_byte": pa.int64(),
        "gap_reason": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime,
    min_revisit_bytes: int = 100,
    level: int | None = 3,
) -> int:
    """Write one WARC record per row (page_id, url, html) to a new folder, and return the record count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a response
    and the others as revisits of it. Each record is a separate gzip member, unless ``level`` is None. ``fetched_at`` is
    in UTC. Each task writes one archive to a hidden temporary file and then renames it, so task retries are idempotent.

    Null html becomes an empty payload, and a null or empty url becomes ``about:blank``. A page without an id is always
    a response and never a revisit target. Duplicate rows produce duplicate records, other columns are ignored, and an
    empty input produces an empty folder. Long html and urls are not truncated. Raises FileExistsError if the folder
    already contains archives.
    """
    spark = pages.sparkSession
    prepare_workers(spark)
    target = Folder(spark, folder)
    if target.last_name("*.warc*"):
        raise FileExistsError(f"{folder} already holds archives")
    target.make_folder(".")
    location = target.path
    suffix = "warc" if level is None else "warc.gz"
    warc_date = f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        if (first_row := next(rows, None)) is None:
            return
        task, (filesystem, path) = TaskContext.get(), _resolve_filesystem(location)
        temp_path = f"{path}/.draft-{task.taskAttemptId()}"
        record_count = 0
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=BATCH_BYTES
        ) as archive:
            for page in chain([first_row], rows):
                archive.write(_serialize_page(page, warc_date, level))
                record_count += 1
        filesystem.move(temp_path, f"{path}/part-{task.partitionId():06d}.{suffix}")
        yield pa.record_batch({"written": [record_count]})

    counts = _with_revisit_targets(pages, min_revisit_bytes).mapInArrow(
        write_partition, "written long"
    )
    return counts.agg(F.sum("written")).first()[0] or 0


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all ``*.warc`` and ``*.warc.gz`` files under a folder, with one row per valid record or corrupt range.

    A record is valid if it passes the gzip checksum, version line, header, length and digest checks. After a failure,
    the reader resynchronizes at the next gzip member or version line where all checks pass. The skipped bytes form a
    corrupt range, with ``gap_reason`` set and null record columns. Headers, records and members may be of any size.
    Members are read record by record, and records that match their own digest are recovered even from a corrupt
    member. Empty files and folders produce no rows.

    Columns: archive, start_byte, end_byte (exclusive), gap_reason, fields, payload (without HTTP headers),
    record_type, record_id, refers_to_record, url and page_id.
    """
    prepare_workers(spark)

    def read_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for archive in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            filesystem, path = _resolve_filesystem(archive)
            with filesystem.open_input_file(path) as file:
                yield from (
                    _build_entry(archive, item) for item in TolerantWarcReader(file)
                )

    files = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    entries = files.select("path").mapInArrow(
        lambda batches: _to_record_batches(read_entries(batches)),
        from_arrow_schema(_ENTRY_SCHEMA),
    )
    fields = F.col("fields")
    return entries.withColumns(
        {
            "record_type": fields["warc-type"],
            "record_id": fields["warc-record-id"],
            "refers_to_record": fields["warc-refers-to"],
            "url": fields["warc-target-uri"],
            "page_id": fields["page-id"].try_cast("long"),
        }
    )


def quarantine_corrupt_ranges(entries: DataFrame, folder: str) -> DataFrame:
    """Write ``read_archives`` rows to a new folder in a single pass over the archives, and return the valid records.

    Corrupt ranges are stored as Parquet in the ``quarantined=true`` partition.
    """
    flagged = entries.withColumn("quarantined", F.col("gap_reason").isNotNull())
    flagged.write.partitionBy("quarantined").parquet(folder)
    stored = entries.sparkSession.read.schema(flagged.schema).parquet(folder)
    return stored.where(~F.col("quarantined")).drop("quarantined", "gap_reason")


def resolve_revisits(records: DataFrame, *inherited_cols: str) -> DataFrame:
    """Copy ``inherited_cols`` to each revisit from its response, and add that response's page id as ``refers_to``.

    These columns are all null for a revisit whose response is missing.
    """
    is_revisit = F.col("record_type") == "revisit"
    revisits = records.where(is_revisit)
    referenced_ids = revisits.select(
        F.col("refers_to_record").alias("record_id")
    ).distinct()
    originals = (
        records.where(~is_revisit)
        .join(lookup_table(referenced_ids, "80"), "record_id", "left_semi")
        .select(
            F.col("record_id").alias("refers_to_record"),
            F.col("page_id").alias("refers_to"),
            *inherited_cols,
        )
    )
    resolved = revisits.drop("refers_to", *inherited_cols).join(
        materialize(originals.dropDuplicates(["refers_to_record"])),
        "refers_to_record",
        "left",
    )
    return (
        records.where(~is_revisit)
        .withColumn("refers_to", F.lit(None).cast("long"))
        .unionByName(resolved)
    )


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the id of the original page to each duplicate. Only digests are shuffled to find the duplicates."""
    payload = sanitize_text("html").cast("binary")
    page_id = F.col("page_id")
    hashed_pages = pages.select(
        page_id.cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
        F.octet_length(payload).alias("size"),
        F.sha2(payload, 256).alias("digest"),
    )
    originals = (
        hashed_pages.where((F.col("size") >= min_revisit_bytes) & page_id.isNotNull())
        .groupBy("digest")
        .agg(F.min(page_id).alias("original"), F.max(page_id).alias("last"))
        .where("original < last")
        .drop("last")
    )
    is_revisit = page_id > F.col("original")
    return hashed_pages.join(
        lookup_table(originals, "96"), "digest", "left"
    ).withColumns(
        {
            "original": F.when(is_revisit, F.col("original")),
            "payload": F.when(is_revisit, b"").otherwise(F.col("payload")),
        }
    )


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _serialize_page(page: dict, warc_date: str, level: int | None) -> bytes:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if page["original"] is not None:
        original_id = _record_id(page["original"], page["digest"])
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original_id,
        }
    return serialize_record(
        fields, _HTTP_HEADER_TEMPLATE % page["size"] + page["payload"], level
    )


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop path string, which is not percent-encoded."""
    return fs.FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", location), safe=":/@")
    )


def _build_entry(archive: str, item: Record | CorruptRange) -> dict:
    location = {"archive": archive, "start_byte": item.start, "end_byte": item.end}
    if isinstance(item, CorruptRange):
        return location | {"gap_reason": item.reason}
    return location | {"fields": item.fields, "payload": item.payload}


def _to_record_batches(entries: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for entry in entries:
        rows.append(entry)
        buffered_bytes += _ROW_BYTES + len(entry.get("payload", b""))
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
