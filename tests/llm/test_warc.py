"""Tests for WARC reading and writing, using hand-built and deliberately corrupted archives."""

import base64
import gzip
import hashlib
import tracemalloc
from datetime import datetime
from itertools import accumulate, pairwise
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlemill.llm import queries, runtime, sql, warc
from candlemill.llm.warc_records import (
    CorruptRange,
    Record,
    TolerantWarcReader,
    serialize_record,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    prose,
    table,
    write_tables,
)
from tests.support import values

NOON = datetime(2025, 1, 1, 12)


def make_record(
    record_id: int, level: int | None, payload: bytes | None = None
) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:x:{record_id}>",
        "WARC-Date": "2025-01-01T00:00:00Z",
    }
    return serialize_record(
        fields,
        prose(Random(record_id), 40).encode() if payload is None else payload,
        level,
    )


def salvage(content: bytes) -> list[Record | CorruptRange]:
    return list(TolerantWarcReader(pa.BufferReader(content)))


def summarize_records(entries: list[Record | CorruptRange]) -> list[int | str]:
    return [
        (
            entry.reason
            if isinstance(entry, CorruptRange)
            else int(entry.fields["warc-record-id"][7:-1])
        )
        for entry in entries
    ]


def make_edge_case_pages() -> list[dict]:
    nested = make_record(1, None).decode()
    htmls = [
        *EDGE_CASE_TEXTS,
        None,
        "é" * 50,
        "é" * 50,
        "y" * 99,
        "y" * 99,
        nested,
        nested,
        "z" * 5_000_000,
    ]
    htmls += ["h" * 200] * 40
    urls = [
        None,
        "",
        "http://example.com/a b\r\nWARC-Type: x",
        "http://example.com/é?q=%20",
    ]
    pages = [
        {"page_id": 90 - n, "url": urls[n % 4], "html": html}
        for n, html in enumerate(htmls)
    ]
    return [
        *pages,
        {
            "page_id": 91,
            "url": f"http://example.com/{'é' * 1_000_000}WARC/1.1",
            "html": "long url",
        },
    ]


@pytest.mark.parametrize("broadcast_bytes", [runtime.BROADCAST_BYTES, -1])
def test_round_trip_matches_sql(spark, tmp_path, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", broadcast_bytes)
    data_dir = write_tables(tmp_path, pages=make_edge_case_pages())
    assert_matches_sql(
        queries.warc_round_trip(spark, data_dir), data_dir, sql.WARC_ROUND_TRIP
    )


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark, tmp_path):
    pages_df = table(
        spark,
        "pages",
        [{"page_id": page_id, "html": "h" * 100} for page_id in (1, 1, 2, 2, None)],
    )
    archive_dir = str(tmp_path / "a b%20")
    assert (
        warc.write_archives(
            pages_df.withColumns({"digest": F.lit(1), "payload": F.lit(2)}),
            archive_dir,
            NOON,
        )
        == 5
    )
    records_df = warc.resolve_revisits(
        warc.read_archives(spark, archive_dir), "payload"
    )
    assert values(
        records_df, "page_id", "record_type", "refers_to", "url", "payload"
    ) == [
        (page_id, record_type, refers_to, "about:blank", b"h" * 100)
        for page_id, record_type, refers_to in [
            (None, "response", None),
            *[(1, "response", None)] * 2,
            *[(2, "revisit", 1)] * 2,
        ]
    ]
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(archive_dir).iterdir()
    )
    assert (decompressed.count(b"WARC/1.1\r\n"), decompressed.count(b"h" * 100)) == (
        5,
        3,
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, archive_dir, NOON)


def test_corrupt_response_is_quarantined_and_its_revisit_is_unresolved(spark, tmp_path):
    pages_df = table(
        spark,
        "pages",
        [{"page_id": n, "html": html * 100} for n, html in enumerate("abac")],
    ).coalesce(1)
    warc.write_archives(pages_df, str(tmp_path / "archives"), NOON, level=None)
    [file] = (tmp_path / "archives").iterdir()
    content = file.read_bytes()
    file.write_bytes(content.replace(b"a" * 100, b"A" * 100))
    (tmp_path / "archives/empty.warc").touch()
    records_df = warc.quarantine_corrupt_ranges(
        warc.read_archives(spark, str(tmp_path / "archives")), str(tmp_path / "read")
    )
    assert values(
        warc.resolve_revisits(records_df, "payload"), "page_id", "payload"
    ) == [(1, b"b" * 100), (2, None), (3, b"c" * 100)]
    quarantine_df = spark.read.parquet(str(tmp_path / "read/quarantined=true"))
    assert values(quarantine_df, "start_byte", "end_byte", "gap_reason") == [
        (0, content.index(b"WARC/1.1", 1), "bad_digest")
    ]


def test_corrupt_range_reports_reason_for_each_failed_check():
    uncompressed = make_record(1, None)
    compressed = make_record(1, 6)
    corruption_cases = {
        "no_version_line": b"noise \x1f\x8b\x08 WARC/1.1\r\n noise" * 2000,
        "bad_header": uncompressed[:60],
        "bad_length": uncompressed.replace(b"Content-Length: ", b"Content-Length: -"),
        "bad_digest": uncompressed[:-9] + b"?" + uncompressed[-8:],
        "bad_member": compressed[:10] + b"\xff" + compressed[11:],
    }
    for reason, content in corruption_cases.items():
        entries = salvage(
            make_record(0, 6) + content + make_record(2, None) + make_record(3, 6)
        )
        assert summarize_records(entries) == [0, reason, 2, 3]
        assert entries[1].end - entries[1].start == len(content)
    assert (
        summarize_records(salvage(uncompressed + compressed[:-20]))
        == summarize_records(salvage(compressed + uncompressed[:-1]))
        == [1, "truncated"]
    )


@pytest.mark.parametrize("level", [0, 6])
def test_corrupt_gzip_member_yields_each_digest_verified_record_once(level):
    record_without_digest = make_record(1, None).replace(
        b"WARC-Block-Digest", b"Other-Field"
    )
    compressed = gzip.compress(
        make_record(0, None)
        + record_without_digest
        + b"".join(make_record(n, None) for n in range(2, 1000)),
        level,
    )
    assert summarize_records(salvage(compressed)) == list(range(1000))
    assert summarize_records(salvage(compressed[:-4])) == [
        0,
        "truncated",
        *range(2, 1000),
        "truncated",
    ]
    bad_checksum_archive = (
        compressed[:-6] + b"??" + compressed[-4:] + make_record(1000, 6)
    )
    assert summarize_records(salvage(bad_checksum_archive)) == [
        0,
        "bad_member",
        *range(2, 1000),
        "bad_member",
        1000,
    ]
    recovered_ids = [
        entry
        for entry in summarize_records(
            salvage(compressed[: len(compressed) // 2] + make_record(1000, 6))
        )
        if isinstance(entry, int)
    ]
    assert (
        recovered_ids == [0, *range(2, len(recovered_ids)), 1000]
        and len(recovered_ids) > 480
    )


def test_large_gzip_member_is_read_in_bounded_memory_despite_bad_content_length():
    bad_length_record = make_record(0, None, b"x").replace(
        b"Content-Length: 1", b"Content-Length: 90000000"
    )
    records = (
        make_record(record_id, None, bytes([record_id]) * 1_000_000)
        for record_id in range(100)
    )
    compressed = gzip.compress(b"".join([bad_length_record, *records]), 1)
    tracemalloc.start()
    summary = [
        summarize_records([entry])[0]
        for entry in TolerantWarcReader(pa.BufferReader(compressed))
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert summary == ["bad_length", *range(100)] and peak_bytes < 30_000_000


def test_round_trip_raises_on_record_count_mismatch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        warc,
        "write_archives",
        lambda *args, write=warc.write_archives: write(*args) + 1,
    )
    with pytest.raises(OSError, match="2 records were written"):
        queries.warc_round_trip(spark, write_tables(tmp_path, pages=[{"page_id": 1}]))


def test_handles_multi_record_gzip_members_and_nested_archives():
    assert summarize_records(
        salvage(gzip.compress(make_record(0, None) + b"noise" + make_record(1, None)))
    ) == [0, "no_version_line", 1]
    assert summarize_records(
        salvage(make_record(0, None, make_record(1, None) + make_record(2, 6)))
    ) == [0]


def test_reads_warc_1_0_records_with_folded_headers_and_base32_digests():
    digest = base64.b32encode(hashlib.sha1(b"body").digest())
    header = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:x:7>\r\nWARC-Date: 2020\r\n"
    content = (
        header
        + b"Content-Length: 4\r\nWARC-Payload-Digest: sha1:"
        + digest
        + b"\r\n\r\nbody\r\n\r\n"
    )
    assert summarize_records(salvage(content + content.replace(b"body", b"bode"))) == [
        7,
        "bad_digest",
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.sampled_from([None, 6]),
    st.floats(0, 1),
    st.integers(0, 600),
    st.binary(max_size=40),
)
def test_recovers_intact_records_and_covers_all_bytes_after_random_corruption(
    level, relative_offset, num_deleted, inserted
):
    records = [make_record(record_id, level) for record_id in range(6)]
    archive = b"".join(records)
    boundaries = [0, *accumulate(map(len, records))]
    offset = int(relative_offset * len(archive))
    content = archive[:offset] + inserted + archive[offset + num_deleted :]
    entries = salvage(content)
    intact_ids = {
        n
        for n, (start, end) in enumerate(pairwise(boundaries))
        if end <= offset or start >= offset + num_deleted
    }
    payloads = {entry.payload for entry in entries if isinstance(entry, Record)}
    original_payloads = [
        prose(Random(record_id), 40).encode() for record_id in range(6)
    ]
    assert (
        {original_payloads[record_id] for record_id in intact_ids}
        <= payloads
        <= set(original_payloads)
    )
    assert [0, *(entry.end for entry in entries)] == [
        *(entry.start for entry in entries),
        len(content),
    ]
