"""Serialize individual WARC records, and recover valid records from corrupt archives.

Memory usage scales with the largest record, not with the archive or a gzip member. Size alone is never treated as
corruption.
"""

from __future__ import annotations

import base64
import hashlib
import math
import re
import zlib
from collections.abc import Callable, Generator, Iterator, Mapping
from copy import copy
from dataclasses import dataclass, replace

import pyarrow as pa

_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_RECORD_START_PATTERN = re.compile(
    b"|".join(map(re.escape, (_GZIP_MAGIC, *_VERSION_LINES)))
)
_RECORD_START_BYTES = len(_VERSION_LINES[0])
_HEADER_FIELD_PATTERN = re.compile(r"([\w.-]+):[ \t]*(.*)")
_LINE_FOLDING_PATTERN = re.compile(r"\r\n[ \t]+")
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
# Matches an incomplete header: complete or folded fields, followed by the start of another field.
_PARTIAL_HEADER_PATTERN = re.compile(
    rb"(?:[\w.-]++:[^\n\0]*+(?:\n[ \t][^\n\0]*+)*+\n?)*+[\w.-]*+\r?"
)
# The decompressor reads ahead, so the scan after a corrupt member's last valid record starts this many bytes earlier.
_READ_AHEAD_BYTES = 8
_STEP_BYTES = 1 << 14
_WINDOW_BYTES = 1 << 22


@dataclass(frozen=True)
class Record:
    """A validated record and its byte range in the archive. Field names are lowercase."""

    start: int
    end: int
    fields: dict[str, str]
    payload: bytes


@dataclass(frozen=True)
class CorruptRange:
    """A byte range of an archive with no valid record. ``reason`` identifies the first check that failed."""

    start: int
    end: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised when a record fails validation."""


def serialize_record(
    fields: Mapping[str, object], block: bytes, level: int | None
) -> bytes:
    """Serialize a record with its length and block digest as one gzip member, or uncompressed if ``level`` is None."""
    digest = hashlib.sha256(block).hexdigest()
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    record = b"".join(
        [
            _VERSION_LINES[-1],
            header.encode(),
            _HEADER_TERMINATOR,
            block,
            _HEADER_TERMINATOR,
        ]
    )
    return record if level is None else zlib.compress(record, level, _GZIP_WBITS)


class _Inflater:
    """Streaming decompressor for one gzip member.

    From offset ``bytewise_from`` onward, input is fed one byte at a time so that an error discards no output.
    """

    def __init__(
        self,
        read: Callable[[int, int], bytes],
        start: int,
        bytewise_from: int | None = None,
    ):
        self._read = read
        self._careful_from = bytewise_from
        self._state = zlib.decompressobj(_GZIP_WBITS)
        self.place = start
        self.inflated = 0
        self.damage = None

    def fork(self) -> _Inflater:
        clone = copy(self)
        clone._state = self._state.copy()
        return clone

    def take(self, length: int) -> bytes:
        """Return the next ``length`` decompressed bytes, or fewer if the member ends or is corrupt."""
        parts, end = [], self.inflated + length
        while self.inflated < end and not self._state.eof and not self.damage:
            read_limit = (
                _STEP_BYTES
                if self._careful_from is None
                else max(1, self._careful_from - self.place)
            )
            chunk = self._read(self.place, min(read_limit, _STEP_BYTES))
            try:
                parts.append(self._state.decompress(chunk, end - self.inflated))
            except zlib.error:
                self.damage = "bad_member"
                break
            self.inflated += len(parts[-1])
            self.place += len(chunk) - len(
                self._state.unused_data or self._state.unconsumed_tail
            )
            if not chunk and not parts[-1] and not self._state.eof:
                self.damage = "truncated"
        return b"".join(parts)

    def skip_to(self, offset: float) -> None:
        while self.take(min(offset - self.inflated, _WINDOW_BYTES)):
            pass


class _GzipMemberReader:
    """File-like view of a gzip member's decompressible content, with random access after the last ``skip_to``."""

    def __init__(self, read: Callable[[int, int], bytes], start: int):
        inflater = self._survey(read, start, None)
        if inflater.damage == "bad_member":
            inflater = self._survey(read, start, inflater.place)
        self.end = inflater.place
        self.damage = inflater.damage
        self._size = inflater.inflated

    def _survey(
        self, read: Callable[[int, int], bytes], start: int, bytewise_from: int | None
    ) -> _Inflater:
        self._cursor, inflater = _Inflater(read, start, bytewise_from), _Inflater(
            read, start, bytewise_from
        )
        # Cache the first window. Most members hold a single record, which is then decompressed only once.
        self._head = inflater.take(_WINDOW_BYTES)
        inflater.skip_to(math.inf)
        return inflater

    def size(self) -> int:
        return self._size

    def skip_to(self, offset: int) -> int:
        """Discard the content before ``offset`` and return the corresponding offset in the archive."""
        self._cursor.skip_to(offset)
        return self._cursor.place

    def read_at(self, length: int, start: int) -> bytes:
        if start + length <= len(self._head):
            return self._head[start : start + length]
        lookahead = self._cursor.fork()
        lookahead.skip_to(start)
        return lookahead.take(length)


class TolerantWarcReader:
    """Yields ``Record`` and ``CorruptRange`` items that cover every byte of an archive, buffering one window at a time.

    All items in a gzip member share the member's byte range. In a corrupt member, records that match their own digest
    are recovered, and the bytes after the last of them are reported as a corrupt range.
    """

    def __init__(self, file: pa.NativeFile | _GzipMemberReader):
        self._file, self._size = file, file.size()
        self._member = file if isinstance(file, _GzipMemberReader) else None
        self._window, self._window_start = b"", 0
        self._gap: CorruptRange | None = None

    def __iter__(self) -> Iterator[Record | CorruptRange]:
        offset = 0
        while offset < self._size:
            is_member = (
                not self._member and self._read(offset, len(_GZIP_MAGIC)) == _GZIP_MAGIC
            )
            offset = yield from (self._unpack if is_member else self._take)(offset)
        yield from self._close_gap(self._size)

    def _take(self, start: int) -> Generator[Record | CorruptRange, None, int]:
        """Yield the record at ``start`` if it is valid, and return the offset to resume from."""
        try:
            record = self._record(start)
        except _CorruptRecordError as error:
            return self._open_gap(start, str(error), start + 1)
        yield from self._close_gap(start)
        yield record
        return record.end

    def _unpack(self, start: int) -> Generator[Record | CorruptRange, None, int]:
        """Yield the contents of the gzip member at ``start``, and return the offset to resume from."""
        member = _GzipMemberReader(self._read, start)
        end, valid_size = member.end, member.size()
        if member.damage:
            valid_size = max(
                (
                    item.end
                    for item in TolerantWarcReader(member)
                    if isinstance(item, Record)
                ),
                default=0,
            )
            if not valid_size:
                return self._open_gap(start, member.damage, start + 1)
            end, member = _GzipMemberReader(self._read, start).skip_to(
                valid_size
            ) - _READ_AHEAD_BYTES, _GzipMemberReader(self._read, start)
        yield from self._close_gap(start)
        yield from (
            replace(item, start=start, end=end)
            for item in TolerantWarcReader(member)
            if item.start < valid_size
        )
        return self._open_gap(end, member.damage, end) if member.damage else end

    def _open_gap(self, start: int, reason: str, search_from: int) -> int:
        self._gap = self._gap or CorruptRange(start, self._size, reason)
        return self._next_start(search_from)

    def _close_gap(self, end: int) -> Iterator[CorruptRange]:
        if self._gap:
            yield replace(self._gap, end=end)
        self._gap = None

    def _read(self, start: int, length: int) -> bytes:
        end = min(start + length, self._size)
        if start >= end:
            return b""
        if start < self._window_start or end > self._window_start + len(self._window):
            if self._member:
                self._member.skip_to(start)
            self._window = self._file.read_at(
                min(max(length, _WINDOW_BYTES), self._size - start), start
            )
            self._window_start = start
        return self._window[start - self._window_start : end - self._window_start]

    def _next_start(self, offset: int) -> int:
        """Return the position of the next gzip magic number or version line from ``offset``, or the end of the file."""
        for start in range(offset, self._size, _STEP_BYTES):
            if match := _RECORD_START_PATTERN.search(
                self._read(start, _STEP_BYTES + _RECORD_START_BYTES)
            ):
                return start + match.start()
        return self._size

    def _peek(self, start: int, length: int) -> bytes:
        """Read bytes that may be far ahead, without buffering the bytes in between."""
        is_buffered = start + length <= self._window_start + len(self._window)
        return (
            self._read(start, length)
            if is_buffered
            else self._file.read_at(length, start)
        )

    def _header(self, start: int) -> tuple[dict[str, str], int]:
        """Parse the record header at ``start``, and return its fields and the offset of the content block."""
        if self._read(start, _RECORD_START_BYTES) not in _VERSION_LINES:
            raise _CorruptRecordError("no_version_line")
        length = _STEP_BYTES
        while _HEADER_TERMINATOR not in (header := self._read(start, length)):
            if len(header) < length or not _PARTIAL_HEADER_PATTERN.fullmatch(
                header, _RECORD_START_BYTES
            ):
                raise _CorruptRecordError("bad_header")
            length *= 2
        header, terminator, _ = header.partition(_HEADER_TERMINATOR)
        lines = _LINE_FOLDING_PATTERN.sub(
            " ", header[_RECORD_START_BYTES:].decode(errors="replace")
        ).split("\r\n")
        matches = [_HEADER_FIELD_PATTERN.fullmatch(line) for line in lines]
        if not all(matches):
            raise _CorruptRecordError("bad_header")
        names = [match[1].lower() for match in matches]
        # A truncated header runs into the next record's header, which duplicates the required fields.
        if any(names.count(name) != 1 for name in _REQUIRED_FIELDS):
            raise _CorruptRecordError("bad_header")
        return {
            name: match[2].strip() for name, match in zip(names, matches)
        }, start + len(header) + len(terminator)

    def _record(self, start: int) -> Record:
        fields, block_start = self._header(start)
        if not re.fullmatch(r"[0-9]{1,18}", fields["content-length"]):
            raise _CorruptRecordError("bad_length")
        length = int(fields["content-length"])
        end = block_start + length + len(_HEADER_TERMINATOR)
        if end > self._size:
            raise _CorruptRecordError("truncated")
        if (
            self._peek(block_start + length, len(_HEADER_TERMINATOR))
            != _HEADER_TERMINATOR
        ):
            raise _CorruptRecordError("bad_length")
        # Read from the record's start so that it stays buffered in case the scan has to resume from there.
        block = self._read(start, block_start + length - start)[block_start - start :]
        is_http = fields.get("content-type", "").lower().startswith("application/http")
        payload = block.partition(_HEADER_TERMINATOR)[2] if is_http else block
        if "warc-block-digest" in fields:
            is_verified = _verify_digest(fields["warc-block-digest"], block)
        else:
            is_verified = fields["warc-type"] != "revisit" and _verify_digest(
                fields.get("warc-payload-digest", ""), payload
            )
        if self._member and self._member.damage and not is_verified:
            raise _CorruptRecordError(self._member.damage)
        return Record(start, end, fields, payload)


def _verify_digest(expected_digest: str, content: bytes) -> bool:
    """Return True if the content matches a base16 or base32 digest, and raise ``_CorruptRecordError`` on a mismatch.

    An unknown algorithm returns False: the content is unverified, but is not considered corrupt.
    """
    algorithm, _, value = expected_digest.lower().replace("-", "").partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return False
    digest = hashlib.new(algorithm, content).digest()
    if value != digest.hex() and value.rstrip("=") != base64.b32encode(
        digest
    ).decode().lower().rstrip("="):
        raise _CorruptRecordError("bad_digest")
    return True
