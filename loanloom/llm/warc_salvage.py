"""Scan a plain or gzipped WARC file and recover every record that passes validation.

After a validation failure, parsing resumes at the next gzip member or version line. The skipped bytes are reported
as a ``CorruptRange``, so records and corrupt ranges together cover the whole file.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa

RECORD_END = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d\d?\r\n")
_RECORD_START_PATTERN = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_MAX_START_MARKER_BYTES = len(b"WARC/0.18\r\n")
_MANDATORY_FIELDS = {"warc-record-id", "warc-type", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_MAX_HEADER_BYTES = 2**24
# Above this size, check a record's terminator before loading it, so that a corrupt length cannot exhaust memory.
_MAX_UNVERIFIED_BYTES = 2**24
_READ_BYTES = 2**20
_INITIAL_READ_BYTES = 2**12


class Record(NamedTuple):
    """A WARC record with lowercase field names. ``offset`` is the start of the record or its enclosing gzip member."""

    offset: int
    fields: dict[str, str]
    block: bytes


class CorruptRange(NamedTuple):
    """A skipped byte range and its first error. Corruption inside a valid gzip member flags the whole member."""

    offset: int
    length: int
    reason: str


class _CorruptDataError(Exception):
    pass


def salvage(file: pa.NativeFile) -> Iterator[Record | CorruptRange]:
    """Yield records and corrupt ranges in file order. Memory usage is bounded by the largest record."""

    def read_from(offset: int) -> Iterator[bytes]:
        return (
            file.read_at(_READ_BYTES, start)
            for start in range(offset, file.size(), _READ_BYTES)
        )

    return _iter_records(_SlidingBuffer(read_from, file.size()), may_be_gzipped=True)


class _SlidingBuffer:
    """A sliding buffer over a source of ``size`` bytes, which ``read_from(offset)`` streams from any offset."""

    def __init__(self, read_from: Callable[[int], Iterator[bytes]], size: int):
        self.size = size
        self._read_from = read_from
        self._start = 0
        self._held = b""
        self._pieces = read_from(0)

    def read(self, offset: int, count: int) -> bytes:
        """Read up to ``count`` bytes. Sequential reads are cheap; seeking outside the buffer restarts the stream."""
        stop = min(offset + count, self.size)
        if not self._start <= offset <= self._start + len(self._held):
            self._start, self._held, self._pieces = offset, b"", self._read_from(offset)
        if stop > (buffer_end := self._start + len(self._held)):
            chunks = [self._held[offset - self._start :]]
            while buffer_end < stop:
                chunks.append(next(self._pieces))
                buffer_end += len(chunks[-1])
            self._start, self._held = offset, b"".join(chunks)
        return self._held[offset - self._start : stop - self._start]


def _iter_records(
    buffer: _SlidingBuffer, may_be_gzipped: bool
) -> Iterator[Record | CorruptRange]:
    offset, corrupt_range = 0, None
    while offset < buffer.size:
        try:
            is_gzip = (
                may_be_gzipped and buffer.read(offset, len(_GZIP_MAGIC)) == _GZIP_MAGIC
            )
            entries, end = (
                _read_gzip_member(buffer, offset)
                if is_gzip
                else _parse_record(buffer, offset)
            )
        except _CorruptDataError as error:
            corrupt_range = corrupt_range or CorruptRange(offset, 0, str(error))
            offset = _find_next_record_start(buffer, offset + 1)
            continue
        if corrupt_range:
            yield corrupt_range._replace(length=offset - corrupt_range.offset)
        yield from entries
        offset, corrupt_range = end, None
    if corrupt_range:
        yield corrupt_range._replace(length=buffer.size - corrupt_range.offset)


def _find_next_record_start(buffer: _SlidingBuffer, offset: int) -> int:
    for start in range(offset, buffer.size, _INITIAL_READ_BYTES):
        if match := _RECORD_START_PATTERN.search(
            buffer.read(start, _INITIAL_READ_BYTES + _MAX_START_MARKER_BYTES)
        ):
            return start + match.start()
    return buffer.size


def _read_gzip_member(
    buffer: _SlidingBuffer, offset: int
) -> tuple[Iterator[Record | CorruptRange], int]:
    """Return a member's entries and end offset. The checksum is verified first, so large members are inflated twice."""
    size, chunks = 0, []
    for chunk, end in _inflate(buffer, offset):
        size += len(chunk)
        chunks = [*chunks, chunk] if size <= _READ_BYTES else None

    def read_from(bytes_to_skip: int) -> Iterator[bytes]:
        for chunk in chunks or (chunk for chunk, _ in _inflate(buffer, offset)):
            yield chunk[bytes_to_skip:]
            bytes_to_skip = max(bytes_to_skip - len(chunk), 0)

    def with_member_offset(entry: Record | CorruptRange) -> Record | CorruptRange:
        return (
            CorruptRange(offset, end - offset, entry.reason)
            if isinstance(entry, CorruptRange)
            else Record(offset, *entry[1:])
        )

    return (
        map(
            with_member_offset,
            _iter_records(_SlidingBuffer(read_from, size), may_be_gzipped=False),
        ),
        end,
    )


def _inflate(buffer: _SlidingBuffer, offset: int) -> Iterator[tuple[bytes, int]]:
    """Yield a gzip member's decompressed chunks, each with the offset reached in the compressed input."""
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    while not decompressor.eof:
        if not (compressed := buffer.read(offset, _INITIAL_READ_BYTES)):
            raise _CorruptDataError("truncated gzip member")
        try:
            chunk = decompressor.decompress(compressed)
        except zlib.error:
            raise _CorruptDataError("corrupt gzip member") from None
        offset += len(compressed) - len(decompressor.unused_data)
        yield chunk, offset


def _parse_record(buffer: _SlidingBuffer, offset: int) -> tuple[list[Record], int]:
    """Parse and validate the uncompressed record at ``offset``, returning ``([record], end_offset)``."""
    head = buffer.read(offset, _INITIAL_READ_BYTES)
    if not _VERSION_LINE.match(head):
        raise _CorruptDataError("no version line")
    while (header_length := head.find(RECORD_END)) < 0:
        if len(head) >= min(_MAX_HEADER_BYTES, buffer.size - offset):
            raise _CorruptDataError("unfinished header")
        head = buffer.read(offset, 4 * len(head))
    fields = _parse_header_fields(head[:header_length].decode(errors="replace"))

    block_start = header_length + len(RECORD_END)
    length = block_start + int(fields["content-length"]) + len(RECORD_END)
    if offset + length > buffer.size:
        raise _CorruptDataError("truncated record")
    if (
        length > _MAX_UNVERIFIED_BYTES
        and buffer.read(offset + length - len(RECORD_END), len(RECORD_END))
        != RECORD_END
    ):
        raise _CorruptDataError("wrong content length")
    if not (record := buffer.read(offset, length)).endswith(RECORD_END):
        raise _CorruptDataError("wrong content length")
    block = record[block_start : -len(RECORD_END)]
    if not _matches_digest(block, fields.get("warc-block-digest", "")):
        raise _CorruptDataError("wrong block digest")
    return [Record(offset, fields, block)], offset + length


def _parse_header_fields(header: str) -> dict[str, str]:
    fields = {}
    for line in header.replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        name = name.lower()
        # A truncated header merges with the next one, which shows up as duplicate mandatory fields.
        if not colon or (name in fields and name in _MANDATORY_FIELDS):
            raise _CorruptDataError("malformed header")
        fields[name] = value.strip()
    if not (
        fields.keys() >= _MANDATORY_FIELDS
        and re.fullmatch("[0-9]{1,18}", fields["content-length"])
    ):
        raise _CorruptDataError("malformed header")
    return fields


def _matches_digest(block: bytes, labelled_digest: str) -> bool:
    """Check the block against a hex or base32 digest. A missing digest or unsupported algorithm always passes."""
    algorithm, _, expected = labelled_digest.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    return expected == digest.hex() or expected.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
