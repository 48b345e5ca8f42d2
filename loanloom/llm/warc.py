"""Write web pages to WARC files and read them back, tolerating corrupt records."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loanloom.llm.batches import Batches, chunks
from loanloom.llm.storage import (
    list_files,
    create_output_dir,
    open_file,
    run_writers,
    task_file,
)
from loanloom.llm.warc_salvage import RECORD_END, CorruptRange, Record, salvage
from loanloom.operators.joins import lookup_join
from loanloom.workspace import materialize

# Standard WARC profile URI for a revisit record whose payload is identical to an earlier one.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_COLUMNS = {
    "record_type": pa.string(),
    "url": pa.string(),
    "fields": pa.map_(pa.string(), pa.string()),
    "http_header": pa.string(),
    "payload": pa.binary(),
    "payload_digest": pa.string(),
}
_GAP_COLUMNS = {"length": pa.int64(), "reason": pa.string()}
_ENTRY_SCHEMA = pa.schema(
    {"file": pa.string(), "offset": pa.int64()} | _RECORD_COLUMNS | _GAP_COLUMNS
)
_BATCH_BYTES = 2 * 2**20
_ENTRY_OVERHEAD_BYTES = 1_024
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]|\s")


class WarcReadResult(NamedTuple):
    """Records and corrupt ranges read from WARC files. Persist ``entries`` to get both views from a single scan."""

    entries: DataFrame

    @property
    def records(self) -> DataFrame:
        """Valid records. ``payload_digest`` is the payload's base32 SHA-1, or the declared digest for a revisit."""
        return self.entries.where("reason is null").select(
            "file", "offset", *_RECORD_COLUMNS
        )

    @property
    def quarantine(self) -> DataFrame:
        """Skipped byte ranges, each with its failure ``reason``."""
        return self.entries.where("reason is not null").select(
            "file", "offset", *_GAP_COLUMNS
        )


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    max_file_bytes: int = 2**30,
    compression_level: int = 3,
) -> None:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) to the new directory ``path``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a response
    and the rest as revisits that refer to it. Only digests are shuffled to find duplicates. Each record is a separate
    gzip member with a block digest, which isolates corruption to that record. Page ids are stored in the ``Page-ID``
    and ``Refers-To-Page-ID`` header fields.

    A null html becomes an empty payload and a null url becomes ``about:blank``; whitespace and control characters in
    urls are percent-encoded. A null id sorts first and is omitted from the header. Ties are broken by the smallest url,
    identical rows each get a record of the same type, and empty input produces a directory with no archives. Other
    columns are ignored.
    """
    output_dir = create_output_dir(pages.sparkSession, path)
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    captures = pages.selectExpr(
        "struct(bigint(page_id) as page_id, make_valid_utf8(coalesce(url, 'about:blank')) as url) as page",
        "binary(coalesce(html, '')) as payload",
    ).withColumn("content", F.expr("unhex(sha2(payload, 256))"))
    originals = materialize(
        captures.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )

    def write_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        task_uuid = uuid.uuid5(
            uuid.NAMESPACE_URL,
            f"{output_dir} {warc_date} {TaskContext.get().partitionId()}",
        )
        rows = chain.from_iterable(
            chunk.to_pylist() for chunk in chunks(batches, "payload")
        )
        members = (
            gzip.compress(
                _serialize_record(uuid.UUID(int=task_uuid.int ^ i), warc_date, **row),
                compression_level,
                mtime=0,
            )
            for i, row in enumerate(rows)
        )
        for file_index, first_member in enumerate(members):
            with task_file(output_dir, f"-{file_index:04d}.warc.gz") as stream:
                bytes_written = stream.write(first_member)
                while bytes_written < max_file_bytes and (
                    member := next(members, None)
                ):
                    bytes_written += stream.write(member)
        yield from ()

    joined_df = lookup_join(captures, originals, ["content"], "left").select(
        "page", "payload", "original"
    )
    run_writers(joined_df.mapInArrow(write_partition, "unused int"), output_dir)


def read_warc(
    spark: SparkSession, path: str, pattern: str = "*.{warc,warc.gz}"
) -> WarcReadResult:
    """Stream each archive in a directory within one task. Corrupt data never fails the job; see ``warc_salvage``."""

    def read_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for uri in chain.from_iterable(batch["uri"].to_pylist() for batch in batches):
            with open_file(uri) as file:
                for entry in salvage(file):
                    rows.append(
                        {"file": uri}
                        | (
                            entry._asdict()
                            if isinstance(entry, CorruptRange)
                            else _record_to_row(entry)
                        )
                    )
                    batch_bytes += _ENTRY_OVERHEAD_BYTES + len(
                        rows[-1].get("payload", b"")
                    )
                    if batch_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
                        rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)

    return WarcReadResult(
        list_files(spark, path, pattern).mapInArrow(
            read_partition, from_arrow_schema(_ENTRY_SCHEMA)
        )
    )


def extract_archived_pages(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` per response and revisit. Revisits without a response get null html."""
    captures = materialize(
        records.where("record_type in ('response', 'revisit')").selectExpr(
            "try_cast(fields['page-id'] as bigint) as page_id",
            "url",
            "record_type",
            "payload",
            "payload_digest",
        )
    )
    responses = captures.where("record_type = 'response'")
    revisits = captures.where("record_type = 'revisit'")
    revisited = lookup_join(
        responses,
        revisits.select("payload_digest").distinct(),
        ["payload_digest"],
        "left_semi",
    )
    payloads = materialize(
        revisited.groupBy("payload_digest").agg(F.min("payload").alias("payload"))
    )
    resolved_revisits = lookup_join(
        revisits.drop("payload"), payloads, ["payload_digest"], "left"
    )
    return responses.unionByName(resolved_revisits).selectExpr(
        "page_id", "url", "make_valid_utf8(string(payload)) as html"
    )


def _serialize_record(
    record_id: uuid.UUID,
    warc_date: str,
    page: dict,
    payload: bytes,
    original: dict | None,
) -> bytes:
    is_revisit = original not in (None, page)
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block += b"" if is_revisit else payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{record_id.urn}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": _escape_uri(page["url"]),
        "Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{_sha1(payload)}",
        "WARC-Block-Digest": f"sha1:{_sha1(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To-Target-URI"] = _escape_uri(original["url"])
        fields["WARC-Refers-To-Date"] = warc_date
        fields["Refers-To-Page-ID"] = original["page_id"]
    header = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join([b"WARC/1.1", header.encode(), RECORD_END, block, RECORD_END])


def _record_to_row(record: Record) -> dict:
    fields = record.fields
    http_header = b""
    payload = record.block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(RECORD_END)
    is_revisit = fields["warc-type"] == "revisit"
    return {
        "offset": record.offset,
        "record_type": fields["warc-type"],
        "url": fields.get("warc-target-uri"),
        "fields": fields,
        "http_header": http_header.decode("latin-1"),
        "payload": payload,
        "payload_digest": (
            fields.get("warc-payload-digest", "").rpartition(":")[2]
            if is_revisit
            else _sha1(payload)
        ),
    }


def _sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _escape_uri(url: str) -> str:
    return _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url)
