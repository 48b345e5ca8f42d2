"""Tests that WARC archives round-trip and only corrupt records are lost. All corruption here is synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import tracemalloc

import pyarrow as pa
import pytest

from loanloom.llm.queries import warc_round_trip
from loanloom.llm.warc import extract_archived_pages, read_warc, write_warc
from loanloom.llm.warc_salvage import CorruptRange, Record, salvage
from tests.llm.corpora import generate_text, add_conflicting_columns
from tests.support import assert_same_rows, frame, collect_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"


def digest(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(block):
    header = (
        "WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:test>\r\nWARC-Date: 2020-01-01T00:00:00Z\r\n"
        f"Note: folded\r\n over two lines\r\nWARC-Block-Digest: sha1:{digest(block)}\r\nContent-Length: {len(block)}"
    )
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def salvage_blocks(data):
    return [
        item.block if isinstance(item, Record) else item
        for item in salvage(pa.BufferReader(data))
    ]


MIDDLE_RECORD = record(generate_text("middle").encode())
CORRUPT_RECORDS = {
    "wrong block digest": MIDDLE_RECORD[:-20] + b"#" + MIDDLE_RECORD[-19:],
    "wrong content length": MIDDLE_RECORD[:-20],
    "truncated record": MIDDLE_RECORD.replace(b"Length: ", b"Length: 99999999"),
    "malformed header": MIDDLE_RECORD.replace(b"WARC-Type:", b"WARC-Type"),
    "no version line": random.Random(0).randbytes(3 * 2**20)
    + b"WARC/1.0\r\nfalse alarm\x1f\x8b\x08",
    "corrupt gzip member": gzip.compress(MIDDLE_RECORD)[:-8] + bytes(8),
}


@pytest.mark.parametrize("reason", CORRUPT_RECORDS)
@pytest.mark.parametrize("wrap", [bytes, gzip.compress], ids=["plain", "gzip"])
def test_reports_corrupt_range_and_recovers_later_records(wrap, reason):
    first = wrap(record(b"first"))
    last = wrap(record(b"last"))
    assert salvage_blocks(first + CORRUPT_RECORDS[reason] + last) == [
        b"first",
        CorruptRange(len(first), len(CORRUPT_RECORDS[reason]), reason),
        b"last",
    ]


@pytest.mark.parametrize("wrap", [bytes, gzip.compress], ids=["plain", "gzip"])
def test_recovers_from_truncation_at_any_offset(wrap):
    valid_record = wrap(record(b"sound"))
    middle_record = wrap(MIDDLE_RECORD)
    for size in range(1, len(middle_record)):
        for tail in ([], [b"sound"]):
            first, corrupt_range, *rest = salvage_blocks(
                valid_record + middle_record[:size] + valid_record * len(tail)
            )
            assert (first, corrupt_range[:2], rest) == (
                b"sound",
                (len(valid_record), size),
                tail,
            )


def test_salvages_large_gzip_member_with_multiple_and_nested_records():
    blocks = [
        random.Random(0).randbytes(3 * 2**20),
        record(b"quoted") + gzip.compress(record(b"quoted")),
        b"",
    ]
    member = gzip.compress(
        b"".join(map(record, blocks)) + record(blocks[0])[:-9] + record(b"last"), 1
    )
    assert salvage_blocks(member) == [
        *blocks,
        CorruptRange(0, len(member), "wrong content length"),
        b"last",
    ]


def test_bounds_memory_on_corrupt_length_but_reads_large_valid_record():
    bad_length_record = MIDDLE_RECORD.replace(b"Length: ", b"Length: 60000")
    reader = pa.BufferReader(bad_length_record + record(bytes(2**20)) * 64)
    tracemalloc.start()
    actual = [
        item if isinstance(item, CorruptRange) else len(item.block)
        for item in salvage(reader)
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert actual == [
        CorruptRange(0, len(bad_length_record), "wrong content length"),
        *[2**20] * 64,
    ]
    assert peak_bytes < 16 * 2**20

    blocks = [b"first", bytes(20 * 2**20), b"last"]
    uncompressed = b"".join(map(record, blocks))
    assert (
        salvage_blocks(uncompressed)
        == salvage_blocks(gzip.compress(uncompressed, 1))
        == blocks
    )


def test_edge_case_pages_round_trip_and_corruption_is_quarantined(spark, tmp_path):
    rows = [
        (index, f"http://example.org/{index}", "<p>copy é</p>")
        for index in range(5, 40)
    ]
    rows += [
        (1, "u", generate_text("long", 400_000)),
        (2, "u", "\r\n\r\nWARC/1.1\r\n"),
        (None, "u", "x"),
        (3, "u", "x"),
    ] * 2
    edge_case_rows = [(4, None, None), (4, "a b\r\nc: d", "")]
    normalized_rows = [(4, "about:blank", ""), (4, "a%20b%0D%0Ac:%20d", "")]
    output_dir = tmp_path / "my archives"
    pages_df = add_conflicting_columns(
        frame(spark, rows + edge_case_rows, PAGES_SCHEMA)
    )
    write_warc(pages_df, str(output_dir), min_revisit_bytes=2, max_file_bytes=900)
    corrupt_path = min(output_dir.glob("*.warc.gz"))
    corrupt_path.write_bytes(b"junk" + corrupt_path.read_bytes())

    archives = read_warc(spark, str(output_dir))
    assert_same_rows(extract_archived_pages(archives.records), rows + normalized_rows)
    assert archives.records.filter("record_type = 'revisit'").count() == 34
    assert collect_rows(archives.quarantine) == [
        (f"file:{corrupt_path}", 0, 4, "no version line")
    ]


@pytest.mark.parametrize(
    "htmls", [[], ["é", "other", "é", None, "", "é"]], ids=["empty", "copies"]
)
def test_report_links_each_revisit_to_original_response(spark, tmp_path, htmls):
    pages_df = frame(
        spark,
        [(index, "u", html) for index, html in enumerate(htmls)][::-1],
        PAGES_SCHEMA,
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    payloads = [(html or "").encode() for html in htmls]
    expected = [
        (
            index,
            len(payload),
            digest(payload),
            *(("response", None) if first_index == index else ("revisit", first_index)),
        )
        for index, payload in enumerate(payloads)
        for first_index in [payloads.index(payload)]
    ]
    assert_same_rows(warc_round_trip(spark, str(tmp_path)), expected)
