"""Tests that token IDs read from token files exactly match the tokenizer output."""

from __future__ import annotations

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loanloom.llm.batches import lengths_to_offsets
from loanloom.llm.patched_blocks import pack, unpack
from loanloom.llm.queries import TOKENIZER_NAME, token_round_trip
from loanloom.llm.token_files import TokenFile, read_tokens, write_tokens
from loanloom.llm.tokenization import Encoder
from tests.llm.corpora import documents, id_order, make_edge_case_rows
from tests.support import assert_same_rows, connect_duckdb, get_data_dir, collect_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\v\x1c\x85\xa0  　​'sa1.,?×éàß日😀\x00",
    "  ",
    "'ll",
    " the",
    "<|endoftext|>",
]


def get_tokenizer_path(name=TOKENIZER_NAME):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_reference_token_ids(texts, name=TOKENIZER_NAME):
    encodings = Tokenizer.from_file(get_tokenizer_path(name)).encode_batch(
        texts, add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@settings(max_examples=200, deadline=None, database=None)
@given(st.integers(1, 700), st.integers(0, 32), st.floats(0, 0.6), st.floats(0.1, 100))
def test_blocks_round_trip(count, bit_width, outlier_fraction, percentile):
    rng = np.random.default_rng(count)
    is_outlier = rng.random(count) < outlier_fraction
    values = np.where(
        is_outlier, rng.integers(0, 2**32, count), rng.integers(0, 2**bit_width, count)
    )
    data, sizes = pack(values.astype(np.uint32), percentile)
    assert (
        unpack(data, lengths_to_offsets(sizes)[:-1])[:count].tolist() == values.tolist()
    )


def test_outlier_does_not_increase_block_bit_width():
    values = 50_000 + np.arange(128, dtype=np.uint32) % 8
    values[5] += 2**18
    data, sizes = pack(values, 90)
    assert sizes.tolist() == [7 + 3 * 16 + 3]
    assert data[:7].tobytes() == (50_000).to_bytes(4, "little") + bytes([3, 1, 2])
    assert data[-3:].tobytes() == bytes([5]) + (2**15).to_bytes(2, "little")


@pytest.mark.parametrize("name", [TOKENIZER_NAME, "word_bpe_49k.json"])
def test_piecewise_encoding_matches_full_text_encoding(name):
    rng = np.random.default_rng(0)
    texts = [
        "".join(
            EDGE_CASE_FRAGMENTS[index]
            for index in rng.integers(len(EDGE_CASE_FRAGMENTS), size=size % 25)
        )
        for size in range(8_000)
    ]
    encoder = Encoder(Path(get_tokenizer_path(name)).read_text())
    for batches in ([texts[:3_000], [""], texts[3_000:]], [["", ""]]):
        for batch, (ids, offsets) in zip(
            batches, encoder.encode(list(map(pa.array, batches))), strict=True
        ):
            assert [
                doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
            ] == get_reference_token_ids(batch, name)


def test_edge_case_rows_round_trip_and_support_range_reads(spark, tmp_path, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    output_dir = tmp_path / "token files 100%"
    rows = make_edge_case_rows()
    write_tokens(
        documents(spark, rows), str(output_dir), get_tokenizer_path(), end_id=2**32 - 1
    )
    token_rows = sorted(
        collect_rows(read_tokens(spark, str(output_dir))), key=lambda row: row[1]
    )
    sequences = [np.frombuffer(ids, "<u4").tolist() for _, _, ids in token_rows]

    expected = [
        (row[0], [*ids, 2**32 - 1])
        for row, ids in zip(
            rows, get_reference_token_ids([row[1] or "" for row in rows])
        )
    ]
    assert_same_rows(zip((row[0] for row in token_rows), sequences), expected)
    assert [row[0] for row in token_rows] == sorted(
        (row[0] for row in rows), key=id_order
    )
    assert [row[1] for row in token_rows] == lengths_to_offsets(
        list(map(len, sequences))
    )[:-1].tolist()

    remaining_tokens = sum(sequences, [])
    for path in sorted(output_dir.glob("*.pfor")):
        token_file = TokenFile(pa.BufferReader(path.read_bytes()))
        start = token_file.n_tokens // 3
        stop = token_file.n_tokens // 2 + 1
        assert token_file.tokens(start, stop).tolist() == remaining_tokens[start:stop]
        remaining_tokens = remaining_tokens[token_file.n_tokens :]
        with pytest.raises(ValueError, match="not a complete"):
            TokenFile(pa.BufferReader(path.read_bytes()[:-1]))


def test_empty_input_round_trips_and_existing_output_is_rejected(spark, tmp_path):
    write_tokens(
        documents(spark, []), str(tmp_path / "out"), get_tokenizer_path(), end_id=0
    )
    assert collect_rows(read_tokens(spark, str(tmp_path / "out"))) == []
    with pytest.raises(FileExistsError):
        write_tokens(
            documents(spark, []), str(tmp_path / "out"), get_tokenizer_path(), end_id=0
        )


def test_token_round_trip_on_test_tables(spark):
    rows = (
        connect_duckdb(get_data_dir("sf0.01"))
        .execute("select doc_id, text from documents order by doc_id")
        .fetchall()
    )
    sequences = [
        np.array([*ids, 0], "<u4")
        for ids in get_reference_token_ids([text for _, text in rows])
    ]
    offsets = lengths_to_offsets(list(map(len, sequences))).tolist()
    expected = [
        (row[0], offset, len(ids), zlib.crc32(ids))
        for row, offset, ids in zip(rows, offsets, sequences)
    ]
    assert_same_rows(token_round_trip(spark, get_data_dir("sf0.01")), expected)


def test_read_rejects_incomplete_output_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="may be missing"):
        read_tokens(spark, str(tmp_path))
