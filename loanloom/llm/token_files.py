"""Write a corpus as files of compressed token ids, and read back documents or arbitrary token ranges.

The files in a directory, sorted by name, form one stream of token ids in ascending ``doc_id`` order. File layout::

    data: blocks of 128 token ids (see ``patched_blocks``)
    block index: start offset of each block, and end offset of the last (8 bytes each)
    document table: id (8), null flag (1) and token count (8) per document
    trailer: block count (8), document count (8), token count (8) and magic bytes

All integers are little-endian. The index lets a reader fetch only the blocks that it needs.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterator
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.llm.batches import Batches, chunks, lengths_to_offsets, split_by_weight
from loanloom.llm.documents import TEXT
from loanloom.llm.patched_blocks import BLOCK_VALUES, pack, unpack
from loanloom.llm.storage import (
    list_files,
    create_output_dir,
    open_file,
    require_complete,
    run_writers,
    task_file,
)
from loanloom.llm.tokenization import Encoder
from loanloom.operators.ordered import OrderedRows
from loanloom.workspace import default_settings, materialize, shuffle_width

SUFFIX = ".pfor"

_MAGIC = b"TOKPFOR1"
_TRAILER_FORMAT = "<QQQ8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<i8")])
_TOKENS_PER_BATCH = 2_048 * BLOCK_VALUES
# Each chunk is about 1 MB. Encoding more chunks at once lets the encoder deduplicate more words.
_CHUNKS_PER_BATCH = 24


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    percentile: float = 90,
    text_bytes_per_file: int = 64 * 2**20,
) -> None:
    """Tokenize the full text of each document, append ``end_id``, and write the ids to the new directory ``path``.

    ``tokenizer_file`` is a local JSON file for the ``tokenizers`` library. ``percentile`` is the percentage of each
    block's ids that fit its bit width. A null text is treated as empty and produces only ``end_id``, and invalid UTF-8
    is replaced with U+FFFD. Null document ids sort first, rows with the same id are ordered by text hash, and duplicate
    rows are all written. Empty input produces a directory with no token files. Other columns are ignored.
    """
    if not (0 < percentile <= 100 and 0 <= end_id < 2**32):
        raise ValueError(
            "percentile must lie in (0, 100], and end_id must fit 32 unsigned bits."
        )
    spark = docs.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    folder_uri = create_output_dir(spark, path)

    def write_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        text_chunks = chunks(batches, "text")
        if buffer := list(islice(text_chunks, _CHUNKS_PER_BATCH)):
            with task_file(folder_uri, SUFFIX) as stream:
                encoder = Encoder(tokenizer_json.value)
                writer = _TokenFileWriter(stream, percentile)
                while buffer:
                    for chunk, (ids, offsets) in zip(
                        buffer, encoder.encode([chunk["text"] for chunk in buffer])
                    ):
                        writer.add(
                            chunk["doc_id"],
                            np.diff(offsets) + 1,
                            np.insert(ids, offsets[1:], end_id),
                        )
                    buffer.clear()
                    buffer += islice(text_chunks, _CHUNKS_PER_BATCH)
                writer.finish()
        # The worker may now be idle for a long time, and Arrow's pool would otherwise hold on to the freed memory.
        pa.default_memory_pool().release_unused()
        yield from ()

    text_bytes = docs.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    n_files = max(
        math.ceil(text_bytes / text_bytes_per_file),
        spark.sparkContext.defaultParallelism,
    )
    sort_columns = ("doc_id", "tie_break")
    sorted_df = (
        docs.selectExpr(
            "bigint(doc_id) as doc_id", f"xxhash64({TEXT}) as tie_break", "text"
        )
        .repartitionByRange(n_files, *sort_columns)
        .sortWithinPartitions(*sort_columns)
        .selectExpr("doc_id", f"make_valid_utf8({TEXT}) as text")
    )
    with default_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}):
        run_writers(sorted_df.mapInArrow(write_partition, "unused int"), folder_uri)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a token directory as one row per document: ``doc_id``, ``start`` (global token offset) and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, readable with ``numpy.frombuffer(ids, "<u4")``. Output from an
    incomplete job is rejected, because a missing file would shift every later ``start``.
    """
    require_complete(spark, path)

    def read_token_counts(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = []
            for uri in batch["uri"].to_pylist():
                with open_file(uri) as stream:
                    counts.append(TokenFile(stream).n_tokens)
            yield batch.append_column("n_tokens", pa.array(counts, pa.int64()))

    def decode_files(batches: Batches) -> Iterator[pa.RecordBatch]:
        for file_info in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(file_info["uri"]) as stream:
                yield from TokenFile(stream).documents(file_info["start"])

    counts_df = materialize(
        list_files(spark, path, f"*{SUFFIX}").mapInArrow(
            read_token_counts, "uri string, n_tokens bigint"
        )
    )
    ordered_files = OrderedRows(counts_df, order=["uri"])
    offsets_df = ordered_files.with_columns(
        {"start": ordered_files.running_sum("n_tokens") - F.col("n_tokens")}
    )
    n_partitions = min(max(counts_df.count(), 1), shuffle_width(spark))
    return offsets_df.repartition(n_partitions).mapInArrow(
        decode_files, "doc_id bigint, start bigint, ids binary"
    )


class TokenFile:
    """Random-access reader for a single token file."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        trailer_offset = stream.size() - _TRAILER_BYTES
        trailer = stream.read_at(_TRAILER_BYTES, max(trailer_offset, 0))
        if trailer_offset < 0 or not trailer.endswith(_MAGIC):
            raise ValueError("This is not a complete token file.")
        n_blocks, self.n_documents, self.n_tokens, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        self._documents_at = (
            trailer_offset - self.n_documents * _DOCUMENT_DTYPE.itemsize
        )
        self._index_at = self._documents_at - 8 * (n_blocks + 1)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return this file's token ids in ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start < stop <= self.n_tokens:
            raise IndexError(f"The file has no tokens {start} .. {stop}.")
        first_block, offset = divmod(start, BLOCK_VALUES)
        index = self._read(
            self._index_at + 8 * first_block,
            math.ceil(stop / BLOCK_VALUES) - first_block + 1,
            np.dtype("<i8"),
        )
        data = self._read(index[0], index[-1] - index[0], np.dtype("u1"))
        return unpack(data, index[:-1] - index[0])[offset : offset + stop - start]

    def documents(self, token_offset: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield this file's documents as record batches with the ``read_tokens`` schema."""
        doc_table = self._read(self._documents_at, self.n_documents, _DOCUMENT_DTYPE)
        doc_ids = pa.array(doc_table["doc_id"].copy(), mask=doc_table["is_null"].copy())
        offsets = lengths_to_offsets(doc_table["n_tokens"])
        for start, stop in split_by_weight(doc_table["n_tokens"], _TOKENS_PER_BATCH):
            bounds = offsets[start : stop + 1]
            ids = np.split(
                self.tokens(bounds[0], bounds[-1]).astype("<u4", copy=False),
                bounds[1:-1] - bounds[0],
            )
            columns = [
                doc_ids[start:stop],
                token_offset + bounds[:-1],
                pa.array(map(np.ndarray.tobytes, ids)),
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "ids"])

    def _read(self, offset: int, count: int, dtype: np.dtype) -> np.ndarray:
        return np.frombuffer(
            self._stream.read_at(count * dtype.itemsize, offset), dtype
        )


class _TokenFileWriter:
    def __init__(self, stream: pa.NativeFile, percentile: float):
        self._stream = stream
        self._percentile = percentile
        self._unwritten = np.empty(0, np.uint32)
        self._block_sizes, self._documents = [], []

    def add(self, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> None:
        columns = [
            doc_ids.fill_null(0).to_numpy(),
            doc_ids.is_null().to_numpy(zero_copy_only=False),
            lengths,
        ]
        self._documents.append(np.rec.fromarrays(columns, _DOCUMENT_DTYPE))
        ids = np.concatenate([self._unwritten, ids])
        full_blocks, self._unwritten = np.split(
            ids, [len(ids) - len(ids) % BLOCK_VALUES]
        )
        self._write_blocks(full_blocks)

    def finish(self) -> None:
        self._write_blocks(self._unwritten)
        index = lengths_to_offsets(np.concatenate(self._block_sizes))
        doc_table = np.concatenate(self._documents)
        trailer = struct.pack(
            _TRAILER_FORMAT,
            len(index) - 1,
            len(doc_table),
            doc_table["n_tokens"].sum(),
            _MAGIC,
        )
        self._stream.write(
            index.astype("<i8").tobytes() + doc_table.tobytes() + trailer
        )

    def _write_blocks(self, ids: np.ndarray) -> None:
        for start in range(0, len(ids), _TOKENS_PER_BATCH):
            data, sizes = pack(ids[start : start + _TOKENS_PER_BATCH], self._percentile)
            self._stream.write(data)
            self._block_sizes.append(sizes)
