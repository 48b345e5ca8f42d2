"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

Each benchmark item is split into sliding windows of words, and each window is a set of positional shingles. A document
span that contains ``needed`` of a window's ``m`` shingles must contain at least one of any ``m - needed + 1`` of them.
Only a prefix of that size is joined, built from the shingles that are least frequent in the corpus. Candidates must
pass length and position filters and are then verified against the actual words, so hash collisions only cost time.

The corpus is scanned twice, once to count shingles and once to probe, and its text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.sql import with_columns_evaluated_once
from loanloom.llm.batches import Batches, chunks, lengths_to_offsets, splitmix64
from loanloom.llm.bloom import broadcast_bloom_filter, may_contain
from loanloom.llm.documents import (
    TEXT,
    document_key,
    with_document_key,
    exclude_documents,
)
from loanloom.operators.joins import lookup_join, many_to_many_join
from loanloom.workspace import materialize

# Words are runs of ASCII letters, digits and non-ASCII characters. Lowercase A-Z and map non-word bytes to spaces.
_NORMALIZATION_TABLE = bytes(
    code if code > 0x7F or chr(code).isalnum() else 0x20 for code in range(256)
).lower()
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    min_containment: float = 1.0,
) -> DataFrame:
    """Return one row per row of ``docs``, identifying the words that match ``benchmark`` (``item_id``, ``text``).

    A window is ``window_words`` consecutive words of an item, or the entire item if it is shorter. It matches any
    document span of equal length that has at least ``min_containment`` of its shingles at the same positions; 1
    requires an exact match.

    The output columns are ``document``, ``doc_id``, ``n_words``, ``n_hit`` (words covered by any match), ``spans``
    (those words as zero-based ``start .. stop`` ranges) and ``item_ids`` (sorted strings). Null or empty text has no
    words in either input. Duplicate rows get the same result, duplicate items count once, and an item with a null ID
    produces hits but is not listed. An empty benchmark produces no hits, and other columns are ignored.
    """
    if not (1 <= shingle_words <= window_words and 0 < min_containment <= 1):
        raise ValueError(
            "A shingle must fit in a window, and min_containment must lie in (0, 1]."
        )
    texts = docs.select(document_key(), F.expr(f"binary({TEXT}) as text"))
    windows = materialize(
        _build_benchmark_windows(
            benchmark, window_words, shingle_words, min_containment
        )
    )
    widths = [row.width for row in windows.select("width").distinct().collect()]
    prefix_index = materialize(_build_prefix_index(windows, texts, widths))

    # Only full-width shingles need context; a narrower shingle already covers its entire window.
    context_sizes = {
        width: window_words - width if width == shingle_words else 0 for width in widths
    }
    probe_results = materialize(_probe(texts, prefix_index, context_sizes))
    candidates = many_to_many_join(
        probe_results.filter("shingle is not null"), prefix_index, ["shingle"]
    )
    hits = materialize(_aggregate_by_document(_verify_candidates(candidates)))
    return lookup_join(
        probe_results.filter("shingle is null"), hits, ["document"], "left"
    ).selectExpr(
        "document",
        "document.doc_id",
        "n_words",
        "coalesce(n_hit, 0L) as n_hit",
        "coalesce(spans, array()) as spans",
        "coalesce(item_ids, array()) as item_ids",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows of ``docs`` that have no ``find_contamination`` hits, preserving all columns."""
    return exclude_documents(
        with_document_key(docs),
        find_contamination(docs, benchmark, **options).filter("n_hit > 0"),
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int, min_containment: float
) -> DataFrame:
    """Return the distinct windows with their shingles, shingle ``width``, ``needed`` match count and item IDs."""

    def generate_windows(batches: Batches) -> Iterator[pa.RecordBatch]:
        size_fields = {"length": pa.int32(), "width": pa.int32()}
        window_type = pa.struct(
            {
                "item_id": pa.string(),
                "phrase": pa.binary(),
                **size_fields,
                "shingles": pa.list_(pa.int64()),
            }
        )
        for chunk in chunks(batches, "text"):
            words = _TokenizedTexts(chunk["text"])
            hashes = {
                width: words.shingles(width) for width in range(1, shingle_words + 1)
            }
            records = []
            for item_id, offset, n_words in zip(
                chunk["item_id"].to_pylist(), words.firsts, words.counts.tolist()
            ):
                length, width = min(n_words, window_words), min(n_words, shingle_words)
                for start in (
                    range(offset, offset + n_words - length + 1) if n_words else ()
                ):
                    shingles = hashes[width][start : start + length - width + 1]
                    records.append(
                        (
                            item_id,
                            words.phrase(start, start + length),
                            length,
                            width,
                            shingles,
                        )
                    )
            yield pa.RecordBatch.from_struct_array(pa.array(records, window_type))

    items = benchmark.selectExpr(
        "string(item_id) as item_id", f"binary({TEXT}) as text"
    )
    return (
        items.mapInArrow(
            generate_windows,
            "item_id string, phrase binary, length int, width int, shingles array<bigint>",
        )
        .groupBy("phrase", "length", "width", "shingles")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn(
            "needed", F.expr(f"int(ceil(size(shingles) * {min_containment}BD))")
        )
    )


def _build_prefix_index(
    windows: DataFrame, texts: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return one row per window and prefix shingle, choosing the shingles that are least frequent in the corpus."""
    window_shingles = windows.selectExpr(
        "phrase", "posexplode(shingles) as (place, shingle)"
    )
    bloom_filter = broadcast_bloom_filter(window_shingles, "shingle")

    def count_shingles(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text"):
            words = _TokenizedTexts(chunk["text"])
            for width in widths:
                _, _, shingles = words.find(width, bloom_filter.value)
                yield pa.record_batch(
                    list(np.unique(shingles, return_counts=True)), ["shingle", "uses"]
                )

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "shingle bigint, uses bigint"
    )
    frequencies = materialize(
        partial_counts.groupBy("shingle").agg(F.sum("uses").alias("uses"))
    )
    ranked_shingles = (
        lookup_join(window_shingles, frequencies, ["shingle"], "left")
        .groupBy("phrase")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(coalesce(uses, 0) as uses, place, shingle))) as by_rarity"
            )
        )
    )
    prefix_expr = "inline(slice(by_rarity, 1, size(by_rarity) - needed + 1))"
    columns = ("phrase", "length", "width", "needed", "item_ids")
    return (
        windows.join(ranked_shingles, "phrase")
        .selectExpr(*columns, prefix_expr)
        .filter("uses > 0")
    )


def _probe(
    texts: DataFrame, prefix_index: DataFrame, context_sizes: dict[int, int]
) -> DataFrame:
    """Return one null-shingle row per document, plus one row per candidate prefix shingle with its context words."""
    bloom_filter = broadcast_bloom_filter(prefix_index, "shingle")

    def probe_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        columns = [
            "document",
            "n_words",
            "shingle",
            "position",
            "context_start",
            "context",
        ]
        for chunk in chunks(batches, "text"):
            words = _TokenizedTexts(chunk["text"])
            null_columns = [
                pa.nulls(len(chunk), dtype)
                for dtype in (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            ]
            yield pa.record_batch(
                [chunk["document"], words.counts, *null_columns], columns
            )
            for width, context_size in context_sizes.items():
                rows, positions, shingles = words.find(width, bloom_filter.value)
                offsets = words.firsts[rows]
                n_words = words.counts[rows]
                starts = np.maximum(positions - context_size, offsets)
                stops = np.minimum(positions + width + context_size, offsets + n_words)
                context = pa.array(map(words.phrase, starts, stops), pa.binary())
                yield pa.record_batch(
                    [
                        chunk["document"].take(rows),
                        n_words,
                        shingles,
                        positions - offsets,
                        starts - offsets,
                        context,
                    ],
                    columns,
                )

    document_type = texts.schema["document"].dataType.simpleString()
    numeric_fields = (
        "n_words bigint, shingle bigint, position bigint, context_start bigint"
    )
    return texts.mapInArrow(
        probe_batches, f"document {document_type}, {numeric_fields}, context binary"
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Keep candidates whose window fits in the document at that position and meets the containment threshold."""
    in_bounds = candidates.withColumn("start", F.expr("position - place")).filter(
        "length <= n_words and start >= context_start and start + length <= n_words"
    )
    tokenized = with_columns_evaluated_once(
        in_bounds,
        expected="split(string(phrase), ' ')",
        seen="slice(split(string(context), ' '), int(start - context_start) + 1, length)",
    )
    overlap_expr = "size(filter(sequence(1, length - width + 1), i -> slice(seen, i, width) = slice(expected, i, width)))"
    return tokenized.filter(f"{overlap_expr} >= needed")


def _aggregate_by_document(matches: DataFrame) -> DataFrame:
    aggregated = matches.groupBy("document").agg(
        F.expr(
            "sort_array(array_distinct(flatten(collect_set(sequence(start, start + length - 1))))) as hit"
        ),
        F.expr(
            "sort_array(array_distinct(flatten(collect_set(item_ids)))) as item_ids"
        ),
    )
    starts_expr = "filter(hit, (word, i) -> not get(hit, i - 1) <=> word - 1)"
    ends_expr = "filter(hit, (word, i) -> not get(hit, i + 1) <=> word + 1)"
    spans_expr = f"zip_with({starts_expr}, {ends_expr}, (first, last) -> struct(first as start, last + 1 as stop))"
    return with_columns_evaluated_once(
        aggregated, n_hit="bigint(size(hit))", spans=spans_expr
    ).drop("hit")


class _TokenizedTexts:
    """A batch of texts split into consecutively indexed words. Text ``i`` has ``counts[i]`` words from ``firsts[i]``."""

    def __init__(self, texts: pa.Array):
        values = texts.to_pylist()
        self._text = b" ".join([b"", *values, bytes(8)]).translate(_NORMALIZATION_TABLE)
        is_space = np.frombuffer(self._text, np.uint8) == 0x20
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        self._starts = boundaries[0::2]
        self._stops = boundaries[1::2]
        self.firsts = np.searchsorted(
            self._starts, lengths_to_offsets([len(value) + 1 for value in values])
        )
        self.counts = np.diff(self.firsts)

        # Hash each word from its length and its first and last eight bytes.
        uint64_view = np.ndarray(len(self._text) - 7, "<u8", self._text, strides=(1,))
        lengths = self._stops - self._starts
        mask = _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        head = uint64_view[self._starts] & mask
        tail = uint64_view[np.maximum(self._stops - 8, self._starts)] & mask
        self._hashes = splitmix64(
            (head * _HASH_MULTIPLIER + lengths.view(np.uint64)) * _HASH_MULTIPLIER
            + (tail << 1)
        )

    def phrase(self, start: int, stop: int) -> bytes:
        """Return the words ``start .. stop``, joined by single spaces."""
        return b" ".join(
            self._text[self._starts[start] : self._stops[stop - 1]].split()
        )

    def shingles(self, width: int) -> np.ndarray:
        """Return the hash of every ``width``-word shingle, including those that cross a text boundary."""
        hashes = self._hashes
        for shift in range(1, width):
            hashes = hashes[:-1] * _HASH_MULTIPLIER + self._hashes[shift:]
        return hashes.view(np.int64)

    def find(
        self, width: int, bloom_filter: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and hash of each shingle that passes the Bloom filter."""
        shingles = self.shingles(width)
        positions = may_contain(bloom_filter, shingles)
        rows = np.searchsorted(self.firsts, positions, "right") - 1
        in_bounds = positions + width <= self.firsts[rows + 1]
        return rows[in_bounds], positions[in_bounds], shingles[positions[in_bounds]]
