"""SimHash near-duplicate detection, using a byte-position inverted index with count filtering.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` byte positions. The index maps each (position,
byte) to a posting list of fingerprints. Candidate pairs from a list are kept if they share at least ``8 - d`` bytes,
and their Hamming distance is then verified.

A byte has only 256 values, so single-byte posting lists would grow with the corpus. The index therefore stores their
intersections: a pair's ``n``-th shared byte lies within the first ``n + d`` positions, so only a few intersections are
needed to find every pair. Oversized lists are intersected further, up to the guaranteed number of shared bytes, and
then tiled. Exact duplicates share a fingerprint and are indexed once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.batches import Batches, chunks
from loanloom.llm.components import connected_components
from loanloom.llm.documents import (
    TEXT,
    document_key,
    with_document_key,
    exclude_documents,
    deduplicate_by_document_key,
)
from loanloom.llm.posting_lists import (
    BLOCK_ROWS,
    build_match_edges,
    find_oversized_lists,
)
from loanloom.operators.joins import lookup_join
from loanloom.workspace import materialize

HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**15


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``document``, ``doc_id``, ``fingerprint``, ``component_id`` and ``is_first`` for each row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and each connected component is a group.
    ``component_id`` is the group's smallest id (null if any id is null), and ``is_first`` flags that document. Null and
    empty texts have fingerprint 0, which is matched like any other. Duplicate rows get the same result, empty input
    returns no rows, and other columns are ignored.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def compute_fingerprints(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text"):
            values = [
                fingerprint(text, shingle_words) for text in chunk["text"].to_pylist()
            ]
            yield pa.record_batch(
                [chunk["document"], pa.array(values, pa.int64())], ["document", "node"]
            )

    texts_df = docs.select(document_key(), F.expr(f"binary({TEXT}) as text"))
    key_type = texts_df.schema["document"].dataType.simpleString()
    fingerprints_df = materialize(
        texts_df.mapInArrow(compute_fingerprints, f"document {key_type}, node bigint")
    )
    nodes_df = materialize(
        fingerprints_df.groupBy("node").agg(F.min("document").alias("first"))
    )

    components_df = connected_components(
        build_fingerprint_edges(nodes_df.select("node"), max_distance)
    )
    labelled_df = nodes_df.join(components_df, "node", "left").selectExpr(
        "node", "first", "nvl(component, node) as component"
    )
    canonical_df = materialize(
        labelled_df.groupBy("component").agg(F.min("first").alias("first"))
    )
    canonical_by_node = materialize(
        lookup_join(
            labelled_df.drop("first"), canonical_df, ["component"], row_key="node"
        )
    )
    return lookup_join(fingerprints_df, canonical_by_node, ["node"]).selectExpr(
        "document",
        "document.doc_id",
        "node as fingerprint",
        "first.doc_id as component_id",
        "document = first as is_first",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_near_duplicate_groups``, preserving all columns."""
    groups_df = materialize(
        find_near_duplicate_groups(docs, shingle_words, max_distance).select(
            "document", "is_first"
        )
    )
    return exclude_documents(
        deduplicate_by_document_key(
            with_document_key(docs), groups_df.filter("is_first")
        ),
        groups_df.filter("not is_first"),
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of UTF-8 text as a signed integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Only A-Z are lowercased, and words are
    split on ASCII whitespace. A text with fewer than ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def build_fingerprint_edges(
    fingerprints_df: DataFrame, max_distance: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Build edges (``node``, ``other``) connecting all distinct fingerprints (``node``) within ``max_distance`` bits."""
    if not 0 <= max_distance < 8:
        raise ValueError("Only distances of 0 to 7 bits guarantee a shared byte.")
    min_shared_bytes = 8 - max_distance
    target_depth = math.ceil(
        math.log(max(8 * fingerprints_df.count() / block_rows, 1), 256)
    )
    depth = min(max(target_depth, 2), min_shared_bytes)

    postings_df = fingerprints_df.selectExpr("node", "0L as mask", "-1 as position")
    for level in range(depth):
        postings_df = _refine_postings(postings_df, "true", level + max_distance)
    oversized_df = find_oversized_lists(postings_df, block_rows)
    while depth < min_shared_bytes and not oversized_df.isEmpty():
        flagged_df = lookup_join(
            postings_df, oversized_df, ["key"], "left", row_key="node"
        )
        postings_df = _refine_postings(
            flagged_df, "blocks is not null", depth + max_distance
        )
        oversized_df = find_oversized_lists(postings_df, block_rows)
        depth += 1

    def build_matcher(batch: pa.RecordBatch):
        fingerprints = batch["node"].to_numpy().view(np.uint64)

        def matches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            diff_bits = fingerprints[left] ^ fingerprints[right]
            shared_bytes = np.bitwise_count(
                (diff_bits.view(np.uint8) == 0).view(np.uint64)
            )
            is_match = shared_bytes >= min_shared_bytes
            is_match[is_match] = np.bitwise_count(diff_bits[is_match]) <= max_distance
            return is_match

        return matches

    return build_match_edges(
        postings_df.select("key", "node"), oversized_df, build_matcher
    )


def _refine_postings(
    postings_df: DataFrame, condition: str, last_position: int
) -> DataFrame:
    """Explode each posting that meets ``condition`` into one per later byte position, up to ``last_position``."""
    positions_sql = (
        f"if({condition}, sequence(position + 1, {last_position}), array(position))"
    )
    return (
        postings_df.selectExpr("node", "mask", f"explode({positions_sql}) as next")
        .selectExpr(
            "node", "mask | shiftleft(255L, 8 * next) as mask", "next as position"
        )
        .withColumn("key", F.expr("xxhash64(mask, node & mask)"))
    )
