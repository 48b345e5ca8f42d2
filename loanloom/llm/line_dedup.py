"""Remove exact and near-duplicate lines across a corpus using a partition-based edit similarity join.

Similar lines share a key: a segment of one matches a probe of the other (see ``segments``). A Bloom filter over all
segments drops most probes before they are shuffled. Lines are partitioned by length for probing, so each task loads
only a small part of the filter.

Keys are then shuffled without the line text, which is joined back only for lines that share a key. Candidate pairs are
verified with banded bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.batches import (
    Batches,
    chunks,
    lengths_to_offsets,
    concat_ranges,
    get_bytes_and_offsets,
    iter_with_memory_release,
    find_runs,
    splitmix64,
)
from loanloom.llm.components import connected_components, merge_labels
from loanloom.llm.documents import (
    NON_WHITESPACE_PATTERN,
    TEXT,
    document_key,
    with_document_key,
    unpack_row,
)
from loanloom.llm.edit_bounds import BigramCounts, edit_distance_lower_bounds
from loanloom.llm.edit_distance import pairs_within_edits
from loanloom.llm.key_filter import FILTER_CAPACITY, KeyFilter
from loanloom.llm.parcels import (
    PACKED_RECORDS_SCHEMA,
    shuffle_packed_records,
    opened,
    pack_records,
    coalesce_arrays,
)
from loanloom.llm.posting_lists import (
    BLOCK_ROWS,
    build_match_edges,
    find_oversized_lists,
)
from loanloom.llm.segments import EditLimit, Segmenter, fast_divmod
from loanloom.operators.joins import lookup_join
from loanloom.workspace import default_settings, materialize

# Probing is vectorized over text chunks of this size, which fit in a CPU core's cache.
_CHUNK_BYTES = 2**18
# A large corpus is matched in multiple passes. Each pass reads one range of line lengths and has a smaller shuffle.
_MAX_PARTS = 4
# Within a pass, keys are grouped into buckets. The bucket count scales with corpus size.
_MIN_BUCKETS, _BUCKET_SEGMENTS = 128, 2**18
# Entries and line hashes (*tags*) are truncated to their low bytes for the shuffle. Collisions only add candidates.
_ENTRY_BYTES, _TAG_BYTES = 5, 6
_RECORD_DTYPE = np.dtype((np.uint8, _ENTRY_BYTES + _TAG_BYTES))
# Hot key threshold: a chunk sends at most this many entries per key to its bucket. The rest bypass it to avoid skew.
_CROWD = 64
# Each row holds either packed (tag, leader) pairs, or a hot key with a subset of its line tags and their minimum.
_SHARED_KEYS_SCHEMA = (
    f"{PACKED_RECORDS_SCHEMA}, key bigint, lowest bigint, indexed boolean"
)
# Exceeds the number of length classes. Spark coalesces small partitions and splits large ones.
_LENGTH_PARTITIONS = 256
# Every step is materialized, so its shuffle files can be deleted as soon as it finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Two differently seeded hashes identify a line. At 128 bits, the collision risk is negligible for any corpus.
_LINE_HASHES = ("xxhash64(line) as line_hash", "xxhash64(1, line) as check_hash")


def deduplicate_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_chars: int = 30,
    block_rows: int = BLOCK_ROWS,
    edit_percent: int = 5,
) -> DataFrame:
    """Keep only the first line of each cluster of similar lines in ``docs``, ordered by ``doc_id`` and line number.

    Lines are split on ``\\n``. Two lines match if they are equal, or if both have at least ``min_chars`` code points
    and are within the edit limit; in shorter lines, an edit changes the meaning. The limit is ``edit_percent`` of the
    shorter line's length, rounded down, and at least ``max_edits``. Clusters are the connected components of matches.

    ``text`` is replaced, and ``removed_lines`` lists each removed ``line_no`` (zero-based) with the ``kept_doc_id`` and
    ``kept_line_no`` of its cluster. Blank lines and null text are preserved, and a document that loses every line is
    kept with empty text. Duplicate rows count as one document and get the same result. Other columns pass through.
    """
    limit = EditLimit(max_edits, edit_percent, min_chars)
    # Splitting costs more than reading, so materialize it once. Sorting lets scans that filter on length skip pages.
    lines = materialize(
        docs.select(document_key(), "text")
        .selectExpr("document", f"posexplode(split({TEXT}, '\\n')) as (line_no, line)")
        .filter(
            F.expr("ascii(line) > 32") | F.col("line").rlike(NON_WHITESPACE_PATTERN)
        )
        .selectExpr("*", *_LINE_HASHES, "length(line) as chars")
        .sortWithinPartitions("chars")
    )
    long_lines = lines.filter(f"chars >= {min_chars}").selectExpr(
        f"line_hash & {256**_TAG_BYTES - 1} as tag", "line", "chars"
    )
    length_counts = long_lines.groupBy("chars").count().toArrow()
    n_segments = Segmenter(limit).segments_by_band(
        *(column.to_numpy() for column in length_counts.columns)
    )
    with default_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        removals = _find_lines_to_remove(
            lines.drop("line", "chars"),
            _cluster_similar_lines(long_lines, limit, n_segments, block_rows),
        )

    kept_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), removed.line_no), i -> lines[i])"
    text_expr = f"transform(array(split(row.text, '\\n')), lines -> array_join({kept_lines_expr}, '\\n'))[0]"
    deduplicated = lookup_join(
        with_document_key(docs), removals, ["document"], "left"
    ).selectExpr(
        "row",
        f"if(removed is null, row.text, {text_expr}) as text",
        "coalesce(removed, array()) as removed_lines",
    )
    return unpack_row(deduplicated, ["text", "removed_lines"])


def _find_lines_to_remove(line_hashes: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the ``removed`` lines for each ``document``: every line except the first in its cluster."""
    occurrences = lookup_join(
        line_hashes, clusters, ["line_hash", "check_hash"], "left"
    ).selectExpr(
        "document",
        "line_no",
        "nvl(component, line_hash) as name",
        "nvl2(component, 0, check_hash) as check",
    )
    # Finding the first occurrence needs a sort. Most lines are singletons, which a count filters out far more cheaply.
    duplicate_keys = materialize(
        occurrences.groupBy("name").count().filter("count > 1").select("name")
    )
    occurrences = lookup_join(occurrences, duplicate_keys, ["name"], "left_semi")
    occurrences = materialize(
        occurrences.selectExpr("struct(document, line_no) as place", "name", "check")
    )
    first_occurrences = materialize(
        occurrences.groupBy("name", "check").agg(F.min("place").alias("kept"))
    )
    removal_expr = "struct(place.line_no, kept.document.doc_id as kept_doc_id, kept.line_no as kept_line_no)"
    return materialize(
        lookup_join(occurrences, first_occurrences, ["name", "check"])
        .filter("place != kept")
        .groupBy(F.col("place.document").alias("document"))
        .agg(F.expr(f"sort_array(collect_set({removal_expr})) as removed"))
    )


def _cluster_similar_lines(
    lines: DataFrame, limit: EditLimit, n_segments: np.ndarray, block_rows: int
) -> DataFrame:
    """Return both hashes and the ``component`` of each line that is within the edit ``limit`` of a different line."""
    keys_by_tag = _merge_posting_lists(
        _find_shared_keys(lines, Segmenter(limit), n_segments), int(n_segments.sum())
    )
    # Grouping by tag alone leaves the distinct texts already partitioned by the join key.
    texts = lookup_join(
        lines.drop("chars"), keys_by_tag.select("tag"), ["tag"], "left_semi"
    )
    texts = (
        texts.groupBy("tag")
        .agg(F.collect_set("line").alias("lines"))
        .join(keys_by_tag, "tag")
    )
    candidates = materialize(
        texts.selectExpr("keys", "explode(lines) as line").selectExpr(
            "*", *_LINE_HASHES, "monotonically_increasing_id() as node"
        )
    )
    postings = candidates.selectExpr(
        "explode(keys) as key", "array_min(keys) as home", "node", "line"
    )
    postings = postings.withColumn("at_home", F.expr("key = home"))
    edges = build_match_edges(
        postings,
        find_oversized_lists(postings, block_rows),
        lambda rows: _EditDistanceVerifier(rows, limit),
    )
    clustered = candidates.join(connected_components(edges), "node")
    return materialize(clustered.select("line_hash", "check_hash", "component"))


def _find_shared_keys(
    lines: DataFrame, segmenter: Segmenter, n_segments: np.ndarray
) -> DataFrame:
    """Find lines that may share a key and return them as ``_SHARED_KEYS_SCHEMA`` rows."""

    def extract_segment_keys(batches: Batches) -> Iterator[np.ndarray]:
        for keys in coalesce_arrays(
            segmenter.segment_keys(chunk["line"]) for chunk in chunks(batches, "line")
        ):
            keys.sort()
            yield keys[find_runs(keys)[0]]

    bloom_filter = KeyFilter(lines.select("line"), extract_segment_keys, n_segments)
    total_segments = int(n_segments.sum())
    n_passes = min(_MAX_PARTS * total_segments // FILTER_CAPACITY + 1, _MAX_PARTS)
    band_ranges = (
        range(start, start + size)
        for start, size in zip(
            *find_runs(n_segments.cumsum() * n_passes // (total_segments + 1))
        )
    )
    shared_keys = (
        _find_shared_keys_in_bands(bands, lines, segmenter, bloom_filter, n_segments)
        for bands in band_ranges
    )
    return reduce(DataFrame.union, shared_keys)


def _find_shared_keys_in_bands(
    bands: range,
    lines: DataFrame,
    segmenter: Segmenter,
    bloom_filter: KeyFilter,
    n_segments: np.ndarray,
) -> DataFrame:
    """Find the shared keys within a range of consecutive length ``bands``."""
    total_segments = int(n_segments[bands].sum())
    n_buckets = _get_bucket_count(total_segments)
    n_tag_buckets = _get_bucket_count(int(n_segments.sum()))

    def generate_postings(batches: Batches) -> Iterator[np.ndarray]:
        may_be_indexed = bloom_filter.reader()
        for tags, texts in _iter_distinct_lines(batches):
            line_indexes, entries = segmenter.entries(texts, may_be_indexed, bands)
            yield np.column_stack(
                [
                    fast_divmod(entries, n_buckets << 8 * _ENTRY_BYTES)[1],
                    tags.take(line_indexes),
                ]
            )

    def pack_postings(batches: Batches) -> Iterator[pa.RecordBatch]:
        for postings in coalesce_arrays(generate_postings(batches)):
            yield from _resolve_hot_keys_locally(postings)

    lines_by_length = (
        lines.filter(F.col("chars").between(*segmenter.lengths_in(bands)))
        .withColumn("length_class", F.expr("int(8 * ln(chars))"))
        .hint("rebalance", _LENGTH_PARTITIONS, "length_class")
        .sortWithinPartitions(
            F.expr("shiftleft(bigint(chars), 32) | shiftright(tag, 16)")
        )
    )
    postings = lines_by_length.select("tag", "line").mapInArrow(
        pack_postings, PACKED_RECORDS_SCHEMA
    )
    shuffled = shuffle_packed_records(
        postings, total_segments, "if(bucket < 0, xxhash64(records), bucket)"
    )
    return materialize(
        shuffled.mapInArrow(
            lambda batches: _filter_shared_entries(batches, n_tag_buckets),
            _SHARED_KEYS_SCHEMA,
        )
    )


def _merge_posting_lists(shared_keys: DataFrame, total_segments: int) -> DataFrame:
    """Return the ``keys`` for each ``tag``, replacing every key with its *leader*, the minimum tag in its posting list.

    Lines that shared a key still do, but the dozens of keys shared by near-duplicates collapse into a few.
    Only hot keys still need their leaders computed. ``total_segments`` is the segment count of the whole corpus.
    """
    hot_postings = shared_keys.filter("key is not null")
    leaders = materialize(
        hot_postings.groupBy("key")
        .agg(F.min("lowest").alias("leader"), F.bool_or("indexed").alias("has_pairs"))
        .filter("has_pairs")
        .drop("has_pairs")
    )

    def iter_leader_pairs(batches: Batches) -> Iterator[np.ndarray]:
        for chunk in chunks(batches, "records"):
            tags, offsets = get_bytes_and_offsets(chunk["records"])
            yield np.column_stack(
                [
                    tags.view(np.int64),
                    np.repeat(chunk["leader"].to_numpy(), np.diff(offsets) // 8),
                ]
            )

    def pack_pairs(batches: Batches) -> Iterator[pa.RecordBatch]:
        for pairs in coalesce_arrays(iter_leader_pairs(batches)):
            yield _bucket_by_tag(pairs, _get_bucket_count(total_segments))

    def group_by_tag(batches: Batches) -> Iterator[pa.RecordBatch]:
        for _, pairs in opened(batches, np.dtype((np.int64, 2))):
            pairs = _deduplicate_leader_pairs(pairs)[1]
            tags, keys = pairs.take(np.argsort(pairs[:, 0]), 0).T
            starts, sizes = find_runs(tags)
            key_lists = pa.ListArray.from_arrays(
                lengths_to_offsets(sizes).astype(np.int32), keys
            )
            yield pa.record_batch([tags[starts], key_lists], ["tag", "keys"])

    with_leaders = lookup_join(hot_postings, leaders, ["key"]).select(
        "leader", "records"
    )
    packed = (
        shared_keys.filter("key is null")
        .select("bucket", "records")
        .union(with_leaders.mapInArrow(pack_pairs, PACKED_RECORDS_SCHEMA))
    )
    return materialize(
        shuffle_packed_records(packed, total_segments).mapInArrow(
            group_by_tag, "tag bigint, keys array<bigint>"
        )
    )


def _get_bucket_count(n_segments: int) -> int:
    return max(_MIN_BUCKETS, n_segments // _BUCKET_SEGMENTS)


def _iter_distinct_lines(batches: Batches) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield the tags and texts of sorted lines in chunks, skipping consecutive duplicates."""
    for batch in batches:
        lines = batch["line"]
        is_distinct = np.ones(len(batch), bool)
        is_distinct[1:] = pc.not_equal(lines[1:], lines[:-1])
        for chunk in chunks(
            [batch.append_column("differs", pa.array(is_distinct))],
            "line",
            _CHUNK_BYTES,
        ):
            if len(distinct := chunk.filter(chunk["differs"])):
                yield distinct["tag"].to_numpy(), distinct["line"]


def _resolve_hot_keys_locally(postings: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Pack (entry, tag) postings for the shuffle, routing at most ``_CROWD`` per key to its bucket, segments first.

    A hot key's overflow entries are treated as shared and can go to any partition, so even a key found in a third of
    all lines does not send them to a single task. Overflow entries are marked by a bitwise-inverted bucket ID.
    """
    postings = postings.take(np.argsort(postings[:, 0]), 0)
    postings = postings.take(find_runs(*postings.T)[0], 0)
    keys = postings[:, 0] >> 1
    is_overflow = np.zeros(len(postings), bool)
    is_overflow[_CROWD:] = keys[_CROWD:] == keys[:-_CROWD]
    for subset, xor_mask in (
        (postings.compress(~is_overflow, 0), 0),
        (postings.compress(is_overflow, 0), -1),
    ):
        raw_bytes = subset.astype("<i8", copy=False).view(np.uint8)
        records = np.hstack(
            [raw_bytes[:, :_ENTRY_BYTES], raw_bytes[:, 8 : 8 + _TAG_BYTES]]
        )
        yield pack_records(subset[:, 0] >> 8 * _ENTRY_BYTES ^ xor_mask, records)


def _filter_shared_entries(
    batches: Batches, n_tag_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Filter shuffled entries to hot key overflow and keys that have a segment and at least two distinct lines.

    All lines for a non-hot key are in the same partition, so its leader can be computed locally. The dozens of keys
    that a line shares with a near-duplicate then all produce the same (tag, leader) pair.
    """
    hot_key_batches = []

    def iter_leader_pairs() -> Iterator[np.ndarray]:
        for bucket, records in opened(iter_with_memory_release(batches), _RECORD_DTYPE):
            raw_bytes = np.zeros((2, len(records), 8), np.uint8)
            raw_bytes[0, :, :_ENTRY_BYTES], raw_bytes[1, :, :_TAG_BYTES] = np.hsplit(
                records, [_ENTRY_BYTES]
            )
            entries, tags = raw_bytes.view("<i8")[:, :, 0]
            order = np.argsort(entries)
            entries = entries.take(order) | max(bucket, ~bucket) << 8 * _ENTRY_BYTES
            tags = tags.take(order)
            starts, sizes, has_multiple_lines = _summarize_posting_lists(entries, tags)
            if bucket >= 0:
                is_shared = has_multiple_lines & (entries.take(starts) & 1 == 0)
                starts = starts[is_shared]
                sizes = sizes[is_shared]
            entries = entries.take(starts)
            tags = tags.take(concat_ranges(starts, sizes))
            min_tags = np.minimum.reduceat(tags, lengths_to_offsets(sizes)[:-1])
            is_hot_key = (sizes >= _CROWD) | (bucket < 0)
            is_hot_entry = np.repeat(is_hot_key, sizes)
            if is_hot_key.any():
                keys, packed_tags = pack_records(
                    np.repeat(entries >> 1, sizes)[is_hot_entry], tags[is_hot_entry]
                ).columns
                is_indexed = entries[is_hot_key] & 1 == 0
                hot_key_batches.append(
                    [
                        pa.nulls(len(keys), pa.int64()),
                        packed_tags,
                        keys,
                        min_tags[is_hot_key],
                        is_indexed,
                    ]
                )
            yield np.column_stack([tags, np.repeat(min_tags, sizes)]).compress(
                ~is_hot_entry, 0
            )

    column_names = ["bucket", "records", "key", "lowest", "indexed"]
    for pairs in coalesce_arrays(iter_leader_pairs()):
        packed = _bucket_by_tag(pairs, n_tag_buckets)
        null_columns = (
            pa.nulls(len(packed), dtype)
            for dtype in (pa.int64(), pa.int64(), pa.bool_())
        )
        yield pa.record_batch([*packed.columns, *null_columns], column_names)
    yield from (pa.record_batch(columns, column_names) for columns in hot_key_batches)


def _bucket_by_tag(pairs: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Deduplicate (tag, leader) pairs and pack them into buckets by tag hash."""
    hashes, pairs = _deduplicate_leader_pairs(pairs)
    return pack_records((hashes >> 32).view(np.int64) * n_buckets >> 32, pairs)


def _deduplicate_leader_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate (tag, leader) pairs and return their hashes and the pairs, both in ascending hash order.

    The upper 32 bits of each hash depend only on the tag. A hash collision may leave a duplicate, which is harmless.
    """
    tags, leaders = pairs.view(np.uint64).T
    hashes = splitmix64(tags) ^ splitmix64(leaders) >> 32
    order = np.argsort(hashes)
    order = order.take(find_runs(tags.take(order), leaders.take(order))[0])
    return hashes.take(order), pairs.take(order, 0)


def _summarize_posting_lists(
    entries: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each key's start offset in the sorted entries, its entry count, and whether it spans multiple lines."""
    starts, sizes = find_runs(entries >> 1)
    tag_changes = np.cumsum(tags != np.roll(tags, 1))
    return starts, sizes, tag_changes[starts] != tag_changes[starts + sizes - 1]


class _EditDistanceVerifier:
    """Checks whether pairs of postings are within the edit limit, skipping pairs already connected by earlier matches.

    Lines with the same minimum key (the ``home`` column) are compared only under that key.
    """

    def __init__(self, rows: pa.RecordBatch, limit: EditLimit):
        _, unique_indexes, self._line_of = np.unique(
            rows["node"].to_numpy(), return_index=True, return_inverse=True
        )
        lines = rows["line"].take(unique_indexes)
        self._lines = _decode_lines(lines)
        self._bigrams = BigramCounts(lines)
        self._limits = limit.at(self._bigrams.lengths)
        self._labels = np.arange(len(unique_indexes))
        self._met_in = np.where(rows["at_home"], ~np.arange(len(rows)), rows["home"])

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        matches = self._met_in[left] != self._met_in[right]
        matches[matches] = self._within_limit(
            self._line_of[left[matches]], self._line_of[right[matches]]
        )
        return matches

    def _within_limit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        limits = np.minimum(self._limits[left], self._limits[right])
        pending = self._bigrams.close_pairs(left, right, limits)

        # Verify each cluster's most likely pairs first, since their matches make most other comparisons unnecessary.
        matches = np.zeros(len(left), bool)
        pairs_per_cluster = 1
        while len(
            pending := pending[
                self._labels[left[pending]] != self._labels[right[pending]]
            ]
        ):
            cluster_ids = self._labels[right[pending]]
            order = np.argsort(cluster_ids, kind="stable")
            selected = order[
                np.arange(len(order)) - np.repeat(*find_runs(cluster_ids[order]))
                < pairs_per_cluster
            ]
            batch = pending[selected]
            pending = np.delete(pending, selected)
            pairs_per_cluster = 4 * pairs_per_cluster
            batch = batch[
                edit_distance_lower_bounds(
                    self._texts(left[batch]), self._texts(right[batch]), limits[batch]
                )
                <= limits[batch]
            ]
            verified = batch[
                pairs_within_edits(
                    zip(self._texts(left[batch]), self._texts(right[batch])),
                    limits[batch].tolist(),
                )
            ]
            matches[verified] = True
            self._labels = merge_labels(self._labels, left[verified], right[verified])
        return matches

    def _texts(self, line_indexes: np.ndarray) -> list[str]:
        return [self._lines[index] for index in line_indexes.tolist()]


def _decode_lines(lines: pa.Array) -> list[str]:
    """Decode lines to Python strings. They are valid UTF-8 because splitting the text replaces malformed bytes."""
    return lines.to_numpy(zero_copy_only=False).tolist()
