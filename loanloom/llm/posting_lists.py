"""Verify candidate pairs from an inverted index within each partition, without materializing the pairs.

A posting list that is too long for one task is split into blocks, and each pair of blocks forms a *tile* that can be
processed independently. Each task verifies its candidates in NumPy and returns only a spanning forest of the matches,
which has fewer edges than input rows and the same connected components as the full set of matching pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.batches import Batches, concat_ranges, find_runs, split_by_weight
from loanloom.llm.components import merge_labels
from loanloom.operators.joins import lookup_join
from loanloom.workspace import materialize

BLOCK_ROWS = 1_024
_PAIRS_PER_BATCH = 2**16

# Takes a batch of postings and returns a predicate that maps two arrays of row indices to a mask of matching pairs.
Matcher = Callable[[pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]]


def find_oversized_lists(postings: DataFrame, block_rows: int) -> DataFrame:
    """Return the ``key`` and required number of ``blocks`` for each posting list longer than ``block_rows``."""
    sizes = postings.groupBy("key").count().filter(f"count > {block_rows}")
    return materialize(sizes.selectExpr("key", f"ceil(count / {block_rows}) as blocks"))


def build_match_edges(
    postings: DataFrame, oversized: DataFrame, matcher: Matcher
) -> DataFrame:
    """Return edges (``node``, ``other``) that transitively connect all matching nodes that share a ``key``.

    ``postings`` has the 64-bit columns ``key`` and ``node``, plus any columns the matcher reads. ``oversized`` is the
    result of ``find_oversized_lists`` for ``postings``.
    """
    tiled = (
        lookup_join(postings, oversized, ["key"], "left", row_key="node")
        .fillna({"blocks": 1})
        .selectExpr(
            "*",
            "pmod(xxhash64(node), blocks) as own",
            "explode(sequence(0, blocks - 1)) as partner",
        )
        .select(
            F.expr(
                "xxhash64(key, least(own, partner), greatest(own, partner)) as tile"
            ),
            F.expr("tinyint(sign(own - partner)) as side"),
            *(name for name in postings.columns if name != "key"),
        )
    )

    def build_spanning_forest(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_tiles(batches):
            nodes, node_indices = np.unique(
                batch["node"].to_numpy(), return_inverse=True
            )
            labels = np.arange(len(nodes))
            match_pairs = matcher(batch)
            for left, right in _iter_candidate_pairs(batch):
                is_disconnected = (
                    labels[node_indices[left]] != labels[node_indices[right]]
                )
                left = left[is_disconnected]
                right = right[is_disconnected]
                is_match = match_pairs(left, right)
                labels = merge_labels(
                    labels, node_indices[left[is_match]], node_indices[right[is_match]]
                )
            is_non_root = nodes != nodes[labels]
            yield pa.record_batch(
                [nodes[is_non_root], nodes[labels][is_non_root]], ["node", "other"]
            )

    return (
        tiled.repartition("tile")
        .sortWithinPartitions("tile", "side")
        .mapInArrow(build_spanning_forest, "node bigint, other bigint")
    )


def _align_batches_to_tiles(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Realign sorted batches so that no tile crosses a batch boundary."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        tiles = combined["tile"].to_numpy()
        if last_tile_start := np.searchsorted(tiles, tiles[-1]):
            yield combined.slice(0, last_tile_start)
        pending = [combined.slice(last_tile_start)]
    yield from pending


def _iter_candidate_pairs(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row index pairs: all unordered pairs in a single-block tile, or the cross product in a two-block tile."""
    tile = batch["tile"].to_numpy()
    side = batch["side"].to_numpy()
    tile_ends, side_ends = (
        np.repeat(starts + sizes, sizes)
        for starts, sizes in (find_runs(tile), find_runs(tile, side))
    )
    candidate_starts = np.where(side == 0, np.arange(1, len(batch) + 1), side_ends)
    candidate_counts = tile_ends - candidate_starts
    for start, stop in split_by_weight(candidate_counts, _PAIRS_PER_BATCH):
        counts = candidate_counts[start:stop]
        yield np.repeat(np.arange(start, stop), counts), concat_ranges(
            candidate_starts[start:stop], counts
        )
