"""Edit distance lower bounds, used to prune most line pairs that exceed their limit before an exact scan.

A bigram count filter rejects dissimilar lines. Similar lines need a tighter bound.

One line of each pair is split into *chunks* of 64 code points. Any edit sequence that transforms it into the other line
maps each chunk to a nearby substring, so the sum of each chunk's minimum distance to such a substring is a lower bound.
The chunks are independent, so Myers' search is vectorized over thousands at a time, with one machine word per chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from loanloom.llm.batches import chunks, concat_ranges, find_runs, split_by_weight
from loanloom.llm.segments import to_code_points, encode_symbols

_BIGRAM_BUCKET_BITS = 10
_COUNTED_BYTES, _COUNTS_AT_ONCE = 2**16, 2**8
_CHUNK_LENGTH = 64
_CHUNKS_PER_BATCH = 2**12
# Code points are compared by their low bits only. Collisions can only lower the bound.
_ALPHABET_SIZE = 32
# Search cost grows with the limit. Above this limit the bound is 0, since the exact scan strips common affixes first.
_MAX_SEARCH_WIDTH = 447


class BigramCounts:
    """Per-line bigram counts by hash bucket, modulo 256.

    An edit removes at most two bigrams and adds at most two. An insertion or deletion affects one bigram fewer.
    """

    def __init__(self, lines: pa.Array):
        self.lengths = np.zeros(len(lines), np.int64)
        self._counts = np.zeros((len(lines), 2**_BIGRAM_BUCKET_BITS), np.uint8)
        n_processed = 0
        for batch in chunks(
            [pa.record_batch([lines], ["line"])], "line", _COUNTED_BYTES
        ):
            symbols, offsets = encode_symbols(batch["line"])
            line_indices = np.arange(n_processed, n_processed + len(batch))
            n_processed = n_processed + len(batch)
            self.lengths[line_indices] = np.diff(offsets)
            prev_symbols = np.pad(symbols, (1, 0)).astype(np.uint16)
            prev_symbols[offsets] = 0
            buckets = (prev_symbols[:-1] << 8 | symbols) * np.uint16(
                0x9E37
            ) >> 16 - _BIGRAM_BUCKET_BITS
            flat_indices = (
                np.repeat(line_indices << _BIGRAM_BUCKET_BITS, np.diff(offsets))
                | buckets
            )
            np.add.at(self._counts.ravel(), flat_indices, np.uint8(1))
        self._parities = np.packbits(self._counts & 1, axis=1).view(np.uint64)

    def close_pairs(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the indices of line pairs that may be within their edit limits, most similar first."""
        length_diffs = np.abs(self.lengths[left] - self.lengths[right])
        pairs = np.flatnonzero(length_diffs <= limits)
        thresholds = 4 * limits - length_diffs
        parity_diffs = self._parities.take(left[pairs], 0)
        parity_diffs ^= self._parities.take(right[pairs], 0)
        pairs = pairs[
            np.bitwise_count(parity_diffs).sum(axis=1, dtype=np.int16)
            <= thresholds[pairs]
        ]

        # The parity check is fast but not selective for long or repetitive lines, so compare the counts too.
        bigram_distances = np.zeros(len(pairs), np.int64)
        for start in range(0, len(pairs), _COUNTS_AT_ONCE):
            batch = slice(start, start + _COUNTS_AT_ONCE)
            count_diffs = self._counts.take(left[pairs[batch]], 0) - self._counts.take(
                right[pairs[batch]], 0
            )
            bigram_distances[batch] = np.minimum(count_diffs, -count_diffs).sum(
                axis=1, dtype=np.uint32
            )
        is_candidate = bigram_distances <= thresholds[pairs]
        return pairs[is_candidate][
            np.argsort(bigram_distances[is_candidate], kind="stable")
        ]


def edit_distance_lower_bounds(
    sources: Sequence[str], targets: Sequence[str], limits: np.ndarray
) -> np.ndarray:
    """Return a lower bound on each pair's Levenshtein distance, valid whenever the pair is within its limit."""
    bounds = np.zeros(len(limits), np.int64)
    n_chunks = -(-np.array(list(map(len, sources)), np.int64) // _CHUNK_LENGTH)
    # A batch's largest limit determines its search width, so group pairs with similar limits.
    order = np.argsort(limits, kind="stable")[
        : np.count_nonzero(limits <= _MAX_SEARCH_WIDTH)
    ]
    for group in np.split(
        order, find_runs(np.frexp(_CHUNK_LENGTH + limits[order])[1])[0][1:]
    ):
        for start, stop in split_by_weight(n_chunks[group], _CHUNKS_PER_BATCH):
            batch = group[start:stop]
            texts = (
                [lines[index] for index in batch.tolist()]
                for lines in (sources, targets)
            )
            bounds[batch] = _sum_chunk_bounds(*texts, limits[batch], n_chunks[batch])
    return bounds


def _sum_chunk_bounds(
    sources: list[str], targets: list[str], limits: np.ndarray, n_chunks: np.ndarray
) -> np.ndarray:
    search_width = _CHUNK_LENGTH + int(limits.max())
    (source, source_offsets), (target, target_offsets) = (
        _encode_padded_symbols(lines, search_width) for lines in (sources, targets)
    )
    pair_indices = np.repeat(np.arange(len(limits)), n_chunks)
    chunk_offsets = concat_ranges(np.zeros_like(n_chunks), n_chunks) * _CHUNK_LENGTH

    # Build a match bitmask per chunk and symbol. Positions past the end of the line match every symbol.
    ones = np.full(len(pair_indices), 2**_CHUNK_LENGTH - 1, np.uint64)
    lengths = np.minimum(
        np.diff(source_offsets)[pair_indices] - chunk_offsets, _CHUNK_LENGTH
    ).astype(np.uint64)
    match_masks = np.repeat(ones << lengths - 1 << 1, _ALPHABET_SIZE)
    mask_offsets = np.arange(len(pair_indices)) * _ALPHABET_SIZE
    for bit, symbols in enumerate(
        sliding_window_view(source, _CHUNK_LENGTH)[
            source_offsets[pair_indices] + chunk_offsets
        ].T
    ):
        match_masks[mask_offsets + symbols] |= np.uint64(1 << bit)

    # An alignment within the limit stays in a band of limit + 1 diagonals, starting this many positions back.
    lookback = np.clip(
        (limits + np.diff(source_offsets) - np.diff(target_offsets)) // 2, 0, limits
    )
    starts = (target_offsets[:-1] - lookback)[pair_indices] + chunk_offsets
    vert_pos = ones
    vert_neg = ~ones
    distances = np.full_like(ones, _CHUNK_LENGTH)
    min_distances = distances.copy()
    # Limits are sorted ascending, so finished chunks come first. Updating them further would loosen their bound.
    for column, n_finished in enumerate(
        np.searchsorted(
            _CHUNK_LENGTH + limits[pair_indices], np.arange(search_width), "right"
        ).tolist()
    ):
        matches = match_masks.take(
            mask_offsets + target[column:].take(starts, mode="clip")
        )
        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        distances += (horiz_pos >> _CHUNK_LENGTH - 1) - (horiz_neg >> _CHUNK_LENGTH - 1)
        np.minimum(
            min_distances[n_finished:],
            distances[n_finished:],
            out=min_distances[n_finished:],
        )
        horiz_pos += horiz_pos
        vert_pos = (horiz_neg + horiz_neg) | ~(diag_zero | horiz_pos)
        vert_neg = diag_zero & horiz_pos
    return np.bincount(pair_indices, min_distances, len(limits))


def _encode_padded_symbols(
    lines: list[str], padding: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated symbols of all lines, padded at both ends, and each line's offset in that array."""
    code_points, offsets = to_code_points(lines)
    return (
        np.pad(code_points.astype(np.uint8) & _ALPHABET_SIZE - 1, padding),
        offsets + padding,
    )
