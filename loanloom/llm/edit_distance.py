"""Check whether two strings are within an edit distance limit, using a banded bit-parallel scan."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_BITS_PER_BATCH = 2**13
_CODE_POINTS_PER_BATCH = 2**20
_COLUMNS_PER_BATCH = 64
# Sentinel values outside the Unicode code point range.
_ABOVE, _PADDING = 2**31, 2**31 + 1


def within_edits(first: str, second: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance, in code points, is at most ``max_edits``."""
    return bool(pairs_within_edits([(first, second)], [max_edits])[0])


def pairs_within_edits(
    pairs: Iterable[tuple[str, str]], limits: Sequence[int]
) -> np.ndarray:
    """Evaluate ``within_edits`` for each pair and its limit, batching pairs of similar size."""
    within_limit = np.zeros(len(limits), bool)
    pairs_by_width = defaultdict(list)
    for index, ((first, second), limit) in enumerate(zip(pairs, limits)):
        if abs(len(first) - len(second)) > limit:
            continue
        for _ in ("common beginning", "common end"):
            prefix_length = _common_prefix_length(first, second)
            first = first[prefix_length:][::-1]
            second = second[prefix_length:][::-1]
        shorter, longer = sorted((first, second), key=len)
        if len(longer) <= limit:
            within_limit[index] = True
        else:
            # Using only two lane widths per power of two wastes some bits, but lets far more pairs share a scan.
            step = max(16, 2 ** (limit + 1).bit_length() // 4)
            pairs_by_width[max(32, (limit + 1 + step) // step * step)].append(
                (index, shorter, longer, limit)
            )
    for lane_width, pending in pairs_by_width.items():
        pending.sort(key=lambda pair: len(pair[1]))
        batch_size = max(
            1,
            min(
                _BITS_PER_BATCH // lane_width,
                _CODE_POINTS_PER_BATCH // len(pending[-1][1]),
            ),
        )
        for start in range(0, len(pending), batch_size):
            indices, short_strings, long_strings, batch_limits = zip(
                *pending[start : start + batch_size]
            )
            within_limit[list(indices)] = _banded_myers_scan(
                short_strings, long_strings, np.array(batch_limits), lane_width
            )
    return within_limit


def _banded_myers_scan(
    short_strings: Sequence[str],
    long_strings: Sequence[str],
    limits: np.ndarray,
    lane_width: int,
) -> np.ndarray:
    """Run Myers' bit-vector algorithm on Hyyrö's diagonal band, using ``lane_width`` bits of one big integer per pair.

    An alignment within the limit stays in a band of ``limit + 1`` diagonals, and each lane's top bit stops carries.
    Only the diagonal ending in the last cell is scored. Its score never decreases, so the scan can exit early. Strings
    are right-padded with the same sentinel, which does not change their distance.
    """
    short_lengths, long_lengths = (
        np.array(list(map(len, strings))) for strings in (short_strings, long_strings)
    )
    length_diffs = long_lengths - short_lengths
    n_columns = short_lengths.max()
    band_offsets = (limits - length_diffs) // 2
    columns = _pad_code_points(
        short_strings, np.zeros_like(band_offsets), short_lengths, n_columns
    ).T[:, :, None]
    rows = sliding_window_view(
        _pad_code_points(
            long_strings, band_offsets, long_lengths, n_columns + lane_width - 1
        ),
        lane_width,
        axis=1,
    ).swapaxes(0, 1)

    # Bit b of a column maps to row (column + b - band offset). Vertical deltas start at -1 above the matrix, else +1.
    bits = np.broadcast_to(np.arange(lane_width), (len(limits), lane_width))
    masks = [
        bits < lane_width - 1,
        bits == lane_width - 1,
        bits < band_offsets[:, None],
        bits == (band_offsets + length_diffs)[:, None],
    ]
    band_mask, carry_mask, vert_neg, score_mask = _bits_to_integers(np.stack(masks))
    vert_pos = band_mask ^ vert_neg
    zero_cost_steps = 0
    for start in range(0, n_columns, _COLUMNS_PER_BATCH):
        stop = min(start + _COLUMNS_PER_BATCH, n_columns)
        for matches in _bits_to_integers(
            np.equal(rows[start:stop], columns[start:stop], order="C")
        ):
            diag_zero = (
                (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
            ) & band_mask
            zero_cost_steps += ((diag_zero & score_mask) + band_mask) & carry_mask
            horiz_pos = vert_neg | (band_mask ^ (diag_zero | vert_pos))
            horiz_neg = diag_zero & vert_pos
            shifted = diag_zero >> 1 & band_mask
            vert_pos = horiz_neg | (band_mask ^ (shifted | horiz_pos))
            vert_neg = shifted & horiz_pos
        totals = (zero_cost_steps >> lane_width - 1).to_bytes(bits.size // 8, "little")
        within_limit = (
            length_diffs
            + stop
            - np.ndarray(len(limits), "<u4", totals, strides=lane_width // 8)
            <= limits
        )
        if not within_limit.any():
            break
    return within_limit


def _pad_code_points(
    strings: Sequence[str], starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Return one row per string, padded to ``width``, with its code points placed at its start offset."""
    past_start = np.arange(width) >= starts[:, None]
    padded = np.where(past_start, np.uint32(_PADDING), np.uint32(_ABOVE))
    code_points = np.frombuffer(
        "".join(strings).encode("utf-32-le", "surrogatepass"), "<u4"
    )
    padded[past_start & (np.arange(width) < (starts + lengths)[:, None])] = code_points
    return padded


def _bits_to_integers(bits: np.ndarray) -> list[int]:
    """Pack each entry along the first axis into an integer, least significant bit first."""
    packed = np.packbits(bits, bitorder="little").reshape(len(bits), -1)
    return [int.from_bytes(row.tobytes(), "little") for row in packed]


def _common_prefix_length(first: str, second: str) -> int:
    """Return the common prefix length, using binary search to compare slices rather than single characters."""
    low, high = 0, min(len(first), len(second))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if first[low:middle] == second[low:middle]
            else (low, middle - 1)
        )
    return low
