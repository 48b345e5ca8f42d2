"""Join keys for a partition-based edit distance join whose threshold grows with line length.

A line with an edit threshold of ``k`` is split into at least ``k + 1`` segments, so any similar line contains one of
them unchanged, near its original position. Each line *indexes* its segments, and *probes* with the substrings that
could be a segment of a line of equal or slightly shorter length (Pass-Join: Li, Deng, Wang and Feng, 2011).

Probing every length and segment separately would take about ``k ** 3`` keys. Instead, all lengths in a *band* use the
same segmentation, and in long lines a *group* of adjacent segments shares a hash salt. No matching pair is missed, and
the number of keys is linear in the line length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from loanloom.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    get_bytes_and_offsets,
    splitmix64,
)
from loanloom.llm.key_filter import REGION_SHIFT

# Substrings are hashed one machine word at a time; each word holds this many symbols.
_WORD_BYTES = 8
_PROBES_PER_BATCH = 2**15

Lines = pa.Array | Sequence[str]


@dataclass(frozen=True)
class EditLimit:
    """Edit distance threshold for lines of at least ``min_chars`` characters.

    The threshold is the greater of ``max_edits`` and ``edit_percent`` percent of the shorter line's length.
    """

    max_edits: int
    edit_percent: int
    min_chars: int

    def __post_init__(self):
        if not 0 <= self.max_edits < self.min_chars:
            raise ValueError(
                "min_chars must exceed max_edits, or a segment would be empty."
            )
        if not 0 <= self.edit_percent <= 50:
            raise ValueError("edit_percent must lie between 0 and 50.")

    def at(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance for each pair, given the length of its shorter line."""
        return np.maximum(self.max_edits, lengths * self.edit_percent // 100).astype(
            np.int64
        )


class Segmenter:
    """Generates hashed join keys for lines with at least ``min_chars`` code points.

    A key's high bits hold its band index, so each band maps to its own region of a ``KeyFilter``. Each group maps to a
    contiguous range of that region, so the probes for one position access few enough words to fit in the CPU cache.
    """

    def __init__(self, limit: EditLimit):
        self.min_chars = limit.min_chars
        bounds = [limit.min_chars]
        while bounds[-1] < 2**31:
            bounds.append(bounds[-1] + bounds[-1] // 16 + 1)
        self._shortest = np.array(bounds[:-1])
        self._longest = np.array(bounds[1:]) - 1
        self._edits = limit.at(self._longest)
        self._width = self._shortest // (self._edits + 1)
        self._group_size = np.maximum(1, self._edits // self._width)
        self._n_groups = self._edits // self._group_size + 1

    def segments_by_band(self, lengths: np.ndarray, n_lines: np.ndarray) -> np.ndarray:
        """Count the segment keys per band, given the line count ``n_lines`` for each of the ``lengths``."""
        lines_per_band = np.bincount(
            np.searchsorted(self._longest, lengths), n_lines, len(self._edits)
        )
        return lines_per_band.astype(np.int64) * (self._edits + 1)

    def lengths_in(self, bands: range) -> tuple[int, int]:
        """Return the minimum and maximum length of a line that has entries in ``bands``."""
        return int(self._shortest[bands[0]]), int(
            self._longest[bands[-1]] + self._edits[bands[-1]]
        )

    def segment_keys(self, lines: Lines) -> np.ndarray:
        """Return the index keys for the segments of ``lines``."""
        symbols, offsets = encode_symbols(lines)
        words = _sliding_word_view(np.pad(symbols, (0, _WORD_BYTES)))
        eligible = np.diff(offsets) >= self.min_chars
        line_starts = offsets[:-1][eligible]
        bands = np.searchsorted(self._longest, np.diff(offsets)[eligible])
        key_arrays = [np.empty(0, np.uint64)]
        for band in np.unique(bands):
            segments = np.arange(self._edits[band] + 1)
            width = self._width[band]
            starts = segments[:, None] * width + line_starts[bands == band]
            key_arrays.append(
                self._keys(band, words, starts, segments // self._group_size[band])
            )
        return np.concatenate(key_arrays)

    def entries(
        self,
        lines: Lines,
        might_contain: Callable[[np.ndarray], np.ndarray],
        band_range: range | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(line_indices, entries)``. An entry is a key followed by a flag bit: 0 for segments, 1 for probes.

        The ``might_contain`` membership test is called band by band, for all bands or only those in ``band_range``.
        """
        symbols, offsets = encode_symbols(lines)
        lengths = np.diff(offsets)
        symbols = np.pad(symbols, (0, lengths.max(initial=0) + _WORD_BYTES))
        eligible = np.flatnonzero(lengths >= self.min_chars)
        band_bounds = (
            np.searchsorted(end, lengths[eligible])
            for end in (self._longest + self._edits, self._longest)
        )
        range_indices, bands = _expand_ranges(*band_bounds)
        results = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        for band in np.intersect1d(bands, band_range or bands):
            line_indices = eligible[range_indices[bands == band]]
            matrix = sliding_window_view(
                symbols, lengths[line_indices].max() + _WORD_BYTES
            )[offsets[line_indices]]
            hit_batches = self._probe(
                band, _sliding_word_view(matrix), lengths[line_indices], might_contain
            )
            results += (
                (line_indices.take(local_indices), entries)
                for local_indices, entries in hit_batches
            )
        return tuple(map(np.concatenate, zip(*results)))

    def _probe(
        self, band: int, words: np.ndarray, lengths: np.ndarray, might_contain: Callable
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield line indices and entries for one band, vectorized across lines (one column of ``words`` each)."""
        edits = self._edits[band]
        width = self._width[band]
        group_size = self._group_size[band]
        min_length = self._shortest[band]
        max_length = self._longest[band]
        first = np.arange(0, edits + 1, group_size)
        last = np.minimum(first + group_size - 1, edits)

        # If any segment is unchanged, some unchanged segment has no more edits than segments on each side of it.
        min_delta = max(lengths.min() - max_length, 0)
        max_delta = lengths.max() - min_length
        min_starts = first * width + np.maximum(-first, min_delta - (edits - first))
        max_starts = np.minimum(
            last * width + np.minimum(last, max_delta + (edits - last)),
            lengths.max() - width,
        )
        groups, starts = _expand_ranges(
            min_starts, np.maximum(max_starts, min_starts - 1)
        )
        is_shifted = (
            (starts % width != 0)
            | (starts // (width * group_size) != groups)
            | (starts > edits * width)
        )

        batch_size = max(1, _PROBES_PER_BATCH // len(lengths))
        for offset in range(0, len(starts), batch_size):
            keys = self._keys(
                band,
                words,
                starts[offset : offset + batch_size],
                groups[offset : offset + batch_size],
            )
            hits = np.flatnonzero(might_contain(keys))
            start_indices, line_indices = fast_divmod(
                hits + offset * len(lengths), len(lengths)
            )
            hit_lengths = lengths.take(line_indices)
            entries = keys.take(hits).view(np.int64) << 1 | (
                is_shifted.take(start_indices) | (hit_lengths > max_length)
            )
            in_bounds = starts.take(start_indices) + width <= hit_lengths
            yield line_indices[in_bounds], entries[in_bounds]

    def _keys(
        self, band: int, words: np.ndarray, starts: np.ndarray, groups: np.ndarray
    ) -> np.ndarray:
        """Hash substrings of the band's segment width into keys. ``groups`` has one value per row of ``starts``."""
        word_offsets, multipliers = _hash_terms(int(self._width[band]))
        salts, base_keys = _band_groups(int(band), int(self._n_groups[band]))
        terms = words[np.add.outer(word_offsets, starts)]
        terms *= multipliers[:, None, None]
        keys = terms.sum(axis=0)
        keys ^= keys >> 32
        keys ^= salts.take(groups, 0)
        keys //= len(salts) << 64 - REGION_SHIFT
        keys += base_keys.take(groups, 0)
        return keys.ravel()


def fast_divmod(values: np.ndarray, divisor: int) -> tuple[np.ndarray, np.ndarray]:
    """Return quotients and remainders. NumPy has a fast path for floor division but not for modulo."""
    quotients = values // divisor
    return quotients, values - quotients * divisor


def encode_symbols(lines: Lines) -> tuple[np.ndarray, np.ndarray]:
    """Encode each code point as its last UTF-8 byte, and return the concatenated symbols and the line offsets.

    Non-ASCII code points can collide, so edit distances may be underestimated but are never overestimated.
    """
    lines = pa.array(lines, pa.large_string())
    utf8_bytes, _ = get_bytes_and_offsets(lines)
    bitmap = np.packbits(np.roll(utf8_bytes & 0xC0 != 0x80, -1), bitorder="little")
    is_last_byte = pa.Array.from_buffers(
        pa.bool_(), len(utf8_bytes), [None, pa.py_buffer(bitmap)]
    )
    return pa.array(utf8_bytes).filter(is_last_byte).to_numpy(), lengths_to_offsets(
        pc.utf8_length(lines).to_numpy()
    )


def to_code_points(lines: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all lines and the line offsets."""
    code_points = np.frombuffer(
        "".join(lines).encode("utf-32-le", "surrogatepass"), "<u4"
    )
    return code_points, lengths_to_offsets(list(map(len, lines)))


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand inclusive ranges into parallel arrays of range indices and values."""
    counts = ends - starts + 1
    return np.repeat(np.arange(len(counts)), counts), concat_ranges(starts, counts)


def _sliding_word_view(symbols: np.ndarray) -> np.ndarray:
    """Return a strided view of the machine word starting at each position. 2-D input is transposed."""
    shape = (symbols.shape[-1] - _WORD_BYTES + 1, *symbols.shape[:-1])
    return np.ndarray(shape, "<u8", symbols, strides=symbols.strides[::-1])


@lru_cache(8)
def _band_groups(band: int, n_groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Return two column vectors: the hash salt of each group in a band, and the start of its key range."""
    groups = np.arange(n_groups, dtype=np.uint64)[:, None]
    return splitmix64(band << 32 | groups), band << REGION_SHIFT | groups * (
        2**REGION_SHIFT // n_groups
    )


@lru_cache(8)
def _hash_terms(width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a substring's word offsets and hash multipliers. The last multiplier shifts out bytes past its end."""
    word_offsets = np.arange(0, width, _WORD_BYTES)
    multipliers = splitmix64(word_offsets.astype(np.uint64) + 1) | 1
    multipliers[-1:] <<= 8 * (-width % _WORD_BYTES)
    return word_offsets, multipliers
