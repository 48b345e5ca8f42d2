"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

_ROW_OVERHEAD_BYTES = 64


def chunks(
    batches: Batches, column: str, max_bytes: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``max_bytes`` of ``column``, plus at most one extra row, to bound memory usage."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
            + _ROW_OVERHEAD_BYTES
        )
        for start, stop in split_by_weight(sizes, max_bytes):
            yield batch.slice(start, stop - start)


def iter_with_memory_release(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Release unused memory before yielding each batch. Arrow's pool would otherwise retain it, even on idle workers."""
    for batch in batches:
        pa.default_memory_pool().release_unused()
        yield batch


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges, each with a total weight below ``limit`` excluding its last element."""
    starts, _ = find_runs(lengths_to_offsets(weights)[:-1] // limit)
    return pairwise([*starts.tolist(), len(weights)])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert contiguous segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows that are equal in all ``columns``."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
