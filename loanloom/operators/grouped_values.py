"""Vectorised per-group statistics over a partition's sorted Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanloom.functions.deviations import MAX_EXACT_DOUBLE_INT, ROUNDING_TOLERANCE

# Well above the relative error of summing doubles over any group that fits in one task.
_ROUNDING_TOLERANCE = 1e-8


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``key`` so that no group is split, yielding each batch with its group start offsets."""

    def find_group_starts(sorted_batch: pa.RecordBatch) -> np.ndarray:
        return np.flatnonzero(
            np.append(True, pc.not_equal(sorted_batch[key][1:], sorted_batch[key][:-1]))
        )

    buffer = []
    for batch in filter(len, batches):
        if last_group_start := find_group_starts(batch)[-1]:
            aligned_batch = pa.concat_batches(
                [*buffer, batch.slice(0, last_group_start)]
            )
            buffer = []
            yield aligned_batch, find_group_starts(aligned_batch)
        buffer.append(batch.slice(last_group_start))
    if buffer:
        aligned_batch = pa.concat_batches(buffer)
        yield aligned_batch, find_group_starts(aligned_batch)


class GroupedValues:
    """A NaN-free column split into groups at the offsets in ``starts``. Each statistic has one element per group.

    Undefined ratios are returned as NaN, and other undefined results as null.
    """

    def __init__(self, column: pa.Array, starts: np.ndarray):
        self.column = column
        self.starts = starts
        self.sizes = np.diff(starts, append=len(column))
        self.valid = np.asarray(column.is_valid())
        self.groups = np.repeat(np.arange(len(starts)), self.sizes)
        self.count = self.count_if(True)

    @cached_property
    def values(self) -> np.ndarray:
        """The numeric, boolean or date values as 64-bit numbers, with nulls filled with 0."""
        column = (
            self.column.view(pa.int32())
            if pa.types.is_date32(self.column.type)
            else self.column
        )
        return (
            (column if pa.types.is_floating(column.type) else column.cast(pa.int64()))
            .fill_null(0)
            .to_numpy()
        )

    def count_if(self, condition: np.ndarray | bool) -> np.ndarray:
        """Count the non-null values in each group that satisfy ``condition``."""
        return np.diff(
            np.cumsum(self.valid & condition)[self.starts + self.sizes - 1], prepend=0
        )

    def total(self, terms: np.ndarray) -> np.ndarray:
        """Sum the per-row ``terms`` by group, as doubles."""
        return np.bincount(self.groups, terms, len(self.starts))

    def sum(self) -> pa.Array:
        """Return each group's sum in the dtype of ``values``, or null on integer overflow."""
        if self.values.dtype == np.float64:
            return pa.array(self.total(self.values))
        int_sums = np.add.reduceat(self.values, self.starts)
        return pa.array(
            int_sums, mask=np.abs(self.total(self.values) - int_sums) > 2.0**62
        )

    def ranked(self, ranks: np.ndarray | int) -> pa.Array:
        """Return the row index at the given zero-based ascending rank in each group."""
        positions = np.cumsum(self.count) - self.count + ranks
        return self._ascending.take(pa.array(positions, mask=self.count == 0))

    def at_rank(self, ranks: np.ndarray | int) -> np.ndarray:
        """Return the value at the given ascending rank in each group, as a double."""
        return np.where(
            self.count > 0,
            self.values[self.ranked(ranks).fill_null(0).to_numpy()],
            np.nan,
        )

    def centred(self, terms: np.ndarray) -> np.ndarray:
        """Subtract the group mean from each row's term. Null rows get 0."""
        return np.where(
            self.valid,
            terms - (self.total(terms * self.valid) / self.count)[self.groups],
            0,
        )

    @cached_property
    def shifted(self) -> np.ndarray:
        """Each value minus its group minimum, which avoids precision loss from a large common offset."""
        deltas = (
            self.values
            - self.values[self.ranked(0).fill_null(0).to_numpy()][self.groups]
        )
        return np.where(
            self.valid,
            deltas.view(np.uint64) if deltas.dtype == np.int64 else deltas,
            0.0,
        )

    @cached_property
    def moments(self) -> tuple[np.ndarray, np.ndarray]:
        """The sums of squared and cubed deviations from the group mean."""
        deviations = self.centred(self.shifted)
        squares = deviations * deviations
        return self.total(squares), self.total(squares * deviations)

    def deviations(self, n_stddevs: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's deviation sign and whether it is within ``n_stddevs`` of the mean, as in ``DeviationSql``."""
        is_integer = self.values.dtype == np.int64
        values, tolerance = (
            (self.shifted, _ROUNDING_TOLERANCE)
            if is_integer
            else (self.values, float(ROUNDING_TOLERANCE))
        )
        count = self.count[self.groups]
        total = self.total(values)[self.groups]
        scaled_devs = count * values - total
        scale = (self.count * self.total(values * values))[self.groups]
        margin = n_stddevs**2 * (scale - total * total) - scaled_devs * scaled_devs
        magnitude = (n_stddevs**2 + 1) * scale
        near_mean = np.abs(scaled_devs) <= tolerance * np.sqrt(scale)
        near_limit = np.abs(margin) <= tolerance * magnitude
        if not is_integer:
            return np.where(
                near_mean, 0, np.where(scaled_devs < 0, -1, 1)
            ), near_limit | ~(margin < 0)

        signs = np.sign(scaled_devs)
        within_limit = margin >= 0
        needs_exact = (
            self.count_if(
                (near_mean | near_limit) & (magnitude >= MAX_EXACT_DOUBLE_INT)
            )
            > 0
        )
        if needs_exact.any():
            row_mask = needs_exact[self.groups] & self.valid
            sizes = self.count[needs_exact]
            exact_values = self.values[row_mask].astype(object)
            count = count[row_mask].astype(object)
            starts = sizes.cumsum() - sizes
            total, sum_squares = (
                np.add.reduceat(terms, starts).repeat(sizes)
                for terms in (exact_values, exact_values * exact_values)
            )
            scaled_devs = count * exact_values - total
            signs[row_mask], within_limit[row_mask] = np.sign(
                scaled_devs
            ), scaled_devs**2 <= n_stddevs**2 * (
                count * sum_squares - total * total
            )
        return signs, within_limit

    def frequency_total(self, terms: np.ndarray | None = None) -> np.ndarray:
        """Sum ``terms``, one per entry in ``frequencies``, by group. By default, count the distinct values."""
        return np.bincount(self._distinct[1], terms, len(self.starts))

    @property
    def frequencies(self) -> np.ndarray:
        """The value counts within each group, treating null as a distinct value."""
        return self._distinct[3]

    def common(self, rank: int) -> pa.Array:
        """Return each group's value at zero-based ``rank`` by descending frequency. Ties go to the smaller value."""
        n_distinct = self.frequency_total()
        n_distinct_non_null = n_distinct - (self.count < self.sizes)
        return self._by_frequency.take(
            pa.array(
                n_distinct.cumsum() - n_distinct + rank,
                mask=n_distinct_non_null <= rank,
            )
        )

    @cached_property
    def _ascending(self) -> pa.Array:
        indices = np.argsort(self.values)
        indices = indices[self.valid[indices]]
        return pa.array(
            indices[
                np.sort(self.groups[indices] << 32 | np.arange(len(indices)))
                & 2**32 - 1
            ]
        )

    @cached_property
    def _distinct(self) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """The sorted distinct values (null last), then the group ID, value code and count of each group-value pair."""
        unique_values = self.column.unique().sort()
        packed_keys, counts = np.unique(
            self.groups << 32 | pc.index_in(self.column, unique_values).to_numpy(),
            return_counts=True,
        )
        return unique_values, packed_keys >> 32, packed_keys & 2**32 - 1, counts

    @cached_property
    def _by_frequency(self) -> pa.Array:
        unique_values, group_ids, codes, counts = self._distinct
        counts = counts * (codes < len(unique_values) - unique_values.null_count)
        return unique_values.take(
            codes[np.argsort((group_ids << 32) - counts, kind="stable")]
        )
