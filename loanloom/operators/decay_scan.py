"""NumPy kernel that computes exponentially weighted moments over one batch of sorted rows.

The sum of squared deviations is updated around the running mean, as in Welford's method, because raw sums of squares
lose all precision on large, nearly equal amounts. This module imports nothing from the package, so it can be pickled
by value and sent to executors.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Lower bound on the decay factor over a long run of nulls. It is negligible relative to a new value's weight, but
# prevents the variance ratio from underflowing to 0 / 0.
MIN_DECAY_FACTOR = 1e-70


class Moments(NamedTuple):
    """Moments of a sequence segment, weighted as of its last non-null value. Defaults to an empty segment."""

    weight: float = 0.0
    mean: float = 0.0
    spread: float = 0.0  # weighted sum of squared deviations from the mean
    pairs: float = 0.0  # sum of pairwise weight products
    fade: float = (
        1.0  # cumulative decay factor applied to weights from before the segment
    )
    idle: int = 0  # rows since the last non-null value

    def then(self, other: Moments, decay: float) -> Moments:
        """Merge this segment with ``other``, the segment that immediately follows it."""
        if not other.weight:
            return self._replace(idle=self.idle + other.idle)
        decay_factor = max(decay**self.idle, MIN_DECAY_FACTOR) * other.fade
        decayed_weight = decay_factor * self.weight
        weight = decayed_weight + other.weight
        delta = self.mean - other.mean
        return Moments(
            weight,
            other.mean + delta * decayed_weight / weight,
            decay_factor * self.spread
            + other.spread
            + delta * delta * decayed_weight * other.weight / weight,
            decay_factor * decay_factor * self.pairs
            + other.pairs
            + decayed_weight * other.weight,
            self.fade * decay_factor,
            other.idle,
        )


def scan_moments(
    values: np.ndarray, is_start: np.ndarray, before: Moments, decay: float
) -> tuple[np.ndarray, np.ndarray, Moments]:
    """Return the mean and unbiased variance at each row, and the final moments of the last sequence.

    NaN represents null in ``values`` and the results. The state starts as ``before`` and resets where ``is_start`` is true.
    """
    # Scan only the rows that update the moments, with one element prepended for the initial state ``before``.
    is_update = ~np.isnan(values) | is_start
    update_indices = np.flatnonzero(is_update)
    positions = np.r_[-1 - before.idle, update_indices]
    step_weights = np.r_[before.weight, ~np.isnan(values[update_indices])]
    step_values = np.r_[before.mean, np.nan_to_num(values[update_indices])]
    decay_factors = np.r_[
        0.0,
        np.where(
            is_start[update_indices],
            0.0,
            np.maximum(decay ** np.diff(positions), MIN_DECAY_FACTOR),
        ),
    ]

    weight = _solve_linear_recurrence(decay_factors, step_weights)
    divisor = np.where(weight > 0, weight, 1.0)
    mean = _solve_linear_recurrence(decay_factors, step_weights * step_values) / divisor
    new_pair_weights = decay_factors[1:] * weight[:-1] * step_weights[1:]
    sum_sq_dev = _solve_linear_recurrence(
        decay_factors,
        np.r_[
            before.spread,
            new_pair_weights / divisor[1:] * (step_values[1:] - mean[:-1]) ** 2,
        ],
    )
    pair_weights = _solve_linear_recurrence(
        decay_factors * decay_factors, np.r_[before.pairs, new_pair_weights]
    )
    variance = (
        sum_sq_dev * weight / np.where(pair_weights > 0, 2 * pair_weights, np.nan)
    )

    final_values = (
        float(series[-1]) for series in (weight, mean, sum_sq_dev, pair_weights)
    )
    final_state = Moments(
        *final_values,
        before.fade * float(decay_factors[1:].prod()),
        int(len(values) - 1 - positions[-1]),
    )
    step_indices = np.cumsum(is_update)
    return (
        np.where(weight > 0, mean, np.nan)[step_indices],
        variance[step_indices],
        final_state,
    )


def _solve_linear_recurrence(factor: np.ndarray, term: np.ndarray) -> np.ndarray:
    """Solve ``y[i] = factor[i] * y[i - 1] + term[i]`` with a recursive-doubling prefix scan."""
    factor, result = factor.copy(), term.astype(float)
    stride = 1
    while stride < len(result) and factor.any():
        result[stride:] += factor[stride:] * result[:-stride]
        factor[stride:] = factor[stride:] * factor[:-stride]
        stride *= 2
    return result
