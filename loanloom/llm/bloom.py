"""A Bloom filter, built with Spark and probed with NumPy, for dropping non-matching rows before a join."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Cap the filter at 2**22 words (32 MB). More keys saturate it, so more false positives reach the exact join.
MAX_SLOT_BITS = 22
# A key's high bits select a word, and the 6-bit field at each of these offsets selects a bit in that word.
_BIT_SHIFTS = (0, 6, 12, 18)
_SLOT_SHIFT = 24


def broadcast_bloom_filter(rows: DataFrame, key: str) -> Broadcast:
    """Build and broadcast a Bloom filter of the 64-bit hashes in column ``key``, for use with ``may_contain``."""
    num_slots = 2 ** min((8 * rows.count()).bit_length(), MAX_SLOT_BITS)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({key}, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    slot = F.expr(f"shiftright({key}, {_SLOT_SHIFT}) & {num_slots - 1} as slot")
    slot_masks = rows.groupBy(slot).agg(F.expr(f"bit_or({mask_sql}) as bits")).toArrow()
    words = np.zeros(num_slots, np.int64)
    words[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    return rows.sparkSession.sparkContext.broadcast(words)


def may_contain(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the indexes of all ``keys`` that are in the filter, possibly including false positives."""
    probed_words = words[(keys >> _SLOT_SHIFT) & (len(words) - 1)]
    candidates = np.flatnonzero(probed_words)
    for shift in _BIT_SHIFTS:
        candidates = candidates[
            (probed_words[candidates] >> ((keys[candidates] >> shift) & 63)) & 1 == 1
        ]
    return candidates
