"""Detect hot keys that are too large for one task and distribute them across tasks to reduce skew."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.sql import quote, quote_columns
from loanloom.workspace import materialize, shuffle_width

SAMPLE_FRACTION = 0.01
# If present, this flag column marks a precomputed sample; see ``with_sample_flag``.
IN_SAMPLE_COL = "_in_sample"
# Minimum number of sampled rows needed to estimate a key's frequency reliably.
MIN_SAMPLED_ROWS = 4
# Approximate maximum group size whose values can be collected in memory, even for a hundred columns at once.
MAX_GATHERED_ROWS = 100_000
# Approximate maximum rows per task when repartitioning by key. Larger groups are treated as hot.
ROWS_PER_TASK = 500_000

GroupSize = Literal["small", "large", "hot"]


class HotKeys:
    """The keys in ``rows`` that would fill more than ``min_fill`` of a shuffle partition, detected by sampling.

    Hot keys get salt buckets in proportion to their size, and all other keys get one. The number of hot keys is bounded
    by way of ``partitions``, the session's shuffle partition count, which is increased if partitions would exceed
    ``partition_rows``. Misclassifying a key affects performance, not correctness.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        min_fill: float = 0.5,
        partition_rows: float = math.inf,
    ):
        # Hashes are type-dependent, so a table joined to ``rows`` must cast its join keys to the same types.
        dtypes = dict(rows.dtypes)
        self._hash = (
            "xxhash64("
            + ", ".join(f"try_cast({quote(key)} as {dtypes[key]})" for key in keys)
            + ")"
        )

        if IN_SAMPLE_COL in dtypes:
            sample_df = rows.filter(IN_SAMPLE_COL).selectExpr(
                f"{self._hash} as key_hash"
            )
        else:
            sample_df = rows.selectExpr(f"{self._hash} as key_hash").sample(
                SAMPLE_FRACTION, seed=0
            )
        key_counts_df = (
            sample_df.rollup("key_hash").count().orderBy(F.desc("count"), "key_hash")
        )
        shuffle_partitions = shuffle_width(rows.sparkSession)
        key_counts = dict(
            key_counts_df.limit(math.ceil(shuffle_partitions / min_fill) + 1).collect()
        )
        self.partitions = (
            max(
                shuffle_partitions,
                math.ceil(key_counts[None] / SAMPLE_FRACTION / partition_rows),
            )
            if key_counts
            else shuffle_partitions
        )
        max_hot_keys = math.ceil(self.partitions / min_fill)
        if (
            self.partitions > shuffle_partitions
            and min(key_counts.values()) * max_hot_keys > key_counts[None]
        ):
            key_counts = dict(key_counts_df.limit(max_hot_keys + 1).collect())
        sample_size = key_counts.pop(None, 0)

        self._hashes_by_salts: dict[int, list[int]] = defaultdict(list)
        self.most_ordinary_rows = 0
        for key_hash, count in key_counts.items():
            if count >= MIN_SAMPLED_ROWS and count * max_hot_keys > sample_size:
                # Salt buckets hash to arbitrary partitions, so many small buckets balance better than a few large ones.
                self._hashes_by_salts[
                    4 * 2 ** math.ceil(math.log2(count * max_hot_keys / sample_size))
                ].append(key_hash)
            else:
                self.most_ordinary_rows = max(
                    self.most_ordinary_rows, round(count / SAMPLE_FRACTION)
                )

    def __bool__(self) -> bool:
        return bool(self._hashes_by_salts)

    @property
    def salts(self) -> str:
        """SQL expression for the number of salt buckets assigned to a row's key."""
        cases = " ".join(
            f"when {self._hash} in ({', '.join(f'{key_hash}L' for key_hash in hashes)}) then {n_salts}"
            for n_salts, hashes in self._hashes_by_salts.items()
        )
        return f"(case {cases} else 1 end)" if cases else "1"

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those with non-hot keys and those with hot keys."""
        return rows.filter(f"{self.salts} = 1"), rows.filter(f"{self.salts} > 1")

    def salt(
        self, rows: DataFrame, salt_col: str, row_key: str | None = None
    ) -> DataFrame:
        """Assign each row to one of its key's salt buckets, deterministically across task retries.

        The salt is derived from the unique ``row_key``, or from the input partition ID if none is given.
        """
        salt_source = (
            f"xxhash64({quote(row_key)})" if row_key else "spark_partition_id()"
        )
        return rows.selectExpr(
            "*", f"int(pmod({salt_source}, {self.salts})) as {salt_col}"
        )

    def replicate(self, rows: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row across all of its key's salt buckets."""
        return rows.selectExpr(
            "*", f"explode(sequence(0, {self.salts} - 1)) as {salt_col}"
        )


def with_sample_flag(rows: DataFrame) -> DataFrame:
    """Flag a random sample for hot key detection. Storing the sampled rows separately avoids a full scan."""
    return rows.withColumn(IN_SAMPLE_COL, F.rand(0) < SAMPLE_FRACTION)


def find_dominant_keys(
    rows: DataFrame, keys: Sequence[str], rows_per_task: int | None = None
) -> HotKeys:
    """Find keys that justify a separate plan. It costs an extra pass, so they must at least double a task's input."""
    return HotKeys(
        rows, keys, min_fill=1.0, partition_rows=rows_per_task or ROWS_PER_TASK
    )


class GroupsBySize:
    """A DataFrame split by group size, for operations that need complete groups.

    Non-hot groups are repartitioned by key once, so subsequent windows and aggregations need no shuffle. They are
    *small* if each fits in memory, and otherwise *large*. The few *hot* groups stay distributed across partitions.
    They are materialized so that repeated passes over them do not rescan the rest of the input.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], hot_keys: HotKeys | None = None
    ):
        hot_keys = find_dominant_keys(rows, keys) if hot_keys is None else hot_keys
        non_hot_df, hot_df = hot_keys.split(rows)
        size = "small" if hot_keys.most_ordinary_rows <= MAX_GATHERED_ROWS else "large"
        self._parts = {
            size: non_hot_df.repartition(hot_keys.partitions, *quote_columns(keys))
        }
        if hot_keys:
            self._parts["hot"] = materialize(hot_df)

    def apply(
        self, transform: Callable[[DataFrame, GroupSize], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to each size class and union the results."""
        return reduce(
            DataFrame.unionByName,
            (transform(df, size) for size, df in self._parts.items()),
        )
