"""Range-partition ordered sequences into similarly sized blocks, so that no sequence has to fit in one task.

Rows are partitioned by ``(keys, order)`` using sampled boundaries. Short sequences share a block and a long one spans
many, whether the skew comes from one key, one day or one repeated value. Window functions then run within each block,
and only two small sets of data cross a boundary:

* *overlap*: the last rows of a block are copied to the next one, for lags and rolling frames;
* *neighbours*: aggregates over the other blocks of a sequence, for running statistics and ranks.

The boundaries are literals in the query plan, so block assignment is deterministic across task retries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, Row

from loanloom.functions.sql import quote_columns

ROWS_PER_BLOCK = 2_000_000
BYTES_PER_BLOCK = 128 * 2**20
MAX_BLOCKS = 65_536
SAMPLES_PER_BLOCK = 200
MAX_SAMPLES = 2_000_000

BLOCK_COL = "_block"
IS_OVERLAP_COL = "_borrowed"
IS_UNSEQUENCED_COL = "_outside"

_LOSSLESS_JSON = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class Measure(NamedTuple):
    """A per-row value and the aggregate function (sum, min or max) that combines both rows and partial results."""

    combine: Callable[[Column | str], Column]
    value: Column


class NarrowProjection(NamedTuple):
    """A projection of a wide or expensive DataFrame onto its key, order and measure columns.

    Used to compute boundaries and aggregates, so the full rows are read only once. ``full_bytes`` is their total size.
    """

    rows: DataFrame
    full_bytes: int = 0


def block_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by sequence and block."""
    return Window.partitionBy(*quote_columns(keys), IS_UNSEQUENCED_COL, BLOCK_COL)


def flag_unsequenced_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``IS_UNSEQUENCED_COL``: true if a row is in no sequence because a key or its first order column is null."""
    is_unsequenced = " or ".join(
        f"{name} is null" for name in quote_columns([*keys, order[0]])
    )
    return rows.selectExpr("*", f"{is_unsequenced} as {IS_UNSEQUENCED_COL}")


class RangeBlocks:
    """A range partitioning of ``rows`` by ``(keys, order)`` into at most ``MAX_BLOCKS`` blocks.

    ``order`` must be unique within a key, and ``rows`` must be deterministic. Rows with a null key or a null in the
    first order column are flagged in ``IS_UNSEQUENCED_COL``; they sort last and are partitioned like all other rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        overlap: int = 0,
        outline: NarrowProjection | None = None,
    ):
        outline = outline or NarrowProjection(rows)
        self._rows = flag_unsequenced_rows(rows, keys, order)
        self._outline = (
            self._rows
            if outline.rows is rows
            else flag_unsequenced_rows(outline.rows, keys, order)
        )
        self._columns = quote_columns([IS_UNSEQUENCED_COL, *keys, *order])
        self._sequence_width = 1 + len(keys)
        self._overlap = overlap

        positions = self._outline.selectExpr(f"{self._position} as position")
        self._position_type = positions.schema.toNullable()[0].dataType
        self._cuts = self._choose_cuts(positions, outline.full_bytes)

    def distribute(self, only_cut_sequences: bool = False) -> DataFrame:
        """Shuffle the rows so that partition ``n`` holds block ``n`` plus the overlap rows from the previous block.

        Adds the columns ``IS_UNSEQUENCED_COL``, ``BLOCK_COL`` and ``IS_OVERLAP_COL``.
        """
        rows = self._label(
            self._at_cuts(self._rows, self._sequence_width)
            if only_cut_sequences
            else self._rows
        )
        if self._overlap:
            in_overlap = self._reaches([boundary.lent_from for boundary in self._cuts])
            overlap_flags = F.when(in_overlap, F.expr("array(false, true)")).otherwise(
                F.expr("array(false)")
            )
            rows = rows.withColumn(IS_OVERLAP_COL, F.explode(overlap_flags)).withColumn(
                BLOCK_COL, F.expr(f"{BLOCK_COL} + int({IS_OVERLAP_COL})")
            )
        else:
            rows = rows.withColumn(IS_OVERLAP_COL, F.lit(False))
        return rows.drop("_position").repartitionById(len(self._cuts) + 1, BLOCK_COL)

    def with_neighbours(
        self,
        partitioned_df: DataFrame,
        measures: Mapping[str, Measure],
        ties: bool = False,
    ) -> DataFrame:
        """Add ``<name>_before`` and ``<name>_after``: each measure over a sequence's earlier and later blocks.

        With ``ties``, a measure covers only rows tied with the current row on the first order column. Only groups on a
        boundary can span blocks, which limits the broadcast table to two rows per block.
        """
        width = self._sequence_width + ties
        group_cols = [f"_group{index}" for index in range(width)]
        group_exprs = [
            F.expr(f"{column} as {name}")
            for column, name in zip(self._columns, group_cols)
        ]
        block_totals = (
            self._label(self._at_cuts(self._outline, width))
            .groupBy(*group_exprs, F.expr(f"{BLOCK_COL} as _number"))
            .agg(
                *(
                    measure.combine(measure.value).alias(name)
                    for name, measure in measures.items()
                )
            )
        )

        base_window = Window.partitionBy(*group_cols).rowsBetween(
            Window.unboundedPreceding, -1
        )
        windows = {
            "before": base_window.orderBy("_number"),
            "after": base_window.orderBy(F.desc("_number")),
        }
        total_exprs = [
            measure.combine(name).over(window).alias(f"{name}_{suffix}")
            for name, measure in measures.items()
            for suffix, window in windows.items()
        ]
        neighbour_totals = block_totals.select(*group_cols, "_number", *total_exprs)

        join_condition = " and ".join(
            f"{column} <=> {name}" for column, name in zip(self._columns, group_cols)
        )
        joined_df = partitioned_df.join(
            F.broadcast(neighbour_totals),
            F.expr(f"{join_condition} and {BLOCK_COL} <=> _number"),
            "left",
        )
        return joined_df.drop(*group_cols, "_number")

    @property
    def _position(self) -> str:
        return (
            "struct("
            + ", ".join(
                f"{column} as p{index}" for index, column in enumerate(self._columns)
            )
            + ")"
        )

    def _choose_cuts(self, positions: DataFrame, full_bytes: int) -> list[Row]:
        """Select every n-th position of a sorted sample as a block boundary, encoded as JSON.

        ``lent_from`` lies ``overlap`` sampled rows before its boundary, so the overlap has at least that many rows.
        """
        row_count = positions.count()
        parallelism = positions.sparkSession.sparkContext.defaultParallelism
        num_blocks = min(
            math.ceil(
                max(
                    parallelism,
                    row_count / ROWS_PER_BLOCK,
                    full_bytes / BYTES_PER_BLOCK,
                )
            ),
            MAX_BLOCKS,
        )
        sample_size = min(
            num_blocks * max(SAMPLES_PER_BLOCK, 20 * self._overlap), MAX_SAMPLES
        )

        sample = positions.sample(min(1.0, sample_size / max(row_count, 1)), seed=0)
        sorted_sample = sample.selectExpr(
            "sort_array(collect_set(position)) as sample"
        ).selectExpr(
            "sample",
            f"int(greatest(ceil(size(sample) / {num_blocks}), {2 * self._overlap}, 1)) as stride",
        )
        indexes_sql = (
            "filter(sequence(0, size(sample), stride), i -> i > 0 and i < size(sample))"
        )
        boundaries = sorted_sample.selectExpr(
            f"inline(transform({indexes_sql}, i -> struct(sample[i] as at, sample[i - {self._overlap}] as lent_from)))"
        )
        fields = [f"at.p{index}" for index in range(len(self._columns))]
        prefix_hashes = (
            f"xxhash64({', '.join(fields[:width])})"
            for width in range(1, len(fields) + 1)
        )
        return boundaries.select(
            F.to_json("at", _LOSSLESS_JSON).alias("at"),
            F.to_json("lent_from", _LOSSLESS_JSON).alias("lent_from"),
            F.expr(f"array({', '.join(prefix_hashes)}) as prefix_hashes"),
        ).collect()

    def _at_cuts(self, rows: DataFrame, width: int) -> DataFrame:
        """Filter to rows whose first ``width`` sort columns match a block boundary, compared by hash."""
        hashes = ", ".join(
            sorted({f"{boundary.prefix_hashes[width - 1]}L" for boundary in self._cuts})
        )
        return rows.filter(
            f"xxhash64({', '.join(self._columns[:width])}) in ({hashes})"
            if hashes
            else "false"
        )

    def _label(self, rows: DataFrame) -> DataFrame:
        """Assign each row to a block by binary search, one bit of the block number per step.

        Each step uses a single-element explode as an optimiser barrier. Spark would otherwise collapse the projections,
        which takes time exponential in their number.
        """
        boundaries = [boundary.at for boundary in self._cuts]
        rows = rows.withColumns(
            {
                "_position": F.expr(self._position).cast(self._position_type),
                BLOCK_COL: F.lit(0),
            }
        )
        for bit in reversed(range(len(boundaries).bit_length())):
            midpoints = boundaries[2**bit - 1 :: 2 ** (bit + 1)]
            upper_half = F.when(
                self._reaches(midpoints), F.expr(f"2 * {BLOCK_COL} + 1")
            )
            rows = rows.withColumn(
                BLOCK_COL,
                F.explode(F.array(upper_half.otherwise(F.expr(f"2 * {BLOCK_COL}")))),
            )
        return rows

    def _reaches(self, boundaries: list[str]) -> Column:
        """Return whether a row sorts at or after ``boundaries[block]``, or null if there is no such boundary."""
        boundary_array = F.from_json(
            F.lit(f"[{','.join(boundaries)}]"),
            ArrayType(self._position_type),
            _LOSSLESS_JSON,
        )
        return F.expr("_position") >= F.get(boundary_array, BLOCK_COL)
