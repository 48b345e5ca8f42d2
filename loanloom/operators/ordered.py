"""Lags, rolling windows and running totals over sequences of any length.

Build and combine column expressions with an ``OrderedRows``, then add them all in one pass::

    ordered_loans = OrderedRows(loans, order=["loan_date", "loan_id"], keys=["customer_id"])
    result = ordered_loans.with_columns({
        "change": F.col("amount") - ordered_loans.lag("amount"),
        "borrowed": ordered_loans.running_sum("amount"),
    })

The results match ``Window.partitionBy(keys).orderBy(order)``, but the work is partitioned using ``RangeBlocks``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loanloom.functions.sql import quote, quote_columns
from loanloom.operators.blocks import (
    BLOCK_COL,
    IS_OVERLAP_COL,
    IS_UNSEQUENCED_COL,
    RangeBlocks,
    Measure,
    NarrowProjection,
    block_window,
    flag_unsequenced_rows,
)


class OrderedRows:
    """Window expressions over one sequence per value of ``keys``, or a global one, sorted by the unique ``order``.

    Rows with a null key or a null in the first order column are unsequenced and get null results. Set ``short`` to
    skip block partitioning when all sequences are known to be short. Pass a narrow projection as ``outline`` to avoid
    extra scans of wide rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        order: Sequence[str],
        keys: Sequence[str] = (),
        short: bool = False,
        outline: NarrowProjection | None = None,
    ):
        self._rows = rows
        self._outline = outline
        self._short = short
        self._order = list(order)
        self._keys = list(keys)
        self._window = block_window(keys).orderBy(*quote_columns(order))
        self._overlap: int | None = None
        self._measures: dict[str, Measure] = {}
        self._steps: dict[str, Column] = {}
        self._needs_days = False

    def lag(self, value: Column | str, offset: int = 1) -> Column:
        """Return ``value`` from ``offset`` rows before the current row."""
        self._look_back(offset)
        return F.lag(_column(value), offset).over(self._window)

    def previous_time(self) -> Column:
        """Return the previous row's value of the first order column.

        A global ordering by date needs no sort, because only the first row of each day differs from its predecessor.
        """
        time_col = self._order[0]
        if (
            self._keys
            or len(self._order) != 2
            or dict(self._rows.dtypes)[time_col] != "date"
        ):
            return self.lag(time_col)
        self._needs_days = True
        return F.expr(
            f"if({quote(self._order[1])} = _opening_row, _previous_day, {quote(time_col)})"
        )

    def frame(self, length: int, gap: int = 1) -> WindowSpec:
        """Return a window of ``length`` rows that ends ``gap`` rows before the current row."""
        if length < 1 or gap < 0:
            raise ValueError("A frame needs a positive length and cannot reach ahead.")
        self._look_back(length + gap - 1)
        return self._window.rowsBetween(1 - length - gap, -gap)

    def position(self) -> Column:
        """Return the one-based row number within the sequence."""
        return self.running_sum(F.lit(1))

    def length(self) -> Column:
        """Return the number of rows in the current row's sequence."""
        name = self._measure(F.sum, F.lit(1))
        block_row_count = F.expr(f"count_if(not {IS_OVERLAP_COL})").over(
            self._window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        return block_row_count + F.expr(
            f"coalesce({name}_before, 0) + coalesce({name}_after, 0)"
        )

    def running_count(self, condition: Column) -> Column:
        """Return the running count of rows that satisfy ``condition``, including the current row."""
        return self.running_sum(F.when(condition, 1).otherwise(0))

    def running_sum(self, value: Column | str) -> Column:
        """Return the running sum, ignoring nulls. The result is null until the first non-null value."""
        block_sum, preceding_sum = self._running(F.sum, value)
        return F.coalesce(block_sum + preceding_sum, block_sum, preceding_sum)

    def running_mean(self, value: Column | str) -> Column:
        """Return the running mean, ignoring nulls. The result is null until the first non-null value."""
        value = _column(value)
        return F.try_divide(
            self.running_sum(value.cast("double")),
            self.running_count(value.isNotNull()),
        )

    def running_min(self, value: Column | str) -> Column:
        """Return the running minimum."""
        return F.least(*self._running(F.min, value))

    def running_max(self, value: Column | str) -> Column:
        """Return the running maximum."""
        return F.greatest(*self._running(F.max, value))

    def once(self, value: Column) -> Column:
        """Register ``value`` as an intermediate column so that it can be reused without recomputation."""
        name = f"_step{len(self._steps)}"
        self._steps[name] = value
        return F.expr(name)

    def with_columns(
        self, columns: Mapping[str, Column], sort: bool = False
    ) -> DataFrame:
        """Return the input DataFrame with ``columns`` added.

        With ``sort``, the output is sorted across partitions by keys and order, with unsequenced rows last.
        """
        has_windows = self._measures or self._overlap is not None
        df = (
            self._in_blocks()
            if sort or (has_windows and not self._short)
            else self._uncut()
        )
        if self._needs_days:
            # Safe to broadcast: the lookup has one row per calendar day regardless of input size.
            df = df.join(
                F.broadcast(self._days()),
                F.expr(f"{quote(self._order[0])} = _day"),
                "left",
            )
        for name, expr in self._steps.items():
            df = df.withColumn(name, expr)

        is_sequenced = F.expr(f"not {IS_UNSEQUENCED_COL}")
        df = df.withColumns(
            {name: F.when(is_sequenced, value) for name, value in columns.items()}
        )
        df = df.filter(f"not {IS_OVERLAP_COL}")
        if sort:
            df = df.sortWithinPartitions(
                IS_UNSEQUENCED_COL, *quote_columns([*self._keys, *self._order])
            )
        return df.selectExpr(
            *quote_columns(dict.fromkeys([*self._rows.columns, *columns]))
        )

    def _in_blocks(self) -> DataFrame:
        blocks = RangeBlocks(
            self._rows, self._keys, self._order, self._overlap or 0, self._outline
        )
        df = self._measured(blocks.distribute())
        return blocks.with_neighbours(df, self._measures) if self._measures else df

    def _uncut(self) -> DataFrame:
        """Like ``_in_blocks``, but treat each sequence as a single block with no adjacent blocks."""
        df = flag_unsequenced_rows(self._rows, self._keys, self._order)
        df = self._measured(
            df.selectExpr("*", f"0 as {BLOCK_COL}", f"false as {IS_OVERLAP_COL}")
        )
        suffixes = ("before", "after")
        return df.withColumns(
            {
                f"{name}_{suffix}": F.lit(None)
                for name in self._measures
                for suffix in suffixes
            }
        )

    def _measured(self, rows: DataFrame) -> DataFrame:
        running_window = self._window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        is_not_overlap = F.expr(f"not {IS_OVERLAP_COL}")
        return rows.withColumns(
            {
                name: agg_func(F.when(is_not_overlap, value)).over(running_window)
                for name, (agg_func, value) in self._measures.items()
            }
        )

    def _days(self) -> DataFrame:
        """Return each distinct date with the key of its first row and the previous date present in the data."""
        date_col, row_key = quote_columns(self._order)
        grouped_by_day = self._rows.filter(f"{date_col} is not null").groupBy(
            F.expr(f"{date_col} as _day")
        )
        days = (
            grouped_by_day.agg(F.expr(f"min({row_key}) as _opening_row"))
            .toArrow()
            .sort_by("_day")
        )
        previous_days = pa.concat_arrays(
            [pa.nulls(1, pa.date32()), *days["_day"].chunks]
        )[:-1]
        return self._rows.sparkSession.createDataFrame(
            days.append_column("_previous_day", previous_days)
        )

    def _look_back(self, offset: int) -> None:
        if offset < 0:
            raise ValueError("A sequence cannot look ahead.")
        self._overlap = max(self._overlap or 0, offset)

    def _measure(
        self, agg_func: Callable[[Column | str], Column], value: Column
    ) -> str:
        name = f"_measure{len(self._measures)}"
        self._measures[name] = Measure(agg_func, value)
        return name

    def _running(
        self, agg_func: Callable[[Column | str], Column], value: Column | str
    ) -> tuple[Column, Column]:
        """Return the running aggregate within the current block and the aggregate over all preceding blocks."""
        name = self._measure(agg_func, _column(value))
        return F.expr(name), F.expr(f"{name}_before")


def with_row_number(
    rows: DataFrame,
    output_col: str,
    order: Sequence[str],
    keys: Sequence[str] = (),
    sort: bool = False,
) -> DataFrame:
    """Add a consecutive, zero-based row number within each sequence."""
    ordered_rows = OrderedRows(rows, order, keys)
    return ordered_rows.with_columns(
        {output_col: ordered_rows.position() - 1}, sort=sort
    )


def _column(value: Column | str) -> Column:
    return F.expr(quote(value)) if isinstance(value, str) else value
