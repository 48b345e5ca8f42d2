"""Exact percentile ranks: a value's average rank among the non-null values, divided by the non-null count."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.sql import with_sql_columns, quote, quote_columns, select
from loanloom.operators.blocks import (
    IS_UNSEQUENCED_COL,
    RangeBlocks,
    Measure,
    block_window,
    flag_unsequenced_rows,
)
from loanloom.operators.hot_keys import GroupsBySize, GroupSize

# Up to this approximate cardinality, broadcast a percentile lookup table instead of sorting the rows.
MAX_LOOKUP_VALUES = 500_000


def with_percentiles(
    df: DataFrame,
    columns: Mapping[str, str],
    row_key: str,
    keys: Sequence[str] = (),
    values_from: DataFrame | None = None,
) -> DataFrame:
    """Add a percentile column for each ``output column: input column`` pair, within ``keys`` or over the whole table.

    A null value or key yields null. If ``df`` is expensive to compute, pass a cheaper DataFrame with the same values
    as ``values_from`` to supply the value counts for a whole-table percentile.
    """

    def rank_groups(groups_df: DataFrame, size: GroupSize) -> DataFrame:
        return (
            _in_blocks(groups_df, columns, row_key, keys)
            if size == "hot"
            else _rank_by_window(groups_df, columns, keys)
        )

    if keys:
        return GroupsBySize(df, keys).apply(rank_groups)
    if len(columns) == 1:
        [(output_col, value)] = columns.items()
        values = df if values_from is None else values_from
        if (
            values.agg(F.approx_count_distinct(quote(value))).first()[0]
            <= MAX_LOOKUP_VALUES
        ):
            return _rank_by_lookup(df, values, output_col, value)
    return _in_blocks(df, columns, row_key, keys)


def _rank_by_window(
    df: DataFrame, columns: Mapping[str, str], keys: Sequence[str]
) -> DataFrame:
    for output_col, value in columns.items():
        window = f"partition by {', '.join(quote_columns([*keys, IS_UNSEQUENCED_COL]))} order by {quote(value)}"
        row_count = f"count(*) over ({window} rows between unbounded preceding and unbounded following)"
        percentile = (
            f"(rank() over ({window}) + count(*) over ({window})) / (2 * {row_count})"
        )
        df = with_sql_columns(
            flag_unsequenced_rows(df, keys, [value]),
            {output_col: f"if({IS_UNSEQUENCED_COL}, null, {percentile})"},
        ).drop(IS_UNSEQUENCED_COL)
    return df


def _in_blocks(
    df: DataFrame, columns: Mapping[str, str], row_key: str, keys: Sequence[str]
) -> DataFrame:
    """Compute percentile ranks over range blocks, unpivoting multiple columns to rank them in a single pass."""
    if len(columns) == 1:
        [(output_col, value)] = columns.items()
        return _rank_by_sort(df, output_col, value, row_key, keys)

    unpivot_expr = f"posexplode(array({', '.join(quote_columns(columns.values()))})) as (_slot, _value)"
    unpivoted_df = df.selectExpr(*quote_columns([row_key, *keys]), unpivot_expr)
    ranked_df = _rank_by_sort(
        unpivoted_df, "_percentile", "_value", row_key, [*keys, "_slot"]
    )
    percentiles_df = ranked_df.groupBy(quote(row_key)).agg(
        F.expr("sort_array(collect_list(struct(_slot, _percentile))) as _all")
    )
    output_exprs = {
        output_col: f"_all[{slot}]._percentile"
        for slot, output_col in enumerate(columns)
    }
    # Force a sort-merge join: Spark underestimates the unpivoted size and would broadcast a table with as many rows
    # as the input.
    return select(
        df.join(percentiles_df.hint("merge"), row_key), df.columns, output_exprs
    )


def _rank_by_lookup(
    df: DataFrame, values: DataFrame, output_col: str, value: str
) -> DataFrame:
    """Rank a low-cardinality column from its value counts and broadcast the result to avoid shuffling ``df``."""
    counts_df = values.groupBy(F.expr(f"{quote(value)} as _distinct")).agg(
        F.expr("count(*) as _ties")
    )
    partition_clause = "partition by _distinct is null"
    avg_rank = (
        f"sum(_ties) over ({partition_clause} order by _distinct) - (_ties - 1) / 2"
    )
    lookup_df = select(
        counts_df,
        ["_distinct"],
        {output_col: f"({avg_rank}) / sum(_ties) over ({partition_clause})"},
    )
    return df.join(
        F.broadcast(lookup_df), F.expr(f"{quote(value)} = _distinct"), "left"
    ).drop("_distinct")


def _rank_by_sort(
    df: DataFrame, output_col: str, value: str, row_key: str, keys: Sequence[str]
) -> DataFrame:
    """Rank by sorting on value and row key, so that even a heavily skewed value is split across blocks."""
    blocks = RangeBlocks(df, keys, [value, row_key])
    value_window = block_window(keys).orderBy(quote(value))
    full_block_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = blocks.distribute().withColumns(
        {
            "_first": F.rank().over(value_window),
            "_last": F.count("*").over(value_window),
            "_rows": F.count("*").over(full_block_window),
        }
    )
    count_measure = Measure(F.sum, F.lit(1))
    ranked_df = blocks.with_neighbours(ranked_df, {"_rows": count_measure})
    ranked_df = blocks.with_neighbours(ranked_df, {"_ties": count_measure}, ties=True)

    min_rank = "coalesce(_rows_before, 0) + _first - coalesce(_ties_before, 0)"
    max_rank = "coalesce(_rows_before, 0) + _last + coalesce(_ties_after, 0)"
    row_count = "coalesce(_rows_before, 0) + _rows + coalesce(_rows_after, 0)"
    return select(
        ranked_df,
        df.columns,
        {
            output_col: f"if({IS_UNSEQUENCED_COL}, null, ({min_rank} + {max_rank}) / (2 * ({row_count})))"
        },
    )
