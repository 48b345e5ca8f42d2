"""Measures of association between numeric columns, or between a column and a binary outcome. All results are exact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.numeric import finite_or_null
from loanloom.functions.parsing import INTEGER_TYPES
from loanloom.functions.sql import literal, quote, with_null_row
from loanloom.operators.joins import lookup_join
from loanloom.operators.ordered import OrderedRows
from loanloom.workspace import materialize


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson ``correlation`` per column pair, with ``column_a`` before ``column_b`` in code point order.

    Each pair uses the ``row_count`` rows where both values are finite, and its correlation is null unless both columns
    vary over those rows. Map-side aggregation reduces each partition to one row per pair, so raw rows are not shuffled.
    """
    names = sorted(set(columns))
    if len(names) < 2:
        raise ValueError("A correlation needs two different columns.")
    values_sql = ", ".join(finite_or_null(f"double({quote(name)})") for name in names)
    values_df = materialize(df.selectExpr(f"array({values_sql}) as numbers"))
    # Centre each column on its rounded mean to avoid precision loss when values share a large offset.
    means_sql = literal(
        values_df.selectExpr(
            *(f"nvl(rint(avg(numbers[{i}])), 0)" for i in range(len(names)))
        ).first()
    )

    pairs = (
        with_null_row(values_df)
        .selectExpr("numbers", f"explode(sequence(0, {len(names) - 2})) as a")
        .selectExpr("*", f"explode(sequence(a + 1, {len(names) - 1})) as b")
        .selectExpr(
            "a",
            "b",
            "nvl2(numbers[b], numbers[a], null) as x",
            "nvl2(numbers[a], numbers[b], null) as y",
        )
        .selectExpr("*", f"x - {means_sql}[a] as dx", f"y - {means_sql}[b] as dy")
    )
    pearson_sql = "greatest(-1, least(1, try_divide(covar_pop(dx, dy), stddev_pop(dx) * stddev_pop(dy))))"
    pair_stats = pairs.groupBy("a", "b").agg(
        F.expr("count(x) as row_count"),
        F.expr(
            f"if(min(x) < max(x) and min(y) < max(y), {pearson_sql}, null) as correlation"
        ),
    )
    name_exprs = (f"{literal(names)}[{side}] as column_{side}" for side in "ab")
    return pair_stats.selectExpr(*name_exprs, "row_count", "correlation")


def compute_auc(df: DataFrame, columns: Sequence[str], outcome_col: str) -> DataFrame:
    """Compute the ROC ``auc`` per ``column_name``: the probability that a positive row's value exceeds a negative's.

    Ties count as half. ``row_count`` and ``true_count`` cover rows with both a finite value and an outcome, and ``auc``
    is null unless both classes occur. Ranking the distinct values avoids a pairwise comparison.
    """
    value_counts = _count_outcomes_by_value(df, columns, outcome_col)
    ordered = OrderedRows(value_counts, order=["value", "whole"], keys=["column_name"])
    ranked_df = ordered.with_columns(
        {"beaten": ordered.running_sum("falses") - F.col("falses") / 2}
    )
    return ranked_df.groupBy("column_name").agg(
        F.expr("sum(trues + falses) as row_count"),
        F.expr("sum(trues) as true_count"),
        F.expr(
            "try_divide(sum(trues * beaten), double(sum(trues)) * sum(falses)) as auc"
        ),
    )


def compute_ks_distances(
    df: DataFrame, columns: Sequence[str], outcome_col: str
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov ``distance`` per ``column_name`` between rows with a false and a true outcome.

    The distance is the maximum absolute difference between the empirical CDFs, from 0 to 1, so it needs no binning.
    ``false_count`` and ``true_count`` cover rows with a finite value; the distance is null unless both are positive.
    """
    value_counts = _count_outcomes_by_value(df, columns, outcome_col)
    totals = value_counts.groupBy("column_name").agg(
        F.sum("falses").alias("false_count"), F.sum("trues").alias("true_count")
    )
    ordered = OrderedRows(value_counts, order=["value", "whole"], keys=["column_name"])
    cumulative_df = ordered.with_columns(
        {f"{name}_so_far": ordered.running_sum(name) for name in ("falses", "trues")}
    )
    cdf_diff = F.expr(
        "abs(try_divide(falses_so_far, false_count) - try_divide(trues_so_far, true_count))"
    )
    return (
        lookup_join(cumulative_df, totals, ["column_name"])
        .groupBy(*totals.columns)
        .agg(F.max(cdf_diff).alias("distance"))
    )


def _count_outcomes_by_value(
    df: DataFrame, columns: Sequence[str], outcome_col: str
) -> DataFrame:
    """Count the outcomes (``trues`` and ``falses``) for each distinct value of each column."""
    dtypes = dict(df.dtypes)
    # Distinct integers beyond 53 bits can collide as doubles, so also group by the exact bigint value.
    structs_sql = ", ".join(
        f"struct({literal(name)} as column_name, {finite_or_null(f'double({quote(name)})')} as value, "
        f"bigint({quote(name) if dtypes[name] in INTEGER_TYPES else 0}) as whole)"
        for name in columns
    )
    return materialize(
        with_null_row(df)
        .selectExpr(f"{quote(outcome_col)} as outcome", f"inline(array({structs_sql}))")
        .groupBy("column_name", "value", "whole")
        .agg(
            F.expr("count_if(outcome and value is not null) as trues"),
            F.expr("count_if(not outcome and value is not null) as falses"),
        )
    )
