"""Approximate statistics from fixed-size, mergeable sketches. The input rows are never shuffled.

Each task builds one sketch. Sketches are merged in two stages so that no single task has to read them all.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.numeric import finite_or_null
from loanloom.functions.parsing import INTEGER_TYPES
from loanloom.functions.sql import (
    with_sql_columns,
    literal,
    quote,
    select,
    with_null_row,
)

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
DISTINCT_PRECISION = 14
# Retaining this many values per KLL level keeps the standard error of a quantile's rank below 0.01%.
QUANTILE_SKETCH_SIZE = 16_384
# Number of tasks in the first merge stage.
MERGE_BUCKETS = 1_024


class _SketchAggregate(NamedTuple):
    """SQL aggregates that build a sketch from rows and merge the partial sketches in column ``{0}``."""

    build: str
    merge: str = "coalesce(sum({0}), 0)"


def approx_distinct_per_period(df: DataFrame, date_col: str, value: str) -> DataFrame:
    """Return ``row_count`` and ``approx_distinct`` (non-null values) per month (YYYY-MM), year (YYYY) and ``all``.

    One sketch is built per month; longer periods merge the monthly sketches.
    """
    # Hash the values first because the sketch ignores empty strings.
    hash_expr = f"if({quote(value)} is null, null, xxhash64({quote(value)})) as hashed"
    hashed_df = df.filter(f"{quote(date_col)} is not null").selectExpr(
        f"trunc({quote(date_col)}, 'month') as month", hash_expr
    )
    sketch = _SketchAggregate(
        f"hll_sketch_agg(hashed, {DISTINCT_PRECISION})", "hll_union_agg({0})"
    )
    monthly_df = _aggregate_sketches(
        hashed_df,
        ["month"],
        {"row_count": _SketchAggregate("count(*)"), "sketch": sketch},
    )
    periods_expr = "array(format_string('%04d-%02d', year(month), month(month)), format_string('%04d', year(month)), 'all')"
    return (
        monthly_df.selectExpr(
            "row_count", "sketch", f"explode({periods_expr}) as period"
        )
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )


def estimate_column_quantiles(
    df: DataFrame, columns: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return the exact ``value_count`` and an ``approx_value`` taken from the data for each column and percent."""
    struct_exprs = ", ".join(
        f"struct({literal(name)} as field_name, count{index} as value_count, quantiles{index} as quantiles)"
        for index, name in enumerate(columns)
    )
    return (
        _estimate_quantiles(df, columns, [percent / 100 for percent in percents])
        .selectExpr(f"inline(array({struct_exprs}))")
        .selectExpr("*", f"posexplode({literal(list(percents))}) as (place, percent)")
        .selectExpr(
            "field_name",
            "percent",
            "value_count",
            "get(quantiles, place) as approx_value",
        )
    )


def with_approx_percentiles(
    df: DataFrame, columns: Mapping[str, str], num_quantiles: int = 500
) -> DataFrame:
    """Add an approximate percentile for each ``output column: input column`` pair.

    Values are bucketed by ``num_quantiles`` evenly spaced quantiles, so the error is within about
    ``1 / num_quantiles``. Estimates are monotonically non-decreasing, and equal values get equal estimates.
    """
    value_cols = [f"_value{index}" for index in range(len(columns))]
    bucket_cols = [f"_bucket{index}" for index in range(len(columns))]
    numeric_df = with_sql_columns(
        df,
        {
            value_col: finite_or_null(f"double({quote(name)})")
            for value_col, name in zip(value_cols, columns.values())
        },
    )

    stats_row = _estimate_quantiles(
        numeric_df,
        value_cols,
        [(index + 0.5) / num_quantiles for index in range(num_quantiles)],
    ).first()
    bucket_specs = [
        _build_percentile_buckets(quantiles or [0.0], count or 1)
        for count, quantiles in zip(stats_row[::2], stats_row[1::2])
    ]

    bucketed_df = Bucketizer(
        inputCols=value_cols,
        outputCols=bucket_cols,
        splitsArray=[splits for splits, _ in bucket_specs],
        handleInvalid="keep",
    ).transform(numeric_df)
    percentile_exprs = {
        name: f"get({literal(percentiles)}, int({bucket_col}))"
        for name, bucket_col, (_, percentiles) in zip(
            columns, bucket_cols, bucket_specs
        )
    }
    return select(bucketed_df, df.columns, percentile_exprs)


def find_heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Return the keys in at least ``min_share`` of the rows with a non-null key, with ``row_count`` and ``total_count``.

    A frequent-items sketch finds candidates with no false negatives. Exact counts then remove the false positives.
    """
    keys_df = df.selectExpr(f"{quote(key)} as key").filter("key is not null")
    # The sketch's frequency error is below min_share / 4. The extra null row prevents an empty sketch.
    max_items_tracked = math.ceil(16 / min_share)
    sketch = _SketchAggregate(
        f"approx_top_k_accumulate(xxhash64(key), {max_items_tracked})",
        f"approx_top_k_combine({{0}}, {max_items_tracked})",
    )
    sketch_df = _aggregate_sketches(with_null_row(keys_df), [], {"sketch": sketch})
    candidates = sketch_df.selectExpr(
        f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)}).item"
    ).first()[0]
    is_candidate = f"xxhash64(key) in ({', '.join(map(literal, [None, *candidates]))})"
    counts_df = keys_df.groupBy(F.expr(f"if({is_candidate}, key, null) as key")).agg(
        F.expr("count(*) as row_count")
    )
    return (
        counts_df.selectExpr(
            "collect_list(struct(key, row_count)) as candidates",
            "sum(row_count) as total_count",
        )
        .selectExpr("inline(candidates)", "total_count")
        .filter(f"key is not null and row_count / total_count >= {literal(min_share)}")
        .withColumnRenamed("key", key)
    )


def _aggregate_sketches(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, _SketchAggregate]
) -> DataFrame:
    grouped = df.groupBy(*keys, (F.spark_partition_id() % MERGE_BUCKETS).alias("_lane"))
    partial_df = grouped.agg(
        *(F.expr(f"{agg.build} as {name}") for name, agg in aggregates.items())
    )
    merge_exprs = (
        F.expr(f"{agg.merge.format(name)} as {name}")
        for name, agg in aggregates.items()
    )
    return partial_df.groupBy(*keys).agg(*merge_exprs)


def _estimate_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return one row with ``count<n>`` and ``quantiles<n>`` for the n-th column. Quantiles are null if the count is 0."""
    dtypes = dict(df.dtypes)
    aggregates = {}
    output_exprs = {}
    for index, name in enumerate(columns):
        sketch_type = "bigint" if dtypes[name] in INTEGER_TYPES else "double"
        build_expr = f"kll_sketch_agg_{sketch_type}({sketch_type}({quote(name)}), {QUANTILE_SKETCH_SIZE})"
        aggregates[f"count{index}"] = _SketchAggregate(f"count({quote(name)})")
        aggregates[f"sketch{index}"] = _SketchAggregate(
            build_expr, f"kll_merge_agg_{sketch_type}({{0}}, {QUANTILE_SKETCH_SIZE})"
        )
        output_exprs[f"count{index}"] = f"count{index}"
        quantiles_expr = f"kll_sketch_get_quantile_{sketch_type}(sketch{index}, {literal(probabilities)})"
        output_exprs[f"quantiles{index}"] = (
            f"if(count{index} > 0, {quantiles_expr}, null)"
        )
    return select(_aggregate_sketches(df, [], aggregates), [], output_exprs)


def _build_percentile_buckets(
    quantiles: list[float], count: int
) -> tuple[list[float], list[float]]:
    """Return the bucket splits and each bucket's percentile. Each quantile gets its own bucket so ties get their midrank."""
    splits, ranks, cumulative_count = [-math.inf], [0.0], 0
    for value, tie_count in sorted(Counter(quantiles).items()):
        if splits[-1] == value:
            del splits[-1], ranks[-1]
        splits += [value, math.nextafter(value, math.inf)]
        ranks += [cumulative_count + tie_count / 2, cumulative_count + tie_count]
        cumulative_count += tie_count
    return [*splits, math.inf], [
        min(1.0, rank / len(quantiles) + 0.5 / count) for rank in ranks
    ]
