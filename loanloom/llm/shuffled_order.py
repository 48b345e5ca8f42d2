"""Prefix sums in pseudo-random order, for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.operators.joins import lookup_join
from loanloom.operators.ordered import OrderedRows
from loanloom.workspace import materialize, shuffle_width

_BUCKETS_PER_TASK = 4


def with_exclusive_prefix_sum(
    df: DataFrame, group_col: str, fraction_sql: str, value_sql: str
) -> DataFrame:
    """Add ``before``: the sum of ``value_sql`` over the rows in the same group that have a smaller 64-bit ``draw``.

    ``draw`` is a hash, so equal-width ranges give evenly sized buckets. Each group gets buckets in proportion to its
    fraction of the table (``fraction_sql``), which does not affect the result. ``group_col`` must not be null, and ties
    on ``draw`` are ordered arbitrarily.
    """
    n_buckets_sql = (
        f"ceil({_BUCKETS_PER_TASK * shuffle_width(df.sparkSession)} * ({fraction_sql}))"
    )
    bucket = F.expr(
        f"shiftright((shiftright(draw, 32) + {2**31}) * bigint({n_buckets_sql}), 32)"
    )

    totals_df = materialize(
        df.groupBy(group_col, bucket.alias("bucket")).agg(
            F.expr(f"sum({value_sql}) as total")
        )
    )
    ordered = OrderedRows(totals_df, order=["bucket"], keys=[group_col])
    offsets_df = ordered.with_columns(
        {"carried": ordered.running_sum("total") - F.col("total")}
    )
    offsets_df = materialize(offsets_df.drop("total"))

    window = (
        Window.partitionBy(group_col, "bucket")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_sum = F.sum(F.expr(value_sql)).over(window)
    joined_df = lookup_join(
        df.withColumn("bucket", bucket), offsets_df, [group_col, "bucket"], "left"
    )
    return joined_df.withColumn(
        "before", F.col("carried") + F.zeroifnull(local_sum)
    ).drop("bucket", "carried")
