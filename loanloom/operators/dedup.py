"""Deduplicate rows by key.

These functions use aggregations rather than windows, so partial aggregation removes duplicates before the shuffle and
even a key with billions of rows causes no skew. Null keys compare as equal.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.sql import quote, quote_columns


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the first row per key by ``order``. ``count_as`` names an optional column for the key's row count."""
    return _deduplicate(F.min_by, df, keys, order, count_as)


def keep_last(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the last row per key by ``order``. ``count_as`` names an optional column for the key's row count."""
    return _deduplicate(F.max_by, df, keys, order, count_as)


def keep_any(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return an arbitrary row per key. This is the cheapest option when duplicates are known to be identical."""
    return df.dropDuplicates(list(keys))


def _deduplicate(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_as: str | None,
) -> DataFrame:
    non_key_cols = [name for name in df.columns if name not in keys]
    deduplicated_df = df.groupBy(*quote_columns(keys)).agg(
        agg_func(
            F.struct(*quote_columns(non_key_cols)), F.struct(*quote_columns(order))
        ).alias("_row"),
        F.expr("count(*) as _copies"),
    )
    select_exprs = [
        quote(name) if name in keys else f"_row.{quote(name)}" for name in df.columns
    ]
    if count_as:
        select_exprs.append(f"_copies as {quote(count_as)}")
    return deduplicated_df.selectExpr(*select_exprs)
