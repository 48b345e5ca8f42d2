"""Equi-joins that handle skewed join keys.

The right side is measured first. If it is small it is broadcast, and skew does not matter. Otherwise hot keys are
salted and a sort-merge hint prevents a broadcast, because Spark's size estimate ignores rows replicated for salting.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from loanloom.functions.sql import quote, quote_columns
from loanloom.operators.hot_keys import HotKeys

# Maximum number of IDs to inline in a predicate for pushdown. Longer lists use a join.
MAX_INLINE_IDS = 1_000
MAX_BROADCAST_BYTES = 32 * 2**20

Ids = DataFrame | Iterable[object] | None


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated in-memory size is at most ``MAX_BROADCAST_BYTES``. Triggers a full scan."""
    variable_width_types = StringType | BinaryType | ArrayType | MapType | StructType
    length_exprs = [
        f"coalesce(octet_length(string({quote(field.name)})), 0)"
        for field in rows.schema
        if isinstance(field.dataType, variable_width_types)
    ]
    row_bytes_sql = " + ".join([f"{8 * (len(rows.columns) + 2)}L", *length_exprs])
    return (
        rows.selectExpr(f"coalesce(sum({row_bytes_sql}), 0)").first()[0]
        <= MAX_BROADCAST_BYTES
    )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_key: str | None = None,
    preview: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Join skewed ``rows`` to a table with few rows per key. Hot keys are salted and their lookup rows replicated.

    If ``rows`` is expensive to compute, ``preview`` can supply a cheaper DataFrame for hot key detection.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A lookup join cannot be {how!r}: unmatched lookup rows would be repeated."
        )
    if fits_broadcast(lookup_df):
        joined_df = rows.join(F.broadcast(lookup_df), list(keys), how)
    else:
        hot_keys = HotKeys(preview() if preview else rows, keys)
        replicated_df = hot_keys.replicate(lookup_df, "_salt").hint("merge")
        joined_df = hot_keys.salt(rows, "_salt", row_key).join(
            replicated_df, [*keys, "_salt"], how
        )
    lookup_cols = [
        name for name in joined_df.columns if name not in (*rows.columns, "_salt")
    ]
    return joined_df.select(*quote_columns([*rows.columns, *lookup_cols]))


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_row_key: str | None = None,
    right_row_key: str | None = None,
) -> DataFrame:
    """Inner join with skew on either side. Salting both sides distributes a hot key's matches across salt pairs."""
    if fits_broadcast(right):
        return left.join(F.broadcast(right), list(keys))
    left_hot_keys = HotKeys(left, keys)
    right_hot_keys = HotKeys(right, keys)
    left = right_hot_keys.replicate(
        left_hot_keys.salt(left, "_left_salt", left_row_key), "_right_salt"
    )
    right = left_hot_keys.replicate(
        right_hot_keys.salt(right, "_right_salt", right_row_key), "_left_salt"
    ).hint("merge")
    return left.join(right, [*keys, "_left_salt", "_right_salt"]).drop(
        "_left_salt", "_right_salt"
    )


def filter_by_keys(
    rows: DataFrame, key: str, ids: Ids, also: str | None = None, **join_options: object
) -> DataFrame:
    """Return the rows whose ``key`` is in ``ids``, given as Python values or as the first column of a DataFrame.

    ``None`` keeps all rows and an empty list matches none. Null, unmatched and duplicate IDs are ignored. Rows that
    satisfy the SQL predicate ``also`` are kept regardless of their key. ``join_options`` are passed to ``lookup_join``.
    """
    if ids is None:
        return rows
    if isinstance(ids, str):
        raise TypeError("ids must be a collection of ids, not one string.")
    if not isinstance(ids, DataFrame):
        unique_ids = list(dict.fromkeys(value for value in ids if value is not None))
        if len(unique_ids) <= MAX_INLINE_IDS:
            return rows.filter(
                F.col(quote(key)).isin(unique_ids) | F.expr(also or "false")
            )
        ids = rows.sparkSession.createDataFrame(pa.table({key: unique_ids}))
    ids_df = ids.select(F.col(quote(ids.columns[0])).alias(key)).distinct()
    if not also:
        return lookup_join(rows, ids_df, [key], "left_semi", **join_options)
    flagged_df = lookup_join(
        rows,
        ids_df.withColumn("_is_wanted", F.lit(True)),
        [key],
        "left",
        **join_options,
    )
    return flagged_df.filter(f"_is_wanted or ({also})").drop("_is_wanted")
