"""Partition a corpus into shards of equal byte size and similar metadata, using a k-d tree built in Spark SQL.

Each node is split at the byte-weighted median of its widest dimension until the leaves reach the target size. Medians
are exact: all nodes of a level are sorted together, in blocks across the cluster, and only the row where a node's
cumulative size reaches the midpoint is collected. The tree is fitted on a narrow projection and then embedded in the
query plan as a literal, so the text is shuffled only once, for the final sort.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from loanloom.functions.sql import with_columns_evaluated_once, literal, quote
from loanloom.llm.documents import TEXT, restore_column_names, alias_columns_by_position
from loanloom.operators.blocks import NarrowProjection
from loanloom.operators.ordered import OrderedRows
from loanloom.workspace import materialize

# A sort key is a 30-bit coordinate followed by 32 bits of the document hash, which spread ties across a split.
_COORDINATE_RANGE = 2**30
_MAX_KEY_SENTINEL = 2**62


class _Split(NamedTuple):
    """A k-d tree split. Documents whose sort key in ``dimension`` is at most ``key`` go to the left child."""

    dimension: int = 0
    key: int = _MAX_KEY_SENTINEL


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    target_bytes: int | None = None,
    shards: int | None = None,
    order: Sequence[str | Column] = (),
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes of the text plus 1), and ``shard`` and ``slot`` (both consecutive from 0) to ``docs``.

    Pass either ``target_bytes`` or the number of ``shards``, from which the target size is derived. A node with an odd
    number of leaves is split in proportion to its children's leaf counts. A shard deviates from the target by at most
    about one document, and can be empty if there are very few documents.

    Slots are assigned by ``order``, such as a curriculum position, with nulls first. Ties are broken by hash, so
    without an order each shard is in pseudo-random order. The result is range-partitioned by shard and slot.

    Numeric and date ``dimensions`` are min-max scaled over the corpus, and other types are hashed. Null, NaN and
    infinite values sort first. A null text has size 1. Documents that tie in every dimension are split like any others;
    duplicate rows stay in the same shard and each get their own slot. Other columns pass through.
    """
    if (
        (target_bytes is None) == (shards is None)
        or (target_bytes or shards or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "Give at least one dimension, and either a positive target_bytes or shards."
        )
    types = [field.dataType for field in docs.select(*map(quote, dimensions)).schema]
    sort_columns = {
        f"turn{i}": F.col(quote(col)) if isinstance(col, str) else col
        for i, col in enumerate(order)
    }
    wide_df = docs.select(
        *alias_columns_by_position(docs),
        F.expr(f"octet_length({TEXT}) + 1L as size"),
        F.expr(f"xxhash64(doc_id, {TEXT}) as draw"),
        F.expr(f"array({', '.join(map(_to_numeric_sql, dimensions, types))}) as point"),
        *(col.alias(name) for name, col in sort_columns.items()),
    )
    wide_df = wide_df.withColumn("turn", F.struct(*sort_columns, "draw")).drop(
        *sort_columns
    )
    narrow_df = materialize(wide_df.drop("row"))
    points_df = materialize(
        narrow_df.groupBy("draw", "point").agg(F.sum("size").alias("size"))
    )
    stats = points_df.selectExpr(
        "coalesce(sum(size), 0) as bytes", *_bounds_sql("point", len(dimensions))
    ).first()
    shards = shards or max(math.ceil(stats.bytes / target_bytes), 1)

    keys_sql = f"array({', '.join(map(_sort_key_sql, range(len(dimensions)), stats.lows, stats.highs))})"
    levels, leaf_counts = [], [shards]
    while max(leaf_counts) > 1:
        assigned_df = with_columns_evaluated_once(
            points_df, keys=keys_sql, node=_tree_node_sql(keys_sql, levels)
        )
        levels.append(_find_median_splits(assigned_df, leaf_counts, len(dimensions)))
        leaf_counts = [
            half for count in leaf_counts for half in (count - count // 2, count // 2)
        ]

    shard = F.expr(
        f"{_array_literal_sql(list(accumulate(leaf_counts, initial=0)), 'int')}[{_tree_node_sql(keys_sql, levels)}]"
    )
    wide_df, narrow_df = (
        df.withColumn("shard", shard).drop("draw", "point")
        for df in (wide_df, narrow_df)
    )
    ordered = OrderedRows(
        wide_df,
        order=["turn"],
        keys=["shard"],
        outline=NarrowProjection(narrow_df, stats.bytes),
    )
    return restore_column_names(
        ordered.with_columns({"slot": ordered.position() - 1}),
        docs.columns,
        ["size", "shard", "slot"],
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` as Parquet, partitioned by shard, with files in slot order."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _find_median_splits(
    assigned_df: DataFrame, leaf_counts: Sequence[int], n_dimensions: int
) -> list[_Split]:
    """Find the split for each node of one tree level. ``leaf_counts[node]`` is the number of shards under the node."""
    targets = [None] * len(leaf_counts)
    aggregations = map(
        F.expr, ["sum(size) as bytes", *_bounds_sql("keys", n_dimensions)]
    )
    for row in assigned_df.groupBy("node").agg(*aggregations).collect():
        if (count := leaf_counts[row.node]) > 1:
            widths = [
                (high >> 32) - (low >> 32) for low, high in zip(row.lows, row.highs)
            ]
            targets[row.node] = {
                "widest": widths.index(max(widths)),
                "goal": row.bytes * (count - count // 2) // count,
            }

    targets_df = assigned_df.withColumn(
        "aim",
        F.expr(
            f"{_array_literal_sql(targets, 'struct<widest: int, goal: bigint>')}[node]"
        ),
    )
    targets_df = targets_df.filter("aim is not null").selectExpr(
        "node", "draw", "size", "aim.*", "keys[aim.widest] as key"
    )
    ordered = OrderedRows(targets_df, order=["key", "draw"], keys=["node"])
    cumulative_df = ordered.with_columns(
        {"excess": ordered.running_sum("size") - F.col("goal")}
    )

    splits = [_Split()] * len(leaf_counts)
    for median in cumulative_df.filter("excess > 0 and excess <= size").collect():
        splits[median.node] = _Split(
            median.widest,
            median.key if 2 * median.excess <= median.size else median.key - 1,
        )
    return splits


def _tree_node_sql(keys_sql: str, levels: Sequence[Sequence[_Split]]) -> str:
    """Build SQL that traverses the tree ``levels`` using a document's sort keys and returns the node index reached."""
    tree_sql = _array_literal_sql(
        [[split._asdict() for split in splits] for splits in levels],
        "array<struct<dimension: int, key: bigint>>",
    )
    child_sql = "2 * node + int(own[cuts[node].dimension] > cuts[node].key)"
    return f"transform(array({keys_sql}), own -> aggregate({tree_sql}, 0, (node, cuts) -> {child_sql}))[0]"


def _array_literal_sql(values: Sequence[object], element_type: str) -> str:
    """Build SQL that represents ``values`` as a single array constant, regardless of length."""
    return f"from_json({literal(json.dumps(values))}, 'array<{element_type}>')"


def _bounds_sql(array_col: str, n_dimensions: int) -> list[str]:
    return [
        f"array({', '.join(f'{agg_func}({array_col}[{index}])' for index in range(n_dimensions))}) as {name}"
        for agg_func, name in (("min", "lows"), ("max", "highs"))
    ]


def _to_numeric_sql(name: str, data_type: DataType) -> str:
    column = quote(name)
    if isinstance(data_type, DateType | TimestampType | TimestampNTZType):
        return f"double(timestamp({column}))"
    if isinstance(data_type, NumericType):
        # Halve the values so that the difference between any two cannot overflow to infinity.
        return f"if(abs(double({column})) < double('inf'), double({column}) / 2, null)"
    return f"nvl2({column}, double(xxhash64(string({column}))), null)"


def _sort_key_sql(index: int, low: float | None, high: float | None) -> str:
    scaled = f"(point[{index}] - {literal(low)}) / {literal(high - low if high != low else 1.0)}"
    coordinate = f"coalesce(1 + floor({scaled} * {_COORDINATE_RANGE - 2}), 0)"
    return f"shiftleft({coordinate}, 32) | (draw & {2**32 - 1})"
