"""Compute thousands of features, packed into arrays.

Query planning and compilation time grow superlinearly with column count, so no plan has a column per feature.
Columns with the same aggregations are stacked into one, and a transform that applies to many columns or column pairs
is mapped over an array of them. Both cases need only one expression. Remaining features are computed in narrow slices.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.numeric import finite_or_null
from loanloom.functions.sql import (
    with_sql_columns,
    with_columns_evaluated_once,
    literal,
    quote,
    quote_columns,
    select,
)
from loanloom.operators.hot_keys import (
    MAX_GATHERED_ROWS,
    GroupsBySize,
    GroupSize,
    find_dominant_keys,
)
from loanloom.plans.entities import Path
from loanloom.plans.features import Feature, get_input_features
from loanloom.plans.rollup import ANCESTOR_COL, Rollup, group_by_path
from loanloom.primitives import Layout, Transform, aggregate_rows
from loanloom.primitives.array_forms import has_array_forms, reduce_arrays
from loanloom.workspace import run_concurrently, materialize

# Maximum number of feature columns per plan, and minimum number of columns that justifies a shared expression.
SLICE_WIDTH = 200
MIN_STACKED_COLUMNS = 8


class PackedFeatures(NamedTuple):
    """A keyed DataFrame with array columns, and the features stored in each array, in element order."""

    rows: DataFrame
    arrays: dict[str, list[Feature]]


def compute_in_arrays(
    rollup: Rollup, entity_name: str, features: Sequence[Feature], owner: str
) -> PackedFeatures:
    """Return an entity's key and ordering columns, with ``features`` packed into at most a few hundred arrays."""
    spark = rollup.entities[entity_name].rows.sparkSession
    layout = rollup.layout(entity_name)
    base_features = [feature for feature in features if not feature.primitive]
    transform_features = [feature for feature in features if feature.is_transform]
    aggs_by_path = group_by_path(features)

    def materialize_entity() -> DataFrame:
        return materialize(
            rollup.table(
                entity_name,
                [*base_features, *get_input_features(transform_features)],
                owner,
            )
        )

    def materialize_descendants(path: Path) -> DataFrame:
        return materialize(
            rollup.descendants(path, get_input_features(aggs_by_path[path]))
        )

    df, *sources = run_concurrently(
        spark,
        [
            materialize_entity,
            *(partial(materialize_descendants, path) for path in aggs_by_path),
        ],
    )
    jobs = []
    for source, agg_features in zip(sources, aggs_by_path.values()):
        groups = GroupsBySize(
            source,
            [ANCESTOR_COL],
            find_dominant_keys(source, [ANCESTOR_COL], MAX_GATHERED_ROWS),
        )
        stacks, remaining = _find_stacks(agg_features, dict(source.dtypes))
        jobs += [partial(_aggregate_stacked, rollup, groups, stack) for stack in stacks]
        jobs += [
            partial(_aggregate, rollup, groups, chunk)
            for chunk in _chunk_features(remaining)
        ]
    families, remaining = _find_families(transform_features, dict(df.dtypes))
    for batch in _group_by(remaining, lambda feature: type(feature.primitive)):
        jobs += [
            partial(_transform, rollup, df, chunk, owner)
            for chunk in _chunk_features(batch)
        ]

    packed = _merge_slices(
        _pack(df, base_features), run_concurrently(spark, jobs), layout.key
    )
    packed = _apply_transform_families(rollup, packed, families)
    return packed._replace(
        rows=packed.rows.select(*quote_columns([*layout.order, *packed.arrays]))
    )


def _merge_slices(
    packed: PackedFeatures, slices: Sequence[PackedFeatures], key: str
) -> PackedFeatures:
    """Add the arrays from all slices, using a union and a single groupBy to avoid a long chain of joins."""
    if not slices:
        return packed
    slice_dfs = {}
    exprs = {}
    arrays = dict(packed.arrays)
    for index, feature_slice in enumerate(slices):
        slice_col, dtypes = f"_slice{index}", dict(feature_slice.rows.dtypes)
        slice_dfs[slice_col] = feature_slice.rows.select(
            quote(feature_slice.rows.columns[0]), F.struct(*feature_slice.arrays)
        ).toDF(key, slice_col)
        for name, features in feature_slice.arrays.items():
            defaults = literal(
                [
                    feature.primitive.empty if feature.path else None
                    for feature in features
                ]
            )
            exprs[f"{slice_col}_{name}"] = (
                f"coalesce({slice_col}.{name}, cast({defaults} as {dtypes[name]}))"
            )
            arrays[f"{slice_col}_{name}"] = features
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), slice_dfs.values()
    )
    merged_df = union_df.groupBy(quote(key)).agg(
        *(
            F.expr(f"get(collect_list({slice_col}), 0) as {slice_col}")
            for slice_col in slice_dfs
        )
    )
    # Spark estimates each array as one element, so without the hint it would broadcast a table as large as the result.
    return PackedFeatures(
        with_sql_columns(
            packed.rows.join(merged_df.hint("merge"), key, "left"), exprs
        ).drop(*slice_dfs),
        arrays,
    )


def _apply_transform_families(
    rollup: Rollup, packed: PackedFeatures, families: Sequence[list[Feature]]
) -> PackedFeatures:
    """Add one array per family by mapping the family's transform over each feature's operands."""
    if not families:
        return packed
    dtypes = dict(packed.rows.dtypes)
    operands = get_input_features(feature for family in families for feature in family)
    operand_arrays = {
        f"_pool{index}": group
        for index, group in enumerate(_group_by(operands, lambda f: dtypes[f.column]))
    }
    array_by_operand = {
        feature: name for name, group in operand_arrays.items() for feature in group
    }
    index_by_operand = {
        feature: index
        for group in operand_arrays.values()
        for index, feature in enumerate(group)
    }

    arrays = {f"_family{index}": family for index, family in enumerate(families)}
    exprs = {}
    for name, family in arrays.items():
        [call] = rollup.calls(family[:1]).values()
        indices_json = json.dumps(
            [[index_by_operand[f] for f in feature.inputs] for feature in family]
        )
        element_expr = call.primitive.sql(
            *(
                f"{array_by_operand[f]}[_choice[{i}]]"
                for i, f in enumerate(family[0].inputs)
            )
        )
        exprs[name] = (
            f"transform(from_json('{indices_json}', 'array<array<int>>'), _choice -> {element_expr})"
        )

    df = with_sql_columns(
        with_columns_evaluated_once(
            packed.rows,
            **{name: _array_sql(group) for name, group in operand_arrays.items()},
        ),
        exprs,
    )
    float_cols = [
        name
        for name, data_type in df.dtypes
        if name in arrays and data_type in ("array<float>", "array<double>")
    ]
    df = with_sql_columns(
        df,
        {
            name: f"transform({name}, _number -> {finite_or_null('_number')})"
            for name in float_cols
        },
    )
    return PackedFeatures(df, packed.arrays | arrays)


def _transform(
    rollup: Rollup, source: DataFrame, features: list[Feature], owner: str
) -> PackedFeatures:
    entity_name = features[0].entity
    layout = rollup.layout(entity_name)
    required_cols = dict.fromkeys(
        [owner, *layout.order, *(f.column for f in get_input_features(features))]
    )
    transformed_df = rollup.transform(
        source.selectExpr(*quote_columns(required_cols)), entity_name, features, owner
    )
    return _materialize_packed(_pack(transformed_df, features), layout.key)


def _aggregate(
    rollup: Rollup, groups: GroupsBySize, features: list[Feature]
) -> PackedFeatures:
    def aggregate(rows: DataFrame, size: GroupSize) -> DataFrame:
        return aggregate_rows(
            rows,
            _build_layout(rollup, features, size),
            rollup.calls(features),
            in_arrays=True,
        )

    return _materialize_packed(_pack(groups.apply(aggregate), features), ANCESTOR_COL)


def _aggregate_stacked(
    rollup: Rollup, groups: GroupsBySize, stack: list[list[Feature]]
) -> PackedFeatures:
    """Aggregate a ``stack``: one feature list per input column, each with the same primitives in the same order."""
    template = stack[0]
    calls = {
        name: call._replace(columns=("_input", *call.columns[1:]))
        for name, call in rollup.calls(template).items()
    }
    explode_expr = f"posexplode({_array_sql(features[0].inputs[0] for features in stack)}) as (_layer, _input)"
    arrays = dict(zip(calls, map(list, zip(*stack))))
    calls_by_array = {
        name: list(rollup.calls(features).values()) for name, features in arrays.items()
    }

    def aggregate(rows: DataFrame, size: GroupSize) -> DataFrame:
        if has_array_forms(
            rows, _build_layout(rollup, template, size), chain(*calls_by_array.values())
        ):
            return reduce_arrays(
                rows, _build_layout(rollup, template, size), calls_by_array
            )
        agg_df = aggregate_rows(
            rows.selectExpr("*", explode_expr),
            _build_layout(rollup, template, size, "_layer"),
            calls,
        )
        collected_df = agg_df.groupBy(ANCESTOR_COL).agg(
            F.sort_array(F.collect_list(F.struct("_layer", *calls))).alias("_all")
        )
        return select(
            collected_df, [ANCESTOR_COL], {name: f"_all.{name}" for name in calls}
        )

    return _materialize_packed(
        PackedFeatures(groups.apply(aggregate), arrays), ANCESTOR_COL
    )


def _build_layout(
    rollup: Rollup,
    agg_features: Sequence[Feature],
    size: GroupSize,
    *subgroup_cols: str,
) -> Layout:
    return replace(
        rollup.layout(agg_features[0].path[-1].child, ANCESTOR_COL, *subgroup_cols),
        group_size=size,
    )


def _pack(rows: DataFrame, features: Sequence[Feature]) -> PackedFeatures:
    """Add one array per data type, holding the feature columns of ``rows`` with that type."""
    dtypes = dict(rows.dtypes)
    type_groups = _group_by(features, lambda feature: dtypes[feature.column])
    arrays = {f"_array{index}": group for index, group in enumerate(type_groups)}
    return PackedFeatures(
        with_sql_columns(
            rows, {name: _array_sql(group) for name, group in arrays.items()}
        ),
        arrays,
    )


def _materialize_packed(packed: PackedFeatures, key: str) -> PackedFeatures:
    return packed._replace(
        rows=materialize(packed.rows.select(quote(key), *packed.arrays))
    )


def _find_stacks(
    features: list[Feature], dtypes: dict[str, str]
) -> tuple[list[list[list[Feature]]], list[Feature]]:
    """Return stacks (large groups of columns with the same type and aggregations) and the remaining features."""

    def get_signature(column_aggs: list[Feature]) -> Hashable:
        return dtypes[column_aggs[0].inputs[0].column], *(
            (f.primitive, f.inputs[1:], f.part) for f in column_aggs
        )

    aggs_by_input = _group_by(
        (feature for feature in features if feature.inputs),
        lambda feature: feature.inputs[0],
    )
    stacks = [
        stack
        for stack in _group_by(aggs_by_input, get_signature)
        if len(stack) >= MIN_STACKED_COLUMNS
    ]
    stacked_features = {
        feature for stack in stacks for column_aggs in stack for feature in column_aggs
    }
    return stacks, [feature for feature in features if feature not in stacked_features]


def _find_families(
    features: list[Feature], dtypes: dict[str, str]
) -> tuple[list[list[Feature]], list[Feature]]:
    """Return families (large groups with the same SQL transform and operand types) and the remaining features."""
    row_wise_features = (
        feature for feature in features if type(feature.primitive) is Transform
    )
    sql_features = (
        feature
        for feature in row_wise_features
        if not callable(feature.primitive.expression)
    )
    candidates = _group_by(
        sql_features,
        lambda feature: (
            feature.primitive,
            *(dtypes[f.column] for f in feature.inputs),
        ),
    )
    families = [family for family in candidates if len(family) >= MIN_STACKED_COLUMNS]
    family_features = {feature for family in families for feature in family}
    return families, [feature for feature in features if feature not in family_features]


def _array_sql(features: Iterable[Feature]) -> str:
    return f"array({', '.join(quote_columns(feature.column for feature in features))})"


def _group_by(items: Iterable, key: Callable[..., Hashable]) -> list[list]:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return list(groups.values())


def _chunk_features(features: list[Feature]) -> list[list[Feature]]:
    return [
        features[start : start + SLICE_WIDTH]
        for start in range(0, len(features), SLICE_WIDTH)
    ]
