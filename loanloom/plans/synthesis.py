"""End-to-end feature synthesis and output formats for the feature matrix."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from loanloom.functions.parsing import INTEGER_TYPES
from loanloom.functions.sql import literal, quote, quote_columns, select
from loanloom.plans.entities import EntitySet
from loanloom.plans.features import Feature, define_features, describe_features
from loanloom.plans.rollup import Rollup, Scope
from loanloom.plans.wide import SLICE_WIDTH, compute_in_arrays
from loanloom.primitives import Aggregation, Transform


class Synthesis(NamedTuple):
    """A feature matrix and the definitions of its non-key columns."""

    matrix: DataFrame
    features: list[Feature]


class PackedMatrix(NamedTuple):
    """A matrix too wide for one column per feature. ``rows`` has the key, then one array column per Spark type.

    ``arrays`` lists the features in each array, in order.
    """

    rows: DataFrame
    arrays: dict[str, list[Feature]]

    def select(self, *names: str) -> DataFrame:
        """Return the key and the named features as top-level columns."""
        element_exprs = _array_element_exprs(self.arrays)
        return select(
            self.rows,
            self.rows.columns[:1],
            {name: element_exprs[name] for name in names},
        )

    def describe(self) -> DataFrame:
        """Return the feature definitions as a DataFrame, with the SQL to access each feature in ``element``."""
        features = [
            feature
            for array_features in self.arrays.values()
            for feature in array_features
        ]
        return describe_features(
            self.rows.sparkSession,
            features,
            element=list(_array_element_exprs(self.arrays).values()),
        )


def synthesize(
    entities: EntitySet,
    target: str,
    transforms: Iterable[str | Transform] | None = None,
    aggregations: Iterable[str | Aggregation] | None = None,
    *,
    max_depth: int = 2,
    **options: object,
) -> Synthesis:
    """Define and compute all features of ``target``. ``options`` are passed to ``compute_features``."""
    features = define_features(entities, target, transforms, aggregations, max_depth)
    return Synthesis(compute_features(entities, target, features, **options), features)


def compute_features(
    entities: EntitySet,
    target: str,
    features: Sequence[Feature],
    *,
    scope: Scope = "table",
    cutoff: date | None = None,
    calendar: DataFrame | None = None,
    sort: bool = False,
) -> DataFrame:
    """Return one row per ``target`` row, with its key followed by a column named after each feature.

    ``scope`` sets the window for ordered transforms: the whole ``table``, so one parent's features depend on other
    parents, or only the parent ``entity``. ``cutoff`` filters out rows whose time index is later or null.
    ``calendar`` is used by the holiday primitives. ``sort`` orders the result by the target's ordering columns.
    """
    rollup = Rollup(entities, scope, cutoff, calendar)
    owner = _resolve_owner_column(entities, target, features)
    order_cols = quote_columns(rollup.layout(target).order)
    if len(features) > SLICE_WIDTH:
        df, arrays = compute_in_arrays(rollup, target, features, owner)
        exprs = _array_element_exprs(arrays)
    else:
        df, exprs = rollup.table(target, features, owner), {
            f.name: quote(f.column) for f in features
        }
        if sort and any(feature.path for feature in features):
            # A sort samples its range bounds by running everything since the last shuffle, which would aggregate twice.
            df = df.repartition(*order_cols)
    if sort:
        df = df.orderBy(*order_cols)
    return select(
        df,
        [entities[target].key],
        {feature.name: exprs[feature.name] for feature in features},
    )


def compute_packed(
    entities: EntitySet, target: str, features: Sequence[Feature], **options: object
) -> PackedMatrix:
    """Like ``compute_features`` without ``sort``, but packed into arrays to support tens of thousands of features."""
    rollup = Rollup(entities, **options)
    df, arrays = compute_in_arrays(
        rollup, target, features, _resolve_owner_column(entities, target, features)
    )
    cols_by_type = defaultdict(list)
    for name, data_type in df.select(*arrays).dtypes:
        cols_by_type[
            re.sub(r"\W+", "_", data_type.removeprefix("array<")) + "values"
        ].append(name)
    packed_df = select(
        df,
        [entities[target].key],
        {
            name: f"concat({', '.join(cols_by_type[name])})"
            for name in sorted(cols_by_type)
        },
    )
    features_by_type = {
        name: [feature for column in cols_by_type[name] for feature in arrays[column]]
        for name in sorted(cols_by_type)
    }
    return PackedMatrix(packed_df, features_by_type)


def compute_named(
    entities: EntitySet,
    target: str,
    features: Sequence[Feature],
    columns: Mapping[str, str],
    **options: object,
) -> DataFrame:
    """Compute a subset of ``features``. ``columns`` maps each output column to a feature name."""
    features_by_name = {feature.name: feature for feature in features}
    missing_names = [name for name in columns.values() if name not in features_by_name]
    if missing_names:
        raise KeyError(f"The request does not define {', '.join(missing_names)}.")
    matrix = compute_features(
        entities,
        target,
        [features_by_name[name] for name in columns.values()],
        **options,
    )
    return matrix.toDF(entities[target].key, *columns)


def with_plain_names(matrix: DataFrame) -> DataFrame:
    """Rename ``MEAN(loans.fee)`` to ``mean_loans_fee``, for systems that accept only plain identifiers."""
    names = [re.sub(r"\W+", "_", name).strip("_").lower() for name in matrix.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"Several features would be called {', '.join(duplicates)}.")
    return matrix.toDF(*names)


def to_long(matrix: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot a matrix to ``feature_name`` rows with a ``number_value`` (booleans as 0 or 1) or a ``text_value``."""
    # Reference columns by position, because feature names may differ only in case.
    positional_cols = {
        f"_column{index}": field for index, field in enumerate(matrix.dtypes)
    }
    stack_args, key_exprs = [], {}
    for column, (name, data_type) in positional_cols.items():
        if name in keys:
            key_exprs[name] = f"{column} as {quote(name)}"
        else:
            is_numeric = data_type in (
                *INTEGER_TYPES,
                "float",
                "double",
                "boolean",
            ) or data_type.startswith("decimal")
            number_expr, text_expr = (
                (column, "null") if is_numeric else ("null", column)
            )
            stack_args.append(
                f"{literal(name)}, double({number_expr}), string({text_expr})"
            )
    stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) as (feature_name, number_value, text_value)"
    return matrix.toDF(*positional_cols).selectExpr(
        *(key_exprs[name] for name in keys), stack_expr
    )


def _resolve_owner_column(
    entities: EntitySet, target: str, features: Sequence[Feature]
) -> str:
    """Validate the target and return the column that partitions its ordered transforms in entity scope."""
    if entities[target].key is None:
        raise ValueError(f"{target} needs a key to be the target.")
    if any(feature.entity != target for feature in features):
        raise ValueError(f"All features must belong to {target}.")
    return next(iter(entities.foreign_keys(target)), entities[target].key)


def _array_element_exprs(arrays: Mapping[str, Sequence[Feature]]) -> dict[str, str]:
    return {
        f.name: f"{array}[{index}]"
        for array, features in arrays.items()
        for index, f in enumerate(features)
    }
