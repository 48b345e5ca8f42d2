"""Generate feature definitions by applying primitives to an entity set, using only its schemas.

The method is deep feature synthesis (Kanter and Veeramachaneni, IEEE DSAA 2015). An entity's features are its own
columns, aggregations of its descendants' features, and transforms of either. Every primitive adds one level of depth.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loanloom.logical_types import (
    ANY_CATEGORY,
    ANY_TIME,
    BOOLEAN,
    DATETIME,
    FOREIGN_KEY,
    KEY,
    NUMERIC,
    TIME_INDEX,
    LogicalType,
)
from loanloom.plans.entities import EntitySet, Path
from loanloom.primitives import (
    DEFAULT_AGGREGATIONS,
    DEFAULT_TRANSFORMS,
    Aggregation,
    Call,
    Primitive,
    Transform,
    aggregation,
    transform,
)

# Structural types define a table's keys and ordering; attribute types can be used directly as features.
STRUCTURAL_TYPES = KEY | FOREIGN_KEY | TIME_INDEX
_ATTRIBUTE_TYPES = NUMERIC | ANY_CATEGORY | BOOLEAN


@dataclass(frozen=True)
class Feature:
    """The definition of one column of ``entity``, named after its derivation. A stored column has no primitive."""

    entity: str
    name: str
    logical_type: LogicalType = field(compare=False)
    primitive: Primitive | None = field(default=None, compare=False, repr=False)
    inputs: tuple[Feature, ...] = field(default=(), compare=False, repr=False)
    path: Path = field(
        default=(), compare=False, repr=False
    )  # relationship path to the entity being aggregated
    part: int = field(default=0, compare=False, repr=False)
    stored_as: str = field(
        default="", compare=False, repr=False
    )  # name of a stored column in the source table

    @cached_property
    def depth(self) -> int:
        """The number of stacked primitives."""
        return (
            1 + max((feature.depth for feature in self.inputs), default=0)
            if self.primitive
            else 0
        )

    @cached_property
    def column(self) -> str:
        """The internal column name used for the feature during computation."""
        if self.logical_type in STRUCTURAL_TYPES:
            return self.stored_as
        return (
            "f_"
            + hashlib.blake2b(
                f"{self.entity}.{self.name}".encode(), digest_size=8
            ).hexdigest()
        )

    @property
    def is_transform(self) -> bool:
        """Whether the outermost primitive operates within the feature's own table."""
        return self.primitive is not None and not self.path

    @property
    def call(self) -> Call:
        """The outermost primitive applied to its input columns."""
        return self.primitive(
            *(feature.column for feature in self.inputs), part=self.part
        )


def get_input_features(features: Iterable[Feature]) -> list[Feature]:
    """Return the deduplicated direct inputs of the given features."""
    return list(
        dict.fromkeys(
            input_feature for feature in features for input_feature in feature.inputs
        )
    )


def define_features(
    entities: EntitySet,
    target: str,
    transforms: Iterable[str | Transform] | None = None,
    aggregations: Iterable[str | Aggregation] | None = None,
    max_depth: int = 2,
) -> list[Feature]:
    """Return all type-compatible features of ``target``: attributes first, then derived features by depth and name.

    Omit a primitive list to use the defaults, or pass an empty one to use none. Primitives that match no column are
    skipped; an unknown primitive name raises an error.
    """
    transforms = [
        transform(spec)
        for spec in (DEFAULT_TRANSFORMS if transforms is None else transforms)
    ]
    aggregations = [
        aggregation(spec)
        for spec in (DEFAULT_AGGREGATIONS if aggregations is None else aggregations)
    ]
    _require_distinct_names(transforms)
    _require_distinct_names(aggregations)

    def build_aggregation_features(entity_name: str, depth: int) -> Iterator[Feature]:
        paths = list(entities.descents(entity_name))
        path_counts = Counter(path[-1].child for path in paths)
        for path in paths:
            child = path[-1].child
            path_label = (
                child
                if path_counts[child] == 1
                else ".".join(
                    f"{relationship.child}[{relationship.foreign_key}]"
                    for relationship in path
                )
            )
            yield from _apply_primitives(
                aggregations,
                build_entity_features(child, depth - 1),
                entity_name,
                path,
                path_label,
            )

    def build_entity_features(entity_name: str, depth: int) -> list[Feature]:
        labels = entities[entity_name].labels
        logical_types = entities.logical_types(entity_name)
        features = [
            Feature(
                entity_name, labels.get(column, column), logical_type, stored_as=column
            )
            for column, logical_type in logical_types.items()
        ]
        if depth > 0:
            features += dict.fromkeys(build_aggregation_features(entity_name, depth))
            features += dict.fromkeys(
                _apply_primitives(
                    transforms,
                    [feature for feature in features if feature.depth < depth],
                    entity_name,
                )
            )
        return features

    candidates = build_entity_features(target, max_depth)
    output_features = (
        feature
        for feature in candidates
        if feature.primitive or feature.logical_type in _ATTRIBUTE_TYPES
    )
    return sorted(
        output_features,
        key=lambda feature: (feature.depth, feature.name if feature.primitive else ""),
    )


def describe_features(
    spark: SparkSession, features: Sequence[Feature], **extra_columns: Sequence[str]
) -> DataFrame:
    """Return one row per feature definition, in column order. ``extra_columns`` are added as string columns."""
    columns = {
        "position": pa.array(range(len(features)), pa.int32()),
        "feature_name": pa.array([feature.name for feature in features], pa.string()),
        "logical_type": pa.array(
            [feature.logical_type.label for feature in features], pa.string()
        ),
        "depth": pa.array([feature.depth for feature in features], pa.int32()),
        "primitive": pa.array(
            [feature.primitive and feature.primitive.name for feature in features],
            pa.string(),
        ),
        "inputs": pa.array(
            [
                [f"{source.entity}.{source.name}" for source in feature.inputs]
                for feature in features
            ],
            pa.list_(pa.string()),
        ),
        **{
            name: pa.array(values, pa.string())
            for name, values in extra_columns.items()
        },
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(1)


def _apply_primitives(
    primitives: Sequence[Primitive],
    candidates: Sequence[Feature],
    entity: str,
    path: Path = (),
    path_label: str = "",
) -> Iterator[Feature]:
    """Yield the features of ``entity`` produced by applying each primitive to compatible ``candidates``."""
    source_table = path[-1].child if path else entity
    for primitive in primitives:
        if primitive.tables and source_table not in primitive.tables:
            continue
        param_overrides = [
            f"{key}={primitive.parameters[key]!r}" for key in primitive.overridden
        ]
        for inputs in _matching_inputs(primitive, candidates):
            arguments = ".".join(
                filter(
                    None, [path_label, ", ".join(feature.name for feature in inputs)]
                )
            )
            name = (
                f"{primitive.name.upper()}({', '.join([arguments, *param_overrides])})"
            )
            output_type = primitive.output or inputs[0].logical_type
            for output_index in range(primitive.parts):
                suffix = f"[{output_index}]" if primitive.parts > 1 else ""
                yield Feature(
                    entity,
                    name + suffix,
                    _to_value_type(output_type),
                    primitive,
                    inputs,
                    path,
                    output_index,
                )


def _matching_inputs(
    primitive: Primitive, candidates: Sequence[Feature]
) -> Iterator[tuple[Feature, ...]]:
    """Yield tuples of distinct features that match the primitive's signature, in one order only if it is commutative."""
    candidates_per_input = [
        [feature for feature in candidates if feature.logical_type in accepted_types]
        for accepted_types in primitive.inputs
    ]
    seen = set()
    for inputs in product(*candidates_per_input):
        input_set = frozenset(inputs)
        if len(input_set) < len(inputs) or (
            primitive.commutative and input_set in seen
        ):
            continue
        if (
            primitive.alike
            and len({_get_type_family(feature.logical_type) for feature in inputs}) > 1
        ):
            continue
        seen.add(input_set)
        yield inputs


def _get_type_family(logical_type: LogicalType) -> LogicalType:
    return next(
        (family for family in (ANY_TIME, ANY_CATEGORY) if logical_type in family),
        logical_type,
    )


def _to_value_type(logical_type: LogicalType) -> LogicalType:
    """Map structural types to value types, since a derived column does not inherit a key or time index role."""
    if logical_type not in STRUCTURAL_TYPES:
        return logical_type
    return DATETIME if logical_type is TIME_INDEX else LogicalType.CATEGORICAL


def _require_distinct_names(primitives: Sequence[Primitive]) -> None:
    expressions = {}
    for primitive in primitives:
        if (
            expressions.setdefault(primitive.name.upper(), primitive.expression)
            != primitive.expression
        ):
            raise ValueError(
                f"Two different primitives are both called {primitive.name!r}."
            )
