"""Primitives: the named, typed operations used to build features."""

from loanloom.primitives.aggregation_kinds import (
    Aggregation,
    DeviationAggregation,
    FrequencyAggregation,
    RankedAggregation,
    Running,
    ShiftedAggregation,
    aggregate_rows,
)
from loanloom.primitives.base import Call, Layout, Primitive
from loanloom.primitives.catalogue import (
    AGGREGATIONS,
    DEFAULT_AGGREGATIONS,
    DEFAULT_TRANSFORMS,
    TRANSFORMS,
    UnknownPrimitiveError,
    aggregation,
    transform,
)
from loanloom.primitives.transform_kinds import (
    OrderedTransform,
    Transform,
    transform_rows,
)

__all__ = [
    "AGGREGATIONS",
    "DEFAULT_AGGREGATIONS",
    "DEFAULT_TRANSFORMS",
    "TRANSFORMS",
    "Aggregation",
    "Call",
    "DeviationAggregation",
    "FrequencyAggregation",
    "Layout",
    "OrderedTransform",
    "Primitive",
    "RankedAggregation",
    "Running",
    "ShiftedAggregation",
    "Transform",
    "UnknownPrimitiveError",
    "aggregate_rows",
    "aggregation",
    "transform",
    "transform_rows",
]
