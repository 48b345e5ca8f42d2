"""Registry of built-in primitives, keyed by name."""

from __future__ import annotations

from collections.abc import Mapping
from difflib import get_close_matches
from typing import TypeVar

from loanloom.primitives import aggregations, arithmetic, dates, sequences
from loanloom.primitives.aggregation_kinds import Aggregation
from loanloom.primitives.transform_kinds import Transform

TRANSFORMS = {
    primitive.name: primitive
    for primitive in (*dates.ALL, *arithmetic.ALL, *sequences.ALL)
}
AGGREGATIONS = {primitive.name: primitive for primitive in aggregations.ALL}

# Used when a request does not specify any primitives.
DEFAULT_AGGREGATIONS = (
    "max",
    "min",
    "mean",
    "count",
    "percent_true",
    "num_unique",
    "mode",
)
DEFAULT_TRANSFORMS = (
    "year",
    "month",
    "day",
    "day_of_year",
    "distance_to_holiday",
    "is_month_end",
    "is_month_start",
    "time_since_previous",
)

_Kind = TypeVar("_Kind", Transform, Aggregation)


class UnknownPrimitiveError(ValueError):
    """Raised when a requested primitive is not in the catalogue."""


def transform(requested: str | Transform, **parameters: object) -> Transform:
    """Resolve a transform from a name or an instance and apply any parameter overrides."""
    return _resolve_primitive(requested, Transform, TRANSFORMS).using(**parameters)


def aggregation(requested: str | Aggregation, **parameters: object) -> Aggregation:
    """Resolve an aggregation from a name or an instance and apply any parameter overrides."""
    return _resolve_primitive(requested, Aggregation, AGGREGATIONS).using(**parameters)


def _resolve_primitive(
    requested: object, primitive_class: type[_Kind], registry: Mapping[str, _Kind]
) -> _Kind:
    if isinstance(requested, primitive_class):
        return requested
    if not isinstance(requested, str):
        raise TypeError(
            f"Expected a name or an instance of {primitive_class.__name__}, not {type(requested).__name__}."
        )
    if requested.lower() not in registry:
        suggestion = "".join(
            f" Did you mean {name!r}?"
            for name in get_close_matches(requested, registry, n=1)
        )
        raise UnknownPrimitiveError(
            f"Unknown {primitive_class.__name__.lower()} {requested!r}.{suggestion}"
        )
    return registry[requested.lower()]
