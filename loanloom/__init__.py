"""Relational feature engineering on Spark: from transaction records to one row of model features per entity."""

from loanloom.logical_types import LogicalType
from loanloom.plans.cutoffs import compute_at_cutoffs
from loanloom.plans.entities import Entity, EntitySet, Relationship, normalize
from loanloom.plans.features import Feature, define_features, describe_features
from loanloom.plans.synthesis import (
    PackedMatrix,
    Synthesis,
    compute_features,
    compute_named,
    compute_packed,
    synthesize,
    to_long,
    with_plain_names,
)
from loanloom.primitives import aggregation, transform

__all__ = [
    "Entity",
    "EntitySet",
    "Feature",
    "LogicalType",
    "PackedMatrix",
    "Relationship",
    "Synthesis",
    "aggregation",
    "compute_at_cutoffs",
    "compute_features",
    "compute_named",
    "compute_packed",
    "define_features",
    "describe_features",
    "normalize",
    "synthesize",
    "to_long",
    "transform",
    "with_plain_names",
]
