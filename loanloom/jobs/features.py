"""Feature synthesis for loan data: one row of features per customer."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from loanloom.jobs.records import load_loans
from loanloom.logical_types import LogicalType
from loanloom.operators.casts import mark_categorical
from loanloom.operators.joins import Ids
from loanloom.plans.cutoffs import compute_at_cutoffs
from loanloom.plans.entities import Entity, EntitySet, normalize
from loanloom.plans.features import define_features, describe_features
from loanloom.plans.synthesis import Synthesis, synthesize
from loanloom.primitives import Aggregation, Transform, aggregation, transform
from loanloom.schema import CATEGORY_COLUMNS, SOURCE_FIELD_NAMES
from loanloom.sources.sinks import require_new, write_all, write_json_records


def build_loan_entity_set(
    loans: DataFrame, logical_types: Mapping[str, LogicalType] | None = None
) -> EntitySet:
    """Normalize flat loans into a ``customers`` entity holding the income and a time-indexed ``loans`` entity.

    Status and term are categorical unless overridden by ``logical_types``.
    """
    loan_entity = Entity(
        "loans",
        mark_categorical(loans, CATEGORY_COLUMNS),
        "loan_id",
        "loan_date",
        logical_types or {},
    )
    return normalize(
        loan_entity, "customers", "customer_id", attributes=["annual_income"]
    )


def build_customer_feature_matrix(
    loans: DataFrame,
    transforms: Iterable[str | Transform] | None = None,
    aggregations: Iterable[str | Aggregation] | None = None,
    logical_types: Mapping[str, LogicalType] | None = None,
    **options: object,
) -> Synthesis:
    """Synthesise features per customer from a flat loan table. ``options`` are passed to ``synthesize``."""
    return synthesize(
        build_loan_entity_set(loans, logical_types),
        "customers",
        transforms,
        aggregations,
        **options,
    )


def build_feature_matrix_at_cutoffs(
    loans: DataFrame,
    cutoffs: DataFrame,
    transforms: Iterable[str | Transform] | None = None,
    aggregations: Iterable[str | Aggregation] | None = None,
    **options: object,
) -> Synthesis:
    """Add point-in-time features to each (``customer_id``, ``cutoff_date``) from the customer's loans up to that date.

    ``options`` are passed to ``compute_at_cutoffs``.
    """
    entities = build_loan_entity_set(loans)
    features = define_features(entities, "customers", transforms, aggregations)
    return Synthesis(
        compute_at_cutoffs(
            entities, "customers", features, cutoffs, "cutoff_date", **options
        ),
        features,
    )


def resolve_primitives(
    transforms: Iterable[str | Transform] | None,
    aggregations: Iterable[str | Aggregation] | None,
) -> tuple[list[Transform] | None, list[Aggregation] | None]:
    """Resolve primitive names up front, so that an unknown name fails before anything is read or written."""
    return (
        (
            None
            if transforms is None
            else [transform(primitive) for primitive in transforms]
        ),
        (
            None
            if aggregations is None
            else [aggregation(primitive) for primitive in aggregations]
        ),
    )


def write_feature_records(
    documents: DataFrame,
    output: str,
    transforms: Iterable[str | Transform] | None = None,
    aggregations: Iterable[str | Aggregation] | None = None,
    customers: Ids = None,
    **options: object,
) -> Synthesis:
    """Compute the requested features from JSON documents, and return the written matrix with its definitions.

    The customer filter is applied first, so table-wide transforms use only those customers' loans. Three JSON
    directories are written under ``output``: ``features`` ordered by each customer's first appearance, the feature
    ``definitions``, and the ``rejected`` documents.
    """
    spark = documents.sparkSession
    require_new(spark, output)
    primitives = resolve_primitives(transforms, aggregations)
    loans, rejected = load_loans(documents, customers, flag_sample=True)
    matrix, features = build_customer_feature_matrix(
        loans, *primitives, sort=True, **options
    )
    tables = {
        "features": matrix.withColumnsRenamed(SOURCE_FIELD_NAMES),
        "definitions": describe_features(spark, features),
        "rejected": rejected,
    }
    return Synthesis(
        write_all(tables, output, write_json_records)["features"], features
    )
