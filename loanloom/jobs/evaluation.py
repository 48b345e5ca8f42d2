"""Evaluate features before modelling: predictive power for default, pairwise correlation and drift."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.sql import literal
from loanloom.jobs.features import build_loan_entity_set, resolve_primitives
from loanloom.jobs.summary import SUMMARY_FEATURES, summarize
from loanloom.logical_types import NUMERIC
from loanloom.operators.association import (
    compute_auc,
    correlations,
    compute_ks_distances,
)
from loanloom.plans.features import define_features
from loanloom.plans.synthesis import compute_features
from loanloom.primitives import Aggregation, Transform

BACKTEST_FEATURES = (
    "annual_income",
    *(name for name in SUMMARY_FEATURES if not name.endswith("_date")),
)


def backtest_summary(loans: DataFrame, since: date) -> DataFrame:
    """Measure how well each numeric customer summary feature, computed from loans before ``since``, predicts default.

    The label is whether the customer's first settled loan on or after that date defaulted. Each feature is evaluated
    on customers with earlier loans, a label and a non-null value. An ``auc`` of 0.5 means no predictive power.
    """
    customer_loans = loans.filter("customer_id is not null")
    first_income = F.min_by("annual_income", "loan_id").alias("annual_income")
    history = summarize(
        customer_loans.filter(f"loan_date < {literal(since)}"),
        ["customer_id"],
        first_income,
    )
    labels = (
        customer_loans.filter(
            f"loan_date >= {literal(since)} and loan_status in (0, 1)"
        )
        .groupBy("customer_id")
        .agg(F.expr("min_by(loan_status, struct(loan_date, loan_id)) = 1 as defaulted"))
    )
    auc_scores = compute_auc(
        history.join(labels, "customer_id"), BACKTEST_FEATURES, "defaulted"
    )
    return auc_scores.toDF("feature_name", "case_count", "default_count", "auc")


def correlate_features(
    loans: DataFrame,
    transforms: Iterable[str | Transform] | None = None,
    aggregations: Iterable[str | Aggregation] | None = None,
) -> DataFrame:
    """Compute pairwise correlations across customers for the numeric features generated by the primitives."""
    matrix = _compute_numeric_features(loans, transforms, aggregations)
    return correlations(matrix, matrix.columns).toDF(
        "feature_a", "feature_b", "customer_count", "correlation"
    )


def measure_drift(
    loans: DataFrame,
    earlier: date,
    later: date,
    transforms: Iterable[str | Transform] | None = None,
    aggregations: Iterable[str | Aggregation] | None = None,
) -> DataFrame:
    """Measure each numeric feature's drift across customers between two dates as a Kolmogorov-Smirnov distance.

    Each snapshot covers the loans made up to its date and their customers. Counts include only customers with a
    non-null value. ``distance`` is 0 for identical distributions, 1 for non-overlapping ones, and null if either
    snapshot has no values.
    """
    primitives = resolve_primitives(transforms, aggregations)
    before, after = (
        _compute_numeric_features(
            loans.filter(f"loan_date <= {literal(cutoff)}"), *primitives, cutoff=cutoff
        )
        for cutoff in (earlier, later)
    )
    snapshots = before.selectExpr("*", "false as is_later").unionByName(
        after.selectExpr("*", "true as is_later")
    )
    distances = compute_ks_distances(snapshots, before.columns, "is_later")
    return distances.toDF("feature_name", "earlier_count", "later_count", "distance")


def _compute_numeric_features(
    loans: DataFrame,
    transforms: Iterable[str | Transform] | None,
    aggregations: Iterable[str | Aggregation] | None,
    cutoff: date | None = None,
) -> DataFrame:
    entities = build_loan_entity_set(loans)
    features = define_features(entities, "customers", transforms, aggregations)
    numeric_features = [
        feature for feature in features if feature.logical_type is NUMERIC
    ]
    return compute_features(
        entities, "customers", numeric_features, cutoff=cutoff
    ).drop("customer_id")
