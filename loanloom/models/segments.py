"""Segment customers by borrowing behaviour, using k-means on standardised features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.numeric import indicator
from loanloom.functions.sql import literal
from loanloom.workspace import materialize

# Fail if k-means has not converged by this limit, rather than return arbitrary segments.
MAX_ITERATIONS = 1_000
# K-means has converged when no centroid moves by more than this many standard deviations.
TOLERANCE = 0.005
# A feature whose stddev is at most this fraction of its absolute mean varies only through floating-point error.
CONSTANT_FEATURE_THRESHOLD = 1e-12


def build_borrowing_profiles(loans: DataFrame) -> DataFrame:
    """Aggregate loans with a positive amount and income into four features per customer."""
    valid_loans = loans.filter(
        "customer_id is not null and amount > 0 and annual_income > 0"
    )
    is_long = indicator("term", "'long'")
    return valid_loans.groupBy("customer_id").agg(
        F.expr("ln(count(*)) as log_count"),
        F.expr("avg(ln(amount)) as mean_log_amount"),
        F.expr("avg(ln(annual_income)) as mean_log_income"),
        F.expr(f"avg({is_long}) as long_ratio"),
    )


def with_segments(
    df: DataFrame, feature_cols: Sequence[str], segments: int, seed: int = 0
) -> DataFrame:
    """Add a zero-based k-means cluster id as ``segment``. Features are standardised and constant ones are excluded."""
    df = materialize(df)
    stats = df.selectExpr(
        *(f"struct(avg({name}), stddev_pop({name})) as {name}" for name in feature_cols)
    ).first()
    scaled_exprs = [
        f"({name} - {literal(mean)}) / {literal(stddev)}"
        for name, (mean, stddev) in zip(feature_cols, stats)
        if stddev and stddev > CONSTANT_FEATURE_THRESHOLD * abs(mean)
    ]
    if not scaled_exprs:
        return df.withColumn("segment", F.lit(0))

    features_df = df.withColumn(
        "_point", array_to_vector(F.expr(f"array({', '.join(scaled_exprs)})"))
    )
    estimator = KMeans(
        featuresCol="_point",
        predictionCol="segment",
        k=segments,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    model = estimator.setSeed(seed).fit(features_df)
    if model.summary.numIter >= MAX_ITERATIONS:
        raise RuntimeError(
            f"The segments did not settle in {MAX_ITERATIONS} iterations."
        )
    return model.transform(features_df).drop("_point")


def segment_customers(loans: DataFrame, segments: int = 4) -> DataFrame:
    """Return each customer's borrowing profile and segment."""
    profiles = build_borrowing_profiles(loans)
    return with_segments(profiles, profiles.columns[1:], segments)
