"""Jobs that compute sketch-based approximate statistics and train models on loan features."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanloom.models.default_risk import explain_defaults, score_defaults
from loanloom.models.segments import segment_customers
from loanloom.operators.sketches import (
    estimate_column_quantiles,
    approx_distinct_per_period,
    find_heavy_hitters,
    with_approx_percentiles,
)
from loanloom.schema import MONEY_COLUMNS
from loanloom.sources.tables import read_table

PERCENTS = (1, 5, 25, 50, 75, 95, 99)
LARGE_ACCOUNT_SHARE = 0.005
SCORING_START_DATE = date(2023, 1, 1)


def approx_num_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loan count and approximate distinct customer count per month, per year and overall."""
    period_counts = approx_distinct_per_period(
        read_table(spark, data_dir, "loans"), "loan_date", "customer_id"
    )
    return period_counts.withColumnsRenamed(
        {"row_count": "loan_count", "approx_distinct": "approx_customers"}
    )


def approx_column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, quartiles and tail percentiles of the monetary columns."""
    return estimate_column_quantiles(
        read_table(spark, data_dir, "loans"), MONEY_COLUMNS, PERCENTS
    )


def approx_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each loan's percentile rank by amount and by income, without a global sort."""
    columns = {"amount_percentile": "amount", "income_percentile": "annual_income"}
    return with_approx_percentiles(
        read_table(spark, data_dir, "loans"), columns
    ).select("loan_id", *columns)


def approx_most_common(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: customers that each account for at least 0.5% of all loans."""
    heavy_hitters = find_heavy_hitters(
        read_table(spark, data_dir, "loans"), "customer_id", LARGE_ACCOUNT_SHARE
    )
    return heavy_hitters.withColumnRenamed("row_count", "approx_count")


def default_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of a logistic default risk model fitted to convergence on loan and history features."""
    return explain_defaults(read_table(spark, data_dir, "loans"))


def default_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a default risk model on loans before 2023 and score all loans from 2023 onward."""
    return score_defaults(read_table(spark, data_dir, "loans"), SCORING_START_DATE)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by loan frequency, amount, income and term."""
    return segment_customers(read_table(spark, data_dir, "loans"), segments=4)
