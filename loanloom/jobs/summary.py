"""Standard loan summary: count, date range, default and long-term ratios, and min, max and mean of fee and amount."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.numeric import indicator
from loanloom.functions.sql import select
from loanloom.operators.totals import PartialAggregate
from loanloom.schema import SOURCE_FIELD_NAMES
from loanloom.sources.loan_csv import read_loan_csv
from loanloom.sources.sinks import require_new, write_parquet

# Mergeable partial aggregates, so that groups, windows and streams can share one definition of the summary.
# Adding a decimal zero promotes integers to decimals, which prevents the sums from overflowing.
SUMMARY_TOTALS = {
    "loans": PartialAggregate("sum", "1"),
    "dates": PartialAggregate("sum", "int(loan_date is not null)"),
    "min_date": PartialAggregate("min", "loan_date"),
    "max_date": PartialAggregate("max", "loan_date"),
    "statuses": PartialAggregate("sum", "int(loan_status is not null)"),
    "sum_status": PartialAggregate("sum", "loan_status"),
    "long_terms": PartialAggregate("sum", indicator("term", "'long'")),
    "fees": PartialAggregate("sum", "int(fee is not null)"),
    "sum_fee": PartialAggregate("sum", "fee + 0BD"),
    "min_fee": PartialAggregate("min", "fee"),
    "max_fee": PartialAggregate("max", "fee"),
    "amounts": PartialAggregate("sum", "int(amount is not null)"),
    "sum_amount": PartialAggregate("sum", "amount + 0BD"),
    "min_amount": PartialAggregate("min", "amount"),
    "max_amount": PartialAggregate("max", "amount"),
}

# Features derived from the partial aggregates. Ratio denominators exclude null statuses but include null terms.
SUMMARY_FEATURES = {
    "count": "coalesce(dates, 0)",
    "min_date": "min_date",
    "max_date": "max_date",
    "default_ratio": "try_divide(sum_status, statuses)",
    "long_ratio": "try_divide(long_terms, loans)",
    "min_fee": "min_fee",
    "max_fee": "max_fee",
    "mean_fee": "try_divide(double(sum_fee), fees)",
    "min_amount": "min_amount",
    "max_amount": "max_amount",
    "mean_amount": "try_divide(double(sum_amount), amounts)",
}


def compute_summary_totals(
    loans: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Group by ``keys`` and compute ``extra_aggs`` followed by the summary's partial aggregates."""
    totals = (
        F.expr(f"{agg.combine}({agg.value}) as {name}")
        for name, agg in SUMMARY_TOTALS.items()
    )
    return loans.groupBy(*keys).agg(*extra_aggs, *totals)


def summarize(loans: DataFrame, keys: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Group by ``keys`` and compute ``extra_aggs`` followed by the summary features, in a single aggregation.

    The mean of a decimal column has four more decimal places than the input, with ties rounded away from zero.
    """
    features = dict(SUMMARY_FEATURES)
    for column in ("fee", "amount"):
        dtype = loans.schema[column].dataType
        if dtype.typeName() == "decimal":
            mean = f"try_divide(sum_{column}, {column}s)"
            features[f"mean_{column}"] = (
                f"cast({mean} as decimal({dtype.precision + 4}, {dtype.scale + 4}))"
            )
    totals = compute_summary_totals(loans, keys, *extra_aggs)
    return select(totals, totals.columns[: len(keys) + len(extra_aggs)], features)


def summarize_by_customer(loans: DataFrame, variances: bool = False) -> DataFrame:
    """Compute each customer's income and summary features, optionally with the population variances of fee and amount.

    A customer's loans may have conflicting incomes. The maximum is used to keep the result deterministic.
    """
    variance_aggs = (
        {"var_fee": F.var_pop("fee"), "var_amount": F.var_pop("amount")}
        if variances
        else {}
    )
    summary = summarize(
        loans.filter("customer_id is not null"),
        ["customer_id"],
        F.max("annual_income").alias("annual_income"),
        *(agg.alias(name) for name, agg in variance_aggs.items()),
    )
    return summary.selectExpr(
        "customer_id", "annual_income", *SUMMARY_FEATURES, *variance_aggs
    )


def summarize_by_month(loans: DataFrame) -> DataFrame:
    """Summarise dated loans by calendar month, including an exact distinct count of customers."""
    dated = loans.filter("loan_date is not null").withColumn(
        "month_start", F.trunc("loan_date", "month")
    )
    summary = summarize(
        dated, ["month_start"], F.count_distinct("customer_id").alias("customer_count")
    )
    features = [name for name in SUMMARY_FEATURES if name != "count"]
    return summary.selectExpr(
        "month_start", "count as loan_count", "customer_count", *features
    )


def write_customer_summary(
    spark: SparkSession,
    source: str,
    output: str,
    variances: bool = False,
    date_pattern: str | None = None,
) -> DataFrame:
    """Summarise a directory of loan CSV files per customer into a new Parquet table, and return that table."""
    require_new(spark, output)
    summary = summarize_by_customer(
        read_loan_csv(spark, source, date_pattern), variances
    )
    return write_parquet(summary.withColumnsRenamed(SOURCE_FIELD_NAMES), output)
