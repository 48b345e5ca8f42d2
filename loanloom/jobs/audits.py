"""Consistency checks for loan data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.operators.casts import cast_columns
from loanloom.sources.loan_csv import split_lines
from loanloom.sources.loan_json import flatten_loans

# Composite key used to match loans between the CSV and JSON exports.
LOAN_KEY_TYPES = {"customer_id": "string", "loan_date": "date", "amount": "bigint"}


def find_conflicting_incomes(loans: DataFrame) -> DataFrame:
    """Return customers whose loans report more than one distinct income, counting null as a distinct value.

    For these customers, results depend on which loan a job takes the income from.
    """
    incomes = (
        loans.filter("customer_id is not null")
        .groupBy("customer_id", "annual_income")
        .agg(F.count("*").alias("loans"), F.min("loan_id").alias("first_loan_id"))
    )
    customers = incomes.groupBy("customer_id").agg(
        F.count("*").alias("income_count"),
        F.min_by("annual_income", "first_loan_id").alias("first_income"),
        F.min("annual_income").alias("min_income"),
        F.max("annual_income").alias("max_income"),
        F.sum("loans").alias("loan_count"),
        (F.sum("loans") - F.min_by("loans", "first_loan_id")).alias("differing_count"),
    )
    return customers.filter("income_count > 1")


def reconcile_exports(csv_lines: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each (customer, date, amount) key whose row count differs between the CSV and JSON exports.

    Loans missing a customer, a parseable date or an integer amount cannot be matched and are excluded.
    """
    csv_loans = split_lines(csv_lines).selectExpr(*LOAN_KEY_TYPES, "true as in_csv")
    json_loans = flatten_loans(documents).selectExpr(*LOAN_KEY_TYPES, "false as in_csv")
    typed_loans = cast_columns(csv_loans.unionByName(json_loans), LOAN_KEY_TYPES)

    # Exclude invalid keys inside count_if: a filter would be pushed down and evaluate the parsers twice.
    has_valid_key = "customer_id != '' and loan_date is not null and amount is not null"
    counts = typed_loans.groupBy(*LOAN_KEY_TYPES).agg(
        F.expr(f"count_if({has_valid_key} and in_csv) as csv_count"),
        F.expr(f"count_if({has_valid_key} and not in_csv) as json_count"),
    )
    return counts.filter("csv_count != json_count")
