"""Export loan data in the layouts required by downstream systems."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanloom.operators.dedup import keep_first
from loanloom.operators.ordered import with_row_number
from loanloom.sources.sinks import require_new, write_all, write_parquet
from loanloom.workspace import materialize


def write_normalized(loans: DataFrame, output: str) -> dict[str, DataFrame]:
    """Write a ``customers`` and a ``loans`` table in which every loan has exactly one customer; return them by name.

    Income comes from the customer's first loan. ``entity_position`` is a zero-based row number ordered by that loan.
    """
    require_new(loans.sparkSession, output)
    customer_loans = loans.filter("customer_id is not null")
    incomes = customer_loans.selectExpr(
        "customer_id", "annual_income", "loan_id as first_loan_id"
    )
    customers = materialize(
        keep_first(incomes, ["customer_id"], ["first_loan_id"], count_as="loan_count")
    )
    numbered_customers = with_row_number(
        customers, "entity_position", order=["first_loan_id"], sort=True
    )
    tables = {
        "customers": numbered_customers.select(
            *incomes.columns, "entity_position", "loan_count"
        ),
        "loans": customer_loans.drop("annual_income"),
    }
    return write_all(tables, output)


def write_in_time_order(loans: DataFrame, output: str) -> DataFrame:
    """Number the dated loans by date and load order as ``time_position``, and return the written table.

    When files are read in name order, rows are sorted by that position, with null dates last. Numbering and sorting
    share a single shuffle.
    """
    return write_parquet(
        with_row_number(
            loans, "time_position", order=["loan_date", "loan_id"], sort=True
        ),
        output,
    )
