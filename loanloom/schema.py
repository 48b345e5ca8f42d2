"""Loan record schema: field names, data types and allowed values."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A required schema field. If ``allowed`` is empty, any value of the data type is valid."""

    name: str
    data_type: str
    allowed: tuple[object, ...] = ()


# Loan fields in source file order. Status 0 is repaid and 1 is defaulted.
LOAN_FIELDS = (
    Field("customer_id", "string"),
    Field("loan_date", "date"),
    Field("amount", "bigint"),
    Field("fee", "bigint"),
    Field("loan_status", "smallint", allowed=(0, 1)),
    Field("term", "string", allowed=("short", "long")),
    Field("annual_income", "bigint"),
)
LOAN_TYPES = {field.name: field.data_type for field in LOAN_FIELDS}
LOAN_COLUMNS = tuple(LOAN_TYPES)
MONEY_COLUMNS = ("amount", "fee", "annual_income")
CATEGORY_COLUMNS = ("loan_status", "term")

# Maps table column names to export file field names where they differ.
SOURCE_FIELD_NAMES = {"customer_id": "customer_ID"}
