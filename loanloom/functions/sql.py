"""Helpers for building Spark SQL expression strings.

A feature matrix can have thousands of columns. Every ``Column`` operation is a call into the JVM, whereas a whole
SQL string takes a single call, so code that builds one expression per feature uses strings.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame


def quote(name: str) -> str:
    """Quote a column name so that it parses as one identifier even if it contains dots, spaces or brackets."""
    return "`" + name.replace("`", "``") + "`"


def quote_columns(names: Iterable[str]) -> list[str]:
    """Quote each column name."""
    return [quote(name) for name in names]


def literal(value: object) -> str:
    """Format a Python value as a Spark SQL literal."""
    match value:
        case None:
            return "null"
        case bool() | int():
            return f"({value})"
        case float():
            return f"double('{float(value)!r}')"
        case Decimal():
            return f"({value}BD)"
        case str():
            # Spark would expand ${...} inside a string, so the dollar sign is escaped too.
            return (
                "'"
                + value.replace("\\", "\\\\")
                .replace("'", "\\'")
                .replace("$", "\\u0024")
                + "'"
            )
        case datetime():
            return f"timestamp_ntz '{value.replace(tzinfo=None).isoformat(sep=' ')}'"
        case date():
            return f"date '{value.isoformat()}'"
        case list() | tuple():
            return f"array({', '.join(map(literal, value))})"
    raise TypeError(f"{value!r} cannot be written as a SQL literal.")


def select(
    rows: DataFrame, columns: Iterable[str], expressions: Mapping[str, str]
) -> DataFrame:
    """Select ``columns`` followed by one column per named expression."""
    return rows.selectExpr(
        *quote_columns(columns),
        *(f"{sql} as {quote(name)}" for name, sql in expressions.items()),
    )


def with_sql_columns(rows: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns, like ``withColumns`` for SQL expression strings."""
    if not expressions:
        return rows
    if expressions.keys().isdisjoint(rows.columns):
        return rows.selectExpr(
            "*", *(f"{sql} as {quote(name)}" for name, sql in expressions.items())
        )
    return select(
        rows, (), {name: quote(name) for name in rows.columns} | dict(expressions)
    )


def with_null_row(rows: DataFrame) -> DataFrame:
    """Append an all-null row so that per-column reports list every column even if the table is empty."""
    return rows.unionByName(
        rows.sparkSession.range(1, numPartitions=1).drop("id"), allowMissingColumns=True
    )


def with_columns_evaluated_once(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add columns that are evaluated once per row.

    Spark inlines a plain projection into every filter and lambda that uses it. Using a generator prevents this.
    """
    fields = ", ".join(f"{sql} as {name}" for name, sql in expressions.items())
    return rows.selectExpr("*", f"inline(array(struct({fields})))")
