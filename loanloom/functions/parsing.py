"""Strict parsing of dates and numbers from strings.

Spark's casts trim whitespace and accept many formats. These functions validate the format first and return null for
anything else, regardless of the session's ANSI mode and time parser policy.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats. \z is used because $ would also match before a trailing line break.
DAY_FIRST_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"
INTEGER = r"^[+-]?[0-9]+\z"
REAL = r"^[+-]?[0-9]+(?:\.[0-9]+)?\z"
DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def parse_date(text: Column, pattern: str | None = None) -> Column:
    """Parse a valid day/month/year date with optional leading zeros, or a date in the given Spark ``pattern``."""
    if pattern:
        return F.try_to_date(text, pattern)
    return F.when(
        text.rlike(DAY_FIRST_DATE),
        F.regexp_replace(text, DAY_FIRST_DATE, "$3-$2-$1").try_cast("date"),
    )


def parse_number(text: Column, data_type: str = "bigint") -> Column:
    """Parse a plain number that fits ``data_type``. Integers reject fractions; decimals round half away from zero."""
    pattern = (
        INTEGER
        if data_type in INTEGER_TYPES
        else DECIMAL if data_type.startswith("decimal") else REAL
    )
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def parse(text: Column, data_type: str, date_pattern: str | None = None) -> Column:
    """Parse ``text`` as a string, date or number, returning null if parsing fails."""
    if data_type == "string":
        return text
    return (
        parse_date(text, date_pattern)
        if data_type == "date"
        else parse_number(text, data_type)
    )


def is_lost(text: Column, parsed: Column) -> Column:
    """Return whether a non-null value failed to parse."""
    return text.isNotNull() & parsed.isNull()
