"""Cast string columns to their target types and normalise missing values to null."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.numeric import finite_or_null
from loanloom.functions.parsing import is_lost, parse
from loanloom.functions.sql import with_sql_columns, quote
from loanloom.logical_types import CATEGORICAL, METADATA_KEY


def cast_columns(
    rows: DataFrame,
    target_types: Mapping[str, str],
    *,
    strict: bool = False,
    count_failures_as: str | None = None,
    date_pattern: str | None = None,
) -> DataFrame:
    """Parse string columns into the given Spark types.

    An unparseable value becomes null, or fails the job if ``strict``. ``count_failures_as`` names an extra column with
    the number of failed casts per row.
    """
    columns, failure_count = {}, F.lit(0)
    for name, data_type in target_types.items():
        if data_type == "string":
            continue
        raw = F.col(quote(name))
        columns[name] = parsed = parse(raw, data_type, date_pattern)
        if strict:
            message = F.concat(F.lit(f"Cannot read {name} as {data_type}: "), raw)
            columns[name] = F.when(
                is_lost(raw, parsed), F.raise_error(message)
            ).otherwise(parsed)
        if count_failures_as:
            failure_count += is_lost(raw, parsed).cast("int")
    if count_failures_as:
        columns[count_failures_as] = failure_count
    return rows.withColumns(columns)


def mark_categorical(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Mark columns as categorical, so that feature synthesis counts their values instead of averaging them."""
    for name in columns:
        rows = rows.withMetadata(
            name, rows.schema[name].metadata | {METADATA_KEY: CATEGORICAL.label}
        )
    return rows


def nullify_non_finite(
    rows: DataFrame, columns: Iterable[str] | None = None
) -> DataFrame:
    """Replace NaN and infinities with null in the given floating-point columns (all of them by default)."""
    selected_cols = set(rows.columns if columns is None else columns)
    float_cols = [
        name
        for name, data_type in rows.dtypes
        if name in selected_cols and data_type in ("float", "double")
    ]
    return with_sql_columns(
        rows, {name: finite_or_null(quote(name)) for name in float_cols}
    )
