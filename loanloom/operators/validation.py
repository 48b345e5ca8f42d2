"""Validate rows against a data contract: every field must be non-null, parseable and among its allowed values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.parsing import parse
from loanloom.functions.sql import literal, quote, select
from loanloom.operators.casts import cast_columns
from loanloom.schema import Field


def with_violations(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add ``violations``: an array of (field_name, violation, raw_value) structs, or null for a valid row.

    Each field reports its first failed check, in the order ``missing``, ``type``, ``domain``. Input columns may be
    already typed or raw strings.
    """
    pending_casts = _get_pending_casts(df, fields)
    typed_df = df.withColumns(
        {
            f"_typed_{name}": parse(F.col(quote(name)), data_type)
            for name, data_type in pending_casts.items()
        }
    )

    violation_exprs, violation_structs = [], []
    for field in fields:
        raw_col = quote(field.name)
        typed_col = (
            quote(f"_typed_{field.name}") if field.name in pending_casts else raw_col
        )
        is_allowed = (
            f"{typed_col} in ({', '.join(map(literal, field.allowed))})"
            if field.allowed
            else "true"
        )
        violation_expr = (
            f"case when {raw_col} is null then 'missing' when {typed_col} is null then 'type' "
            f"when not {is_allowed} then 'domain' end"
        )
        violation_exprs.append(violation_expr)
        violation_structs.append(
            f"struct({literal(field.name)} as field_name, {violation_expr} as violation, string({raw_col}) as raw_value)"
        )

    violations = f"filter(array({', '.join(violation_structs)}), finding -> finding.violation is not null)"
    is_valid = f"coalesce({', '.join(violation_exprs)}) is null"
    return select(
        typed_df, df.columns, {"violations": f"if({is_valid}, null, {violations})"}
    )


def split_by_validity(
    checked_df: DataFrame, fields: Sequence[Field]
) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``with_violations`` into typed valid rows and unchanged invalid rows."""
    valid_df = checked_df.filter("violations is null").drop("violations")
    return cast_columns(
        valid_df, _get_pending_casts(valid_df, fields)
    ), checked_df.filter("violations is not null")


def _get_pending_casts(df: DataFrame, fields: Sequence[Field]) -> dict[str, str]:
    dtypes = dict(df.dtypes)
    return {
        field.name: field.data_type
        for field in fields
        if dtypes[field.name] == "string" != field.data_type
    }
