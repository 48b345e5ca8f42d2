"""Column profiling: completeness, logical type inference and category counts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.parsing import parse_date, parse_number
from loanloom.functions.sql import literal, quote, quote_columns, with_null_row
from loanloom.logical_types import CATEGORICAL, METADATA_KEY
from loanloom.operators.ordered import with_row_number
from loanloom.workspace import materialize

_FLAT_TYPES = (
    "boolean",
    "tinyint",
    "smallint",
    "int",
    "bigint",
    "float",
    "double",
    "date",
    "string",
)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and non-null count, plus the total row count, in a single scan."""
    stats_sql = ", ".join(
        f"struct({literal(name)} as column_name, {position} as column_position, {literal(data_type)} as data_type, "
        f"count(*) as row_count, count({quote(name)}) as non_null_count)"
        for position, (name, data_type) in enumerate(df.dtypes)
    )
    return df.selectExpr(f"array({stats_sql}) as columns").selectExpr("inline(columns)")


def screen_columns(df: DataFrame) -> DataFrame:
    """Return each column's null fraction and whether it is constant, to identify uninformative features."""
    values_df = df.toDF(*(f"value{index}" for index in range(len(df.columns))))
    null_count_exprs = [
        f"bigint({name} is null) as {name}_nulls" for name in values_df.columns
    ]
    counts_df = values_df.selectExpr("*", *null_count_exprs, "1L as n_rows")
    if all(data_type in _FLAT_TYPES for _, data_type in df.dtypes):
        # Aggregating hundreds of columns has a high per-row cost, so reduce each batch to a few rows first.
        counts_df = values_df.mapInArrow(
            _sample_distinct_values, ", ".join(map(" ".join, counts_df.dtypes))
        )
    stats_sql = ", ".join(
        f"struct({literal(name)} as column_name, sum({column}_nulls) / sum(n_rows) as null_share, "
        f"min({column}) <=> max({column}) as is_constant)"
        for name, column in zip(df.columns, values_df.columns)
    )
    return counts_df.selectExpr(f"array({stats_sql}) as columns").selectExpr(
        "inline(columns)"
    )


def _sample_distinct_values(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce each batch to three distinct values per column (two may be 0.0 and -0.0), plus null and row counts."""
    for batch in batches:
        distinct_values = (column.unique().drop_null() for column in batch.columns)
        samples = [
            pa.concat_arrays([values[:3], pa.nulls(3, values.type)])[:3]
            for values in distinct_values
        ]
        counts = [
            [count, 0, 0]
            for count in (*(column.null_count for column in batch.columns), len(batch))
        ]
        names = batch.schema.names
        yield pa.record_batch(
            [*samples, *counts],
            [*names, *(f"{name}_nulls" for name in names), "n_rows"],
        )


def infer_logical_types(
    df: DataFrame, keys: Sequence[str] = (), **options: object
) -> DataFrame:
    """Infer each column's logical type from its values as strings. ``options`` are passed to ``classify_fields``."""
    string_cols = [F.col(quote(name)).cast("string").alias(name) for name in df.columns]
    unpivoted_df = with_null_row(df).unpivot([], string_cols, "field_name", "value")
    return classify_fields(unpivoted_df, keys, "bigint", **options).withColumnRenamed(
        "number_count", "integer_count"
    )


def classify_fields(
    unpivoted_df: DataFrame,
    keys: Sequence[str] = (),
    number_type: str = "double",
    date_pattern: str | None = None,
    max_categories: int = 32,
    min_percent: int = 95,
) -> DataFrame:
    """Infer the ``logical_type`` of each ``field_name`` from all its ``value`` strings, with the supporting counts.

    In order of precedence, a field is a ``key`` if listed in ``keys``, ``datetime`` if at least ``min_percent`` of its
    values parse as dates, ``categorical`` if it has at most ``max_categories`` distinct values, and ``numeric`` if at
    least ``min_percent`` parse as ``number_type``. All-null fields and any others are ``unknown``.
    """
    value = F.col("value")
    non_null_count, number_count, date_count = (
        F.sum(F.when(parsed.isNotNull(), F.col("count")).otherwise(0))
        for parsed in (
            value,
            parse_number(value, number_type),
            parse_date(value, date_pattern),
        )
    )
    value_counts_df = unpivoted_df.groupBy("field_name", "value").count()
    field_stats_df = value_counts_df.groupBy("field_name").agg(
        non_null_count.alias("non_null_count"),
        F.count(value).alias("distinct_count"),
        number_count.alias("number_count"),
        date_count.alias("date_count"),
    )
    return field_stats_df.selectExpr(
        "*",
        f"""case when array_contains(cast({literal(list(keys))} as array<string>), field_name) then 'key'
                 when non_null_count = 0 then 'unknown'
                 when 100 * date_count >= {min_percent} * non_null_count then 'datetime'
                 when distinct_count <= {max_categories} then 'categorical'
                 when 100 * number_count >= {min_percent} * non_null_count then 'numeric'
                 else 'unknown' end as logical_type""",
    )


def build_category_codes(df: DataFrame) -> DataFrame:
    """Return each categorical column's distinct non-null values with a zero-based ``category_code`` and ``row_count``.

    Codes follow the sort order of the column's data type, so numbers sort numerically and strings by code point.
    """
    categorical_cols = [
        field.name
        for field in df.schema
        if field.metadata.get(METADATA_KEY) == CATEGORICAL.label
    ]
    if not categorical_cols:
        raise ValueError("No column is marked as a category; see mark_categorical.")
    typed_values_sql = ", ".join(
        f"if(field_name = {literal(name)}, {quote(name)}, null)"
        for name in categorical_cols
    )
    string_values_sql = ", ".join(
        f"string(value.col{position})"
        for position in range(1, len(categorical_cols) + 1)
    )
    counts_df = (
        df.selectExpr("*", f"explode({literal(list(categorical_cols))}) as field_name")
        .groupBy("field_name", F.expr(f"struct({typed_values_sql}) as value"))
        .agg(F.expr("count(*) as row_count"))
        .selectExpr("*", f"coalesce({string_values_sql}) as category")
        .filter("category is not null")
    )
    codes_df = with_row_number(
        materialize(counts_df), "category_code", order=["value"], keys=["field_name"]
    )
    return codes_df.select("field_name", "category", "category_code", "row_count")
