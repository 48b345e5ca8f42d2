"""Document keys and helpers for joining per-document results back to the input rows.

Operators work on narrow tables to minimize shuffling of text. Results are joined to their rows on the *document key*:
the ID combined with a hash of the text. All operators therefore handle edge cases the same way:

* null text is treated as an empty string;
* a null ID is a valid ID and sorts first;
* rows with the same ID but different text are distinct documents, and rows that share both are duplicates;
* other columns pass through regardless of name, except that a result column replaces one of the same name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.sql import quote, quote_columns
from loanloom.operators.joins import lookup_join
from loanloom.workspace import materialize

TEXT = "coalesce(text, '')"
# Matches one character of a word: anything except ASCII whitespace.
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"


def split_on_whitespace(text_expr: str) -> str:
    """Return a SQL expression that splits text on ASCII whitespace. The resulting array may contain empty strings.

    This is three times as fast as a regular expression.
    """
    for code in range(0x09, 0x0E):
        text_expr = f"replace({text_expr}, chr({code}), ' ')"
    return f"split({text_expr}, ' ')"


def document_key(*extra_columns: str) -> Column:
    """Build the non-null join key ``document``. Any ``extra_columns`` are included in the content hash."""
    content_hash = F.xxhash64(F.expr(TEXT), *quote_columns(extra_columns))
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"), content_hash.alias("content")
    ).alias("document")


def pack_row(df: DataFrame) -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct(*quote_columns(df.columns)).alias("row")


def unpack_row(df: DataFrame, result_columns: Sequence[str] = ()) -> DataFrame:
    """Select the fields of the ``row`` struct plus ``result_columns``, which replace input columns of the same name."""
    input_columns = df.schema["row"].dataType.names
    projection = [
        name.lower() if name.lower() in result_columns else f"row.{quote(name)}"
        for name in input_columns
    ]
    return df.select(
        *projection, *(name for name in result_columns if name not in projection)
    )


def alias_columns_by_position(df: DataFrame) -> list[Column]:
    """Alias all input columns by position. Use instead of ``pack_row`` when they pass through multiple generators.

    In such plans, Spark can fail to resolve a struct's fields if only some of them are selected later.
    """
    return [
        F.col(quote(name)).alias(f"input{index}")
        for index, name in enumerate(df.columns)
    ]


def restore_column_names(
    df: DataFrame, input_columns: Sequence[str], result_columns: Sequence[str]
) -> DataFrame:
    """Restore the ``input_columns`` renamed by ``alias_columns_by_position``, adding results as ``unpack_row`` does."""
    row = F.struct(
        *(
            F.col(f"input{index}").alias(name)
            for index, name in enumerate(input_columns)
        )
    )
    return unpack_row(df.withColumn("row", row), result_columns)


def storage_order_columns(docs: DataFrame) -> list[Column]:
    """Return sort columns that restore Spark's write order, or an empty list if ``docs`` is not read from Parquet.

    A scan assigns files to tasks by size, so a sorted table's order can only be recovered from its file numbers.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
        file_numbers = (
            F.regexp_extract(metadata["file_name"], pattern, 1)
            for pattern in (r"^part-(\d+)", r"[-.]c(\d+)\.")
        )
        sort_columns = [
            *(number.try_cast("bigint") for number in file_numbers),
            metadata["row_index"],
        ]
        docs.select(*sort_columns)
    except AnalysisException:
        return []
    return sort_columns


def with_document_key(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the ``document`` key and a ``row`` struct of all input columns."""
    return docs.select(document_key(*extra_columns), pack_row(docs))


def deduplicate_by_document_key(
    keyed_docs: DataFrame, doc_keys: DataFrame
) -> DataFrame:
    """Return one row per document key, keeping the duplicate whose JSON representation sorts first.

    ``doc_keys`` is a narrow table with the ``document`` key of every row. Only duplicated documents are shuffled,
    and each task partially aggregates them first, so arbitrarily skewed keys are safe.
    """
    duplicate_keys = (
        doc_keys.groupBy("document").count().filter("count > 1").select("document")
    )
    if duplicate_keys.isEmpty():
        return keyed_docs
    duplicate_keys = materialize(duplicate_keys)
    unique_docs, duplicates = (
        lookup_join(keyed_docs, duplicate_keys, ["document"], how)
        for how in ("left_anti", "left_semi")
    )
    return unique_docs.unionByName(
        duplicates.groupBy("document").agg(
            F.min_by("row", F.to_json("row")).alias("row")
        )
    )


def exclude_documents(keyed_docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Return the input rows whose ``document`` key is not in ``excluded_docs``."""
    return unpack_row(
        lookup_join(
            keyed_docs,
            excluded_docs.select("document").distinct(),
            ["document"],
            "left_anti",
        )
    )
