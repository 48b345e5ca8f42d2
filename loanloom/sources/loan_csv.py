"""Read CSV loan exports from files or from an archive table with one row per line.

Fields are mapped by position, regardless of the header. They are read as strings and cast afterwards, so an invalid
value becomes null without affecting the rest of its row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.parsing import is_lost, parse
from loanloom.operators.casts import cast_columns
from loanloom.schema import LOAN_COLUMNS, LOAN_TYPES, MONEY_COLUMNS

CSV_TYPES = LOAN_TYPES | dict.fromkeys(MONEY_COLUMNS, "decimal(10,0)")

_TEXT_SCHEMA = ", ".join(f"{name} string" for name in LOAN_COLUMNS)
_CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}
_QUOTED_FIELD_PATTERN = r'(?<=^|,)(?:"[^"]*+")++'


def read_loan_csv(
    spark: SparkSession, path: str, date_pattern: str | None = None
) -> DataFrame:
    """Read typed loans from a directory of CSV files with headers and LF or CRLF line endings.

    Each file's first line is always skipped, as are lines that are empty or only spaces; every other line yields a row.
    Large files are read in splits. Dates are day/month/year unless ``date_pattern`` specifies a Spark datetime pattern.
    """
    return _parse_loan_lines(spark.read.text(path), date_pattern)


def stream_loan_csv(
    spark: SparkSession, path: str, date_pattern: str | None = None, **options: object
) -> DataFrame:
    """Streaming version of ``read_loan_csv``. ``options`` are passed to Spark's file source."""
    return _parse_loan_lines(
        spark.readStream.options(**options).text(path), date_pattern
    )


def split_lines(lines_df: DataFrame) -> DataFrame:
    """Add the seven string fields to archived lines (``line_no``, ``line_text``), skipping headers and blank lines."""
    return _add_csv_fields(lines_df.filter("line_no != 1"))


def find_parse_errors(lines_df: DataFrame) -> DataFrame:
    """Report errors a permissive read ignores: one row per unparseable field and per line with the wrong field count.

    The result has the columns of ``lines_df`` except ``line_text``, followed by ``field_name`` and ``raw_value``.
    """

    def build_error(condition: Column, name: str, value: Column) -> Column:
        return F.when(
            condition,
            F.struct(F.lit(name).alias("field_name"), value.alias("raw_value")),
        )

    line = F.col("line_text")
    delimiter_count = F.regexp_count(
        F.regexp_replace(line, _QUOTED_FIELD_PATTERN, ""), F.lit(",")
    )
    errors = [build_error(delimiter_count != len(LOAN_COLUMNS) - 1, "line", line)]
    for name, data_type in CSV_TYPES.items():
        if data_type != "string":
            raw_value = F.col(name)
            errors.append(
                build_error(
                    is_lost(raw_value, parse(raw_value, data_type)), name, raw_value
                )
            )

    metadata_cols = [name for name in lines_df.columns if name != "line_text"]
    return (
        split_lines(lines_df)
        .select(*metadata_cols, F.inline(F.array(*errors)))
        .filter("field_name is not null")
    )


def _parse_loan_lines(lines_df: DataFrame, date_pattern: str | None) -> DataFrame:
    return cast_columns(
        _add_csv_fields(_drop_headers(lines_df)).drop("line_text"),
        CSV_TYPES,
        date_pattern=date_pattern,
    )


def _add_csv_fields(lines_df: DataFrame) -> DataFrame:
    """Parse non-blank lines into fields, using a generator so Spark does not reparse a line for each filter on them."""
    fields = F.inline(F.array(F.from_csv("line_text", _TEXT_SCHEMA, _CSV_OPTIONS)))
    return lines_df.filter("trim(line_text) != ''").select("*", fields)


def _drop_headers(lines_df: DataFrame) -> DataFrame:
    """Drop the first line of each file in a text scan.

    Spark's CSV reader treats the first non-blank line as the header, which can drop a loan. SQL cannot identify a
    file's first line without a shuffle, but each task reads the lines of its splits in order.
    """

    def drop_first_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_hash = 0
        for batch in batches:
            hashes = batch["opens_file"].to_numpy()
            yield batch.select(["line_text"]).filter(
                (hashes == 0) | (hashes == np.append(previous_hash, hashes[:-1]))
            )
            previous_hash = hashes[-1]

    file_hash_sql = "if(_metadata.file_block_start = 0, xxhash64(_metadata.file_path) | 1, 0) as opens_file"
    return lines_df.selectExpr("value as line_text", file_hash_sql).mapInArrow(
        drop_first_lines, "line_text string"
    )
