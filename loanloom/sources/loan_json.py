"""Parse loans from nested JSON documents of the form ``{"data": [{"loans": [{...}, ...]}, ...]}``.

The customer ID comes from the loan itself; the ID on the enclosing entry is ignored. A document is *malformed* if it
is not well-formed JSON with a ``data`` array, and *unreadable* if any of its dates or numbers fails to parse.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.parsing import parse
from loanloom.functions.sql import quote, quote_columns
from loanloom.operators.hot_keys import IN_SAMPLE_COL
from loanloom.operators.ordered import OrderedRows
from loanloom.schema import SOURCE_FIELD_NAMES, LOAN_COLUMNS, LOAN_TYPES
from loanloom.workspace import default_settings, materialize

# A loan's position in the input. Sorting by these columns gives the load order.
POSITION_COLUMNS = ("document_id", "entry_position", "loan_position")
# Maps each of the seven loan columns to its JSON key.
LOAN_JSON_KEYS = {name: SOURCE_FIELD_NAMES.get(name, name) for name in LOAN_COLUMNS}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}
# Flattens a parsed document's loans into one array, each with its entry and loan positions.
_LOANS_WITH_POSITIONS_SQL = """flatten(transform(data, (entry, e) -> coalesce(
    transform(entry.loans, (loan, l) -> struct(e as entry_position, l as loan_position, loan)), array())))"""

_IS_REJECTED = "_is_rejected"
_WRITE_CONF_DEFAULTS = {
    # The default open cost of 4 MB per file would produce one small file per 32 documents for downstream reads.
    "spark.sql.files.openCostInBytes": "256k",
    # Use concurrent writers for each task's few output files instead of sorting rows by the partition flags.
    "spark.sql.optimizer.plannedWrite.enabled": False,
    "spark.sql.maxConcurrentOutputFileWriters": 8,
}


def parse_documents(
    documents_df: DataFrame, keys: Iterable[str] | None = None
) -> DataFrame:
    """Replace ``json_text`` with a parsed, nested ``data`` column, which is null for malformed documents.

    ``data`` is an array of entries with a ``customer_ID`` and an array of ``loans``. Each loan is a struct of string
    fields for the given ``keys``, or a map of all its fields if ``keys`` is omitted.

    Spark's parsers ignore anything after the first JSON value. To detect trailing content, the text is wrapped in an
    array between two sentinels, which it cannot forge because they contain its hash. ``from_json`` is the fast path but
    rejects schema mismatches, so its failures fall back to variant parsing, which only requires well-formed JSON.
    """
    loan_type = (
        "map<string, string>"
        if keys is None
        else f"struct<{', '.join(f'{quote(key)}: string' for key in keys)}>"
    )
    body_type = f"array<struct<seal: string, data: array<struct<customer_ID: string, loans: array<{loan_type}>>>>>"
    passthrough_cols = quote_columns(
        name for name in documents_df.columns if name != "json_text"
    )

    sentinel = F.concat(F.lit('{"seal":"'), "_seal", F.lit('"}'))
    envelope = F.concat(
        F.lit('{"body":['),
        sentinel,
        F.lit(","),
        "json_text",
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    wrapped_df = documents_df.withColumn(
        "_seal", F.hex(F.xxhash64("json_text"))
    ).withColumn("_envelope", envelope)
    fast_path_df = wrapped_df.withColumn(
        "_quick",
        F.from_json(
            "_envelope", f"body {body_type}, damaged string", _STRICT_JSON_OPTIONS
        ),
    )
    fallback_sql = (
        f"try_cast(try_parse_json(_envelope) as struct<body: {body_type}>).body"
    )
    parsed_df = fast_path_df.withColumn(
        "_body", F.expr(f"if(_quick.damaged is null, _quick.body, {fallback_sql})")
    )
    is_intact_sql = (
        "size(_body) = 3 and get(_body, 0).seal = _seal and get(_body, 2).seal = _seal"
    )
    return parsed_df.selectExpr(
        *passthrough_cols, f"if({is_intact_sql}, get(_body, 1).data, null) as data"
    )


def flatten_loans(documents_df: DataFrame) -> DataFrame:
    """Return one row per loan with its position and seven string fields. Malformed documents produce no rows."""
    loans_df = unnest_loans(
        parse_documents(documents_df, LOAN_JSON_KEYS.values())
    ).filter("loan_position is not null")
    return loans_df.selectExpr(
        *POSITION_COLUMNS,
        *(f"loan.{key} as {name}" for name, key in LOAN_JSON_KEYS.items()),
    )


def unnest_loans(parsed_df: DataFrame) -> DataFrame:
    """Explode to one row per ``loan`` with its position. Documents or entries with none get a null ``loan_position``.

    ``is_malformed`` flags the rows of malformed documents. An inner explode would make Spark infer a filter on ``data``
    and reparse every document to evaluate it.
    """
    explode_entries_sql = "posexplode_outer(data.loans) as (entry_position, loans)"
    return (
        parsed_df.selectExpr(
            "document_id", "data is null as is_malformed", explode_entries_sql
        )
        .selectExpr("*", "posexplode_outer(loans) as (loan_position, loan)")
        .drop("loans")
    )


def assign_loan_ids(documents_df: DataFrame) -> DataFrame:
    """Flatten loans as in ``flatten_loans`` and assign a sequential, zero-based ``loan_id`` in load order.

    Only documents are sorted: a running total of loan counts gives each document's starting ID.
    """
    counted_df = materialize(
        _extract_loan_arrays(documents_df).withColumn(
            "loan_count", F.array_size("loans")
        )
    )
    ordered_rows = OrderedRows(counted_df, order=["document_id"])
    offsets_df = ordered_rows.with_columns(
        {"first_id": ordered_rows.running_sum("loan_count") - F.col("loan_count")}
    )
    return offsets_df.selectExpr(
        "document_id", "first_id", "posexplode(loans) as (offset, placed)"
    ).selectExpr(
        "first_id + offset as loan_id",
        "document_id",
        "placed.entry_position",
        "placed.loan_position",
        *(f"placed.loan.{key} as {name}" for name, key in LOAN_JSON_KEYS.items()),
    )


def validate_documents(documents_df: DataFrame) -> DataFrame:
    """Report each document's strict load outcome, loan count, parse error count and first parse error."""
    return _parse_and_validate(documents_df).selectExpr(
        "document_id",
        "outcome",
        "bigint(array_size(loans)) as loan_count",
        "bigint(array_size(unreadable)) as unreadable_count",
        "get(unreadable, 0).field_name as first_field",
        "get(unreadable, 0).raw_value as first_value",
    )


def load_documents_strict(documents_df: DataFrame) -> DataFrame:
    """Load typed loans from valid documents and reject the others entirely, parsing each document and value once.

    Every document yields at least one row. Split the result with ``get_accepted_loans`` and ``get_rejected_documents``.
    """
    validated_df = _parse_and_validate(documents_df).selectExpr(
        "document_id",
        "if(outcome = 'accepted', typed, null) as accepted",
        "if(outcome = 'accepted', null, named_struct('reason', outcome, 'cause', get(unreadable, 0))) as rejection",
    )
    return validated_df.selectExpr("document_id", "inline_outer(accepted)", "rejection")


def store_parsed(df: DataFrame, is_rejected_sql: str) -> tuple[DataFrame, DataFrame]:
    """Materialize parsed rows and return ``(accepted, rejected)``, split by the predicate ``is_rejected_sql``.

    Rejected rows are written to separate files, as are any rows flagged by ``with_sample_flag``.
    """
    flagged_df = df.withColumn(_IS_REJECTED, F.expr(is_rejected_sql))
    with default_settings(df.sparkSession, _WRITE_CONF_DEFAULTS):
        stored_df = materialize(
            flagged_df,
            apart=[
                name
                for name in (_IS_REJECTED, IN_SAMPLE_COL)
                if name in flagged_df.columns
            ],
        )
    return stored_df.filter(f"not {_IS_REJECTED}").drop(_IS_REJECTED), stored_df.filter(
        _IS_REJECTED
    ).drop(_IS_REJECTED)


def get_accepted_loans(loaded_df: DataFrame) -> DataFrame:
    """Return the typed loans from a strict load, with their positions."""
    return loaded_df.filter("loan_position is not null").drop("rejection")


def get_rejected_documents(loaded_df: DataFrame) -> DataFrame:
    """Return the documents rejected by a strict load, each with its reason and the offending value, if any."""
    rejected_df = loaded_df.filter("rejection is not null")
    return rejected_df.select(
        "document_id",
        "rejection.reason",
        "rejection.cause.field_name",
        "rejection.cause.raw_value",
    )


def _extract_loan_arrays(documents_df: DataFrame) -> DataFrame:
    return parse_documents(documents_df, LOAN_JSON_KEYS.values()).selectExpr(
        "document_id", f"{_LOANS_WITH_POSITIONS_SQL} as loans"
    )


def _parse_and_validate(documents_df: DataFrame) -> DataFrame:
    """Return each document's raw ``loans``, ``typed`` loans, ordered parse errors (``unreadable``) and ``outcome``."""

    def parse_loan(raw_loan: Column) -> Column:
        positions = (raw_loan[name].alias(name) for name in POSITION_COLUMNS[1:])
        values = (
            parse(raw_loan["loan"][key], LOAN_TYPES[name]).alias(name)
            for name, key in LOAN_JSON_KEYS.items()
        )
        return F.struct(*positions, *values)

    error_conditions = {
        name: f"placed.loan.{LOAN_JSON_KEYS[name]} is not null and parsed.{name} is null"
        for name, data_type in LOAN_TYPES.items()
        if data_type != "string"
    }
    field_errors_sql = ", ".join(
        f"if({condition}, struct('{name}' as field_name, placed.loan.{LOAN_JSON_KEYS[name]} as raw_value), null)"
        for name, condition in error_conditions.items()
    )
    loan_errors_sql = f"if({' or '.join(error_conditions.values())}, array_compact(array({field_errors_sql})), array())"
    outcome_sql = """case when loans is null then 'malformed'
        when size(unreadable) > 0 then 'unreadable' else 'accepted' end"""
    return (
        _extract_loan_arrays(documents_df)
        .withColumn("typed", F.transform("loans", parse_loan))
        .selectExpr(
            "*",
            f"flatten(zip_with(loans, typed, (placed, parsed) -> {loan_errors_sql})) as unreadable",
        )
        .selectExpr("*", f"{outcome_sql} as outcome")
    )
