"""Parse JSON documents into loan records, tracking rejected documents and invalid loans."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanloom.operators.hot_keys import IN_SAMPLE_COL, SAMPLE_FRACTION, with_sample_flag
from loanloom.operators.joins import Ids, filter_by_keys
from loanloom.operators.validation import split_by_validity, with_violations
from loanloom.schema import SOURCE_FIELD_NAMES, LOAN_COLUMNS, LOAN_FIELDS
from loanloom.sources.loan_json import (
    POSITION_COLUMNS,
    get_accepted_loans,
    flatten_loans,
    load_documents_strict,
    get_rejected_documents,
    store_parsed,
)
from loanloom.sources.sinks import require_new, write_all, write_json_records
from loanloom.workspace import materialize


def load_loans(
    documents: DataFrame, customers: Ids = None, flag_sample: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the selected customers' typed loans from all valid documents, and the rejected documents.

    ``loan_id`` is a struct of the loan's source position. It is unique and sorts in load order, with no counting pass.
    ``flag_sample`` adds the ``with_sample_flag`` column to all loans, for downstream detection of hot customer keys.
    """

    def load_sample() -> DataFrame:
        return load_documents_strict(documents.sample(SAMPLE_FRACTION, seed=0))

    parsed = load_documents_strict(documents)
    parsed = filter_by_keys(
        parsed,
        "customer_id",
        customers,
        also="loan_position is null",
        preview=load_sample,
    )
    accepted, rejected = store_parsed(
        with_sample_flag(parsed) if flag_sample else parsed, "rejection is not null"
    )
    columns = [*LOAN_COLUMNS, IN_SAMPLE_COL] if flag_sample else LOAN_COLUMNS
    loans = get_accepted_loans(accepted).selectExpr(
        f"struct({', '.join(POSITION_COLUMNS)}) as loan_id", *columns
    )
    return loans, get_rejected_documents(rejected)


def write_raw_records(
    documents: DataFrame, output: str, customers: Ids = None
) -> DataFrame:
    """Export the valid loans of the selected customers (all by default), and return the written records.

    Writes three JSON directories under ``output``: ``records``, ``rejected`` documents, and a ``quarantine`` of
    invalid loans.
    """
    require_new(documents.sparkSession, output)
    loans, rejected = load_loans(documents, customers)
    valid, invalid = split_by_validity(with_violations(loans, LOAN_FIELDS), LOAN_FIELDS)
    tables = {
        "records": valid.drop("loan_id").withColumnsRenamed(SOURCE_FIELD_NAMES),
        "quarantine": invalid.select("loan_id.*", *LOAN_COLUMNS, "violations"),
        "rejected": rejected,
    }
    return write_all(tables, output, write_json_records)["records"]


def write_validated_loans(documents: DataFrame, output: str) -> dict[str, DataFrame]:
    """Validate loans individually rather than per document, and return the two written tables by name.

    Each loan goes to exactly one table: ``valid`` with typed values, or ``quarantine`` with raw values and violations.
    """
    require_new(documents.sparkSession, output)
    validated = materialize(with_violations(flatten_loans(documents), LOAN_FIELDS))
    valid, invalid = split_by_validity(validated, LOAN_FIELDS)
    return write_all({"valid": valid, "quarantine": invalid}, output)
