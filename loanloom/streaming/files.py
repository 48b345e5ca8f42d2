"""Streaming jobs for export files arriving in a directory. Files must appear atomically, for example by a rename."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanloom.jobs.summary import summarize_by_customer
from loanloom.operators.validation import split_by_validity, with_violations
from loanloom.schema import LOAN_FIELDS
from loanloom.sources.documents import get_document_ids, stream_documents
from loanloom.sources.loan_csv import stream_loan_csv
from loanloom.sources.loan_json import (
    get_accepted_loans,
    load_documents_strict,
    get_rejected_documents,
)
from loanloom.sources.stored_table import StoredTable
from loanloom.streaming.runner import cached, get_batch_files, start, start_upserts

# Limit the batch size when processing a backlog, because Spark fetches the status of all files in a batch at once.
MAX_BATCH_DOCUMENTS = 200_000


def start_customer_summary(
    spark: SparkSession,
    source: str,
    output: str,
    interval: str | None = None,
    **source_options: object,
) -> StreamingQuery:
    """Maintain one summary row per customer in the stored table at ``output`` as CSV files arrive.

    ``source_options`` are passed to ``stream_loan_csv``.
    """
    summary_df = summarize_by_customer(stream_loan_csv(spark, source, **source_options))
    return start_upserts(summary_df, output, ["customer_id"], interval)


def start_document_ingest(
    spark: SparkSession,
    source: str,
    output: str,
    interval: str | None = None,
    **source_options: object,
) -> StreamingQuery:
    """Ingest incoming JSON documents into three append-only stored tables under ``output``.

    ``loans`` holds valid loans, ``quarantine`` invalid loans with their violations, and ``rejected`` rejected documents
    with their reasons. ``source_options`` are passed to Spark's file source and may override the default batch size.
    """

    def ingest_batch(batch_df: DataFrame, label: str) -> None:
        session = batch_df.sparkSession
        loans_table, quarantine_table, rejected_table = (
            StoredTable(session, f"{output}/{name}")
            for name in ("loans", "quarantine", "rejected")
        )
        with cached(batch_df) as loaded_df:
            # Spark returns no rows for empty files, so find them by anti-joining the batch's files to the loaded rows.
            files_df = get_document_ids(get_batch_files(session, output, label), source)
            empty_files_df = files_df.join(
                loaded_df.select("document_id").distinct(), "document_id", "left_anti"
            )
            empty_files_df = empty_files_df.selectExpr(
                "document_id", "'malformed' as reason"
            )
            valid_df, invalid_df = split_by_validity(
                with_violations(get_accepted_loans(loaded_df), LOAN_FIELDS), LOAN_FIELDS
            )
            loans_table.commit(valid_df, label)
            quarantine_table.commit(invalid_df, label)
            rejected_table.commit(
                get_rejected_documents(loaded_df).unionByName(
                    empty_files_df, allowMissingColumns=True
                ),
                label,
            )

    if {"maxfilespertrigger", "maxbytespertrigger"}.isdisjoint(
        map(str.lower, source_options)
    ):
        source_options["maxFilesPerTrigger"] = MAX_BATCH_DOCUMENTS
    documents_df = stream_documents(spark, source, **source_options)
    return start(
        load_documents_strict(documents_df), output, ingest_batch, interval=interval
    )
