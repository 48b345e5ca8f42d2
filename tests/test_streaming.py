"""Tests that streaming results match batch results regardless of batching, input order, duplicates or restarts."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from loanloom.jobs.summary import summarize_by_customer
from loanloom.queries import streams
from loanloom.sources.filesystem import Folder
from loanloom.sources.loan_csv import read_loan_csv
from loanloom.sources.stored_table import read_stored_table
from loanloom.streaming.feed import (
    start_borrowing_pace,
    start_daily_summary,
    start_loan_upsert,
    stream_feed,
)
from loanloom.streaming.files import start_customer_summary, start_document_ingest
from loanloom.streaming.gaps import start_message_gaps
from loanloom.streaming.runner import get_batch_files, run_stream
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    get_data_dir,
    document,
    loan,
    collect_rows,
)


@pytest.fixture
def source(tmp_path) -> Path:
    (tmp_path / "source").mkdir()
    return tmp_path / "source"


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def crash(monkeypatch):
    """Return a runner that fails a stream just after its first table commit, before Spark checkpoints the batch."""

    def run_with_failure(start_query):
        original_publish = Folder.publish
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="ZeroDivisionError"
        ):
            patch.setattr(
                Folder, "publish", lambda *args: original_publish(*args) or 1 / 0
            )
            start_query().awaitTermination()

    return run_with_failure


@pytest.mark.parametrize(
    ("start_job", "table", "sql"),
    [
        (start_loan_upsert, "loans", streams.STREAM_LOAN_UPSERT_SQL),
        (start_daily_summary, "", streams.STREAM_DAILY_SUMMARY_SQL),
        (start_borrowing_pace, "", streams.STREAM_CUSTOMER_WINDOWS_SQL),
        (start_message_gaps, "", streams.STREAM_CUSTOMER_GAPS_SQL),
    ],
    ids=["upsert", "days", "pace", "gaps"],
)
def test_feed_stream_matches_reference_sql_after_recovery(
    spark, source, output, crash, start_job, table, sql
):
    def start_query():
        return start_job(stream_feed(spark, str(source)), output)

    feed = pq.read_table(f"{get_data_dir('sf0.001')}/loan_feed.parquet")
    feed = feed.take(np.random.default_rng(0).permutation(len(feed)))
    chunk_size = len(feed) // 4
    pq.write_table(feed[: 2 * chunk_size], source / "1.parquet")
    start_query().awaitTermination()
    pq.write_table(feed[chunk_size : 3 * chunk_size], source / "2.parquet")
    crash(start_query)
    pq.write_table(feed[2 * chunk_size :], source / "3.parquet")
    start_query().awaitTermination()

    result_df = read_stored_table(spark, f"{output}/{table}")
    if start_job is start_message_gaps:
        result_df = result_df.drop("event_time", "amount")
    assert_matches_sql(result_df, sql, get_data_dir("sf0.001"))
    if start_job is start_loan_upsert:
        invalid_messages_sql = "select distinct message_id from loan_feed where loan_id is null or event_time is null"
        quarantined_df = read_stored_table(spark, f"{output}/quarantine").select(
            "message_id"
        )
        assert_same_rows(
            quarantined_df,
            connect_duckdb(get_data_dir("sf0.001"))
            .execute(invalid_messages_sql)
            .fetchall(),
        )


def test_streaming_customer_summary_matches_batch(spark, source, output, crash):
    def start_query():
        return start_customer_summary(spark, str(source), output, maxFilesPerTrigger=1)

    lines = [
        text
        for text, in connect_duckdb(get_data_dir("sf0.001"))
        .execute("select line_text from loan_csv_lines")
        .fetchall()
    ]
    for file_index in range(3):
        (source / f"{file_index}.csv").write_text(
            "\n".join(["header" * file_index, *lines[file_index::3]])
        )
    crash(start_query)
    start_query().awaitTermination()
    assert_same_rows(
        read_stored_table(spark, output),
        summarize_by_customer(read_loan_csv(spark, str(source))),
    )


def test_small_file_backlog_has_bounded_batch_size_and_output_file_count(
    spark, source, output, monkeypatch
):
    monkeypatch.setattr("loanloom.streaming.files.MAX_BATCH_DOCUMENTS", 640)
    for i in range(641):
        (source / f"{i}.json").write_text(document([loan(str(i))]))
    run_stream(spark, lambda: start_document_ingest(spark, str(source), output))

    loans_df = read_stored_table(spark, f"{output}/loans")
    assert_same_rows(loans_df.select("customer_id"), [(str(i),) for i in range(641)])
    assert [
        get_batch_files(spark, output, f"batch-{batch_id}").count()
        for batch_id in (0, 1)
    ] == [640, 1]
    assert len(loans_df.inputFiles()) <= 10


def test_documents_are_ingested_exactly_once(spark, source, output, crash):
    def start_query():
        return start_document_ingest(spark, str(source), output)

    # The invalid documents are synthetic test data.
    (source / "1.json").write_text(document([loan("a"), loan("b", term="medium")]))
    (source / "2.json").write_text("")
    crash(start_query)
    (source / "3.json").write_text(document([loan("a"), loan("b", term="medium")]))
    (source / "4.json").write_text(document([loan("c"), loan("d", fee="waived")]))
    (source / "6.json").write_text(document([loan("e")]) + '],"x":[1')
    (source / "7.json").write_text(document([loan("f")]) + '],"sealed":true} junk')
    (source / "8.json").write_text(document())
    start_query().awaitTermination()
    (source / "5.json").write_text("")
    start_query().awaitTermination()
    assert [
        uri[-6:] for uri, in collect_rows(get_batch_files(spark, output, "batch-2"))
    ] == ["5.json"]

    def read_output(table, column):
        return read_stored_table(spark, f"{output}/{table}").selectExpr(
            "document_id", column
        )

    assert_same_rows(
        read_output("loans", "customer_id"), [("1.json", "a"), ("3.json", "a")]
    )
    assert_same_rows(
        read_output("quarantine", "violations[0].raw_value"),
        [("1.json", "medium"), ("3.json", "medium")],
    )
    expected_rejections = [
        ("2.json", "malformed"),
        ("4.json", "unreadable"),
        *((f"{name}.json", "malformed") for name in "567"),
    ]
    assert_same_rows(read_output("rejected", "reason"), expected_rejections)
