"""Test edge cases and rerun behavior of the table maintenance and batch request jobs."""

from __future__ import annotations

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from loanloom.jobs.exports import write_in_time_order
from loanloom.jobs.features import build_customer_feature_matrix
from loanloom.jobs.history import backfill_snapshots, build_snapshots
from loanloom.jobs.records import load_loans
from loanloom.jobs.requests import answer_feature_requests, answer_raw_requests
from loanloom.jobs.updates import merge_feed, refresh_features
from loanloom.operators import hot_keys, joins
from loanloom.operators.joins import filter_by_keys
from loanloom.operators.profile import infer_logical_types, profile_columns
from loanloom.plans.synthesis import to_long
from loanloom.sources.filesystem import Folder
from loanloom.sources.stored_table import read_stored_table
from tests.support import (
    assert_same_rows,
    document,
    frame,
    loan,
    get_physical_plan,
    collect_rows,
    make_skewed_loans,
)


def state(customer_id, amount):
    return customer_id, date(2023, 5, 1), amount, 10, 0, "long", 1000


def make_message(message_id, hour, loan_id, customer_id, amount):
    event_time = None if hour is None else datetime(2024, 1, 1, hour)
    return (
        message_id,
        datetime(2024, 2, 1),
        event_time,
        loan_id,
        *state(customer_id, amount),
    )


@pytest.fixture
def book(spark):
    return frame(
        spark,
        [(1, *state("a", 100)), (2, *state("b", 200)), (3, *state("c", 300))],
        "loans",
    )


@pytest.fixture
def feed(spark):
    """Build a feed that moves loan 1 from customer a to b and adds loan 4. Two messages are invalid; all are duplicated."""
    messages = [
        make_message(1, 9, 1, "a", 101),
        make_message(2, 9, 1, "b", None),
        make_message(3, 8, 1, "a", 103),
    ]
    messages += [
        make_message(4, 9, 4, "d", 400),
        make_message(5, None, 3, "c", 0),
        make_message(6, 9, None, "c", 0),
    ]
    return frame(spark, messages * 2, "loan_feed")


def test_merge_feed_is_idempotent(spark, book, feed, tmp_path):
    merged_df = merge_feed(book, feed, str(tmp_path))
    assert_same_rows(
        merged_df.select("loan_id", "customer_id", "amount", "merge_action"),
        [
            (1, "b", None, "updated"),
            (2, "b", 200, "kept"),
            (3, "c", 300, "kept"),
            (4, "d", 400, "inserted"),
        ],
    )
    assert_same_rows(
        merge_feed(book, feed, str(tmp_path)).drop("merge_action"),
        merged_df.drop("merge_action"),
    )
    quarantine_df = read_stored_table(spark, str(tmp_path / "quarantine")).select(
        "message_id", "reason"
    )
    assert_same_rows(quarantine_df, [(5, "missing event_time"), (6, "missing loan_id")])


def test_merge_result_is_independent_of_batch_boundaries(spark, book, tmp_path):
    messages = [
        make_message(1, 9, 1, "a", 900),
        make_message(3, 9, 4, "d", 400),
        make_message(4, 8, 1, "a", 800),
    ]
    messages += [make_message(2, 9, 4, "d", 300), make_message(5, 10, 4, "d", 500)]
    for batch in (messages[:2], messages[2:4], messages[4:]):
        merged_df = merge_feed(book, frame(spark, batch, "loan_feed"), str(tmp_path))
    expected = [
        (1, 900, "updated"),
        (2, 200, "kept"),
        (3, 300, "kept"),
        (4, 500, "inserted"),
    ]
    assert_same_rows(merged_df.select("loan_id", "amount", "merge_action"), expected)


def test_refreshed_flag_reflects_only_latest_refresh(spark, book, tmp_path):
    for loan_id, customer_id in [(1, "a"), (2, "b")]:
        feed_df = frame(
            spark, [make_message(loan_id, 9, loan_id, customer_id, 5)], "loan_feed"
        )
        stored_df = refresh_features(book, feed_df, str(tmp_path))
    expected = [("a", 5, False), ("b", 5, True), ("c", 300, False)]
    assert_same_rows(
        stored_df.select("customer_id", "max_amount", "refreshed"), expected
    )
    assert_same_rows(read_stored_table(spark, str(tmp_path)), stored_df)


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_customer_filter_keeps_all_rejected_records(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    # The malformed document is synthetic test data.
    texts = [document([loan("a"), loan("b"), loan(None)]), "{", document()]
    documents_df = frame(
        spark, enumerate(texts), "document_id bigint, json_text string"
    )
    loans_df, rejected_df = load_loans(
        documents_df, frame(spark, [("a",), ("a",), (None,)], "selected_customers")
    )
    assert collect_rows(loans_df.select("customer_id")) == [("a",)]
    assert collect_rows(rejected_df) == [(1, "malformed", None, None)]


def test_refresh_removes_customers_without_loans_and_is_idempotent(
    book, feed, tmp_path
):
    for _ in range(2):
        stored_df = refresh_features(book, feed, str(tmp_path))
        features_df = stored_df.select(
            "customer_id", "count", "mean_amount", "refreshed"
        )
        assert_same_rows(
            features_df,
            [("b", 2, 200.0, True), ("c", 1, 300.0, False), ("d", 1, 400.0, True)],
        )


def test_interrupted_backfill_resumes_without_rewriting_existing_snapshots(
    spark, tmp_path, monkeypatch
):
    loans_df = frame(spark, make_skewed_loans(120), "loans")
    dates = [date(2001, 1, 1), date(2020, 6, 30), date(2021, 3, 14), date(2021, 12, 31)]
    backfill_snapshots(loans_df, [date(2020, 1, 31)], str(tmp_path))

    rename = Folder.rename
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "rename", lambda *args: rename(*args) or 1 / 0)
        backfill_snapshots(loans_df, dates, str(tmp_path))
    committed_files = set(tmp_path.glob("snapshot_date=*/*.parquet"))
    assert len({path.parent for path in committed_files}) == 2

    assert_same_rows(
        backfill_snapshots(loans_df, dates, str(tmp_path)),
        build_snapshots(loans_df, dates),
    )
    assert committed_files < set(tmp_path.glob("snapshot_date=*/*.parquet"))


def test_backfill_scales_partitions_with_row_count_and_avoids_output_sort(
    spark, tmp_path, monkeypatch
):
    loans_df = frame(spark, make_skewed_loans(400), "loans")
    dates = [date(2020, 6, 30), date(2030, 1, 1)]
    expected = collect_rows(build_snapshots(loans_df, dates))
    monkeypatch.setattr(hot_keys, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(hot_keys, "ROWS_PER_TASK", 20)
    monkeypatch.delattr(DataFrameWriter, "partitionBy")
    num_partitions = -(
        -loans_df.filter("customer_id is not null and loan_date is not null").count()
        // 20
    )
    assert f", {num_partitions}), REPARTITION_BY_NUM" in get_physical_plan(
        build_snapshots(loans_df, dates)
    )
    assert_same_rows(backfill_snapshots(loans_df, dates, str(tmp_path)), expected)


def test_exported_files_follow_time_order(spark, tmp_path):
    loans = make_skewed_loans(200)
    write_in_time_order(frame(spark, loans, "loans"), str(tmp_path / "out"))
    files = sorted((tmp_path / "out").glob("part-*"))
    exported_ids = [
        loan_id
        for path in files
        for loan_id in pq.read_table(path)["loan_id"].to_pylist()
    ]
    assert len(files) > 1
    assert exported_ids == [
        row[0] for row in sorted(loans, key=lambda row: (row[2] or date.max, row[0]))
    ]


def test_batched_feature_requests_match_individual_results(spark):
    loans_df = frame(spark, make_skewed_loans(200), "loans")
    valid_requests = [
        (1, ["pool", "3", "3", None, "unknown"], None, None),
        (2, None, ["time_since_previous", "year"], ["mean", "mode", "mode"]),
        (3, None, [], []),
        (4, ["1", "2"], ["time_since_previous"], ["max", "min"]),
        (5, [], None, ["count"]),
    ]
    invalid_requests = [
        (6, None, ["day_of_yaer"], ["meen", "max"]),
        (7, ["1"], [None], None),
        (8, ["1"], ["max"], None),
    ]
    requests = [
        (request_id, "engineer", *rest)
        for request_id, *rest in valid_requests + invalid_requests
    ] + [(9, "raw", None, None, None)]
    results_df, rejected_df = answer_feature_requests(
        frame(spark, requests, "feature_requests"), loans_df
    )

    expected = []
    for request_id, customer_ids, transforms, aggregations in valid_requests:
        matrix_df = build_customer_feature_matrix(
            filter_by_keys(loans_df, "customer_id", customer_ids),
            transforms,
            aggregations,
        ).matrix
        expected += [
            (request_id, *row)
            for row in collect_rows(to_long(matrix_df, ["customer_id"]))
        ]
    assert_same_rows(results_df, expected)
    assert dict(collect_rows(rejected_df)) == {
        6: ["day_of_yaer", "meen"],
        7: [None],
        8: ["max"],
    }


def test_raw_requests_report_matching_invalid_loans(spark):
    loans_df = frame(
        spark,
        [(1, *state("a", 100)), (2, *state("a", None)), (3, *state("b", 300))],
        "loans",
    )
    requests = [
        (1, "raw", None),
        (2, "raw", ["a", "a", None]),
        (3, "raw", []),
        (4, "engineer", None),
        (5, "raw", ["b"]),
    ]
    valid_df, invalid_df = answer_raw_requests(
        frame(spark, [(*row, None, None) for row in requests], "feature_requests"),
        loans_df,
    )
    assert_same_rows(
        valid_df.select("request_id", "loan_id"), [(1, 1), (1, 3), (2, 1), (5, 3)]
    )
    violations_df = invalid_df.selectExpr(
        "request_id", "loan_id", "violations.field_name"
    )
    assert_same_rows(violations_df, [(1, 2, ["amount"]), (2, 2, ["amount"])])


def test_empty_table_profile_includes_all_columns(spark):
    empty_df = frame(spark, [], "id string, amount string")
    assert collect_rows(profile_columns(empty_df)) == [
        ("id", 0, "string", 0, 0),
        ("amount", 1, "string", 0, 0),
    ]
    assert_same_rows(
        infer_logical_types(empty_df, ["id"]),
        [("id", 0, 0, 0, 0, "key"), ("amount", 0, 0, 0, 0, "unknown")],
    )
