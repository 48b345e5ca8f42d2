"""Test which data the feature jobs rescan after parsing. All documents, including malformed ones, are synthetic."""

from __future__ import annotations

import re

import pytest

from loanloom.jobs.features import build_customer_feature_matrix, write_feature_records
from loanloom.jobs.open_schema import (
    load_loans_with_inferred_schema,
    write_open_features,
)
from loanloom.jobs.records import load_loans
from loanloom.operators import hot_keys
from loanloom.plans import synthesis
from loanloom.sources.documents import read_documents
from tests.support import (
    assert_same_rows,
    document,
    frame,
    loan,
    get_physical_plan,
    read_json_lines,
    collect_rows,
    make_skewed_loans,
)

EDGE_CASE_DOCUMENTS = [
    document(
        [
            loan("z", annual_income=None),
            loan(None),
            loan("z", amount=None, loan_date=None),
        ],
        [],
    ),
    "{",
    document([loan("pool")] * 20, [loan("")]),
    document([loan("pool")] * 20),
    document([loan("late", fee="much")]),
    document(),
    None,
]


def table(spark, texts):
    return frame(spark, enumerate(texts), "document_id bigint, json_text string")


@pytest.fixture
def hot_key_searches(spark, monkeypatch):
    """Capture the physical plans used for hot key detection."""
    plans, df_class = [], type(spark.range(0))
    rollup = df_class.rollup
    monkeypatch.setattr(
        df_class,
        "rollup",
        lambda df, *keys: plans.append(get_physical_plan(df)) or rollup(df, *keys),
    )
    return plans


@pytest.mark.parametrize("job", [write_feature_records, write_open_features])
def test_hot_key_detection_uses_partition_pruning(
    spark, tmp_path, hot_key_searches, job
):
    job(table(spark, EDGE_CASE_DOCUMENTS), str(tmp_path / "out"), [], ["mode"])
    [plan] = hot_key_searches
    assert re.search(r"PartitionFilters: [^]]*_in_sample", plan)


def test_rejected_records_scan_uses_partition_pruning(spark):
    _, rejected_df = load_loans(table(spark, EDGE_CASE_DOCUMENTS))
    assert re.search(
        r"PartitionFilters: [^]]*_is_rejected", get_physical_plan(rejected_df)
    )


def test_compacts_small_files_and_preserves_session_config(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "4m")
    for i in range(100):
        (tmp_path / f"{i}.json").write_text(document([loan(str(i))]))
    original_conf = spark.conf.getAll
    loans_df, _ = load_loans(read_documents(spark, str(tmp_path)))
    assert loans_df.count() == 100 and len(loans_df.inputFiles()) <= 10
    assert spark.conf.getAll == original_conf


def test_sorted_matrix_is_aggregated_once(spark):
    plan = get_physical_plan(
        build_customer_feature_matrix(
            frame(spark, make_skewed_loans(60), "loans"), [], ["mode"], sort=True
        ).matrix
    )
    sampled_stage = plan.partition("Exchange rangepartitioning")[2].partition(
        "Exchange"
    )[0]
    assert sampled_stage and "Aggregate" not in sampled_stage


@pytest.mark.parametrize("sample_fraction", [0.0, 0.5, 1.0])
def test_edge_case_records_are_independent_of_sample_fraction(
    spark, tmp_path, monkeypatch, sample_fraction
):
    monkeypatch.setattr(hot_keys, "SAMPLE_FRACTION", sample_fraction)
    output_dir = tmp_path / "out"
    write_feature_records(
        table(spark, EDGE_CASE_DOCUMENTS),
        str(output_dir),
        [],
        ["count", "mode", "percent_true", "sum"],
    )
    assert [
        tuple(record.values()) for record in read_json_lines(output_dir / "features")
    ] == [
        ("z", None, 2, 0, "short", 500, 50),
        ("pool", 40_000, 40, 0, "short", 20_000, 1_000),
        ("", 40_000, 1, 0, "short", 500, 25),
    ]
    assert sorted(
        tuple(record.values()) for record in read_json_lines(output_dir / "rejected")
    ) == [
        (1, "malformed", None, None),
        (4, "unreadable", "fee", "much"),
        (6, "malformed", None, None),
    ]


@pytest.mark.parametrize("texts", [[], ["{"]])
def test_no_valid_documents(spark, tmp_path, texts):
    matrix_df, features = write_feature_records(
        table(spark, texts), str(tmp_path / "out")
    )
    assert len(features) == 28 and collect_rows(matrix_df) == []
    assert len(read_json_lines(tmp_path / "out" / "rejected")) == len(texts)


@pytest.mark.parametrize("sample_fraction", [0.0, 0.5, 1.0])
def test_edge_case_open_features_are_independent_of_sample_fraction(
    spark, tmp_path, monkeypatch, sample_fraction
):
    monkeypatch.setattr(hot_keys, "SAMPLE_FRACTION", sample_fraction)
    documents_df = table(spark, EDGE_CASE_DOCUMENTS)
    with_duplicates_df = documents_df.union(
        documents_df.filter("document_id in (1, 3)")
    )
    matrix_df, _ = write_open_features(
        with_duplicates_df, str(tmp_path / "out"), [], ["count", "mode"]
    )
    expected = [
        ("z", None, 2, "500", "25", "0", "short"),
        ("pool", 40_000, 60, "500", "25", "0", "short"),
        ("", 40_000, 1, "500", "25", "0", "short"),
        ("late", 40_000, 1, "500", "much", "0", "short"),
    ]
    assert_same_rows(matrix_df, expected)
    assert sorted(
        record["document_id"]
        for record in read_json_lines(tmp_path / "out" / "rejected")
    ) == [1, 1, 6]


def test_internal_flag_columns_do_not_collide_with_input_fields(spark):
    loans = load_loans_with_inferred_schema(
        table(spark, [document([{"customer_ID": "a", "_in_sample": "no"}])])
    )
    assert list(loans.field_types) == ["_in_sample", "annual_income"]
    assert collect_rows(synthesis.synthesize(loans.entities, "customers").matrix) == [
        ("a", None, 1, "no", 1)
    ]


@pytest.mark.parametrize("job", [write_feature_records, write_open_features])
def test_wide_request_matches_narrow_with_stored_sample(
    spark, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(hot_keys, "SAMPLE_FRACTION", 0.5)
    request = (["year"], ["count", "mode"])
    narrow_df = job(
        table(spark, EDGE_CASE_DOCUMENTS), str(tmp_path / "narrow"), *request
    ).matrix
    monkeypatch.setattr(synthesis, "SLICE_WIDTH", 2)
    assert_same_rows(
        job(table(spark, EDGE_CASE_DOCUMENTS), str(tmp_path / "wide"), *request).matrix,
        narrow_df,
    )
