"""Test feature generation with an inferred loan schema. All documents, including malformed ones, are synthetic."""

from __future__ import annotations

import pytest

from loanloom.cli import main
from loanloom.jobs.open_schema import (
    load_loans_with_inferred_schema,
    write_open_features,
)
from loanloom.logical_types import BOOLEAN, CATEGORICAL, DATETIME, NUMERIC, UNKNOWN
from loanloom.plans.synthesis import to_long
from tests.support import document, frame, read_json_lines, collect_rows


def table(spark, *texts):
    return frame(spark, enumerate(texts), "document_id bigint, json_text string")


def test_type_inference_at_threshold_boundaries(spark):
    loans = [
        {
            "day": "soon" if i < 5 else f"{1 + i % 28}/2/2020",
            "vague day": "soon" if i < 6 else "1/2/2020",
            "few": str(i % 32),
            "more": str(i % 33),
            "rate": "5." if i < 5 else f"-{i}.50",
            "vague rate": ".5" if i < 6 else str(i),
            "nothing": None,
        }
        for i in range(100)
    ]
    assert load_loans_with_inferred_schema(
        table(spark, document(loans))
    ).field_types == {
        "annual_income": NUMERIC,
        "day": DATETIME,
        "vague day": CATEGORICAL,
        "few": CATEGORICAL,
        "more": NUMERIC,
        "rate": NUMERIC,
        "vague rate": UNKNOWN,
        "nothing": UNKNOWN,
    }


def test_generates_features_for_arbitrary_field_names(spark, tmp_path):
    loans = [
        {
            "customer_ID": "a",
            "p.a. `rate`": f"{rate}.25",
            "loan_id": "x",
            "Loan_ID": "y",
        }
        for rate in range(40)
    ]
    documents_df = table(
        spark,
        document(
            loans, [{"customer_ID": "b", "annual_income": "7.5"}, {"loan_id": "z"}]
        ),
    )
    matrix_df, _ = write_open_features(
        documents_df, str(tmp_path / "out"), [], ["mean", "mode"]
    )
    assert {
        tuple(row)
        for row in collect_rows(to_long(matrix_df, ["customer_ID"]))
        if row[2:] != (None, None)
    } == {
        ("a", "MEAN(loans.p.a. `rate`)", 19.75, None),
        ("a", "MODE(loans.loan_id)", None, "x"),
        ("a", "MODE(loans.Loan_ID)", None, "y"),
        ("b", "annual_income", 7.5, None),
    }
    assert {
        len(record) for record in read_json_lines(tmp_path / "out" / "features")
    } == {5}


def test_cli_applies_declared_types_and_date_pattern(spark, tmp_path):
    source_dir = tmp_path / "source"
    output_dir = tmp_path / "out"
    source_dir.mkdir()
    loans = [
        {"customer_ID": "a", "loan_date": day, "rate": "12.50"}
        for day in ("2020-01-03", "2020-01-01")
    ]
    (source_dir / "a.json").write_text(document(loans))
    (source_dir / "b.json").write_text("")
    cli_args = [
        "--transforms",
        "time_since_previous",
        "--aggregations",
        "sum",
        "--date-pattern",
        "yyyy-MM-dd",
    ]
    main(
        [
            "infer-features",
            str(source_dir),
            str(output_dir),
            *cli_args,
            "--declare",
            "rate=numeric",
            "absent=numeric",
        ]
    )

    sums = {
        "SUM(loans.absent)": 0,
        "SUM(loans.rate)": 25,
        "SUM(loans.TIME_SINCE_PREVIOUS(loan_date))": 2 * 86_400,
    }
    assert read_json_lines(output_dir / "features") == [
        {"customer_ID": "a", "annual_income": None, **sums}
    ]
    assert [
        record["feature_name"] for record in read_json_lines(output_dir / "definitions")
    ] == ["annual_income", *sums]
    assert {"field_name": "loan_date", "logical_type": "datetime"} in read_json_lines(
        output_dir / "fields"
    )
    assert read_json_lines(output_dir / "rejected") == [
        {"document_id": "b.json", "reason": "malformed"}
    ]


def test_empty_input_and_unsupported_declared_type(spark, tmp_path):
    matrix_df, _ = write_open_features(table(spark), str(tmp_path / "out"))
    assert (
        matrix_df.columns == ["customer_ID", "annual_income", "COUNT(loans)"]
        and matrix_df.isEmpty()
    )
    with pytest.raises(ValueError, match="can be declared"):
        load_loans_with_inferred_schema(table(spark), {"term": BOOLEAN})
