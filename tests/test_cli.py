"""End-to-end tests for the CLI jobs. All malformed documents here are synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from loanloom.cli import main
from loanloom.sources.stored_table import read_stored_table
from tests.support import (
    assert_same_rows,
    get_data_dir,
    document,
    loan,
    read_json_lines,
)


def run_cli(*arguments):
    main([str(argument) for argument in arguments])


@pytest.fixture
def documents(tmp_path):
    """Write two invalid documents and one with three single-loan customers. The second loan is dated between the others."""
    input_dir = tmp_path / "documents"
    input_dir.mkdir()
    loans = [
        loan(
            "1090",
            loan_date="15/11/2021",
            amount="2426",
            fee="199",
            term="long",
            annual_income="41333",
        ),
        loan("1572", loan_date="04/05/2021", loan_status="9"),
        loan(
            "296",
            loan_date="17/08/2020",
            amount="2003",
            fee="24",
            annual_income="41557",
        ),
    ]
    (input_dir / "b.json").write_text(document(*([record] for record in loans)))
    (input_dir / "c.json").write_text(document([loan("296", amount="lots")]))
    (input_dir / "d.json").write_text("")
    return input_dir


def test_customer_features(spark, tmp_path):
    (tmp_path / "loans.csv").write_text(
        "customer_ID,loan_date,amount,fee,loan_status,term,annual_income\n"
        "467,9/10/2020,2995,140,0,long,69972\n"
        "467,26/04/2019,1124,192,0,short,69972\n"
        "467,14/10/2021,1871,189,1,short,69972\n"
        "5,,,,1,long,\n"
        "5,n/a,,,,,\n"
        ",1/1/2020,1,1,1,long,1\n"
    )
    run_cli("customer-features", tmp_path / "loans.csv", tmp_path / "out")
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert output_df.columns[:3] == ["customer_ID", "annual_income", "count"]
    assert dict(output_df.dtypes)["mean_fee"] == "decimal(14,4)"
    date_range = date(2019, 4, 26), date(2021, 10, 14)
    monetary_stats = 140, 192, Decimal("173.6667"), 1124, 2995, Decimal("1996.6667")
    expected = [
        ("467", 69972, 3, *date_range, 1 / 3, 1 / 3, *monetary_stats),
        ("5", None, 0, None, None, 1.0, 0.5, *[None] * 6),
    ]
    assert_same_rows(output_df, expected)

    with pytest.raises(SystemExit):
        run_cli("customer-features", tmp_path / "loans.csv", tmp_path / "out")
    assert_same_rows(output_df, expected)

    run_cli(
        "customer-features", tmp_path / "loans.csv", tmp_path / "more", "--variances"
    )
    variances_df = spark.read.parquet(str(tmp_path / "more")).select(
        "customer_ID", "var_fee"
    )
    assert_same_rows(variances_df, [("467", 5114 / 9), ("5", None)])


def test_filters_customers_before_computing_features(spark, documents, tmp_path):
    feature_args = "--aggregations min mean --transforms day_of_year distance_to_holiday time_since_previous".split()
    run_cli(
        "features",
        documents,
        tmp_path / "out",
        *feature_args,
        "--customers",
        "296",
        "1090",
        "unknown",
    )

    expected = {"customer_ID": ("1090", "296"), "annual_income": (41333, 41557)}
    for inputs in (
        {"amount": (2426, 2003), "fee": (199, 24)},
        {
            "DISTANCE_TO_HOLIDAY(loan_date)": (47, 137),
            "TIME_SINCE_PREVIOUS(loan_date)": (455 * 86_400, None),
        },
    ):
        expected |= {
            f"{name}(loans.{source})": inputs[source]
            for name in ("MEAN", "MIN")
            for source in inputs
        }
    records = read_json_lines(tmp_path / "out/features")
    assert [
        (name, (records[0][name], records[1][name])) for name in records[0]
    ] == list(expected.items())
    assert len(records) == 2
    assert [
        row["feature_name"] for row in read_json_lines(tmp_path / "out/definitions")
    ] == list(expected)[1:]


def test_orders_customers_by_first_appearance(spark, documents, tmp_path):
    (documents / "a.json").write_text(
        document([loan("z", annual_income=None), loan(None), loan("296"), loan("z")])
    )
    run_cli(
        "features",
        documents,
        tmp_path / "out",
        "--transforms",
        "--aggregations",
        "count",
    )
    assert [
        tuple(record.values()) for record in read_json_lines(tmp_path / "out/features")
    ] == [
        ("z", None, 2),
        ("296", 40000, 2),
        ("1090", 41333, 1),
        ("1572", 40000, 1),
    ]


def test_rejects_unknown_primitive_before_writing_output(
    spark, documents, tmp_path, capsys
):
    with pytest.raises(SystemExit):
        run_cli("features", documents, tmp_path / "out", "--aggregations", "meen")
    assert "Unknown aggregation 'meen'" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_raw_records_account_for_every_document_and_loan(
    spark, documents, tmp_path, caplog
):
    run_cli("raw-records", documents, tmp_path / "out")
    records = sorted(
        read_json_lines(tmp_path / "out/records"),
        key=lambda record: record["customer_ID"],
    )
    assert [record["customer_ID"] for record in records] == ["1090", "296"]
    assert list(records[0].values()) == [
        "1090",
        "2021-11-15",
        2426,
        199,
        0,
        "long",
        41333,
    ]

    [quarantined] = read_json_lines(tmp_path / "out/quarantine")
    assert quarantined["violations"] == [
        {"field_name": "loan_status", "violation": "domain", "raw_value": "9"}
    ]
    rejected = {
        row["document_id"][-6:]: row["reason"]
        for row in read_json_lines(tmp_path / "out/rejected")
    }
    assert rejected == {"c.json": "unreadable", "d.json": "malformed"}
    assert "2 document(s) were rejected" in caplog.text


def test_validate_splits_loans_into_valid_and_quarantine(spark, documents, tmp_path):
    run_cli("validate", documents, tmp_path / "out")
    valid_df, invalid_df = (
        spark.read.parquet(str(tmp_path / "out" / name))
        for name in ("valid", "quarantine")
    )
    assert_same_rows(
        valid_df.select("customer_id", "amount"), [("1090", 2426), ("296", 2003)]
    )
    assert_same_rows(
        invalid_df.select("customer_id", "amount"), [("1572", "500"), ("296", "lots")]
    )


def test_normalized_tables_are_consistent(spark, tmp_path):
    run_cli("normalize", f"{get_data_dir('sf0.001')}/loans.parquet", tmp_path / "out")
    customers_df, loans_df = (
        spark.read.parquet(str(tmp_path / "out" / name))
        for name in ("customers", "loans")
    )
    assert "annual_income" not in loans_df.columns
    assert_same_rows(
        customers_df.select("customer_id", "loan_count"),
        loans_df.groupBy("customer_id").count(),
    )


@pytest.mark.parametrize(
    ("command", "tables", "options", "column"),
    [
        ("time-order", ["loans"], [], "time_position"),
        ("answer-requests", ["feature_requests", "loans"], [], "feature_name"),
        ("at-cutoffs", ["loans", "cutoff_times"], [], "cutoff_date"),
        ("loan-history", ["loans"], [], "prior_count"),
        ("backfill", ["loans"], ["--dates", "2023-01-31"], "loan_count"),
        ("merge", ["loans", "loan_feed"], [], "merge_action"),
        ("refresh", ["loans", "loan_feed"], [], "mean_amount"),
        (
            "features-at-cutoffs",
            ["loans", "cutoff_times"],
            ["--transforms", "--aggregations", "sum"],
            "SUM(loans.fee)",
        ),
        ("backtest", ["loans"], ["--since", "2023-01-01"], "auc"),
        (
            "drift",
            ["loans"],
            ["--days", "2021-12-31", "2023-12-31", "--transforms"],
            "distance",
        ),
        (
            "correlations",
            ["loans"],
            ["--transforms", "--aggregations", "max"],
            "correlation",
        ),
        ("score", ["loans"], ["--since", "2023-01-01"], "default_probability"),
        ("stream", ["loan_feed"], ["--keep", "days", "--max-files", "1"], "late_count"),
    ],
)
def test_table_commands_write_their_results(
    spark, tmp_path, command, tables, options, column
):
    run_cli(
        command,
        *(f"{get_data_dir('sf0.001')}/{name}.parquet" for name in tables),
        tmp_path / "out",
        *options,
    )
    file_metadata = [
        pq.read_metadata(path) for path in (tmp_path / "out").rglob("*.parquet")
    ]
    assert any(
        metadata.num_rows and column in metadata.schema.names
        for metadata in file_metadata
    )


def test_customer_features_accepts_custom_date_pattern(spark, tmp_path):
    (tmp_path / "loans.csv").write_text("header\n7,2020-03-02,5,5,0,long,5\n")
    run_cli(
        "customer-features",
        tmp_path / "loans.csv",
        tmp_path / "out",
        "--date-pattern",
        "yyyy-MM-dd",
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")).select("min_date"),
        [(date(2020, 3, 2),)],
    )


def test_stream_processes_available_data_and_stops(spark, documents, tmp_path):
    run_cli("stream", documents, tmp_path / "out", "--keep", "documents")
    assert_same_rows(
        read_stored_table(spark, str(tmp_path / "out/loans")).select("customer_id"),
        [("1090",), ("296",)],
    )
