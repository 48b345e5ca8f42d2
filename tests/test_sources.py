"""Tests for reading exports and writing results. All malformed lines and documents are synthetic test data."""

from __future__ import annotations

import csv
import io
from datetime import date

import pytest

from loanloom.schema import LOAN_COLUMNS
from loanloom.sources.documents import read_document_lines, read_documents
from loanloom.sources.loan_csv import (
    find_parse_errors,
    read_loan_csv,
    split_lines,
    stream_loan_csv,
)
from loanloom.sources.loan_json import (
    get_accepted_loans,
    validate_documents,
    flatten_loans,
    load_documents_strict,
    assign_loan_ids,
    parse_documents,
    get_rejected_documents,
)
from tests.support import (
    assert_same_rows,
    document,
    frame,
    loan,
    get_physical_plan,
    collect_rows,
)


def make_lines_df(spark, lines):
    return frame(
        spark,
        [
            (line_no, "a.csv", line_no, text)
            for line_no, text in enumerate(["header", *lines], 1)
        ],
        "loan_csv_lines",
    )


def make_documents_df(spark, json_texts):
    return frame(spark, enumerate(json_texts), "document_id bigint, json_text string")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_maps_columns_by_position_and_nulls_only_invalid_values(
    spark, tmp_path, line_end
):
    lines = [
        "term,fee,a,b,c,d,e",
        "7,2/3/2020,12.5,20,0,short,500",
        "",
        '"8",31/02/2020, 12,"",1.0,"so-called ""long"", renewed",12345678901,extra',
        "   ",
        "9,23/06/2021",
    ]
    (tmp_path / "loans.csv").write_bytes((line_end.join(lines) + line_end).encode())
    assert collect_rows(read_loan_csv(spark, str(tmp_path))) == [
        ("7", date(2020, 3, 2), 13, 20, 0, "short", 500),
        ("8", None, None, None, None, 'so-called "long", renewed', None),
        ("9", date(2021, 6, 23), None, None, None, None, None),
    ]


def test_only_first_physical_line_is_header_in_batch_and_streaming(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 300)
    configure("spark.sql.files.openCostInBytes", 1)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    source_dir = tmp_path / "source"
    output_dir = str(tmp_path / "output")
    source_dir.mkdir()
    (source_dir / "large.csv").write_text(
        "\n".join(["", *(f"{i},2020-03-02" for i in range(200))])
    )
    (source_dir / "tabs.csv").write_text("  \r\n\t\r\n  \r\nlast,2020-03-02")
    (source_dir / "header only.csv").write_text("header")
    (source_dir / "repeated.csv").write_text("header\nheader")
    expected = [
        (customer_id, date(2020, 3, 2))
        for customer_id in (*map(str, range(200)), "last")
    ] + [("\t", None), ("header", None)]

    loans_df = read_loan_csv(spark, str(source_dir), "yyyy-MM-dd")
    assert loans_df.selectExpr("spark_partition_id()").distinct().count() > 5
    assert_same_rows(loans_df.select("customer_id", "loan_date"), expected)
    writer = stream_loan_csv(spark, str(source_dir), "yyyy-MM-dd").writeStream.trigger(
        availableNow=True
    )
    writer.start(
        output_dir, checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert_same_rows(
        spark.read.parquet(output_dir).select("customer_id", "loan_date"), expected
    )


def test_quoted_fields_round_trip(spark):
    edge_cases = ['"', '""', 'a"', '"a', ",", '","', "\\", '\\"', " a ", "#1", "短,期"]
    records = [[text, "1/1/2020", "1", "1", "1", text, "1"] for text in edge_cases]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=csv.QUOTE_ALL).writerows(records)
    csv.writer(buffer).writerows(records)
    lines_df = make_lines_df(spark, buffer.getvalue().splitlines())
    assert_same_rows(split_lines(lines_df).select(*LOAN_COLUMNS), records * 2)
    assert find_parse_errors(lines_df).isEmpty()


def test_reports_unparseable_values_and_field_count_mismatches(spark):
    lines_df = make_lines_df(
        spark,
        [
            "1,,,,9,odd,",
            "1,n/a,5,5,1.0,long,5",
            "1,1/1/2020,x",
            "1,1/1/2020,5,5,0,long,5,",
            " ",
        ],
    )
    assert_same_rows(
        find_parse_errors(lines_df).select("line_no", "field_name", "raw_value"),
        [
            (3, "loan_date", "n/a"),
            (3, "loan_status", "1.0"),
            (4, "amount", "x"),
            (4, "line", "1,1/1/2020,x"),
            (5, "line", "1,1/1/2020,5,5,0,long,5,"),
        ],
    )


def test_loads_only_well_formed_json_with_data_array(spark):
    valid_doc = document([loan()])
    malformed = [
        "",
        "null",
        valid_doc[:-2],
        valid_doc + "x",
        valid_doc + valid_doc,
        f"{valid_doc},{valid_doc}",
        f"[{valid_doc}]",
        valid_doc.replace('"', "'"),
    ]
    malformed += [
        '{"error": "timeout"}',
        '{"data": null}',
        '{"data": {}}',
        '{"Data": []}',
        '{"data": [], "x": NaN}',
    ]
    malformed += [
        valid_doc + '],"x":[1',
        valid_doc + '],"sealed":true} junk',
        f'1],"body":[1,{valid_doc}',
        f"{valid_doc},{{}}]}}",
    ]
    accepted = [
        valid_doc + "\n",
        '{"data": []}',
        '{"data": [7, null, {"loans": "none"}, {}]}',
    ]
    documents_df = make_documents_df(spark, malformed + accepted)

    outcomes = dict(
        collect_rows(validate_documents(documents_df).select("document_id", "outcome"))
    )
    assert [outcomes[key] for key in sorted(outcomes)] == ["malformed"] * len(
        malformed
    ) + ["accepted"] * len(accepted)
    assert flatten_loans(documents_df).count() == 1


def test_parses_documents_into_nested_columns(spark):
    documents_df = make_documents_df(
        spark, [document([{"a.b": "1.50", "fee": None}]), "{"]
    )
    for keys, expected_loan in [
        (None, {"a.b": "1.50", "fee": None}),
        (["a.b", "absent"], ("1.50", None)),
    ]:
        assert parse_documents(documents_df, keys).collect() == [
            (0, [("outer", [expected_loan])]),
            (1, None),
        ]


def test_assigns_loan_ids_in_load_order_and_keeps_loan_level_customer_id(spark):
    sparse_doc = '{"data": [{"loans": null}, {}, {"loans": [null, {"customer_id": "x", "term": "l\\u00e5ng"}]}]}'
    documents_df = make_documents_df(
        spark,
        [
            document([loan("a"), loan("b")], [], [loan("c")]),
            "{",
            document(),
            sparse_doc,
        ],
    )
    loans_df = assign_loan_ids(documents_df.orderBy("json_text"))
    assert_same_rows(
        loans_df.select(
            "loan_id",
            "document_id",
            "entry_position",
            "loan_position",
            "customer_id",
            "term",
        ),
        [
            (0, 0, 0, 0, "a", "short"),
            (1, 0, 0, 1, "b", "short"),
            (2, 0, 2, 0, "c", "short"),
            (3, 3, 2, 0, None, None),
            (4, 3, 2, 1, None, "lång"),
        ],
    )


def test_strict_load_rejects_document_with_any_unparseable_value(spark):
    invalid_doc = document(
        [loan("a")],
        [loan("b", annual_income="40k", fee="waived"), loan("c", loan_date="soon")],
    )
    loaded = load_documents_strict(
        make_documents_df(
            spark,
            [document([loan("d", loan_status="9", amount=None)]), invalid_doc, ""],
        )
    )
    assert collect_rows(get_accepted_loans(loaded)) == [
        (0, 0, 0, "d", date(2020, 2, 1), None, 25, 9, "short", 40000)
    ]
    assert_same_rows(
        get_rejected_documents(loaded),
        [(1, "unreadable", "fee", "waived"), (2, "malformed", None, None)],
    )


def test_reads_one_document_per_file_including_empty_files(spark, tmp_path):
    source_dir = tmp_path / "a 5% + folder"
    files = {"a one.json": document([loan("ø")]), "b 100%.json": "", "c+é%20.json": "{"}
    files |= {"d/e.json": "", "d/f.json": "1"}
    for name, text in (
        files | {"_SUCCESS": "", ".draft": "", "_hidden/g.json": ""}
    ).items():
        (source_dir / name).parent.mkdir(exist_ok=True)
        (source_dir / name).write_text(text)
    documents_df = read_documents(spark, str(source_dir))
    assert_same_rows(documents_df, files.items())
    assert get_physical_plan(documents_df).count(
        "FileScan"
    ) == 1 and "LocalTableScan" not in get_physical_plan(documents_df)
    for name in ("e.json", "f.json"):
        assert collect_rows(read_documents(spark, str(source_dir / "d" / name))) == [
            (name, files[f"d/{name}"])
        ]


def test_json_lines_preserve_order_across_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 700)
    json_lines = [document([loan(str(i))]).replace("\n", "") for i in range(30)]
    (tmp_path / "a.jsonl").write_text("\n\n".join(json_lines[:12]))
    (tmp_path / "b.jsonl").write_text("\n".join(json_lines[12:]))
    assert [
        text
        for _, text in sorted(collect_rows(read_document_lines(spark, str(tmp_path))))
    ] == json_lines
