"""Tests that strings are cast as written, without trimming or format inference."""

from __future__ import annotations

import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from loanloom.functions.sql import literal
from loanloom.operators.casts import cast_columns, nullify_non_finite
from tests.support import frame, collect_rows


def cast_values(spark, texts, data_type, **options):
    df = frame(spark, [(text,) for text in texts], "value string")
    return [
        value
        for value, in collect_rows(cast_columns(df, {"value": data_type}, **options))
    ]


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            "date",
            {
                "2/3/2020": date(2020, 3, 2),
                "23/06/2021": date(2021, 6, 23),
                "29/02/2020": date(2020, 2, 29),
            },
            [
                "31/02/2020",
                "29/02/1900",
                "29/02/1500",
                "2/3/20",
                "2021-06-14",
                "6/14/2021",
                " 2/3/2020",
                "2/3/2020\n",
            ],
        ),
        (
            "bigint",
            {"+7": 7, "-0012": -12, str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63)},
            ["", " 12", "12 ", "12\n", "1.0", "1,480", "1e3", "١٢", "-", str(2**63)],
        ),
        ("smallint", {"9": 9, "-32768": -32768}, ["32768", "1.0", "repaid"]),
        (
            "decimal(10,0)",
            {
                "12.5": Decimal(13),
                "-12.5": Decimal(-13),
                "12.49": Decimal(12),
                "9999999999.4": Decimal(10**10 - 1),
            },
            ["9999999999.5", "12345678901", " 12", "12 cr", ".", "NaN"],
        ),
    ],
)
def test_casts_valid_strings_and_nullifies_invalid_strings(
    spark, configure, ansi, data_type, readable, unreadable
):
    configure("spark.sql.ansi.enabled", ansi)
    expected = [*readable.values(), *[None] * (len(unreadable) + 1)]
    assert cast_values(spark, [*readable, *unreadable, None], data_type) == expected


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.from_regex(r"[0-3]?[0-9]/[01]?[0-9]/[0-9]{3,4}\s?", fullmatch=True),
        min_size=40,
        max_size=40,
    )
)
def test_date_parsing_matches_strptime(spark, texts):
    def parse_reference_date(text):
        try:
            return (
                datetime.strptime(text, "%d/%m/%Y").date()
                if re.fullmatch(r"[0-9/]+", text)
                else None
            )
        except ValueError:
            return None

    assert cast_values(spark, texts, "date") == [
        parse_reference_date(text) for text in texts
    ]


def test_custom_date_pattern(spark):
    assert cast_values(
        spark, ["2020.03.02", "2/3/2020"], "date", date_pattern="yyyy.MM.dd"
    ) == [date(2020, 3, 2), None]


@pytest.mark.parametrize(
    ("data_type", "good", "bad"),
    [("date", "1/1/2020", "31/02/2020"), ("bigint", "5", "five")],
)
def test_strict_cast_reports_invalid_value_and_accepts_null(
    spark, data_type, good, bad
):
    assert cast_values(spark, [good, None], data_type, strict=True)[1] is None
    with pytest.raises(
        PySparkException, match=f"Cannot read value as {data_type}: {bad}"
    ):
        cast_columns(
            frame(spark, [(bad,)], "value string"), {"value": data_type}, strict=True
        ).collect()


def test_nan_and_infinities_become_null(spark):
    df = frame(
        spark,
        [(float(text), "NaN") for text in ("nan", "inf", "-inf", "0")],
        "number double, word string",
    )
    assert collect_rows(nullify_non_finite(df)) == [(None, "NaN")] * 3 + [(0.0, "NaN")]


def test_literals_round_trip(spark):
    values = [
        None,
        True,
        -5,
        -(2**63),
        1e-7,
        Decimal("-1.50"),
        "it's \\ ${spark.app.name} `短`",
        date(1900, 1, 1),
    ]
    values += [datetime(2024, 3, 10, 2, 30, 0, 1), [1, 2]]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
