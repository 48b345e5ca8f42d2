"""Edge case tests for primitives: nulls, ties, zeros, overflow and single-row groups."""

from __future__ import annotations

import math
import random
from datetime import date, datetime
from fractions import Fraction

import pandas as pd
import pytest
from pyspark.sql import functions as F

from loanloom.logical_types import NUMERIC
from loanloom.primitives import (
    Layout,
    Transform,
    UnknownPrimitiveError,
    aggregate_rows,
    aggregation,
    transform,
    transform_rows,
)
from tests.support import assert_same_rows, frame, collect_rows

MAX_BIGINT = 2**63 - 1


def evaluate_primitives(spark, schema, rows, *primitives):
    """Return a list of per-row results for each primitive, passing all columns as its inputs."""
    df = frame(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )
    calls = {
        f"result{index}": primitive(*df.columns)
        for index, primitive in enumerate(primitives)
    }
    return [
        list(column)
        for column in zip(
            *collect_rows(transform_rows(df, Layout(), calls).select(*calls))
        )
    ]


def assert_aggregation_results(spark, data_type, primitives, cases):
    """Assert that the aggregations return the expected results for every ``group_size`` setting.

    Each item in ``cases`` pairs a group's values, in time order, with the expected result of each aggregation.
    """
    rows = [
        (group_id, value)
        for group_id, (values, _) in enumerate(cases)
        for value in values
    ]
    df = frame(
        spark,
        [(row_id, *row) for row_id, row in enumerate(rows)],
        f"id int, team int, x {data_type}",
    )
    calls = {
        f"result{index}": aggregation(primitive)("x")
        for index, primitive in enumerate(primitives)
    }
    for group_size in ("small", "large", "hot"):
        actual_df = aggregate_rows(
            df.repartition(5),
            Layout("id", group=("team",), group_size=group_size),
            calls,
        )
        assert_same_rows(
            actual_df,
            [(group_id, *expected) for group_id, (_, expected) in enumerate(cases)],
        )


@pytest.mark.parametrize("ansi", [True, False])
def test_arithmetic_returns_null_on_overflow_or_invalid_input(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    pairs = [
        (-7, 12),
        (12, -7),
        (5, 0),
        (MAX_BIGINT, MAX_BIGINT - 1),
        (-MAX_BIGINT - 1, -1),
        (None, 1),
    ]
    binary_ops = map(
        transform,
        ("add_numeric", "multiply_numeric", "modulo_numeric", "divide_numeric"),
    )
    assert evaluate_primitives(spark, "x bigint, y bigint", pairs, *binary_ops) == [
        [5, 5, 5, None, None, None],
        [-84, -84, 0, None, None, None],
        [5, -2, None, 1, 0, None],
        [-7 / 12, 12 / -7, None, 1.0, 2.0**63, None],
    ]
    unary_ops = map(
        transform, ("absolute", "negate", "square_root", "natural_logarithm")
    )
    assert evaluate_primitives(
        spark, "x bigint", [-MAX_BIGINT - 1, -4, 0], *unary_ops
    ) == [
        [None, 4, 0],
        [None, 4, 0],
        [None, None, 0.0],
        [None, None, None],
    ]
    assert evaluate_primitives(
        spark, "x double", [1e308], transform("multiply_numeric_scalar", value=10)
    ) == [[None]]


def test_three_valued_logic(spark):
    pairs = [(True, None), (False, None), (None, None), (True, True)]
    assert evaluate_primitives(
        spark,
        "x boolean, y boolean",
        pairs,
        *map(transform, ("and", "multiply_boolean", "or")),
    ) == [
        [None, False, None, True],
        [None, False, None, True],
        [True, None, None, True],
    ]


def test_compares_string_column_with_numeric_literals(spark):
    comparisons = (
        transform("equal_scalar", value=0),
        transform("isin", values=(0, 1)),
        transform("isin"),
    )
    assert evaluate_primitives(
        spark, "x string", ["0", "long", None], *comparisons
    ) == [
        [True, False, None],
        [True, False, None],
        [False, False, None],
    ]


def test_distance_to_holiday_uses_earlier_date_on_tie(spark):
    dates = [
        date(2020, 1, 1),
        date(2020, 7, 2),
        date(2020, 7, 3),
        date(2019, 4, 26),
        None,
    ]
    assert evaluate_primitives(
        spark, "day date", dates, transform("distance_to_holiday")
    ) == [[0, -183, 182, -115, None]]


def test_holiday_primitives_use_custom_calendar(spark):
    holidays = [
        (date(1969, 12, 30), "Fair", False),
        (date(1970, 1, 3), "Fair", False),
        (date(1970, 1, 3), "Eve", True),
    ]
    calendar_df = frame(spark, holidays, "holiday_calendar")
    dates = [
        date(1969, 12, 1),
        date(1970, 1, 1),
        date(1970, 1, 2),
        date(1970, 1, 3),
        date(1971, 1, 3),
        None,
    ]
    primitives = [
        transform("distance_to_holiday", holiday=name, calendar=calendar_df)
        for name in ("Fair", "Absent")
    ]
    names = ("distance_to_federal_holiday", "date_to_holiday", "is_federal_holiday")
    assert evaluate_primitives(
        spark,
        "day date",
        dates,
        *primitives,
        *(transform(name, calendar=calendar_df) for name in names),
    ) == [
        [29, -2, 1, 0, -365, None],
        [None] * 6,
        [33, 2, 1, 0, -365, None],
        [None, None, None, "Eve", None, None],
        [False, False, False, True, False, None],
    ]


def test_timestamp_ntz_primitives_ignore_daylight_saving(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 59, 750_000),
        datetime(2024, 3, 10, 23, 0),
    ]
    part_of_day = transform("part_of_day", bands=((6, "day"), (22, "night")))
    time_since = transform("time_since", cutoff=date(2024, 3, 11))
    assert evaluate_primitives(
        spark,
        "time timestamp_ntz",
        timestamps,
        transform("hour"),
        transform("second"),
        part_of_day,
        time_since,
    ) == [
        [2, 23],
        [59, 0],
        ["night", "night"],
        [77_340.25, 3600.0],
    ]


def test_transform_accepts_pandas_udf(spark):
    @F.pandas_udf("double")
    def halve(values: pd.Series) -> pd.Series:
        return values / 2

    assert evaluate_primitives(
        spark, "x bigint", [3, None], Transform("halve", (NUMERIC,), NUMERIC, halve)
    ) == [[1.5, None]]


def test_moments_of_small_and_constant_groups(spark):
    cases = [
        ([None], (0, None, None, None, None)),
        ([4], (4, 0.0, None, None, 4.0)),
        ([1, None, 4], (5, 2.25, math.sqrt(4.5), None, 2.5)),
        ([3_000_000_007] * 21, (63_000_000_147, 0.0, 0.0, 0.0, 3_000_000_007.0)),
        ([1, 2, 9], (12, 38 / 3, math.sqrt(19), pd.Series([1, 2, 9]).skew(), 2.0)),
        ([MAX_BIGINT, MAX_BIGINT], (None, 0.0, 0.0, None, float(MAX_BIGINT))),
    ]
    assert_aggregation_results(
        spark, "bigint", ["sum", "var_pop", "std", "skew", "median"], cases
    )


def test_central_moments_are_shift_invariant(spark):
    values = pd.Series([1, 2, 9, 4, 4, 7])
    expected = values.var(ddof=0), values.std(), values.skew()
    cases = [
        ((values + shift).tolist(), expected)
        for shift in (0, 9_000_000_000, -(10**15), MAX_BIGINT - 9)
    ]
    assert_aggregation_results(spark, "bigint", ["var_pop", "std", "skew"], cases)


MEAN_BASED_AGGREGATIONS = [
    "count_above_mean",
    "count_below_mean",
    "count_inside_nth_std",
    "count_outside_nth_std",
]


def test_mean_based_counts_are_exact_for_integer_boundary_values(spark):
    cases = [
        ([None], (0, 0, 0, 0)),
        ([7, 7, 7], (0, 0, 3, 0)),
        ([1, 9_999_999_998], (1, 1, 2, 0)),
        ([9_999_999_997, 9_999_999_998, 9_999_999_999], (1, 1, 1, 2)),
        ([3, 3, 9_999_999_998, 9_999_999_999], (2, 2, 3, 1)),
        ([-MAX_BIGINT, 0, MAX_BIGINT], (1, 1, 1, 2)),
    ]
    assert_aggregation_results(spark, "bigint", MEAN_BASED_AGGREGATIONS, cases)


@pytest.mark.parametrize("deviations", [1, 1.5, 1.00001])
def test_mean_based_counts_match_exact_arithmetic_across_bigint_range(
    spark, deviations
):
    def compute_expected_counts(values):
        n, total = len(values), sum(values)
        scaled_diffs = [n * value - total for value in values]
        squared_bound = Fraction(str(deviations)) ** 2 * (
            n * sum(value**2 for value in values) - total**2
        )
        num_inside = sum(diff**2 <= squared_bound for diff in scaled_diffs)
        return (
            sum(diff > 0 for diff in scaled_diffs),
            sum(diff < 0 for diff in scaled_diffs),
            num_inside,
            n - num_inside,
        )

    rng = random.Random(0)
    groups = [
        [base + 1, base + 2, base + 3]
        for base in (10**12, 10**15, MAX_BIGINT - 3, -MAX_BIGINT - 2)
    ]
    for _ in range(400):
        base_values = [
            rng.choice([-1, 1]) * rng.getrandbits(rng.choice([5, 26, 40, 62]))
            for _ in range(2)
        ]
        groups.append(
            [
                rng.choice(base_values) + rng.randrange(3)
                for _ in range(rng.randint(1, 6))
            ]
        )
    groups += [
        [-MAX_BIGINT - 1, MAX_BIGINT] * 300,
        [-MAX_BIGINT - 1, -MAX_BIGINT, MAX_BIGINT, MAX_BIGINT],
    ]
    primitives = [
        *MEAN_BASED_AGGREGATIONS[:2],
        *(
            aggregation(name, deviations=deviations)
            for name in MEAN_BASED_AGGREGATIONS[2:]
        ),
    ]
    assert_aggregation_results(
        spark,
        "bigint",
        primitives,
        [(values, compute_expected_counts(values)) for values in groups],
    )


def test_std_bounds_are_inclusive_for_doubles(spark):
    assert_aggregation_results(
        spark,
        "double",
        MEAN_BASED_AGGREGATIONS,
        [([0.1] * 10, (0, 0, 10, 0)), ([0.1, 0.7], (1, 1, 2, 0))],
    )


def test_categorical_aggregations_handle_ties_and_nulls(spark):
    cases = [
        (["short", "long"], ("long", 2, math.log(2), "short", "long")),
        ([None, None, "", "b"], ("", 2, 1.5 * math.log(2), None, "b")),
        (["a", "Z", "\U0001f600", "～", None], ("Z", 4, math.log(5), "a", None)),
        (
            [*"cabbcb"],
            ("b", 3, math.log(6) - math.log(2) / 3 - math.log(3) / 2, "c", "b"),
        ),
        ([None], (None, 0, 0.0, None, None)),
    ]
    assert_aggregation_results(
        spark, "string", ["mode", "num_unique", "entropy", "first", "last"], cases
    )


def test_boolean_aggregations_handle_nulls(spark):
    cases = [
        ([None], (0, False, True, 0.0)),
        ([True, None], (1, True, True, 0.5)),
        ([True, False], (1, True, False, 0.5)),
    ]
    assert_aggregation_results(
        spark, "boolean", ["num_true", "any", "all", "percent_true"], cases
    )


def test_invalid_usage_raises_descriptive_errors():
    with pytest.raises(UnknownPrimitiveError, match="Did you mean 'mean'"):
        aggregation("meen")
    with pytest.raises(TypeError, match="no parameter width"):
        transform("rolling_mean", width=3)
    with pytest.raises(TypeError, match="takes 2 column"):
        transform("add_numeric")("amount")
    with pytest.raises(TypeError, match="instance of Transform"):
        transform(aggregation("max"))
