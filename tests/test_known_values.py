"""Test the built-in jobs on small synthetic datasets whose results can be verified by hand."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from loanloom.queries import aggregations, evaluation, loan_book, sequences, transforms
from loanloom.sources.tables import TABLE_SCHEMAS
from tests.support import make_arrow_table, assert_same_rows, collect_rows

SECONDS_PER_DAY = 86_400


def day(offset):
    return date(2023, 12, 1) + timedelta(offset)


def book(dates, amounts=None, customers=None, fees=None, statuses=None, terms=None):
    """Build loan rows from per-column values, with sequential loan IDs starting at 0."""
    columns = (
        customers or "a" * len(dates),
        dates,
        amounts,
        fees,
        statuses,
        terms,
        None,
    )
    return list(
        zip(
            range(len(dates)),
            *(column or [None] * len(dates) for column in columns),
            strict=True,
        )
    )


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, rows, table_name="loans"):
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[table_name]),
            tmp_path / f"{table_name}.parquet",
        )
        return job(spark, str(tmp_path))

    return run_job


def get_true_columns(df):
    """Return the space-separated names of each row's true columns, with rows in key order."""
    rows = sorted(collect_rows(df))
    return [
        " ".join(name for name, flag in zip(df.columns, row) if flag is True)
        for row in rows
    ]


def test_date_fields(run):
    dates = [
        date(2021, 1, 1),
        date(2020, 7, 2),
        date(1900, 2, 1),
        date(2024, 12, 31),
        None,
    ]
    assert sorted(collect_rows(run(transforms.date_fields, book(dates)))) == [
        (0, 2021, 1, 1, 1, 1, 4, 53, 31, 0, 1_095 * SECONDS_PER_DAY),
        (1, 2020, 7, 2, 184, 3, 3, 27, 31, -183, 1_278 * SECONDS_PER_DAY),
        (2, 1900, 2, 1, 32, 1, 3, 5, 28, -31, 45_259 * SECONDS_PER_DAY),
        (3, 2024, 12, 31, 366, 4, 1, 1, 31, 1, -365 * SECONDS_PER_DAY),
        (4, *[None] * 10),
    ]


def test_date_flags(run):
    dates = [
        date(2020, 2, 28),
        date(2020, 2, 29),
        date(2021, 2, 28),
        date(1900, 1, 1),
        date(2021, 12, 31),
        None,
    ]
    assert get_true_columns(run(transforms.date_flags, book(dates))) == [
        "is_leap_year",
        "is_month_end is_weekend is_leap_year",
        "is_month_end is_weekend",
        "is_month_start is_quarter_start is_year_start",
        "is_month_end is_quarter_end is_year_end",
        "",
    ]


def test_clock_fields(run):
    times = [
        datetime(2024, 1, 6, *time)
        for time in [(18, 59, 59, 999_999), (19, 0), (5, 59), (12, 0), (7, 59)]
    ]
    feed = [
        (message_id, time, time, *[None] * 8) for message_id, time in enumerate(times)
    ]
    assert sorted(
        collect_rows(run(transforms.clock_fields, feed * 2, "loan_feed"))
    ) == [
        (0, 18, 59, 59, "evening", True, False),
        (1, 19, 0, 0, "evening", False, False),
        (2, 5, 59, 0, "night", False, False),
        (3, 12, 0, 0, "afternoon", True, True),
        (4, 7, 59, 0, "morning", False, False),
    ]


def test_column_comparisons(run):
    loans = book(
        [None] * 4,
        [1000, -5, 1001, None],
        fees=[1000, 3, None, None],
        terms=["long", "Long", None, None],
    )
    assert get_true_columns(run(transforms.comparison_transforms, loans)) == [
        "amount_ge_fee amount_le_fee amount_eq_fee amount_ge_k amount_le_k amount_eq_k term_eq_long",
        "amount_lt_fee amount_le_fee amount_ne_fee amount_lt_k amount_le_k amount_ne_k term_ne_long",
        "amount_gt_k amount_ge_k amount_ne_k",
        "",
    ]


def test_trend_requires_three_points_and_two_distinct_dates(run):
    dates = [day(0), day(1), day(3), None, day(5), day(5), day(5), day(0), day(9)]
    loans = book(dates, [10, 12, 16, 99, 1, 2, 3, 1, 2], "aaaabbbcc", fees=[7] * 9)
    assert_same_rows(
        run(aggregations.agg_trend, loans),
        [("a", 2.0, 0.0), ("b", None, None), ("c", None, None)],
    )


def test_most_common_breaks_ties_by_smallest_value(run):
    loans = book(
        [day(1), day(0), None, None, None, None],
        terms=["short", "long", "short", "", None, None],
    )
    assert collect_rows(run(aggregations.agg_n_most_common, loans)) == [
        ("a", "short", "", "long", 335, 336, None)
    ]


def test_recency_ignores_loans_after_cutoff(run):
    loans = book(
        [day(21), day(21), day(31), day(32), day(30), day(40)], customers="aaaabc"
    )
    expected = [
        ("a", 10 * SECONDS_PER_DAY, 0, 5.0 * SECONDS_PER_DAY),
        ("b", SECONDS_PER_DAY, SECONDS_PER_DAY, None),
        ("c", None, None, None),
    ]
    assert_same_rows(run(aggregations.agg_recency, loans), expected)


def test_rate_of_change_is_null_between_same_day_loans(run):
    lags_df = run(
        sequences.customer_lags,
        book([day(0), day(2), day(2), day(3)], [100, 100 + SECONDS_PER_DAY, 5, None]),
    )
    assert_same_rows(
        lags_df.select("loan_id", "rate_of_change"),
        [(0, None), (1, 0.5), (2, None), (3, None)],
    )


def test_rolling_trend_uses_three_preceding_loans(run):
    loans = book(
        [day(0), day(1), day(3), day(3), day(3), day(4)], [10, 13, 19, 13, 13, 0]
    )
    slopes_df = run(sequences.customer_rolling_trend, loans).select(
        "loan_id", "rolling_trend"
    )
    assert_same_rows(slopes_df, enumerate([None, None, None, 3.0, 1.5, None]))


@pytest.mark.parametrize(("highest", "outliers"), [(70, 0), (71, 1)])
def test_amount_at_threshold_is_not_an_outlier(run, highest, outliers):
    loans = book([day(offset) for offset in range(6)], [10, 20, 30, 40, highest, 0])
    first, *_, last = sorted(
        collect_rows(run(sequences.customer_rolling_outliers, loans))
    )
    assert (first, last) == ((0, None, None, 0), (5, 20.0, 40.0, outliers))


def test_mean_avoids_int64_overflow(run):
    summary_df = run(loan_book.monthly_summary, book([day(0)] * 2, [2**62] * 2))
    assert collect_rows(summary_df.select("mean_amount")) == [(2.0**62,)]


def test_backtest_auc_gives_ties_half_weight(run):
    # After the cutoff, customers a and b default, c and d repay, and e has no settled loan.
    amounts = [2**62 + 1, 5, 2**62, 5, 9]
    loans = book(
        [date(2022, 5, 1)] * 5 + [day(0)] * 5,
        amounts * 2,
        "abcde" * 2,
        statuses=[0] * 5 + [1, 1, 0, 0, 9],
    )
    results = {
        name: tuple(rest)
        for name, *rest in collect_rows(run(evaluation.feature_backtest, loans))
    }
    assert len(results) == 10
    assert [results[name] for name in ("max_amount", "count", "mean_fee")] == [
        (4, 2, 0.625),
        (4, 2, 0.5),
        (0, 0, None),
    ]


def test_correlation_requires_nonzero_variance_in_both_features(run):
    loans = book(
        [None] * 4,
        [10**15 + 1, 10**15 + 2, 10**15 + 3, None],
        "abcd",
        fees=[3, 1, 2, 7],
    )
    results = {
        (a, b): tuple(rest)
        for a, b, *rest in collect_rows(run(evaluation.feature_correlations, loans))
    }
    assert len(results) == 231
    assert results["MAX(loans.amount)", "MAX(loans.fee)"] == (
        3,
        pytest.approx(-0.5, abs=1e-12),
    )
    assert results["COUNT(loans)", "MAX(loans.fee)"] == (4, None)
    assert results["MAX(loans.fee)", "annual_income"] == (0, None)
