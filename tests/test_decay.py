"""Test exponentially weighted moments against a high-precision reference implementation."""

from __future__ import annotations

import math
from collections import defaultdict
from decimal import Decimal, localcontext

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanloom.operators.decay import Decay, with_weighted_moments
from loanloom.operators.decay_scan import Moments, scan_moments
from loanloom.queries.sequences import (
    customer_exponential_weighted,
    table_exponential_weighted,
)
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    get_data_dir,
    frame,
    make_skewed_loans,
)


def compute_reference_ewm(values, alpha):
    """Return the mean and variance after each value, using direct weighted sums at 1,200-digit precision."""
    results = []
    with localcontext(prec=1200):
        decay = 1 - Decimal(alpha)
        count = weight = squared_weight = total = sum_squares = 0
        for value in values:
            weight, total, sum_squares = (
                weight * decay,
                total * decay,
                sum_squares * decay,
            )
            squared_weight *= decay * decay
            if value is not None:
                count, weight, squared_weight = (
                    count + 1,
                    weight + 1,
                    squared_weight + 1,
                )
                total, sum_squares = total + value, sum_squares + value * value
            mean = float(total / weight) if count else None
            variance = (
                float((sum_squares * weight - total**2) / (weight**2 - squared_weight))
                if count > 1
                else None
            )
            results.append((mean, variance))
    return results


def compute_expected_rows(loans, per_customer, alpha):
    """Return (loan_id, mean, variance) for rows that start with loan_id, customer_id, loan_date and amount."""
    sequences, expected = defaultdict(list), []
    for loan_id, customer_id, loan_date, amount, *_ in loans:
        if loan_date is None or (per_customer and customer_id is None):
            expected.append((loan_id, None, None))
        else:
            sequences[customer_id if per_customer else ""].append(
                (loan_date, loan_id, amount)
            )
    for sequence in map(sorted, sequences.values()):
        moments = compute_reference_ewm([amount for *_, amount in sequence], alpha)
        expected += [
            (loan_id, *stats) for (_, loan_id, _), stats in zip(sequence, moments)
        ]
    return expected


@pytest.mark.parametrize("keys", [[], ["customer_id"]], ids=["table", "customer"])
def test_ewm_state_carries_across_blocks_and_batches(spark, configure, keys):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    loans = make_skewed_loans(700)
    decays = {"fast": Decay("amount", 2 / 3), "slow": Decay("amount", 0.01)}
    actual_df = with_weighted_moments(
        frame(spark, loans, "loans"), decays, ["loan_date", "loan_id"], keys
    )
    for name, decay in decays.items():
        moments_df = actual_df.select("loan_id", f"{name}_mean", f"{name}_variance")
        assert_same_rows(
            moments_df,
            compute_expected_rows(loans, bool(keys), decay.alpha),
            tolerance=1e-8,
        )


def test_ewm_state_carries_across_all_null_blocks(spark):
    values = [None, 5, 9, *[None] * 900, 20, None, 21, *[3_000_000_001] * 80]
    df = frame(spark, enumerate(values), "id int, x bigint")
    actual_df = with_weighted_moments(df, {"ew": Decay("x", 2 / 3)}, ["id"])
    expected = [
        (index, *stats)
        for index, stats in enumerate(compute_reference_ewm(values, 2 / 3))
    ]
    assert_same_rows(actual_df.drop("x"), expected, tolerance=1e-8)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.none() | st.integers(-(10**6), 10**6), max_size=12),
        min_size=1,
        max_size=4,
    ),
    st.floats(0.01, 0.9),
)
def test_scan_resumes_from_merged_moments(chunks, alpha):
    def scan(values, initial_state):
        return scan_moments(
            np.array(values, float),
            np.zeros(len(values), bool),
            initial_state,
            1 - alpha,
        )

    *previous_chunks, last_chunk = chunks
    state = Moments()
    for chunk in previous_chunks:
        state = state.then(scan(chunk, Moments())[2], 1 - alpha)
    expected = compute_reference_ewm(sum(chunks, []), alpha)[
        sum(map(len, previous_chunks)) :
    ]
    actual = np.column_stack(scan(last_chunk, state)[:2])
    np.testing.assert_allclose(
        actual, np.array(expected, float).reshape(-1, 2), rtol=1e-7, atol=1e-7
    )


@pytest.mark.parametrize(
    ("job", "per_customer", "alpha"),
    [
        (table_exponential_weighted, False, 2 / 3),
        (customer_exponential_weighted, True, 0.01),
    ],
)
def test_ewm_jobs_match_reference(spark, job, per_customer, alpha):
    loans = (
        connect_duckdb(get_data_dir("sf0.001"))
        .execute("select * from loans")
        .fetchall()
    )
    expected = [
        (
            loan_id,
            mean,
            variance,
            None if variance is None else math.sqrt(abs(variance)),
        )
        for loan_id, mean, variance in compute_expected_rows(loans, per_customer, alpha)
    ]
    assert_same_rows(job(spark, get_data_dir("sf0.001")), expected, tolerance=1e-6)
