"""Test sketches against exact results, and models against brute-force solutions or held-out outcomes."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loanloom.models.default_risk import L2_REG_PARAM, explain_defaults, score_defaults
from loanloom.models.segments import with_segments
from loanloom.operators.sketches import (
    estimate_column_quantiles,
    approx_distinct_per_period,
    find_heavy_hitters,
    with_approx_percentiles,
)
from loanloom.queries import estimates
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    get_data_dir,
    frame,
    collect_rows,
    make_skewed_loans,
)


@pytest.fixture(scope="module")
def folder() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="module")
def loans(folder) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/loans.parquet").set_index("loan_id")


def test_approx_distinct_customers_within_tolerance(spark, folder):
    exact_sql = """
        select period, count(*), count(distinct customer_id)
        from (select customer_id, unnest([strftime(loan_date, '%Y-%m'), strftime(loan_date, '%Y'), 'all']) as period
            from loans where loan_date is not null)
        group by period order by period"""
    estimated = sorted(collect_rows(estimates.approx_num_unique(spark, folder)))
    for estimate, exact in zip(
        estimated, connect_duckdb(folder).execute(exact_sql).fetchall(), strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2] == pytest.approx(exact[2], rel=0.03, abs=1)


def test_approx_quantiles_within_rank_error(spark, folder, loans):
    quantiles = collect_rows(estimates.approx_column_quantiles(spark, folder))
    assert len(quantiles) == 21
    for name, percent, count, value in quantiles:
        column = loans[name].dropna()
        assert count == len(column) and (column == value).any()
        assert (column < value).sum() <= (percent / 100 + 0.001) * count + 1
        assert (column <= value).sum() >= (percent / 100 - 0.001) * count - 1


def assert_close_to_ranks(values: pd.Series, approx_ranks: pd.Series) -> None:
    np.testing.assert_allclose(
        approx_ranks.astype(float), values.astype(float).rank(pct=True), atol=0.005
    )
    rank_bounds = approx_ranks.groupby(values).agg(["min", "max"])
    assert (rank_bounds["min"] == rank_bounds["max"]).all() and rank_bounds[
        "min"
    ].is_monotonic_increasing


def test_approximate_percentiles(spark, folder, loans):
    ranks_pdf = (
        estimates.approx_percentile_ranks(spark, folder)
        .toArrow()
        .to_pandas()
        .set_index("loan_id")
        .loc[loans.index]
    )
    assert_close_to_ranks(loans["amount"], ranks_pdf["amount_percentile"])
    assert_close_to_ranks(loans["annual_income"], ranks_pdf["income_percentile"])


@pytest.mark.parametrize(
    "values", [[None], [5], [5, 5], [1, None, 2, 3], [0] * 900 + [-(10**15), 10**15, 7]]
)
def test_approximate_percentiles_handle_small_inputs_and_ties(spark, values):
    df = frame(spark, [(value,) for value in values], "x bigint")
    ranks_pdf = with_approx_percentiles(df, {"rank": "x"}).toArrow().to_pandas()
    assert_close_to_ranks(ranks_pdf["x"], ranks_pdf["rank"])


def test_heavy_hitters_match_exact_counts(spark, folder, loans):
    counts = loans["customer_id"].value_counts()
    expected = [
        (customer_id, count, counts.sum())
        for customer_id, count in counts.items()
        if count >= 0.005 * counts.sum()
    ]
    assert_same_rows(estimates.approx_most_common(spark, folder), expected)


def test_sketches_handle_nulls_and_empty_strings(spark):
    df = frame(
        spark,
        [(date(2020, 1, 1), None, None), (date(2021, 1, 1), "", None)],
        "day date, id string, x bigint",
    )
    assert dict(
        collect_rows(approx_distinct_per_period(df, "day", "id").drop("row_count"))
    ) == {
        "2020-01": 0,
        "2020": 0,
        "2021-01": 1,
        "2021": 1,
        "all": 1,
    }
    assert collect_rows(estimate_column_quantiles(df, ["x"], [50])) == [
        ("x", 50, 0, None)
    ]
    assert find_heavy_hitters(df, "x", 0.1).isEmpty()


def test_logistic_regression_converges_to_optimum(spark, folder):
    training_sql = """
        select loan_status, 1, ln(amount), ln(1 + fee), ln(annual_income), if(term = 'long', 1, 0),
            (select (count(*) filter (e.loan_status = 1) + 1) / (count(*) + 2) from loans e
             where e.customer_id = l.customer_id and e.loan_date < l.loan_date and e.loan_status in (0, 1))
        from loans l where loan_status in (0, 1) and amount > 0 and annual_income > 0 and fee >= 0"""
    training_data = np.array(
        connect_duckdb(folder).execute(training_sql).fetchall(), float
    )
    labels = training_data[:, 0]
    features = training_data[:, 1:]
    penalty = np.diag([0] + [L2_REG_PARAM] * 5)
    weights = np.zeros(6)
    for _ in range(25):
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (probs - labels) / len(labels) + penalty @ weights
        weights -= np.linalg.solve(
            (features.T * probs * (1 - probs)) @ features / len(labels) + penalty,
            gradient,
        )

    names, coefficients = zip(
        *collect_rows(estimates.default_logistic_fit(spark, folder))
    )
    assert names == (
        "intercept",
        "log_amount",
        "log_fee",
        "log_income",
        "is_long",
        "prior_default",
    )
    np.testing.assert_allclose(coefficients, weights, atol=2e-4)


def test_risk_scores_meet_holdout_auc_and_calibration_thresholds(spark, folder, loans):
    scores = (
        estimates.default_risk_scores(spark, folder)
        .toArrow()
        .to_pandas()
        .set_index("loan_id")
        .squeeze()
    )
    holdout_pdf = loans[pd.to_datetime(loans["loan_date"]) >= "2023-01-01"]
    assert (
        sorted(scores.index) == sorted(holdout_pdf.index) and scores.between(0, 1).all()
    )

    labels = holdout_pdf["loan_status"][holdout_pdf["loan_status"].isin([0, 1])]
    scores = scores[labels.index]
    num_defaults = labels.sum()
    concordant_pairs = (
        scores.rank()[labels == 1].sum() - num_defaults * (num_defaults + 1) / 2
    )
    assert concordant_pairs / (num_defaults * (len(labels) - num_defaults)) >= 0.69
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.06)


def test_scores_do_not_leak_same_day_or_future_labels(spark):
    loans_df = frame(spark, make_skewed_loans(400), "loans")
    busiest_day = "date '2021-03-14'"
    relabeled_df = loans_df.withColumn(
        "loan_status", F.expr(f"if(loan_date < {busiest_day}, loan_status, 0)")
    )
    history_df = loans_df.where(f"loan_date <= {busiest_day}")
    expected_df, actual_df = (
        score_defaults(df, date(2021, 1, 1)).join(history_df, "loan_id", "semi")
        for df in (loans_df, relabeled_df)
    )
    assert_same_rows(expected_df, actual_df, tolerance=0)


def test_models_handle_single_class_labels(spark):
    repaid_df = frame(spark, make_skewed_loans(60), "loans").where("loan_status = 0")
    assert explain_defaults(repaid_df).isEmpty()
    scores = [
        score for _, score in collect_rows(score_defaults(repaid_df, date(2021, 1, 1)))
    ]
    assert scores and all(0 < score <= 0.5 for score in scores)


def test_segments_are_compact_and_converged(spark, folder):
    customers_df = estimates.customer_segments(spark, folder)
    profiles_sql = """
        select customer_id, ln(count(*)), avg(ln(amount)), avg(ln(annual_income)), avg(if(term = 'long', 1, 0))
        from loans where customer_id is not null and amount > 0 and annual_income > 0 group by all"""
    assert_same_rows(
        customers_df.drop("segment"),
        connect_duckdb(folder).execute(profiles_sql).fetchall(),
    )

    customers_pdf = customers_df.toArrow().to_pandas().set_index("customer_id")
    segments = customers_pdf.pop("segment").to_numpy()
    points = (
        (customers_pdf - customers_pdf.mean()) / customers_pdf.std(ddof=0)
    ).to_numpy()
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.99
    assert distances[np.arange(len(points)), segments].sum() <= 0.55 * (points**2).sum()


@pytest.mark.parametrize(
    ("values", "used"),
    [
        ([], 0),
        ([0.1] * 7, 1),
        ([1.0, 2.0] * 5, 2),
        ([0.0] * 500 + [1e-3, 2e-3, 9e3], 4),
    ],
)
def test_no_empty_segments_given_enough_distinct_points(spark, values, used):
    assignments = set(
        collect_rows(
            with_segments(
                frame(spark, [(value,) for value in values], "x double"), ["x"], 4
            )
        )
    )
    assert len(assignments) == len({segment for _, segment in assignments}) == used


def test_segmentation_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr("loanloom.models.segments.MAX_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        with_segments(spark.range(100).selectExpr("double(id) as x"), ["x"], 4)
