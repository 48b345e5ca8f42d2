"""Logistic regression models for loan default risk. History features use only loans with strictly earlier dates."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.numeric import indicator
from loanloom.functions.sql import literal, select
from loanloom.jobs.history import with_prior_totals
from loanloom.operators.totals import PartialAggregate
from loanloom.workspace import materialize

# Training minimises the mean logistic loss plus L2_REG_PARAM / 2 times the sum of squared coefficients.
L2_REG_PARAM = 0.001
MAX_ITERATIONS = 500
TOLERANCE = 1e-10
# The last digits of the coefficients depend on task completion order, so round them to keep scores reproducible.
SCORING_DIGITS = 5

_HISTORY_AGGREGATES = {
    "earlier": PartialAggregate("sum", "1"),
    "settled": PartialAggregate("sum", "int(loan_status in (0, 1))"),
    "defaulted": PartialAggregate("sum", "int(loan_status = 1)"),
    "last_date": PartialAggregate("max", "loan_date"),
}
_IS_SETTLED = "loan_status in (0, 1)"
# The customer's prior default rate with Laplace smoothing (pseudocounts of one default and one repayment).
_PRIOR_DEFAULT_RATE = "(coalesce(defaulted, 0) + 1) / (coalesce(settled, 0) + 2)"

EXPLAINABLE_FEATURES = {
    "log_amount": "ln(amount)",
    "log_fee": "log1p(fee)",
    "log_income": "ln(annual_income)",
    "is_long": indicator("term", "'long'"),
    "prior_default": _PRIOR_DEFAULT_RATE,
}

# Every loan must get a score, so undefined log ratios are imputed with 0 and paired with a missing-value indicator.
_LOG_LOAN_TO_INCOME = "ln(amount) - ln(annual_income)"
_LOG_FEE_RATIO = "log1p(fee) - ln(amount)"
SCORING_FEATURES = {
    "burden": f"coalesce({_LOG_LOAN_TO_INCOME}, 0)",
    "burden_unknown": f"double(({_LOG_LOAN_TO_INCOME}) is null)",
    "price": f"coalesce({_LOG_FEE_RATIO}, 0)",
    "price_unknown": f"double(({_LOG_FEE_RATIO}) is null)",
    "is_long": indicator("term", "'long'"),
    "prior_log_odds": f"ln({_PRIOR_DEFAULT_RATE}) - ln(1 - {_PRIOR_DEFAULT_RATE})",
    "novelty": "1 / (1 + coalesce(earlier, 0))",
    "recency": "coalesce(exp(-datediff(loan_date, last_date) / 30), 0)",
}


def fit_logistic(
    df: DataFrame, feature_cols: list[str], label_col: str
) -> dict[str, float]:
    """Return the fitted ``intercept`` and a coefficient per unscaled feature, or ``{}`` if either class is absent."""
    if df.select(label_col).distinct().count() < 2:
        return {}
    train_df = df.select(
        array_to_vector(F.array(*feature_cols)).alias("features"),
        F.col(label_col).alias("label"),
    )
    estimator = LogisticRegression(
        regParam=L2_REG_PARAM,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    model = estimator.fit(train_df)
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(f"The fit did not converge in {MAX_ITERATIONS} iterations.")
    return {
        "intercept": model.intercept,
        **dict(zip(feature_cols, model.coefficients.toArray().tolist())),
    }


def explain_defaults(loans: DataFrame) -> DataFrame:
    """Return the coefficients of a small model fitted on all settled loans with a valid amount, fee and income."""
    training_filter = f"{_IS_SETTLED} and amount > 0 and annual_income > 0 and fee >= 0"
    history = with_prior_totals(loans, _HISTORY_AGGREGATES).filter(training_filter)
    train_df = materialize(select(history, ["loan_status"], EXPLAINABLE_FEATURES))
    weights = fit_logistic(train_df, list(EXPLAINABLE_FEATURES), "loan_status")
    columns = {
        "feature_name": pa.array(list(weights), pa.string()),
        "coefficient": pa.array(list(weights.values()), pa.float64()),
    }
    return loans.sparkSession.createDataFrame(pa.table(columns))


def score_defaults(loans: DataFrame, cutoff_date: date) -> DataFrame:
    """Train on settled loans before ``cutoff_date`` and predict ``default_probability`` for loans on or after it.

    Falls back to the customer's smoothed prior default rate if the training data does not contain both classes.
    """
    history = with_prior_totals(
        loans.filter("loan_date is not null"), _HISTORY_AGGREGATES
    )
    features_df = materialize(
        select(history, ["loan_id", "loan_date", "loan_status"], SCORING_FEATURES)
    )
    train_df = features_df.filter(
        f"loan_date < {literal(cutoff_date)} and {_IS_SETTLED}"
    )
    weights = fit_logistic(train_df, list(SCORING_FEATURES), "loan_status") or {
        "intercept": 0.0,
        "prior_log_odds": 1.0,
    }
    scoring_df = features_df.filter(f"loan_date >= {literal(cutoff_date)}")
    return select(
        scoring_df, ["loan_id"], {"default_probability": _probability_sql(weights)}
    )


def _probability_sql(weights: Mapping[str, float]) -> str:
    terms = (
        literal(round(weight, SCORING_DIGITS))
        + ("" if name == "intercept" else f" * {name}")
        for name, weight in weights.items()
    )
    return f"1 / (1 + exp(-({' + '.join(terms)})))"
