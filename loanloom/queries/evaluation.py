"""Feature evaluation jobs covering null rates, redundancy, predictive power and drift."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanloom.jobs.evaluation import (
    BACKTEST_FEATURES,
    backtest_summary,
    correlate_features,
    measure_drift,
)
from loanloom.jobs.features import build_customer_feature_matrix
from loanloom.operators.profile import screen_columns
from loanloom.primitives import AGGREGATIONS
from loanloom.queries.common import SUMMARY_AGGREGATES_SQL
from loanloom.queries.synthesis import (
    DEFAULT_COLUMNS,
    as_of_end,
    build_default_features_sql,
)
from loanloom.sources.tables import read_table

TEST_START_DATE = date(2023, 1, 1)
DRIFT_COMPARISON_DATES = (date(2021, 12, 31), date(2023, 12, 31))

_LOAN_BOOK_CTE = "book as (select * from loans where customer_id is not null)"


def feature_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the features built from the default transforms and all aggregations, to guide primitive selection.

    Reports each feature's null rate across customers and whether its non-null values are constant.
    """
    feature_matrix, _ = build_customer_feature_matrix(
        read_table(spark, data_dir, "loans"),
        None,
        map(as_of_end, AGGREGATIONS.values()),
    )
    return screen_columns(feature_matrix.drop("customer_id")).withColumnRenamed(
        "column_name", "feature_name"
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric default features across customers to identify redundancy."""
    return correlate_features(read_table(spark, data_dir, "loans"))


_NUMERIC_FEATURES = {
    column: feature_name
    for column, feature_name in DEFAULT_COLUMNS.items()
    if not column.startswith("mode_")
}
FEATURE_CORRELATIONS_SQL = f"""
with {_LOAN_BOOK_CTE},
cells as (
    select customer_id, unnest({list(_NUMERIC_FEATURES.values())}) as name, unnest([{", ".join(_NUMERIC_FEATURES)}]) as value
    from (select * from {build_default_features_sql()} union all by name select null as customer_id)),
pairs as (
    select a.name as feature_a, b.name as feature_b, if(b.value is null, null, a.value) as x,
        if(a.value is null, null, b.value) as y
    from cells a join cells b on a.customer_id is not distinct from b.customer_id and a.name < b.name)
select feature_a, feature_b, count(x) as customer_count,
    if(count(distinct x) > 1 and count(distinct y) > 1, corr(x, y), null) as correlation
from pairs group by all"""


def feature_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each summary feature at year-end 2022 as a predictor of default on the customer's next settled loan."""
    return backtest_summary(read_table(spark, data_dir, "loans"), TEST_START_DATE)


FEATURE_BACKTEST_SQL = f"""
with {_LOAN_BOOK_CTE},
history as (
    select customer_id, first(annual_income order by loan_id) as annual_income, count(*) as count,
        {SUMMARY_AGGREGATES_SQL}
    from book where loan_date < '{TEST_START_DATE}' group by all),
outcomes as (
    select customer_id, first(loan_status order by loan_date, loan_id) as outcome
    from book where loan_date >= '{TEST_START_DATE}' and loan_status in (0, 1) group by all),
cases as (
    select outcome, unnest({list(BACKTEST_FEATURES)}) as feature_name, unnest([{", ".join(BACKTEST_FEATURES)}]) as value
    from history join outcomes using (customer_id)),
areas as (
    select feature_name, avg((sign(bad.value - good.value) + 1) / 2) as auc
    from cases bad join cases good using (feature_name) where bad.outcome = 1 and good.outcome = 0 group by all)
select feature_name, count(value) as case_count, count(value) filter (outcome = 1) as default_count, auc
from (select unnest({list(BACKTEST_FEATURES)}) as feature_name)
left join cases using (feature_name) left join areas using (feature_name) group by all"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each numeric default feature's distribution drift over two years to assess the need for retraining."""
    return measure_drift(read_table(spark, data_dir, "loans"), *DRIFT_COMPARISON_DATES)


_DRIFT_SNAPSHOTS_SQL = " union all by name ".join(
    f"""(with book as (select * from loans where customer_id is not null and loan_date <= '{snapshot_date}')
    select {snapshot_index} as side, * from {build_default_features_sql()})"""
    for snapshot_index, snapshot_date in enumerate(DRIFT_COMPARISON_DATES)
)
FEATURE_DRIFT_SQL = f"""
with cells as (
    select side, unnest({list(_NUMERIC_FEATURES.values())}) as feature_name, unnest([{", ".join(_NUMERIC_FEATURES)}]) as value
    from ({_DRIFT_SNAPSHOTS_SQL})),
gaps as (
    select feature_name, side,
        sum(side) over so_far / nullif(sum(side) over whole, 0)
            - sum(1 - side) over so_far / nullif(sum(1 - side) over whole, 0) as gap
    from cells where value is not null
    window whole as (partition by feature_name), so_far as (partition by feature_name order by value))
select feature_name, count(*) filter (side = 0) as earlier_count, count(*) filter (side = 1) as later_count,
    max(abs(gap)) as distance
from (select unnest({list(_NUMERIC_FEATURES.values())}) as feature_name) left join gaps using (feature_name) group by all"""
