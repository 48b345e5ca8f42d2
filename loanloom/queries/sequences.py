"""Per-loan window features, computed across all loans or partitioned by customer.

Loans are ordered by date, then by load order. Loans with a null date are excluded from the sequence and get null
features, as do loans with a null customer ID in the per-customer jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.sql import with_sql_columns
from loanloom.jobs.history import compute_recent_borrowing
from loanloom.operators.ordered import OrderedRows
from loanloom.operators.ranks import with_percentiles
from loanloom.primitives import Layout, transform
from loanloom.primitives.sequences import rolling_quartiles
from loanloom.queries.common import (
    PER_CUSTOMER_LAYOUT,
    GLOBAL_LAYOUT,
    cast_to_whole_seconds,
    compute_loan_transforms,
)
from loanloom.sources.tables import read_table


def _build_window_sql(
    columns: str, layout: Layout, frame: str = "unbounded preceding and current row"
) -> str:
    """Build DuckDB SQL that selects ``columns`` for every loan. They may use the window ``w`` defined by ``layout``."""
    partition_clause, key_filter = (
        ("partition by customer_id", "customer_id is not null")
        if layout.group
        else ("", "true")
    )
    return f"""
select * from (select loan_id from loans) left join (
    select loan_id, {columns} from loans where loan_date is not null and {key_filter}
    window w as ({partition_clause} order by loan_date, loan_id rows between {frame})) using (loan_id)"""


def table_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute elapsed time, lagged values and amount difference relative to the previous loan across all customers."""
    calls = {
        "time_since_previous": transform("time_since_previous")("loan_date"),
        "lag_amount": transform("numeric_lag")("amount", "loan_date"),
        "lag_term": transform("lag")("term", "loan_date"),
        "diff_amount": transform("diff")("amount"),
    }
    return cast_to_whole_seconds(
        compute_loan_transforms(read_table(spark, data_dir, "loans"), calls),
        "time_since_previous",
    )


TABLE_LAGS_SQL = _build_window_sql(
    """(loan_date - lag(loan_date) over w) * 86400 as time_since_previous, lag(amount) over w as lag_amount,
    lag(term) over w as lag_term, amount - lag_amount as diff_amount""",
    GLOBAL_LAYOUT,
)


def customer_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute elapsed time, lagged values, amount difference and rate of change within each customer's loans."""
    calls = {
        "gap_days": transform("diff_datetime")("loan_date"),
        "time_since_previous": transform("time_since_previous")("loan_date"),
        "lag_amount": transform("numeric_lag")("amount", "loan_date"),
        "lag_loan_status": transform("lag")("loan_status", "loan_date"),
        "lag2_amount": transform("numeric_lag", periods=2)("amount", "loan_date"),
        "diff_amount": transform("diff")("amount"),
        "rate_of_change": transform("rate_of_change")("amount", "loan_date"),
    }
    lags = compute_loan_transforms(
        read_table(spark, data_dir, "loans"), calls, PER_CUSTOMER_LAYOUT
    )
    return cast_to_whole_seconds(
        with_sql_columns(lags, {"gap_days": "bigint(extract(day from gap_days))"}),
        "time_since_previous",
    )


CUSTOMER_LAGS_SQL = _build_window_sql(
    """loan_date - lag(loan_date) over w as gap_days, gap_days * 86400 as time_since_previous,
    lag(amount) over w as lag_amount, lag(loan_status) over w as lag_loan_status, lag(amount, 2) over w as lag2_amount,
    amount - lag_amount as diff_amount, diff_amount / nullif(time_since_previous, 0) as rate_of_change""",
    PER_CUSTOMER_LAYOUT,
)


def _compute_cumulative_stats(loans: DataFrame, layout: Layout) -> DataFrame:
    calls = {"cum_count": transform("cum_count")("customer_id")}
    calls |= {
        name: transform(name)("amount")
        for name in ("cum_sum", "cum_mean", "cum_min", "cum_max")
    }
    return compute_loan_transforms(loans, calls, layout)


def table_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative loan count and the cumulative sum, mean, min and max amount across all loans."""
    return _compute_cumulative_stats(
        read_table(spark, data_dir, "loans"), GLOBAL_LAYOUT
    )


def customer_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative loan count and the cumulative sum, mean, min and max amount per customer."""
    return _compute_cumulative_stats(
        read_table(spark, data_dir, "loans"), PER_CUSTOMER_LAYOUT
    )


_CUMULATIVE_COLUMNS_SQL = """count(*) over w as cum_count, (sum(amount) over w)::bigint as cum_sum, avg(amount) over w as cum_mean,
    min(amount) over w as cum_min, max(amount) over w as cum_max"""
TABLE_CUMULATIVE_SQL = _build_window_sql(_CUMULATIVE_COLUMNS_SQL, GLOBAL_LAYOUT)
CUSTOMER_CUMULATIVE_SQL = _build_window_sql(
    _CUMULATIVE_COLUMNS_SQL, PER_CUSTOMER_LAYOUT
)


def percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact percentile rank of each amount, both across all loans and per customer."""
    loans = read_table(spark, data_dir, "loans").select(
        "loan_id", "customer_id", "amount"
    )
    customer_ranked = with_percentiles(
        loans, {"customer_percentile": "amount"}, "loan_id", keys=["customer_id"]
    )
    ranked = with_percentiles(
        customer_ranked, {"table_percentile": "amount"}, "loan_id", values_from=loans
    )
    return ranked.select("loan_id", "table_percentile", "customer_percentile")


_PERCENTILE_TEMPLATE = """(rank() over (partition by {0} order by amount) + count(*) over (partition by {0} order by amount))
    / 2 / count(*) over (partition by {0})"""
PERCENTILE_RANKS_SQL = f"""
select * from (select loan_id from loans) left join (
    select loan_id, {_PERCENTILE_TEMPLATE.format("true")} as table_percentile,
        if(customer_id is null, null, {_PERCENTILE_TEMPLATE.format("customer_id")}) as customer_percentile
    from loans where amount is not null) using (loan_id)"""


def table_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling count and mean, min, max and stddev of amount over the previous three loans in the table."""
    calls = {"rolling_count": transform("rolling_count")("loan_date")}
    for name in ("rolling_mean", "rolling_min", "rolling_max", "rolling_std"):
        calls[name] = transform(name)("amount", "loan_date")
    return compute_loan_transforms(read_table(spark, data_dir, "loans"), calls)


TABLE_ROLLING_SQL = _build_window_sql(
    """count(*) over w as rolling_count, avg(amount) over w as rolling_mean, min(amount) over w as rolling_min,
    max(amount) over w as rolling_max, stddev_samp(amount) over w as rolling_std""",
    GLOBAL_LAYOUT,
    "3 preceding and 1 preceding",
)


def customer_rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean amount and its regression slope per day over the customer's previous three loans."""
    calls = {
        name: transform(name)("amount", "loan_date")
        for name in ("rolling_mean", "rolling_trend")
    }
    return compute_loan_transforms(
        read_table(spark, data_dir, "loans"), calls, PER_CUSTOMER_LAYOUT
    )


CUSTOMER_ROLLING_TREND_SQL = _build_window_sql(
    """avg(amount) over w as rolling_mean,
    if(count(amount) over w = 3 and min(loan_date) over w < max(loan_date) over w,
        regr_slope(amount, loan_date - date '2020-01-01') over w, null) as rolling_trend""",
    PER_CUSTOMER_LAYOUT,
    "3 preceding and 1 preceding",
)


def customer_rolling_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount quartiles and IQR outlier count over the customer's previous ten loans."""
    loans = OrderedRows(
        read_table(spark, data_dir, "loans"),
        PER_CUSTOMER_LAYOUT.order,
        PER_CUSTOMER_LAYOUT.group,
    )
    columns = ("lower_quartile", "upper_quartile", "rolling_outlier_count")
    return loans.with_columns(
        dict(zip(columns, rolling_quartiles(loans, "amount", length=10)))
    ).select("loan_id", *columns)


_PREVIOUS_TEN_AMOUNTS_SQL = _build_window_sql(
    "true as is_inside, list(amount) over w as amounts",
    PER_CUSTOMER_LAYOUT,
    "10 preceding and 1 preceding",
)
CUSTOMER_ROLLING_OUTLIERS_SQL = f"""
select loan_id, lower_quartile, upper_quartile,
    if(is_inside, coalesce(len(list_filter(amounts, lambda x:
        x < 2.5 * lower_quartile - 1.5 * upper_quartile or x > 2.5 * upper_quartile - 1.5 * lower_quartile)), 0), null)
        as rolling_outlier_count
from (select *, list_aggregate(amounts, 'quantile_cont', 0.25) as lower_quartile,
        list_aggregate(amounts, 'quantile_cont', 0.75) as upper_quartile
    from ({_PREVIOUS_TEN_AMOUNTS_SQL}))"""


def customer_rolling_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer's loan count and sum, mean and max amount over the 90 days before each loan."""
    return compute_recent_borrowing(read_table(spark, data_dir, "loans"), days=90)


CUSTOMER_ROLLING_DAYS_SQL = """
select * from (select loan_id from loans) left join (
    select loan_id, count(*) over w as rolling_count, coalesce(sum(amount) over w, 0)::bigint as rolling_sum,
        avg(amount) over w as rolling_mean, max(amount) over w as rolling_max
    from loans where customer_id is not null and loan_date is not null
    window w as (partition by customer_id order by loan_date - date '2020-01-01'
        range between 90 preceding and 1 preceding)) using (loan_id)"""


def _compute_ewm_stats(loans: DataFrame, layout: Layout, alpha: float) -> DataFrame:
    stats = {"ew_mean": "average", "ew_variance": "variance", "ew_std": "std"}
    calls = {
        name: transform(f"exponential_weighted_{stat}", alpha=alpha)("amount")
        for name, stat in stats.items()
    }
    return compute_loan_transforms(loans, calls, layout)


def table_exponential_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponentially weighted mean, variance and stddev of amount across all loans, with fast decay."""
    return _compute_ewm_stats(
        read_table(spark, data_dir, "loans"), GLOBAL_LAYOUT, alpha=2 / 3
    )


def customer_exponential_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponentially weighted mean, variance and stddev of amount per customer, with slow decay."""
    return _compute_ewm_stats(
        read_table(spark, data_dir, "loans"), PER_CUSTOMER_LAYOUT, alpha=0.01
    )
