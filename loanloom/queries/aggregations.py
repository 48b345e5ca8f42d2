"""Per-customer loan aggregations, with one job for each family of aggregation primitives."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.sql import with_sql_columns, literal
from loanloom.primitives import aggregate_rows, aggregation, transform, transform_rows
from loanloom.queries.common import PER_CUSTOMER_LAYOUT, cast_to_whole_seconds
from loanloom.sources.tables import read_table

CUTOFF = date(2024, 1, 1)
MONEY_COLUMNS = ("amount", "fee")

_BY_CUSTOMER = "where customer_id is not null group by customer_id"


def agg_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, population variance, sample standard deviation and bias-corrected skewness of amount and fee."""
    statistics = {"sum": "sum", "var": "var_pop", "std": "std", "skew": "skew"}
    calls = {
        f"{prefix}_{column}": aggregation(name)(column)
        for column in MONEY_COLUMNS
        for prefix, name in statistics.items()
    }
    return aggregate_rows(
        read_table(spark, data_dir, "loans"), PER_CUSTOMER_LAYOUT, calls
    )


_MOMENTS_TEMPLATE = """coalesce(sum({0}), 0)::bigint as sum_{0}, avg({0}_off ^ 2) as var_{0},
    if(count({0}) < 2, null, sqrt(sum({0}_off ^ 2) / (count({0}) - 1))) as std_{0},
    case when count({0}) < 3 then null when min({0}) = max({0}) then 0
        else avg({0}_off ^ 3) / var_{0} ^ 1.5 * sqrt(count({0}) * (count({0}) - 1)) / (count({0}) - 2)
    end as skew_{0}"""
AGG_MOMENTS_SQL = f"""
with centred as (
    select *, amount - avg(amount) over own as amount_off, fee - avg(fee) over own as fee_off
    from loans window own as (partition by customer_id))
select customer_id, {", ".join(map(_MOMENTS_TEMPLATE.format, MONEY_COLUMNS))} from centred {_BY_CUSTOMER}"""


def agg_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median amount and fee, even when a customer's loans do not fit on one machine."""
    calls = {
        f"median_{column}": aggregation("median")(column) for column in MONEY_COLUMNS
    }
    return aggregate_rows(
        read_table(spark, data_dir, "loans"), PER_CUSTOMER_LAYOUT, calls
    )


AGG_MEDIAN_SQL = f"""
select customer_id, median(amount) as median_amount, median(fee) as median_fee from loans {_BY_CUSTOMER}"""


def agg_booleans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the defaulted and month-end flags with ``num_true``, ``any``, ``all`` and ``percent_true``."""
    flags = {
        "defaulted": transform("equal_scalar", value=1)("loan_status"),
        "month_end": transform("is_month_end")("loan_date"),
    }
    loans = transform_rows(
        read_table(spark, data_dir, "loans"), PER_CUSTOMER_LAYOUT, flags
    )
    statistics = ("num_true", "any", "all", "percent_true")
    calls = {
        f"{name}_{flag}": aggregation(name)(flag)
        for flag in flags
        for name in statistics
    }
    return aggregate_rows(loans, PER_CUSTOMER_LAYOUT, calls)


_BOOLEAN_AGGS_TEMPLATE = """count(*) filter ({0}) as num_true_{0}, coalesce(bool_or({0}), false) as any_{0},
    coalesce(bool_and({0}), true) as all_{0}, avg(if({0}, 1, 0)) as percent_true_{0}"""
AGG_BOOLEANS_SQL = f"""
select customer_id, {_BOOLEAN_AGGS_TEMPLATE.format("defaulted")}, {_BOOLEAN_AGGS_TEMPLATE.format("month_end")}
from (select *, loan_status = 1 as defaulted, loan_date = last_day(loan_date) as month_end from loans) {_BY_CUSTOMER}"""

_FIRST_LAST_SPECS = [
    (end, column)
    for column in ("amount", "loan_status", "term")
    for end in ("first", "last")
]


def agg_first_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount, status and term of each customer's earliest and latest loans, ignoring null dates."""
    calls = {
        f"{name}_{column}": aggregation(name)(column)
        for name, column in _FIRST_LAST_SPECS
    }
    return aggregate_rows(
        read_table(spark, data_dir, "loans"), PER_CUSTOMER_LAYOUT, calls
    )


_FIRST_LAST_TEMPLATE = (
    "{0}({1} order by loan_date, loan_id) filter (loan_date is not null) as {0}_{1}"
)
AGG_FIRST_LAST_SQL = f"""
select customer_id, {", ".join(_FIRST_LAST_TEMPLATE.format(*spec) for spec in _FIRST_LAST_SPECS)} from loans {_BY_CUSTOMER}"""

_ENTROPY_COLUMNS = ("term", "loan_status", "month")


def agg_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Shannon entropy, in nats, of each customer's loan terms, statuses and months."""
    transforms = {"month": transform("month")("loan_date")}
    loans = transform_rows(
        read_table(spark, data_dir, "loans"), PER_CUSTOMER_LAYOUT, transforms
    )
    return aggregate_rows(
        loans,
        PER_CUSTOMER_LAYOUT,
        {
            f"entropy_{column}": aggregation("entropy")(column)
            for column in _ENTROPY_COLUMNS
        },
    )


_SHARE_TEMPLATE = "count(*) over (partition by customer_id, {0}) / count(*) over (partition by customer_id) as {0}_share"
AGG_ENTROPY_SQL = f"""
with shares as (
    select customer_id, {", ".join(map(_SHARE_TEMPLATE.format, _ENTROPY_COLUMNS))} from (select *, month(loan_date) as month from loans))
select customer_id, {", ".join(f"-avg(ln({column}_share)) as entropy_{column}" for column in _ENTROPY_COLUMNS)}
from shares {_BY_CUSTOMER}"""


def agg_n_most_common(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's three most frequent values of loan term and loan day of year."""
    transforms = {"day_of_year": transform("day_of_year")("loan_date")}
    loans = transform_rows(
        read_table(spark, data_dir, "loans"), PER_CUSTOMER_LAYOUT, transforms
    )
    most_common = aggregation("n_most_common", n=3)
    calls = {
        f"{column}_{part + 1}": most_common(column, part=part)
        for column in ("term", "day_of_year")
        for part in range(most_common.parts)
    }
    return aggregate_rows(loans, PER_CUSTOMER_LAYOUT, calls)


_RANKING_TEMPLATE = """(select customer_id, list(value order by n desc, value) filter (value is not null) as {1}
    from (select customer_id, {0} as value, count(*) as n from loans group by all) group by customer_id)"""
AGG_N_MOST_COMMON_SQL = f"""
select customer_id, terms[1] as term_1, terms[2] as term_2, terms[3] as term_3,
    days[1] as day_of_year_1, days[2] as day_of_year_2, days[3] as day_of_year_3
from {_RANKING_TEMPLATE.format("term", "terms")}
join {_RANKING_TEMPLATE.format("dayofyear(loan_date)::int", "days")} using (customer_id)"""


def agg_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seconds since the first and last loans and the mean time between loans, as of the cutoff."""
    # Null out dates after the cutoff instead of filtering the rows, so their customers stay in the result.
    cutoff_exprs = {"loan_date": f"if(loan_date <= {literal(CUTOFF)}, loan_date, null)"}
    time_since_calls = {
        name: aggregation(name, cutoff=CUTOFF)("loan_date")
        for name in ("time_since_first", "time_since_last")
    }
    calls = time_since_calls | {
        "avg_time_between": aggregation("avg_time_between")("loan_date")
    }
    recency = aggregate_rows(
        with_sql_columns(read_table(spark, data_dir, "loans"), cutoff_exprs),
        PER_CUSTOMER_LAYOUT,
        calls,
    )
    return cast_to_whole_seconds(recency, *time_since_calls)


AGG_RECENCY_SQL = f"""
select customer_id, max(age) as time_since_first, min(age) as time_since_last,
    (max(age) - min(age)) / nullif(count(age) - 1, 0) as avg_time_between
from (select customer_id, if(loan_date <= '{CUTOFF}', (date '{CUTOFF}' - loan_date) * 86400, null) as age from loans)
{_BY_CUSTOMER}"""


def agg_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear trend of amount and fee as the least-squares slope in units per day."""
    calls = {
        f"trend_{column}": aggregation("trend")(column, "loan_date")
        for column in MONEY_COLUMNS
    }
    return aggregate_rows(
        read_table(spark, data_dir, "loans"), PER_CUSTOMER_LAYOUT, calls
    )


_SLOPE_TEMPLATE = """(select customer_id,
        if(count(x) < 3, null,
            (count(x) * sum(x * y) - sum(x) * sum(y)) / nullif(count(x) * sum(x * x) - sum(x) * sum(x), 0)) as trend_{0}
    from (select customer_id, if({0} is null, null, loan_date - date '1970-01-01')::hugeint as x,
        if(loan_date is null, null, {0})::hugeint as y from loans)
    group by customer_id)"""
AGG_TREND_SQL = f"""select * from {_SLOPE_TEMPLATE.format("amount")} join {_SLOPE_TEMPLATE.format("fee")} using (customer_id)"""


def agg_counts_around_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count amounts above and below the customer's mean, and inside and outside one standard deviation of it."""
    statistics = {
        "count_above_mean": "count_above_mean",
        "count_below_mean": "count_below_mean",
        "count_inside_std": "count_inside_nth_std",
        "count_outside_std": "count_outside_nth_std",
    }
    calls = {alias: aggregation(name)("amount") for alias, name in statistics.items()}
    return aggregate_rows(
        read_table(spark, data_dir, "loans"), PER_CUSTOMER_LAYOUT, calls
    )


AGG_COUNTS_AROUND_MEAN_SQL = f"""
with scaled as (
    select customer_id, count(amount) over own * amount::hugeint - sum(amount) over own as off,
        count(amount) over own * sum(amount::hugeint * amount) over own
            - sum(amount) over own * sum(amount) over own as variance
    from loans window own as (partition by customer_id))
select customer_id, count(*) filter (off > 0) as count_above_mean, count(*) filter (off < 0) as count_below_mean,
    count(*) filter (off * off <= variance) as count_inside_std,
    count(*) filter (off * off > variance) as count_outside_std
from scaled {_BY_CUSTOMER}"""


def agg_counts_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fees and amounts above/below a threshold and inside/outside a range. Fees use the default limits."""
    limits = {
        "fee": ({}, {}),
        "amount": ({"threshold": 2000}, {"lower": 500, "upper": 1500}),
    }
    calls = {}
    for column, (threshold_kwargs, range_kwargs) in limits.items():
        calls |= {
            f"count_greater_{column}": aggregation(
                "count_greater_than", **threshold_kwargs
            )(column),
            f"count_less_{column}": aggregation("count_less_than", **threshold_kwargs)(
                column
            ),
            f"count_inside_{column}": aggregation("count_inside_range", **range_kwargs)(
                column
            ),
            f"count_outside_{column}": aggregation(
                "count_outside_range", **range_kwargs
            )(column),
        }
    return aggregate_rows(
        read_table(spark, data_dir, "loans"), PER_CUSTOMER_LAYOUT, calls
    )


_THRESHOLD_COUNTS_TEMPLATE = """count(*) filter ({0} > {1}) as count_greater_{0}, count(*) filter ({0} < {1}) as count_less_{0},
    count(*) filter ({0} between {2} and {3}) as count_inside_{0}, count({0}) - count_inside_{0} as count_outside_{0}"""
AGG_COUNTS_BY_THRESHOLD_SQL = f"""
select customer_id, {_THRESHOLD_COUNTS_TEMPLATE.format("fee", 10, 0, 1)}, {_THRESHOLD_COUNTS_TEMPLATE.format("amount", 2000, 500, 1500)}
from loans {_BY_CUSTOMER}"""
