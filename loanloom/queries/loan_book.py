"""Profile, filter, normalize, join and sort the flat loan table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.jobs.audits import find_conflicting_incomes
from loanloom.jobs.exports import write_in_time_order, write_normalized
from loanloom.jobs.summary import summarize_by_customer, summarize_by_month
from loanloom.operators.casts import mark_categorical, nullify_non_finite
from loanloom.operators.dedup import keep_any, keep_first
from loanloom.operators.joins import filter_by_keys, lookup_join
from loanloom.operators.profile import build_category_codes, profile_columns
from loanloom.plans.entities import Entity, EntitySet, Relationship
from loanloom.plans.features import define_features
from loanloom.plans.synthesis import compute_named
from loanloom.queries.common import SUMMARY_AGGREGATES_SQL
from loanloom.schema import CATEGORY_COLUMNS
from loanloom.sources.tables import read_table
from loanloom.workspace import create_scratch_folder


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loan table's row count and each column's data type and non-null count."""
    return profile_columns(read_table(spark, data_dir, "loans"))


TABLE_PROFILE_SQL = """
with described as (
    select column_name, (row_number() over () - 1)::int as column_position,
        replace(lower(column_type), 'varchar', 'string') as data_type
    from (describe loans)),
filled as (unpivot (select count(columns(*)) from loans) on columns(*) into name column_name value non_null_count)
select described.*, (select count(*) from loans) as row_count, non_null_count
from described join filled using (column_name)"""


def category_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct loan statuses and terms, each with its category code and loan count."""
    loans = mark_categorical(read_table(spark, data_dir, "loans"), CATEGORY_COLUMNS)
    return build_category_codes(loans).withColumnRenamed("row_count", "loan_count")


CATEGORY_DOMAINS_SQL = """
select 'loan_status' as field_name, loan_status::text as category,
    row_number() over (order by loan_status) - 1 as category_code, count(*) as loan_count
from loans where loan_status is not null group by loan_status
union all
select 'term', term, row_number() over (order by term) - 1, count(*) from loans where term is not null group by term"""


def filter_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter loans by a customer list that may be too large to broadcast."""
    customers = read_table(spark, data_dir, "selected_customers")
    return filter_by_keys(
        read_table(spark, data_dir, "loans"),
        "customer_id",
        customers,
        row_key="loan_id",
    )


FILTER_KEYS_SQL = "select * from loans where customer_id in (select customer_id from selected_customers)"


def dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate loans by customer, date and amount, keeping the lowest ``loan_id`` and counting occurrences."""
    loans = read_table(spark, data_dir, "loans")
    return keep_first(
        loans,
        ["customer_id", "loan_date", "amount"],
        order=["loan_id"],
        count_as="copy_count",
    )


DEDUP_FIRST_SQL = """
select *, count(*) over entries as copy_count from loans
window entries as (partition by customer_id, loan_date, amount) qualify loan_id = min(loan_id) over entries"""


def dedup_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed by ``message_id``. Redeliveries are exact duplicates, so any copy can be kept."""
    return keep_any(read_table(spark, data_dir, "loan_feed"), ["message_id"])


DEDUP_ANY_SQL = "select distinct * from loan_feed"


def normalize_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the loan data as normalized customer and loan tables, and return the customer table."""
    output_tables = write_normalized(
        read_table(spark, data_dir, "loans"),
        f"{create_scratch_folder(spark, 'entities')}/book",
    )
    return output_tables["customers"]


NORMALIZE_ENTITIES_SQL = """
select customer_id, first(annual_income order by loan_id) as annual_income, min(loan_id) as first_loan_id,
    row_number() over (order by min(loan_id)) - 1 as entity_position, count(*) as loan_count
from loans where customer_id is not null group by customer_id"""


def join_parent_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join loans to ``borrowers``, adding the registered income and the amount-to-income ratio."""
    borrowers = nullify_non_finite(read_table(spark, data_dir, "borrowers"))
    loans = read_table(spark, data_dir, "loans").select(
        "loan_id", "customer_id", "amount"
    )
    return lookup_join(loans, borrowers, ["customer_id"], row_key="loan_id").selectExpr(
        *loans.columns,
        "annual_income as registered_income",
        "try_divide(amount, annual_income) as amount_to_income",
    )


JOIN_PARENT_ATTRIBUTES_SQL = """
select loan_id, customer_id, amount, if(isfinite(b.annual_income), b.annual_income, null) as registered_income,
    amount / nullif(registered_income, 0) as amount_to_income
from loans join borrowers b using (customer_id)"""


def relationship_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate loans for each customer in ``borrowers``, including customers with no loans."""
    entities = EntitySet(
        [
            Entity(
                "borrowers", read_table(spark, data_dir, "borrowers"), key="customer_id"
            ),
            Entity(
                "loans",
                read_table(spark, data_dir, "loans"),
                key="loan_id",
                time_index="loan_date",
            ),
        ],
        [Relationship("borrowers", "loans", "customer_id")],
    )
    features = define_features(
        entities, "borrowers", [], ["count", "sum", "mean", "min", "max"]
    )
    columns = {
        "annual_income": "annual_income",
        "loan_count": "COUNT(loans)",
        "sum_amount": "SUM(loans.amount)",
        "sum_fee": "SUM(loans.fee)",
        "mean_amount": "MEAN(loans.amount)",
        "min_amount": "MIN(loans.amount)",
        "max_amount": "MAX(loans.amount)",
    }
    return compute_named(entities, "borrowers", features, columns)


RELATIONSHIP_ROLLUP_SQL = """
select customer_id, if(isfinite(b.annual_income), b.annual_income, null) as annual_income, count(loan_id) as loan_count,
    coalesce(sum(amount), 0)::bigint as sum_amount, coalesce(sum(fee), 0)::bigint as sum_fee,
    avg(amount) as mean_amount, min(amount) as min_amount, max(amount) as max_amount
from borrowers b left join loans using (customer_id) group by all"""


def time_index_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all loans in chronological order, and return each loan's position in that order."""
    exported_loans = write_in_time_order(
        read_table(spark, data_dir, "loans"),
        f"{create_scratch_folder(spark, 'timeline')}/loans",
    )
    return exported_loans.select("loan_id", "loan_date", "time_position")


TIME_INDEX_ORDER_SQL = """
select loan_id, loan_date,
    if(loan_date is null, null, row_number() over (order by loan_date nulls last, loan_id) - 1) as time_position
from loans"""


def income_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with conflicting incomes across their loans, and report the size of the discrepancy."""
    return find_conflicting_incomes(read_table(spark, data_dir, "loans"))


INCOME_CONFLICTS_SQL = """
with marked as (
    select *, first(annual_income) over (partition by customer_id order by loan_id) as first_income
    from loans where customer_id is not null)
select customer_id, count(distinct [annual_income]) as income_count, first_income, min(annual_income) as min_income,
    max(annual_income) as max_income, count(*) as loan_count,
    count(*) filter (annual_income is distinct from first_income) as differing_count
from marked group by all having income_count > 1"""


def customer_variances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard customer summary from the typed loans, including the optional fee and amount variances."""
    return summarize_by_customer(read_table(spark, data_dir, "loans"), variances=True)


CUSTOMER_VARIANCES_SQL = f"""
select customer_id, max(annual_income) as annual_income, count(loan_date) as count, {SUMMARY_AGGREGATES_SQL},
    var_pop(fee) as var_fee, var_pop(amount) as var_amount
from loans where customer_id is not null group by customer_id"""


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard loan summary per calendar month to track the portfolio over time."""
    return summarize_by_month(read_table(spark, data_dir, "loans"))


MONTHLY_SUMMARY_SQL = f"""
select date_trunc('month', loan_date)::date as month_start, count(*) as loan_count,
    count(distinct customer_id) as customer_count, {SUMMARY_AGGREGATES_SQL}
from loans where loan_date is not null group by all"""
