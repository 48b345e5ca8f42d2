"""Point-in-time customer summaries and incremental updates from the loan feed."""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanloom.jobs.history import backfill_snapshots, loan_history, summarize_at_cutoffs
from loanloom.jobs.updates import merge_feed, refresh_features
from loanloom.queries.common import LOAN_FIELDS_SQL, SUMMARY_AGGREGATES_SQL
from loanloom.sources.tables import read_table
from loanloom.workspace import create_scratch_folder

MONTH_ENDS_OF_2023 = tuple(
    date(2023, month, calendar.monthrange(2023, month)[1]) for month in range(1, 13)
)


def features_at_cutoff_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the summary for each (customer, cutoff date) pair from loans dated on or before the cutoff."""
    return summarize_at_cutoffs(
        read_table(spark, data_dir, "loans"),
        read_table(spark, data_dir, "cutoff_times"),
    )


FEATURES_AT_CUTOFF_TIMES_SQL = f"""
select cutoff_id, c.customer_id, cutoff_date, count(loan_id) as loan_count, {SUMMARY_AGGREGATES_SQL},
    (cutoff_date - max(loan_date)) * 86400 as time_since_last
from cutoff_times c left join loans l on c.customer_id = l.customer_id and loan_date <= cutoff_date
group by cutoff_id, c.customer_id, cutoff_date"""


def loan_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training features for each loan from the customer's strictly earlier loans to avoid data leakage."""
    return loan_history(read_table(spark, data_dir, "loans"))


LOAN_HISTORY_FEATURES_SQL = """
select * replace (coalesce(prior_count, 0) as prior_count) from (select loan_id from loans) left join (
    select loan_id, count(*) over w as prior_count, avg(loan_status) over w as default_ratio,
        avg(if(term = 'long', 1, 0)) over w as long_ratio, avg(amount) over w as mean_amount,
        max(amount) over w as max_amount, avg(fee) over w as mean_fee,
        (loan_date - max(loan_date) over w) * 86400 as time_since_last
    from loans where customer_id is not null and loan_date is not null
    window w as (partition by customer_id order by loan_date - date '2020-01-01'
        range between unbounded preceding and 1 preceding)) using (loan_id)"""


def snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a table with every customer's summary at each month end of 2023."""
    loans = read_table(spark, data_dir, "loans")
    return backfill_snapshots(
        loans,
        MONTH_ENDS_OF_2023,
        f"{create_scratch_folder(spark, 'backfill')}/snapshots",
    )


SNAPSHOT_BACKFILL_SQL = f"""
select snapshot_date, customer_id, count(*) as loan_count, {SUMMARY_AGGREGATES_SQL}
from (select last_day(make_date(2023, month, 1)) as snapshot_date from range(1, 13) months(month))
join loans on loan_date <= snapshot_date where customer_id is not null group by all"""

_MERGED_LOANS_CTE = f"""
winners as (
    select loan_id, {LOAN_FIELDS_SQL} from loan_feed where loan_id is not null and event_time is not null
    qualify row_number() over (partition by loan_id order by event_time desc, message_id desc) = 1),
merged as (
    select *, if(loan_id in (select loan_id from loans), 'updated', 'inserted') as merge_action from winners
    union all select *, 'kept' from loans where loan_id not in (select loan_id from winners))"""


def loan_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert loans from the feed into a stored copy of the loan table."""
    feed = read_table(spark, data_dir, "loan_feed")
    return merge_feed(
        read_table(spark, data_dir, "loans"),
        feed,
        create_scratch_folder(spark, "merge"),
    )


LOAN_MERGE_SQL = f"with {_MERGED_LOANS_CTE} select * from merged"


def feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer summaries, then refresh them from the feed, recomputing only affected customers."""
    feed = read_table(spark, data_dir, "loan_feed")
    return refresh_features(
        read_table(spark, data_dir, "loans"),
        feed,
        create_scratch_folder(spark, "refresh"),
    )


FEATURE_REFRESH_SQL = f"""
with {_MERGED_LOANS_CTE},
touched as (select customer_id from winners union select customer_id from loans semi join winners using (loan_id))
select customer_id, count(loan_date) as count, {SUMMARY_AGGREGATES_SQL},
    coalesce(customer_id in (select customer_id from touched), false) as refreshed
from merged where customer_id is not null group by customer_id"""
