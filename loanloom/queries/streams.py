"""Run streaming queries over all available ``loan_feed`` data and return their output tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanloom.queries.common import LOAN_FIELDS_SQL
from loanloom.sources.stored_table import read_stored_table
from loanloom.sources.tables import get_table_path
from loanloom.streaming.feed import (
    start_borrowing_pace,
    start_daily_summary,
    start_loan_upsert,
    stream_feed,
)
from loanloom.streaming.gaps import start_message_gaps
from loanloom.streaming.runner import run_stream
from loanloom.workspace import create_scratch_folder

_DISTINCT_MESSAGES_SQL = (
    "(select distinct * from loan_feed where event_time is not null)"
)


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[[DataFrame, str], StreamingQuery],
) -> str:
    """Run a streaming query until the feed is fully processed and return its output directory."""
    output_dir = create_scratch_folder(spark, "stream")
    run_stream(
        spark,
        lambda: start_query(
            stream_feed(spark, get_table_path(data_dir, "loan_feed")), output_dir
        ),
    )
    return output_dir


def stream_loan_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert feed messages and return each loan's latest state, message count and earliest event time."""
    return read_stored_table(
        spark, f"{_run_stream_to_completion(spark, data_dir, start_loan_upsert)}/loans"
    )


STREAM_LOAN_UPSERT_SQL = f"""
select loan_id, message_id, event_time, {LOAN_FIELDS_SQL}, count(*) over (partition by loan_id) as message_count,
    min(event_time) over (partition by loan_id) as first_event_time
from {_DISTINCT_MESSAGES_SQL} where loan_id is not null
qualify row_number() over (partition by loan_id order by event_time desc, message_id desc) = 1"""


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize new loans, the default ratio and late-arriving messages by event date."""
    return read_stored_table(
        spark, _run_stream_to_completion(spark, data_dir, start_daily_summary)
    )


STREAM_DAILY_SUMMARY_SQL = f"""
select event_time::date as event_date, count(*) as message_count, count(*) filter (loan_status is null) as open_count,
    coalesce(sum(amount) filter (loan_status is null), 0)::bigint as open_amount, avg(loan_status) as default_ratio,
    count(*) filter (received_at > event_time + interval 1 hour) as late_count
from {_DISTINCT_MESSAGES_SQL} group by all"""


def stream_customer_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each customer's new loans over a seven-day sliding window with a one-day slide."""
    return read_stored_table(
        spark, _run_stream_to_completion(spark, data_dir, start_borrowing_pace)
    )


STREAM_CUSTOMER_WINDOWS_SQL = f"""
select customer_id, window_start, count(*) as open_count, coalesce(sum(amount), 0)::bigint as sum_amount,
    max(amount) as max_amount
from (select *, event_time::date - unnest(range(7))::int as window_start from {_DISTINCT_MESSAGES_SQL})
where loan_status is null and customer_id is not null group by all"""


def stream_customer_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return time and amount differences between a customer's consecutive messages, after processing all late data."""
    return read_stored_table(
        spark, _run_stream_to_completion(spark, data_dir, start_message_gaps)
    ).drop("event_time", "amount")


STREAM_CUSTOMER_GAPS_SQL = f"""
select message_id, customer_id, lag(message_id) over w as previous_message_id,
    (epoch_us(event_time) - lag(epoch_us(event_time)) over w) / 1e6 as time_since_previous,
    amount - lag(amount) over w as diff_amount
from {_DISTINCT_MESSAGES_SQL} where customer_id is not null window w as (partition by customer_id order by event_time, message_id)"""
