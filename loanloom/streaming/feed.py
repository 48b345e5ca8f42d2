"""Streaming jobs for the loan feed, which may contain late and duplicate messages."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanloom.jobs.updates import REJECTION_REASON_SQL
from loanloom.schema import LOAN_COLUMNS
from loanloom.sources.stored_table import StoredTable
from loanloom.sources.tables import TABLE_SCHEMAS
from loanloom.streaming.runner import advance_state, cached, start, start_upserts

# A message is late if it was received more than this long after its event time.
LATENESS_THRESHOLD = "interval 1 hour"


def stream_feed(spark: SparkSession, path: str, **options: object) -> DataFrame:
    """Stream messages from a Parquet file or directory. ``options`` are passed to Spark's file source."""
    # The file source accepts a directory or a glob but not a single file, so pass the path as a glob.
    parent, separator, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(TABLE_SCHEMAS["loan_feed"]).options(**options)
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def start_loan_upsert(
    feed: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each loan's latest state into the ``loans`` table under ``output``; older messages never overwrite it.

    Messages without a loan ID or event time are written to ``quarantine``. They pass through the same aggregation, each
    in its own group, so one checkpoint covers both tables.
    """
    messages_df = _deduplicate_messages(feed).selectExpr(
        "*", f"{REJECTION_REASON_SQL} as reason"
    )
    states_df = messages_df.groupBy(
        "loan_id", F.expr("if(reason is null, null, message_id) as unusable_id")
    ).agg(
        F.max(
            F.struct("event_time", "message_id", "received_at", *LOAN_COLUMNS, "reason")
        ).alias("latest"),
        F.count("*").alias("message_count"),
        F.min("event_time").alias("first_event_time"),
    )
    fields = [f"latest.{name}" for name in ("message_id", "event_time", *LOAN_COLUMNS)]

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        loans_table = StoredTable(batch_df.sparkSession, f"{output}/loans", ["loan_id"])
        if loans_table.has(label):
            advance_state(batch_df)
            return
        # Repartition to clear the batch's sort order, which prevents Spark 4.1 from reading it back from the cache.
        with cached(batch_df.repartition("loan_id", "unusable_id")) as changes_df:
            invalid_df = changes_df.filter("unusable_id is not null")
            StoredTable(batch_df.sparkSession, f"{output}/quarantine").commit(
                invalid_df.selectExpr(
                    "loan_id", *fields, "latest.received_at", "latest.reason"
                ),
                label,
            )
            valid_df = changes_df.filter("unusable_id is null")
            loans_table.commit(
                valid_df.selectExpr(
                    "loan_id", *fields, "message_count", "first_event_time"
                ),
                label,
            )

    return start(states_df, output, upsert_batch, "update", interval)


def start_daily_summary(
    feed: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a summary per event date of messages, newly opened loans (null status), outcomes and late arrivals."""
    valid_df = feed.filter("event_time is not null")
    daily_df = (
        _deduplicate_messages(
            valid_df.select(
                "message_id", "received_at", "event_time", "amount", "loan_status"
            )
        )
        .groupBy(F.expr("date(event_time) as event_date"))
        .agg(
            F.expr("count(*) as message_count"),
            F.expr("count_if(loan_status is null) as open_count"),
            F.expr(
                "coalesce(sum(if(loan_status is null, amount, null)), 0) as open_amount"
            ),
            F.expr("avg(loan_status) as default_ratio"),
            F.expr(
                f"count_if(received_at - event_time > {LATENESS_THRESHOLD}) as late_count"
            ),
        )
    )
    return start_upserts(daily_df, output, ["event_date"], interval)


def start_borrowing_pace(
    feed: DataFrame, output: str, interval: str | None = None, days: int = 7
) -> StreamingQuery:
    """Aggregate each customer's newly opened loans over sliding windows of ``days`` days, starting every midnight."""
    new_loans_df = feed.filter(
        "loan_status is null and customer_id is not null and event_time is not null"
    )
    new_loans_df = _deduplicate_messages(
        new_loans_df.select("message_id", "event_time", "customer_id", "amount")
    )
    windowed_df = new_loans_df.groupBy(
        "customer_id", F.window("event_time", f"{days} days", "1 day")
    ).agg(
        F.expr("count(*) as open_count"),
        F.expr("coalesce(sum(amount), 0) as sum_amount"),
        F.expr("max(amount) as max_amount"),
    )
    pace_df = windowed_df.selectExpr(
        "customer_id",
        "date(window.start) as window_start",
        "* except (customer_id, window)",
    )
    return start_upserts(pace_df, output, ["customer_id", "window_start"], interval)


def _deduplicate_messages(messages_df: DataFrame) -> DataFrame:
    """Deduplicate messages by ``message_id``, keeping the first occurrence.

    A streaming ``dropDuplicates`` shuffles all copies of a message to one task without partial aggregation. Each task
    therefore deduplicates its own Arrow batches first, so that a burst of redeliveries does not cause skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["message_id"].to_numpy(), return_index=True)[1]
            )

    return messages_df.mapInArrow(
        deduplicate_batches, messages_df.schema
    ).dropDuplicates(["message_id"])
