"""Compute the time gap and amount change between each customer's consecutive messages, correcting for late arrivals.

A late message can fall anywhere in a customer's history. Holding that history as per-key state would put all of a large
customer's data in one task, so the stored table serves as the state: each batch recomputes the affected customers from
their earliest new message onward. It reads only those customers' buckets and writes only the rows that change.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanloom.functions.sql import select
from loanloom.functions.times import seconds_between
from loanloom.operators.joins import lookup_join
from loanloom.operators.ordered import OrderedRows
from loanloom.sources.stored_table import StoredTable
from loanloom.streaming.runner import cached, start

_MESSAGE_COLUMNS = ("event_time", "message_id", "customer_id", "amount")


def start_message_gaps(
    feed: DataFrame,
    output: str,
    interval: str | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Maintain the stored table at ``output`` with one row per message that has a customer ID and an event time.

    Increasing ``buckets`` reduces how much of the table a small batch must read.
    """

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        table = StoredTable(
            batch_df.sparkSession, output, ["message_id"], "customer_id", buckets
        )
        if table.has(label):
            return
        with ExitStack() as stack:
            messages_df = stack.enter_context(cached(batch_df.distinct()))
            if table.exists():
                messages_df = stack.enter_context(
                    cached(
                        _add_adjacent_messages(
                            messages_df, table.read(near=messages_df)
                        )
                    )
                )
                changes_df = _add_gap_columns(messages_df).filter(
                    "is_new or (may_change and not previous_message_id <=> stored_id)"
                )
            else:
                changes_df = _add_gap_columns(messages_df)
            table.commit(changes_df.drop("is_new", "may_change", "stored_id"), label)

    valid_df = feed.filter("customer_id is not null and event_time is not null").select(
        *_MESSAGE_COLUMNS
    )
    return start(valid_df, output, upsert_batch, interval=interval)


def _add_adjacent_messages(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Union new messages, stored messages that may follow them, and each customer's last message before that range."""
    min_times_df = incoming_df.groupBy("customer_id").agg(
        F.min("event_time").alias("since")
    )
    history_df = lookup_join(
        stored_df, min_times_df, ["customer_id"], row_key="message_id"
    )

    earlier_df = history_df.filter("event_time < since")
    later_df = history_df.filter("event_time >= since")
    new_df = incoming_df.join(later_df, "message_id", "left_anti")
    predecessors_df = earlier_df.groupBy("customer_id").agg(
        F.max(F.struct(*_MESSAGE_COLUMNS)).alias("row")
    )
    return (
        new_df.withColumn("is_new", F.lit(True))
        .unionByName(
            later_df.selectExpr(
                *_MESSAGE_COLUMNS,
                "true as may_change",
                "previous_message_id as stored_id",
            ),
            allowMissingColumns=True,
        )
        .unionByName(predecessors_df.select("row.*"), allowMissingColumns=True)
    )


def _add_gap_columns(messages_df: DataFrame) -> DataFrame:
    ordered_rows = OrderedRows(
        messages_df, order=["event_time", "message_id"], keys=["customer_id"]
    )
    lagged_df = ordered_rows.with_columns(
        {"previous": ordered_rows.lag(F.struct("message_id", "event_time", "amount"))}
    )
    gap_exprs = {
        "previous_message_id": "previous.message_id",
        "time_since_previous": seconds_between("previous.event_time", "event_time"),
        "diff_amount": "try_subtract(amount, previous.amount)",
    }
    return select(lagged_df, messages_df.columns, gap_exprs)
