"""Apply the change feed to stored tables. Each message holds a loan's full state and is delivered at least once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.jobs.summary import summarize
from loanloom.operators.dedup import keep_last
from loanloom.operators.joins import lookup_join
from loanloom.schema import LOAN_COLUMNS
from loanloom.sources.stored_table import StoredTable
from loanloom.workspace import materialize

# The rejection reason for an invalid message, or null for a valid one.
REJECTION_REASON_SQL = "case when loan_id is null then 'missing loan_id' when event_time is null then 'missing event_time' end"

# Sort keys that determine the latest message for a loan.
_RECENCY_COLUMNS = ("event_time", "message_id")


def get_latest_loan_states(feed: DataFrame) -> DataFrame:
    """Return each loan's state from its latest valid message by event time, breaking ties by highest message id."""
    valid = feed.filter("loan_id is not null and event_time is not null")
    return keep_last(valid, ["loan_id"], _RECENCY_COLUMNS).select(
        "loan_id", *LOAN_COLUMNS, *_RECENCY_COLUMNS
    )


def get_invalid_messages(feed: DataFrame) -> DataFrame:
    """Return the distinct messages that are missing a loan id or event time, with a rejection ``reason``."""
    return (
        feed.selectExpr("*", f"{REJECTION_REASON_SQL} as reason")
        .filter("reason is not null")
        .distinct()
    )


def merge_feed(loans: DataFrame, feed: DataFrame, output: str) -> DataFrame:
    """Upsert the feed into the stored table ``loans`` under ``output``, and return that table.

    The first run initialises the table from the given loans. ``merge_action`` is ``kept`` or ``updated`` for those
    initial loans, and ``inserted`` for loans added by a feed. Each loan is stored with the event time and id of its
    source message, so feeds can be split, replayed and merged in any order. Invalid messages go to the stored table
    ``quarantine``.
    """
    spark = loans.sparkSession
    states = get_latest_loan_states(feed)
    table = StoredTable(spark, f"{output}/loans", ["loan_id"], bucket_by="loan_id")
    null_recency = (
        F.lit(None).cast(states.schema[name].dataType).alias(name)
        for name in _RECENCY_COLUMNS
    )
    table.commit(
        loans.select(
            "loan_id", *LOAN_COLUMNS, *null_recency, F.lit("kept").alias("merge_action")
        ),
        "initial",
    )
    StoredTable(spark, f"{output}/quarantine", ["message_id"]).commit(
        get_invalid_messages(feed)
    )

    recency = f"struct({', '.join(_RECENCY_COLUMNS)})"
    existing = table.read(near=feed).selectExpr(
        "loan_id", f"{recency} as stored", "merge_action as last_action"
    )
    upserts = states.join(existing, "loan_id", "left").filter(
        f"stored is null or {recency} > stored"
    )
    action = "if(last_action != 'inserted', 'updated', 'inserted') as merge_action"
    table.commit(upserts.selectExpr(*states.columns, action))
    return table.read().drop(*_RECENCY_COLUMNS)


def refresh_features(loans: DataFrame, feed: DataFrame, output: str) -> DataFrame:
    """Incrementally refresh a stored table of customer summaries from a feed, and return that table.

    ``loans`` is the loan book before the feed; the first run stores its summaries. Only affected customers are
    recomputed: the customer in each loan's latest message, and that loan's previous customer. ``refreshed`` flags the
    customers recomputed in this run. Customers with no remaining loans are deleted.
    """
    table = StoredTable(
        loans.sparkSession, output, ["customer_id"], fresh_as="refreshed"
    )
    customer_loans = loans.filter("customer_id is not null").select(
        "loan_id", *LOAN_COLUMNS
    )
    table.commit(summarize(customer_loans, ["customer_id"]), label="initial")

    changes = materialize(get_latest_loan_states(feed).drop(*_RECENCY_COLUMNS))
    upserts = changes.filter("customer_id is not null")
    replaced = customer_loans.join(changes, "loan_id", "left_semi")
    affected_customers = materialize(
        upserts.unionByName(replaced).select("customer_id").distinct()
    )

    affected_loans = lookup_join(
        customer_loans,
        affected_customers,
        ["customer_id"],
        "left_semi",
        row_key="loan_id",
    )
    current_loans = affected_loans.join(changes, "loan_id", "left_anti").unionByName(
        upserts
    )
    updates = affected_customers.join(
        summarize(current_loans, ["customer_id"]), "customer_id", "left"
    )
    table.commit(updates, removed=F.col("count").isNull())
    return table.read()
