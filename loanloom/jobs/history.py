"""Point-in-time features. Later loans never affect them, so they can be used for training without data leakage."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.sql import literal, select
from loanloom.functions.times import SECONDS_PER_DAY
from loanloom.jobs.summary import (
    SUMMARY_FEATURES,
    SUMMARY_TOTALS,
    compute_summary_totals,
)
from loanloom.operators.hot_keys import GroupsBySize, GroupSize
from loanloom.operators.totals import DayRange, PartialAggregate, with_aggregates
from loanloom.sources.filesystem import Folder
from loanloom.workspace import run_concurrently, materialize

# Point-in-time features exclude undated loans, so the summary's count of non-null dates equals the loan count.
_FEATURES = {
    "loan_count" if name == "count" else name: sql
    for name, sql in SUMMARY_FEATURES.items()
}


def with_prior_totals(
    loans: DataFrame, totals: Mapping[str, PartialAggregate], days: int | None = None
) -> DataFrame:
    """Add aggregates over the customer's loans on strictly earlier dates, with an optional lookback of ``days``."""
    lookback = DayRange("loan_date", nearest=1, farthest=days)
    return with_aggregates(loans, ["customer_id"], totals, lookback, row_key="loan_id")


def loan_history(loans: DataFrame) -> DataFrame:
    """Compute the customer's features as of each loan's date, using only earlier loans."""
    reused_names = (
        "default_ratio",
        "long_ratio",
        "mean_amount",
        "max_amount",
        "mean_fee",
    )
    features = {
        "prior_count": SUMMARY_FEATURES["count"],
        **{name: SUMMARY_FEATURES[name] for name in reused_names},
        "time_since_last": _seconds_since_last_loan("loan_date"),
    }
    return select(with_prior_totals(loans, SUMMARY_TOTALS), ["loan_id"], features)


def compute_recent_borrowing(loans: DataFrame, days: int) -> DataFrame:
    """Compute the customer's rolling loan count and amount statistics from ``days`` days to one day before each loan."""
    default_sql = "if(customer_id is null or loan_date is null, null, 0)"
    features = {
        "rolling_count": f"coalesce(loans, {default_sql})",
        "rolling_sum": f"try_cast(coalesce(sum_amount, {default_sql}) as bigint)",
        "rolling_mean": SUMMARY_FEATURES["mean_amount"],
        "rolling_max": SUMMARY_FEATURES["max_amount"],
    }
    return select(with_prior_totals(loans, SUMMARY_TOTALS, days), ["loan_id"], features)


def summarize_at_cutoffs(loans: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Summarise the customer's loans as of each (``cutoff_id``, ``customer_id``, ``cutoff_date``) row.

    Cutoffs are unioned with the loans and evaluated with running aggregates, which avoids a range join.
    """
    columns = ["cutoff_id", "customer_id", "cutoff_date"]
    timeline = loans.selectExpr(
        "*", "loan_date as day", "false as is_cutoff"
    ).unionByName(
        cutoffs.selectExpr(*columns, "cutoff_date as day", "true as is_cutoff"),
        allowMissingColumns=True,
    )
    totals = with_aggregates(
        timeline,
        ["customer_id"],
        SUMMARY_TOTALS,
        DayRange("day"),
        probes="is_cutoff",
        row_key="cutoff_id",
    )
    return select(
        totals,
        columns,
        _FEATURES | {"time_since_last": _seconds_since_last_loan("cutoff_date")},
    )


def build_snapshots(loans: DataFrame, dates: Iterable[date]) -> DataFrame:
    """Summarise each customer's loans as of each ``snapshot_date``, omitting customers with no loans yet."""
    return _build_summary_intervals(loans, dates).selectExpr(
        "explode(holds_for) as snapshot_date", "customer_id", *_FEATURES
    )


def _build_summary_intervals(loans: DataFrame, dates: Iterable[date]) -> DataFrame:
    """Return each version of a customer's summary, with the ``dates`` on which it is valid in ``holds_for``.

    Loans are pre-aggregated by customer and snapshot period, so each partition of the cumulative window has at most
    one row per snapshot.
    """
    dates = sorted(set(dates))
    if not dates:
        raise ValueError("At least one snapshot date is needed.")
    period_cases = " ".join(
        f"when loan_date <= {literal(day)} then {index}"
        for index, day in enumerate(dates)
    )
    eligible = loans.filter(
        f"customer_id is not null and loan_date <= {literal(dates[-1])}"
    )
    input_columns = ("customer_id", "loan_date", "loan_status", "term", "fee", "amount")
    customers = GroupsBySize(
        eligible.selectExpr(*input_columns, f"case {period_cases} end as period"),
        ["customer_id"],
    )

    window = "over (partition by customer_id order by period)"
    window_exprs = {
        name: f"{agg.combine}({name}) {window}" for name, agg in SUMMARY_TOTALS.items()
    }
    window_exprs["holds_for"] = (
        f"slice({literal(dates)}, period + 1, lead(period, 1, {len(dates)}) {window} - period)"
    )

    def compute_running_totals(df: DataFrame, _: GroupSize) -> DataFrame:
        return select(
            compute_summary_totals(df, ["customer_id", "period"]),
            ["customer_id"],
            window_exprs,
        )

    return select(
        customers.apply(compute_running_totals), ["holds_for", "customer_id"], _FEATURES
    )


def backfill_snapshots(
    loans: DataFrame, dates: Iterable[date], output: str
) -> DataFrame:
    """Add the missing snapshots to a Parquet table partitioned by ``snapshot_date``, and return the requested ones.

    Each partition is committed atomically by renaming it from a hidden staging directory. A rerun computes only the
    missing partitions and leaves existing ones untouched.
    """
    spark = loans.sparkSession
    table = Folder(spark, output)
    partitions = {day: f"snapshot_date={day.isoformat()}" for day in dates}
    existing_partitions = table.names()
    missing_dates = [
        day for day, name in partitions.items() if name not in existing_partitions
    ]

    intervals = _build_summary_intervals(
        loans if missing_dates else loans.limit(0), missing_dates or partitions
    )
    if missing_dates:
        # A partitioned write would sort a row per customer and date. Scanning once per date needs no sort buffer.
        intervals, staging_name = materialize(intervals), f"_staging-{uuid.uuid4().hex}"
        staging_path = table.make_temporary(staging_name)
        earliest = intervals.selectExpr("min(holds_for[0])").first()[0]
        dates_with_data = sorted(
            day for day in missing_dates if earliest and day >= earliest
        )

        def write_partition(day: date) -> None:
            snapshot = intervals.filter(
                f"array_contains(holds_for, {literal(day)})"
            ).drop("holds_for")
            snapshot.write.parquet(f"{staging_path}/{partitions[day]}")

        run_concurrently(
            spark, [partial(write_partition, day) for day in dates_with_data]
        )
        for day in dates_with_data:
            table.rename(f"{staging_name}/{partitions[day]}", partitions[day])
    schema = intervals.selectExpr(
        "date(null) as snapshot_date", "customer_id", *_FEATURES
    ).schema
    snapshots = spark.read.schema(schema).parquet(output)
    return snapshots.filter(F.col("snapshot_date").isin(list(partitions))).select(
        *schema.names
    )


def _seconds_since_last_loan(date_column: str) -> str:
    return f"datediff({date_column}, max_date) * {SECONDS_PER_DAY}L"
