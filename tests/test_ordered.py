"""Test that ordered operators match native window functions without moving a whole sequence into one partition."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loanloom.operators import blocks
from loanloom.operators.ordered import OrderedRows, with_row_number
from loanloom.operators.ranks import with_percentiles
from tests.support import (
    assert_same_rows,
    frame,
    get_physical_plan,
    collect_rows,
    make_skewed_loans,
)

ORDER = ["loan_date", "loan_id"]
SCOPES = pytest.mark.parametrize(
    "keys", [[], ["customer_id"]], ids=["table", "customer"]
)


@SCOPES
@pytest.mark.parametrize(
    ("count", "rows_per_block"), [(0, 10), (7, 10), (400, 6), (9000, 2_000_000)]
)
def test_block_operators_match_native_window_functions(
    spark, monkeypatch, keys, count, rows_per_block
):
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", rows_per_block)
    loans_df = frame(spark, make_skewed_loans(count), "loans")
    sequence = OrderedRows(loans_df, ORDER, keys)
    is_valid = F.expr(
        " and ".join(f"{name} is not null" for name in [*keys, "loan_date"])
    )
    partition_window = Window.partitionBy(is_valid, *keys)
    window = partition_window.orderBy(*ORDER)
    expr_pairs = {
        "previous": (sequence.previous_time(), F.lag("loan_date").over(window)),
        "lag": (sequence.lag("term", 2), F.lag("term", 2).over(window)),
        "rolling": (
            F.sum("fee").over(sequence.frame(3, gap=2)),
            F.sum("fee").over(window.rowsBetween(-4, -2)),
        ),
        "position": (sequence.position(), F.row_number().over(window)),
        "length": (sequence.length(), F.count("*").over(partition_window)),
        "free": (
            sequence.running_count(F.col("fee") == 0),
            F.expr("count_if(fee = 0)").over(window),
        ),
        "sum": (sequence.running_sum("amount"), F.sum("amount").over(window)),
        "mean": (sequence.running_mean("amount"), F.avg("amount").over(window)),
        "min": (sequence.running_min("amount"), F.min("amount").over(window)),
        "max": (sequence.running_max("term"), F.max("term").over(window)),
    }
    actual_df = sequence.with_columns(
        {name: pair[0] for name, pair in expr_pairs.items()}
    )
    assert_same_rows(
        actual_df,
        loans_df.withColumns(
            {name: F.when(is_valid, pair[1]) for name, pair in expr_pairs.items()}
        ),
    )


@SCOPES
@pytest.mark.parametrize("order", [ORDER, ["amount", "loan_id"]], ids=["time", "value"])
def test_range_partitions_are_balanced(spark, keys, order):
    partitioned_df = blocks.RangeBlocks(
        frame(spark, make_skewed_loans(9000), "loans"), keys, order, overlap=3
    ).distribute()
    sizes = [
        size
        for _, size in collect_rows(
            partitioned_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert len(sizes) == 8
    assert max(sizes) < 1.4 * 9000 / 8


def test_query_planning_handles_max_blocks(spark, monkeypatch):
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 2)
    sequence = OrderedRows(spark.range(2 * blocks.MAX_BLOCKS), ["id"])
    plan = get_physical_plan(
        sequence.with_columns(
            {"sum": sequence.running_sum("id"), "lag": sequence.lag("id")}
        )
    )
    assert f"{blocks.MAX_BLOCKS}), REPARTITION" in plan


def test_range_boundaries_preserve_microseconds_and_dst_gap_times(spark):
    times = [
        datetime(2024, 3, 10, 2, 30) + timedelta(microseconds=offset)
        for offset in range(200)
    ]
    sequence = OrderedRows(
        frame(spark, [(time,) for time in times], "time timestamp_ntz"), ["time"]
    )
    assert_same_rows(
        sequence.with_columns({"previous": sequence.previous_time()}),
        zip(times, [None, *times]),
    )


def test_previous_time_on_dates_avoids_window_sort(spark):
    sequence = OrderedRows(frame(spark, make_skewed_loans(50), "loans"), ORDER)
    assert "Window" not in get_physical_plan(
        sequence.with_columns({"previous": sequence.previous_time()})
    )


def test_sorted_output_is_ordered_by_row_number(spark):
    loans = make_skewed_loans(300)
    numbered_df = with_row_number(
        frame(spark, loans, "loans"), "position", ORDER, sort=True
    )
    dated_count = sum(row[2] is not None for row in loans)
    assert [row[-1] for row in collect_rows(numbered_df)] == [
        *range(dated_count),
        *[None] * (300 - dated_count),
    ]


@SCOPES
@pytest.mark.parametrize(
    ("columns", "lookup_limit"),
    [(["amount"], 1000), (["amount"], 0), (["amount", "fee", "loan_status"], 0)],
)
def test_percentiles_are_average_ranks(spark, monkeypatch, keys, columns, lookup_limit):
    monkeypatch.setattr("loanloom.operators.ranks.MAX_LOOKUP_VALUES", lookup_limit)
    loans_df = frame(spark, make_skewed_loans(600), "loans")
    actual_df = with_percentiles(
        loans_df, {f"rank_{name}": name for name in columns}, "loan_id", keys
    )

    loans_pdf = loans_df.toArrow().to_pandas().set_index("loan_id")
    ranks_pdf = (loans_pdf.groupby(keys) if keys else loans_pdf)[columns].rank(pct=True)
    expected = ranks_pdf.astype(object).where(ranks_pdf.notna(), None).itertuples()
    assert_same_rows(
        actual_df.select("loan_id", *(f"rank_{name}" for name in columns)), expected
    )


def test_lag_rejects_negative_offset(spark):
    with pytest.raises(ValueError, match="ahead"):
        OrderedRows(spark.range(1), ["id"]).lag("id", -1)


def test_narrow_projection_avoids_rescans_and_sets_block_count(spark):
    loans_df = frame(spark, make_skewed_loans(900), "loans")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    projection = blocks.NarrowProjection(
        loans_df.select("customer_id", *ORDER), full_bytes=20 * blocks.BYTES_PER_BLOCK
    )
    sequence = OrderedRows(
        loans_df.mapInArrow(count_rows_read, loans_df.schema),
        ORDER,
        ["customer_id"],
        outline=projection,
    )
    numbered_df = sequence.with_columns({"place": sequence.position() - 1})
    rows = collect_rows(numbered_df.withColumn("task", F.spark_partition_id()))
    assert rows_read.value == 900 and len({row[-1] for row in rows}) == 20
    assert_same_rows(
        [row[:-1] for row in rows],
        with_row_number(loans_df, "place", ORDER, ["customer_id"]),
    )
