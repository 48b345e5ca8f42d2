"""Tests that skew-aware joins and aggregations distribute hot keys and match standard Spark results."""

from __future__ import annotations

import pytest

from loanloom.operators import joins
from loanloom.operators.dedup import keep_first, keep_last
from loanloom.operators.hot_keys import HotKeys
from loanloom.operators.joins import filter_by_keys, lookup_join, many_to_many_join
from loanloom.operators.totals import DayRange, PartialAggregate, with_aggregates
from tests.support import (
    assert_same_rows,
    frame,
    get_physical_plan,
    collect_rows,
    make_skewed_loans,
)


@pytest.fixture(scope="module")
def loans(spark):
    return frame(spark, make_skewed_loans(6000), "loans")


@pytest.fixture(params=["broadcast", "salted"])
def strategy(request, monkeypatch):
    """Run each test twice: with the right side below the broadcast threshold, and above it to force a salted join."""
    if request.param == "salted":
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    return request.param


def test_broadcast_size_check_accounts_for_string_length(spark):
    assert joins.fits_broadcast(spark.range(40).selectExpr("repeat('x', 1000) as text"))
    assert not joins.fits_broadcast(
        spark.range(40).selectExpr("repeat('x', 1000000) as text")
    )


def test_only_hot_keys_are_salted(loans):
    salted_df = (
        HotKeys(loans, ["customer_id"])
        .salt(loans, "salt", "loan_id")
        .filter("customer_id is not null")
    )
    group_counts = collect_rows(salted_df.groupBy("customer_id", "salt").count())
    assert max(row_count for *_, row_count in group_counts) < 6000 / 16
    assert {customer_id for customer_id, salt, _ in group_counts if salt} == {"pool"}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("row_key", ["loan_id", None])
def test_lookup_join_matches_standard_join(spark, strategy, loans, how, row_key):
    lookup_df = frame(
        spark,
        [("pool", 1), ("pool", 2), ("3", 3), (None, 4), ("new", 5)],
        "customer_id string, tag int",
    )
    actual_df = lookup_join(loans, lookup_df, ["customer_id"], how, row_key)
    assert ("Broadcast" in get_physical_plan(actual_df)) == (strategy == "broadcast")
    assert_same_rows(
        actual_df, loans.join(lookup_df, "customer_id", how).select(*actual_df.columns)
    )


def test_join_keys_match_across_integer_types(spark, strategy):
    df = spark.range(5000).selectExpr("id", "bigint(id % 2) as key")
    assert (
        lookup_join(
            df, frame(spark, [(0,), (1,)], "key int"), ["key"], row_key="id"
        ).count()
        == 5000
    )


def test_many_to_many_join_handles_skew_on_both_sides(spark, strategy):
    left_df = spark.range(3000).selectExpr(
        "id as left_id", "if(id % 2 = 0, 1, id) as key"
    )
    right_df = spark.range(3000).selectExpr(
        "id as right_id", "if(id % 2 = 0, 3, id) as key"
    )
    actual_df = many_to_many_join(left_df, right_df, ["key"], "left_id", "right_id")
    assert_same_rows(actual_df, left_df.join(right_df, "key"))


@pytest.mark.parametrize("inline_limit", [1000, 1])
def test_filter_by_keys(loans, monkeypatch, inline_limit):
    monkeypatch.setattr(joins, "MAX_INLINE_IDS", inline_limit)
    filtered_df = filter_by_keys(
        loans, "customer_id", ["pool", "3", "3", None, "Pool", "unknown"]
    )
    assert_same_rows(filtered_df, loans.filter("customer_id in ('pool', '3')"))
    assert filter_by_keys(loans, "customer_id", []).isEmpty()
    assert filter_by_keys(loans, "customer_id", None) is loans


@pytest.mark.parametrize(
    ("days", "frame_sql"),
    [
        (None, ""),
        (DayRange("loan_date"), "order by loan_date"),
        (
            DayRange("loan_date", 1),
            "order by loan_date range between unbounded preceding and 1 preceding",
        ),
        (
            DayRange("loan_date", 1, 90),
            "order by loan_date range between 90 preceding and 1 preceding",
        ),
    ],
)
def test_aggregates_match_window_functions(loans, strategy, days, frame_sql):
    aggregates = {
        "n": PartialAggregate("sum", "1"),
        "lent": PartialAggregate("sum", "amount"),
        "cheapest": PartialAggregate("min", "fee"),
    }
    predicate = "customer_id is not null" + (
        " and loan_date is not null" if days else ""
    )
    expected_df = loans.selectExpr(
        "*",
        *(
            f"{agg_func}(if({predicate}, {value_expr}, null)) over (partition by customer_id {frame_sql})"
            for agg_func, value_expr in aggregates.values()
        ),
    )
    assert_same_rows(
        with_aggregates(loans, ["customer_id"], aggregates, days, row_key="loan_id"),
        expected_df,
    )


def test_dedup_keeps_whole_rows_and_treats_nulls_as_equal(spark):
    df = frame(
        spark,
        [(2, None, "late"), (1, None, None), (3, "k", "only")],
        "id int, key string, note string",
    )
    assert_same_rows(
        keep_first(df, ["key"], ["id"], count_as="copies"),
        [(1, None, None, 2), (3, "k", "only", 1)],
    )
    assert_same_rows(
        keep_last(df, ["key"], ["id"]), [(2, None, "late"), (3, "k", "only")]
    )
