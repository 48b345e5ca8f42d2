"""Tests for point-in-time features at multiple cutoffs, covering shuffles and edge cases."""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from loanloom import Entity, EntitySet, Relationship, define_features
from loanloom.jobs.features import build_feature_matrix_at_cutoffs
from loanloom.operators import hot_keys
from loanloom.plans import cutoffs
from loanloom.queries.synthesis import (
    SYNTHESIS_AT_CUTOFF_TIMES_SQL,
    synthesis_at_cutoff_times,
)
from loanloom.sources.tables import TABLE_SCHEMAS
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    frame,
    get_physical_plan,
    make_skewed_loans,
)


def test_non_hot_keys_reuse_partitioning_and_transform_after_shuffle(
    spark, monkeypatch
):
    plans = []
    original_materialize = cutoffs.materialize
    monkeypatch.setattr(hot_keys, "SAMPLE_FRACTION", 0.0)
    monkeypatch.setattr(
        cutoffs,
        "materialize",
        lambda df: plans.append(get_physical_plan(df))
        or original_materialize(df.limit(0)),
    )
    cutoffs_df = frame(spark, [(1, "pool", date(2021, 1, 1))], "cutoff_times")
    build_feature_matrix_at_cutoffs(
        frame(spark, make_skewed_loans(60), "loans"), cutoffs_df
    )

    [plan] = plans
    window_exchanges = re.findall(r"- Window .*?- Exchange ([^\n]*)", plan, re.DOTALL)
    assert window_exchanges and all(
        "REPARTITION_BY_NUM" in exchange for exchange in window_exchanges
    )
    pre_shuffle_plans = re.findall(r"REPARTITION_BY_NUM.*?Scan", plan, re.DOTALL)
    assert "dayofyear" in plan and not any(
        "dayofyear" in subplan for subplan in pre_shuffle_plans
    )


@pytest.mark.parametrize("sample_fraction", [0.0, 1.0], ids=["ordinary", "hot"])
def test_matches_sql_with_nulls_duplicates_and_unmatched_cutoffs(
    spark, tmp_path, monkeypatch, sample_fraction
):
    monkeypatch.setattr(hot_keys, "SAMPLE_FRACTION", sample_fraction)
    loans = make_skewed_loans(300)
    loans += [(1000 + index, *row[1:]) for index, row in enumerate(loans[:40])]
    loans += [
        (2000, "blank", date(2020, 1, 1), *[None] * 5),
        (2001, "undated", None, 5, 1, 0, "long", 9),
    ]
    cutoff_dates = [
        None,
        date(1999, 1, 1),
        *(date(2021, 3, 12) + timedelta(offset) for offset in (0, 1, 2, 2, 3, 4, 200)),
    ]
    customers = ["pool", "blank", "undated", "unknown", None, *map(str, range(20))]
    pairs = [
        (customer, cutoff_date)
        for customer in customers
        for cutoff_date in cutoff_dates
    ] + [("30", None), ("31", date(2030, 1, 1))]
    for name, rows in {
        "loans": loans,
        "cutoff_times": [(index, *pair) for index, pair in enumerate(pairs)],
    }.items():
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[name]), tmp_path / f"{name}.parquet"
        )
    assert_matches_sql(
        synthesis_at_cutoff_times(spark, str(tmp_path)),
        SYNTHESIS_AT_CUTOFF_TIMES_SQL,
        str(tmp_path),
    )


def test_cutoff_rows_are_not_counted_as_null_values(spark):
    pages = {(1, 23): None, (3, 23): None, (3, 5): "a"}
    visits = [
        (1, datetime(2021, 1, day, hour), page) for (day, hour), page in pages.items()
    ]
    entities = EntitySet(
        [
            Entity("users", frame(spark, [(1,)], "user int"), "user"),
            Entity(
                "visits",
                frame(spark, visits, "user int, at timestamp_ntz, page string"),
                time_index="at",
            ),
        ],
        [Relationship("users", "visits", "user")],
    )
    features = define_features(entities, "users", ["hour"], ["entropy", "mode"])
    cutoffs_df = frame(
        spark, [(1, date(2021, 1, day)) for day in (1, 2, 3)], "user int, cutoff date"
    )
    matrix_df = cutoffs.compute_at_cutoffs(
        entities, "users", features, cutoffs_df, "cutoff"
    )
    actual_df = matrix_df.selectExpr(
        "day(cutoff)", "`ENTROPY(visits.page)`", "`MODE(visits.HOUR(at))`"
    )
    assert_same_rows(
        actual_df, [(1, 0.0, 23), (2, 0.0, 23), (3, 0.6365141682948128, 23)]
    )


def test_handles_empty_loans_or_cutoffs(spark):
    loans = make_skewed_loans(60)
    requested_cutoffs = [(1, "pool", date(2021, 1, 1))]
    for loan_rows, cutoff_rows, expected in [
        ([], requested_cutoffs, [(*requested_cutoffs[0], None, 0, 0, 0)]),
        (loans, [], []),
    ]:
        tables = frame(spark, loan_rows, "loans"), frame(
            spark, cutoff_rows, "cutoff_times"
        )
        assert_same_rows(
            build_feature_matrix_at_cutoffs(
                *tables, [], ["count", "num_unique"]
            ).matrix,
            expected,
        )
