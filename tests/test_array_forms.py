"""Tests that requests with many aggregations use the array-based implementations and match the SQL results."""

from __future__ import annotations

import random
from datetime import date

from loanloom.jobs.features import build_customer_feature_matrix
from loanloom.operators import hot_keys
from loanloom.primitives import AGGREGATIONS, Layout, aggregate_rows
from loanloom.queries.synthesis import as_of_end
from tests.support import assert_same_rows, frame, get_physical_plan, make_skewed_loans

COLUMNS = {
    "day": (
        "date",
        [date(2020, 1, 1), date(2020, 3, 1), date(2021, 7, 9), date(1960, 1, 1)],
    ),
    "whole": ("bigint", [-3, 0, 1, 1, 17, 10**9 + 7, 3 * 10**9 + 1]),
    "real": ("double", [-2.5, 0.0, 0.1, 0.3, 1e6]),
    "word": ("string", ["", "1", "b", "é", "😀"]),
    "flag": ("boolean", [True, False]),
    "huge": ("bigint", [2**63 - 1, 2**63 - 2, 2**63 - 3, 5]),
}


def test_array_aggregations_match_sql(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 29)
    rng = random.Random(0)
    teams = [team for team in range(200) for _ in range(team % 7 + 1 if team else 100)]
    rows = [
        (*row, *(rng.choice([None, *values]) for _, values in COLUMNS.values()))
        for row in enumerate(teams)
    ]
    schema = ", ".join(
        [
            "id bigint, team int",
            *(f"{name} {data_type}" for name, (data_type, _) in COLUMNS.items()),
        ]
    )
    df = frame(spark, rows, schema).repartition(2, "team")
    layout = Layout("id", "day", ("team",), "small")

    calls = {"count": AGGREGATIONS["count"]()}
    for name, primitive in AGGREGATIONS.items():
        for column, (data_type, _) in COLUMNS.items():
            if primitive.inputs and data_type in primitive.array_form.types[0]:
                inputs = (column, "day")[: len(primitive.inputs)]
                for part in range(primitive.parts):
                    calls[f"{name}_{column}_{part}"] = as_of_end(primitive)(
                        *inputs, part=part
                    )
    array_df, sql_df = (
        aggregate_rows(df, layout, calls, in_arrays=use_arrays)
        for use_arrays in (True, False)
    )
    assert (
        "MapInArrow" in get_physical_plan(array_df) and array_df.dtypes == sql_df.dtypes
    )
    assert_same_rows(array_df, sql_df)


def test_requesting_all_aggregations_avoids_per_column_sorts(spark):
    matrix_df, _ = build_customer_feature_matrix(
        frame(spark, make_skewed_loans(100), "loans"),
        None,
        map(as_of_end, AGGREGATIONS.values()),
    )
    assert get_physical_plan(matrix_df).count(" Sort ") <= 3


def test_partition_count_and_hot_keys_depend_on_table_size(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(hot_keys, "ROWS_PER_TASK", 100)
    df = spark.range(2_000).selectExpr("greatest(id, 149) as team")
    partitioned_df = hot_keys.GroupsBySize(df, ["team"]).apply(
        lambda subset_df, size_class: subset_df.selectExpr(
            f"'{size_class}' as size", "spark_partition_id() as task"
        )
    )
    assert partitioned_df.filter("size = 'hot'").count() == 150
    assert partitioned_df.filter("size = 'small'").distinct().count() == 20
