"""Tests that each built-in job with a reference SQL query returns the same rows as that query."""

from __future__ import annotations

import importlib
import json
import os
import pkgutil
from functools import partial

import pytest

import loanloom.queries
from loanloom.queries.loading import json_records_export
from loanloom.workspace import run_concurrently
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    get_data_dir,
    get_physical_plan,
    collect_rows,
)


def _find_jobs_with_sql():
    for module_info in pkgutil.iter_modules(
        loanloom.queries.__path__, "loanloom.queries."
    ):
        members = vars(importlib.import_module(module_info.name))
        for name, job in members.items():
            if callable(job) and f"{name.upper()}_SQL" in members:
                yield pytest.param(job, members[f"{name.upper()}_SQL"], id=name)


@pytest.mark.parametrize(("job", "sql"), list(_find_jobs_with_sql()))
def test_job_matches_reference_sql(spark, monkeypatch, job, sql):
    # Simulate a larger cluster so that the pooled account is detected as a hot key.
    monkeypatch.setattr("loanloom.operators.hot_keys.shuffle_width", lambda _: 16)

    def check_job(data_dir):
        result_df = job(spark, data_dir)
        plan = get_physical_plan(result_df)
        assert not [
            node
            for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
            if node in plan
        ]
        assert_matches_sql(result_df, sql, data_dir)

    # The optional "odd" dataset contains tables with nulls, duplicate rows and duplicate keys.
    data_dirs = [get_data_dir("sf0.001"), *filter(os.path.isdir, [get_data_dir("odd")])]
    run_concurrently(spark, [partial(check_job, data_dir) for data_dir in data_dirs])


def test_json_export_round_trips(spark):
    exported_rows = collect_rows(json_records_export(spark, get_data_dir("sf0.001")))
    for customer_id, income, record in exported_rows:
        assert json.loads(record, parse_constant=pytest.fail) == {
            "customer_id": customer_id,
            "annual_income": income,
        }
    reference_sql = "select customer_id, if(isfinite(annual_income), annual_income, null) from borrowers"
    assert_same_rows(
        [row[:2] for row in exported_rows],
        connect_duckdb(get_data_dir("sf0.001")).execute(reference_sql).fetchall(),
    )
