"""Tests that mixing meets per-source size targets and orders documents by their curriculum schedules."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.errors import PySparkException

from loanloom.llm.mixing import (
    mix_sources,
    plan_curriculum,
    assign_schedules_round_robin,
)
from loanloom.llm.queries import curriculum_mix
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    split_words,
)
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    get_data_dir,
    frame,
    collect_rows,
)


def schedules(spark, *rows):
    return frame(spark, rows, "source string, weights array<double>")


def compute_expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }, {}
    while True:
        rate = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_targets = {
            source: 2.0 * sizes[source]
            for source in weights
            if rate * weights[source] > 2 * sizes[source]
        }
        if not capped_targets:
            return targets | {
                source: rate * weight for source, weight in weights.items()
            }
        targets |= capped_targets
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }


def assert_meets_targets(plan_df, rows):
    sizes = defaultdict(list)
    for _, text, source in rows:
        sizes[source].append(len(split_words(text)))
    targets = compute_expected_targets(
        {source: sum(counts) for source, counts in sizes.items()}
    )
    expected = [
        (doc_id, len(split_words(text)), sum(sizes[source]), targets[source])
        for doc_id, text, source in rows
    ]
    assert_same_rows(
        plan_df.select("doc_id", "size", "source_size", "target"), expected
    )

    sampled_words = Counter()
    for source, size, n_words in collect_rows(
        plan_df.select("source", "size", "taken")
    ):
        assert n_words in (0, size, 2 * size)
        sampled_words[source] += n_words
    assert all(
        abs(sampled_words[source] - targets[source]) <= max(sizes[source]) / 2
        for source in sizes
    )


def test_curriculum_report_meets_targets(spark):
    rows = (
        connect_duckdb(get_data_dir("sf0.01"))
        .execute("select doc_id, text, source from documents")
        .fetchall()
    )
    sources_df = frame(
        spark, [(row[0], row[2]) for row in rows], "doc_id bigint, source string"
    )
    assert_meets_targets(
        curriculum_mix(spark, get_data_dir("sf0.01")).join(sources_df, "doc_id"), rows
    )


def test_mix_of_edge_case_rows_matches_plan_after_repartitioning(spark, configure):
    docs_df = documents(spark, make_edge_case_rows())
    schedules_df = assign_schedules_round_robin(docs_df, [[3], [0, 2], [1, 3, 1]])
    plan_df = plan_curriculum(docs_df, schedules_df, budget=1.5)
    assert_meets_targets(
        plan_df, [(row[0], row[1], row[3]) for row in make_edge_case_rows()]
    )
    planned = collect_rows(plan_df.selectExpr("doc_id", "explode(positions)"))

    configure("spark.sql.shuffle.partitions", 19)
    mixed = collect_rows(mix_sources(docs_df.repartition(5), schedules_df, budget=1.5))
    assert [row[-1] for row in mixed] == sorted(position for _, position in planned)
    assert_same_rows([(row[0], row[-1]) for row in mixed], planned)
    assert {row[:-1] for row in mixed} <= {
        row + CONFLICTING_COLUMNS for row in make_edge_case_rows()
    }


def test_positions_follow_inverse_cdf_of_schedule(spark):
    schedule_cases = {
        "steady": ([1.0], lambda time: time),
        "rising": ([0.0, 2.0], lambda time: time**2),
        "fading": ([2.0, 0.0], lambda time: 1 - (1 - time) ** 2),
        "late": ([0.0, 0.0, 4.0], lambda time: max(2 * time - 1, 0) ** 2),
    }
    rows = [
        (index, "two words", "en", source, 9)
        for index, source in enumerate([*schedule_cases, "unscheduled"] * 50)
    ]
    schedules_df = schedules(
        spark, *((source, knots) for source, (knots, _) in schedule_cases.items())
    )
    plan_df = plan_curriculum(documents(spark, rows), schedules_df, budget=0.8)
    positions = collect_rows(plan_df.selectExpr("source", "explode(positions)"))
    expected = [
        (source, (index + 0.5) / 50) for source in schedule_cases for index in range(50)
    ]
    assert_same_rows(
        [(source, schedule_cases[source][1](time)) for source, time in positions],
        expected,
    )


@pytest.mark.parametrize(
    "weights",
    [[[-1.0]], [[1.0, None]], [[1.0], [2.0]]],
    ids=["negative", "null", "twice"],
)
def test_rejects_invalid_schedule(spark, weights):
    with pytest.raises(PySparkException, match="one schedule"):
        plan_curriculum(
            documents(spark, make_edge_case_rows()[:4]),
            schedules(spark, *(("web", knots) for knots in weights)),
        )
