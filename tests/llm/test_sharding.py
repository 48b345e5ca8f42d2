"""Tests that shards partition documents by metadata range, are balanced by bytes and have contiguous slots."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loanloom.llm.documents import storage_order_columns
from loanloom.llm.queries import shard_assignment
from loanloom.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    make_numbered_rows,
    make_edge_case_rows,
)
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    get_data_dir,
    frame,
    get_physical_plan,
    collect_rows,
)


def group_by_shard(assigned_df):
    shards = defaultdict(list)
    for row in assigned_df.collect():
        shards[row.shard].append(row)
    for rows in shards.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
    return shards


def assert_balanced(shards, num_shards):
    sizes = [[row.size for row in shards[shard]] for shard in range(num_shards)]
    target_bytes = sum(map(sum, sizes)) / num_shards
    max_doc_bytes = max(map(max, sizes))
    assert len(shards) == num_shards and all(
        abs(sum(shard) - target_bytes) <= max_doc_bytes for shard in sizes
    )


def test_splits_at_exact_weighted_median(spark):
    rows = [(index, "x" * (index % 17), index**3) for index in range(300)]
    midpoint = sum(len(row[1]) + 1 for row in rows) // 2
    cumulative_bytes = 0
    expected = []
    for doc_id, text, _ in rows:
        expected.append(
            (doc_id, int(cumulative_bytes + (len(text) + 1) / 2 > midpoint))
        )
        cumulative_bytes += len(text) + 1
    assigned_df = assign_shards(
        frame(spark, rows, "doc_id bigint, text string, x bigint"), ["x"], shards=2
    )
    assert_same_rows(assigned_df.select("doc_id", "shard"), expected)


def test_splits_on_widest_dimension(spark):
    grid = [
        (16 * x + y, "", x, date(2020, 1, 1 + y), "same")
        for x in range(16)
        for y in range(16)
    ]
    docs_df = frame(
        spark, grid, "doc_id bigint, text string, x int, day date, flat string"
    )
    assigned_df = assign_shards(docs_df, ["flat", "x", "day"], target_bytes=64)
    assert_same_rows(
        assigned_df.select("doc_id", "shard"),
        [(row[0], row[2] // 8 * 2 + (row[3].day > 8)) for row in grid],
    )


def test_balances_tied_duplicates_across_odd_shard_count(spark, tmp_path):
    rng = random.Random(0)
    texts = [rng.choice(["copy", "é" * rng.randrange(30)]) for _ in range(2_000)]
    assigned_df = assign_shards(
        documents(spark, make_numbered_rows(texts)), ["source", "n_chars"], shards=7
    )
    assert "Python" not in get_physical_plan(
        assigned_df
    ) and "Arrow" not in get_physical_plan(assigned_df)
    write_shards(assigned_df, str(tmp_path / "shards"))
    assert_balanced(group_by_shard(spark.read.parquet(str(tmp_path / "shards"))), 7)


def test_slots_and_files_follow_sort_order_with_nulls_and_ties(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (index, "x", index % 5, rng.choice([None, 0.5, rng.random()]))
        for index in range(3_000)
    ]
    docs_df = frame(spark, rows, "doc_id bigint, text string, x int, turn double")
    assigned_df = assign_shards(docs_df, ["x"], shards=2, order=["turn"])
    assert (
        max(
            count
            for _, count in collect_rows(
                assigned_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < len(rows) / 4
    )

    write_shards(assigned_df, str(tmp_path / "shards"))
    for shard_dir in (tmp_path / "shards" / f"shard={shard}" for shard in range(2)):
        stored_rows = [
            row
            for path in sorted(shard_dir.glob("part-*"))
            for row in pq.ParquetFile(path).read().to_pylist()
        ]
        assert [row["slot"] for row in stored_rows] == list(range(1_500))
        sort_values = [row["turn"] or -1 for row in stored_rows]
        assert sort_values == sorted(sort_values)


def test_storage_order_matches_write_order(spark, tmp_path):
    source_df = spark.range(0, 500, 1, 12).selectExpr(
        "id", "repeat(sha1(string(id)), id) as text", "'own' as _metadata"
    )
    source_df.write.option("maxRecordsPerFile", 15).parquet(str(tmp_path / "parquet"))
    stored_df = spark.read.parquet(str(tmp_path / "parquet"))
    assert [
        row[-1]
        for row in sorted(
            collect_rows(stored_df.select(*storage_order_columns(stored_df), "id"))
        )
    ] == list(range(500))

    source_df.write.json(str(tmp_path / "json"))
    assert (
        storage_order_columns(source_df)
        == storage_order_columns(spark.read.json(str(tmp_path / "json")))
        == []
    )


def test_assigns_slots_to_all_edge_case_rows(spark):
    extreme_values = F.expr(
        "array(double('nan'), double('inf'), 1.7e308, -1.7e308, null)[int(doc_id % 5)]"
    )
    docs_df = documents(spark, make_edge_case_rows()).withColumns(
        {"weird": extreme_values, "Shard": F.lit("replaced")}
    )
    assigned_df = assign_shards(docs_df, ["lang", "n_chars", "weird", "a.b"], shards=4)
    assert set(group_by_shard(assigned_df)) <= {0, 1, 2, 3}
    expected = [
        (*row, *CONFLICTING_COLUMNS, len((row[1] or "").encode()) + 1)
        for row in make_edge_case_rows()
    ]
    assert_same_rows(assigned_df.drop("weird", "shard", "slot"), expected)


def test_accepts_empty_input_and_rejects_missing_target(spark):
    assert (
        collect_rows(assign_shards(documents(spark, []), ["lang"], target_bytes=10))
        == []
    )
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), ["lang"])


def test_shard_assignment_on_test_tables(spark):
    report_df = shard_assignment(spark, get_data_dir("sf0.01"))
    assert_balanced(group_by_shard(report_df), 16)
    texts = (
        connect_duckdb(get_data_dir("sf0.01"))
        .execute("select doc_id, encode(text) from documents")
        .fetchall()
    )
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts
    ]
    assert_same_rows(report_df.drop("shard", "slot"), expected)
