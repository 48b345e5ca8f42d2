"""Tests for stored tables and the shared scratch directory."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from loanloom.sources.filesystem import Folder
from loanloom.sources.stored_table import StoredTable, read_stored_table
from loanloom.workspace import materialize, get_shared_folder
from tests.support import assert_same_rows, frame, collect_rows


def pairs(spark, *rows):
    return frame(spark, rows, "value int, key string")


def test_upserts_deletes_and_compaction(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["key"], max_folders=3)
    table.commit(pairs(spark, (1, "a"), (1, "b"), (1, "c")))
    first_snapshot_df = table.read()
    table.commit(
        pairs(spark, (2, "a"), (-1, "b"), (None, "d")), removed=F.col("value") < 0
    )
    table.commit(pairs(spark, (3, "a")))
    assert_same_rows(
        read_stored_table(spark, str(tmp_path)), [(3, "a"), (1, "c"), (None, "d")]
    )
    assert table.superseded() == []

    table.commit(pairs(spark, (4, "b")))
    assert len(table.superseded()) == 4
    assert_same_rows(table.read(), [(3, "a"), (4, "b"), (1, "c"), (None, "d")])
    assert_same_rows(first_snapshot_df, [(1, "a"), (1, "b"), (1, "c")])


def test_small_upserts_avoid_commit_listing_and_full_table_rewrite(
    spark, tmp_path, monkeypatch
):
    table = StoredTable(
        spark, str(tmp_path), ["key"], fresh_as="is_fresh", max_folders=2
    )
    table.commit(
        spark.range(20_000).selectExpr("int(id) as value", "string(id) as key")
    )
    original_files = set(table.read().inputFiles())
    monkeypatch.delattr(Folder, "names")
    for key in range(5):
        table.commit(pairs(spark, (-key, str(key))), removed=F.col("value") == 0)
    assert original_files < set(table.read().inputFiles())
    updated_df = table.read().filter("value < 5")
    assert_same_rows(updated_df, [(-key, str(key), key == 4) for key in range(1, 5)])


def test_append_only_table_respects_max_folders(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), max_folders=2)
    for value in range(5):
        table.commit(pairs(spark, (value, "a")))
    assert len({path.split("/")[-2] for path in table.read().inputFiles()}) <= 2
    assert_same_rows(table.read(), [(value, "a") for value in range(5)])


def test_read_prunes_buckets(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["key"], bucket_by="key", buckets=8)
    table.commit(pairs(spark))
    assert table.read().isEmpty()
    table.commit(pairs(spark, *((1, str(key)) for key in range(100))))
    table.commit(pairs(spark, (2, "7")))
    pruned_df = table.read(near=pairs(spark, (0, "7")))
    assert len({path.split("/")[-2] for path in pruned_df.inputFiles()}) == 1
    assert (
        (2, "7") in collect_rows(pruned_df)
        and pruned_df.count() < 30
        and table.read().count() == 100
    )


def test_commit_is_idempotent_per_label(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for label in ("batch-0", "batch-1", "batch-1", "batch-0"):
        table.commit(pairs(spark, (1, "a")), label)
    assert table.read().count() == 2


def test_failed_commit_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    table = StoredTable(spark, str(tmp_path), ["key"])
    table.commit(pairs(spark, (1, "a")))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "publish", lambda *_: 1 / 0)
        table.commit(pairs(spark, (2, "a"), (2, "b")), "next")
    assert_same_rows(table.read(), [(1, "a")])

    table.commit(pairs(spark, (2, "a"), (2, "b")), "next")
    assert_same_rows(table.read(), [(2, "a"), (2, "b")])


def test_read_before_first_commit_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_stored_table(spark, str(tmp_path))


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=mock_context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///scratch"}, sparkContext=mock_context
    )
    assert get_shared_folder(configured_session) == "hdfs:///scratch"
