"""A Parquet table with atomic, incremental updates.

Each update is written to its own directory and becomes visible only once a commit references it::

    <path>/0000000000.3f9c/      initial rows
    <path>/0000000001.81aa/      inserted, updated and deleted rows
    <path>/_commits/1            the directories that make up the table after update 1
    <path>/_labels/batch-0       one empty marker file per label of an earlier commit

An update therefore writes only its own rows, moves no data, and leaves the previous snapshot readable if it fails.
A single writer is assumed. Files are never deleted: ``superseded`` lists what a retention job may remove.
"""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanloom.functions.sql import quote
from loanloom.operators.dedup import keep_last
from loanloom.sources.filesystem import Folder
from loanloom.workspace import shuffle_width


class _Commit(NamedTuple):
    """Metadata needed to read a snapshot. ``folders`` maps data directories, oldest first, to their sizes in bytes."""

    number: int
    label: str | None
    folders: dict[str, int]
    schema: dict
    keys: list[str]
    bucket_by: str | None
    buckets: int
    fresh_as: str | None

    @property
    def bucket(self) -> Column:
        stored_type = StructType.fromJson(self.schema)[self.bucket_by].dataType
        return F.pmod(
            F.xxhash64(F.col(quote(self.bucket_by)).cast(stored_type)), self.buckets
        ).alias("_bucket")


class StoredTable:
    """A table with one current row per non-null primary key (``keys``), or an append-only table if no keys are given.

    If ``bucket_by`` is set, rows are hashed on that column into ``buckets`` subdirectories to allow bucket pruning; the
    default is one per shuffle partition. Its value must never change for a key. ``fresh_as`` names an extra column that
    flags rows written by the latest commit. These settings are fixed by the first commit.

    When the number of directories exceeds ``max_folders``, the newest are compacted to bound the read cost.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        bucket_by: str | None = None,
        buckets: int | None = None,
        fresh_as: str | None = None,
        max_folders: int = 16,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._settings = (
            list(keys),
            bucket_by,
            buckets or shuffle_width(spark),
            fresh_as,
        )
        self._max_folders = max_folders

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._is_committed(0)

    def has(self, label: str) -> bool:
        """Return whether an update with this label has been committed."""
        return self.exists() and (
            self._latest().label == label or self._folder.exists(f"_labels/{label}")
        )

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read a snapshot as of the latest commit. Later commits do not affect the returned DataFrame.

        If ``near`` is given, read only the buckets that match the values in its ``bucket_by`` column.
        """
        latest, buckets = self._latest(), None
        if near is not None and latest.bucket_by:
            buckets = {
                f"_bucket={bucket_id}"
                for (bucket_id,) in near.select(latest.bucket).distinct().collect()
            }
        df = self._merged(latest, list(latest.folders), buckets).filter("not _removed")
        if latest.fresh_as:
            df = df.withColumn(latest.fresh_as, F.col("_version") == latest.number)
        return df.drop("_version", "_removed")

    def commit(
        self, df: DataFrame, label: str | None = None, removed: Column | None = None
    ) -> None:
        """Upsert ``df``, which must have unique keys. Keys of rows where ``removed`` is true are deleted.

        An update whose ``label`` is already committed is skipped, which makes replays idempotent.
        """
        if label is not None and not re.fullmatch(r"[\w-]+", label):
            raise ValueError(
                f"A label may hold only letters, digits, hyphens and underscores, not {label!r}."
            )
        if label is not None and self.has(label):
            return
        latest = (
            self._latest()
            if self.exists()
            else _Commit(-1, None, {}, {}, *self._settings)
        )
        is_removed = F.lit(False) if removed is None else removed.eqNullSafe(True)
        versioned_df = df.select(
            "*",
            F.lit(latest.number + 1).alias("_version"),
            is_removed.alias("_removed"),
        )

        pending = latest._replace(
            number=latest.number + 1,
            label=label,
            schema=latest.schema or versioned_df.schema.jsonValue(),
        )
        pending = pending._replace(
            folders=pending.folders | self._write(pending, versioned_df)
        )
        if len(pending.folders) > self._max_folders:
            pending = self._compacted(pending)
        if latest.label is not None and not self._folder.exists(
            f"_labels/{latest.label}"
        ):
            self._folder.touch(f"_labels/{latest.label}")
        self._folder.publish(
            f"_commits/{pending.number}", json.dumps(pending._asdict())
        )

    def superseded(self) -> list[str]:
        """Return the paths of directories replaced by compaction or orphaned by an interrupted update."""
        latest = self._latest()
        data_folders = (
            name
            for name in self._folder.names()
            if name[:10].isdigit() and int(name[:10]) <= latest.number
        )
        return [
            f"{self._folder.path}/{name}"
            for name in data_folders
            if name not in latest.folders
        ]

    def _compacted(self, commit: _Commit) -> _Commit:
        """Compact the newest directories. An older one is included only once they total at least half its size."""
        retained = dict(commit.folders)
        to_compact = [retained.popitem()]
        while retained and (
            len(to_compact) < 2
            or [*retained.values()][-1] <= 2 * sum(size for _, size in to_compact)
        ):
            to_compact.insert(0, retained.popitem())
        df = self._merged(commit, [name for name, _ in to_compact])
        return commit._replace(
            folders=retained
            | self._write(commit, df if retained else df.filter("not _removed"))
        )

    def _merged(
        self,
        commit: _Commit,
        folders: Sequence[str],
        buckets: Collection[str] | None = None,
    ) -> DataFrame:
        """Return the latest row per key across consecutive directories, including tombstones."""

        def scan(names: Sequence[str]) -> DataFrame:
            if commit.bucket_by:
                partitions = (
                    (name, subdir)
                    for name in names
                    for subdir in self._folder.names(name)
                    if "=" in subdir
                )
                names = [
                    f"{name}/{subdir}"
                    for name, subdir in partitions
                    if buckets is None or subdir in buckets
                ]
            reader = self._spark.read.schema(StructType.fromJson(commit.schema))
            return reader.parquet(*(f"{self._folder.path}/{name}" for name in names))

        if not commit.keys or len(folders) == 1:
            return scan(folders)
        changes_df = scan(folders[1:])
        latest_df = (
            keep_last(changes_df, commit.keys, ["_version"])
            if len(folders) > 2
            else changes_df
        )
        return latest_df.unionByName(
            scan(folders[:1]).join(changes_df, commit.keys, "left_anti")
        )

    def _write(self, commit: _Commit, df: DataFrame) -> dict[str, int]:
        name = f"{commit.number:010d}.{uuid.uuid4().hex[:12]}"
        writer = df.write
        if commit.bucket_by:
            # Unlike a repartition, a rebalance splits a skewed bucket across multiple tasks.
            writer = (
                df.select("*", commit.bucket)
                .hint("rebalance", "_bucket")
                .write.partitionBy("_bucket")
            )
        writer.parquet(f"{self._folder.path}/{name}")
        return {name: self._folder.size(name)}

    def _latest(self) -> _Commit:
        """Load the latest commit. Commit numbers are contiguous, so exponential search avoids a directory listing."""
        if not self.exists():
            raise FileNotFoundError(
                f"Nothing has been committed to {self._folder.path}."
            )
        upper_bound = 1
        while self._is_committed(upper_bound):
            upper_bound *= 2
        count = bisect_left(
            range(upper_bound),
            True,
            lo=upper_bound // 2 + 1,
            key=lambda version: not self._is_committed(version),
        )
        return _Commit(**json.loads(self._folder.read_text(f"_commits/{count - 1}")))

    def _is_committed(self, version: int) -> bool:
        return self._folder.exists(f"_commits/{version}")


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot of the stored table at ``path``."""
    return StoredTable(spark, path).read()
