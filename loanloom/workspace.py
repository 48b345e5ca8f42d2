"""Utilities for materializing a job's intermediate results and running independent steps concurrently.

Intermediate results are written under ``spark.checkpoint.dir``, so they survive executor loss. Each scratch
directory has a unique name and is deleted when the application that created it ends.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from loanloom.sources.filesystem import Folder

MAX_CONCURRENT_STEPS = 6

_Result = TypeVar("_Result")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="loanloom-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty scratch directory that is deleted when the application ends."""
    return Folder(spark, get_shared_folder(spark)).make_temporary(
        f"loanloom-{purpose}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, apart: Sequence[str] | None = None) -> DataFrame:
    """Write ``rows`` to scratch storage and return a DataFrame that reads the result.

    Parquet is used rather than ``checkpoint()`` because later passes mostly need a few columns or only the row count.
    The output is partitioned by the flag columns in ``apart`` for partition pruning. They come last in the schema.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'step')}/rows"
    rows.write.parquet(path, partitionBy=apart)
    return spark.read.schema(rows.schema).parquet(path)


def shuffle_width(spark: SparkSession) -> int:
    """Return the shuffle partition count or the default parallelism, whichever is larger."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply defaults for session config keys that the caller has not set."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, steps: Sequence[Callable[[], _Result]]
) -> list[_Result]:
    """Run independent steps in a thread pool, so the cluster executes one while another is being planned."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
