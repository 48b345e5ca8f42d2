"""Run streaming queries that write their micro-batches to stored tables."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanloom.sources.filesystem import Folder
from loanloom.sources.stored_table import StoredTable
from loanloom.workspace import default_settings

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

_CHECKPOINT = "_checkpoint"
_LABEL_PREFIX = "batch-"


def start(
    stream_df: DataFrame,
    output: str,
    write_batch: Callable[[DataFrame, str], None],
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each micro-batch and its commit label.

    With a trigger ``interval`` such as ``"1 minute"`` the query keeps running; otherwise it stops once caught up.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{output}/{_CHECKPOINT}")
        .trigger(**trigger)
        .foreachBatch(
            lambda batch_df, batch_id: write_batch(
                batch_df, f"{_LABEL_PREFIX}{batch_id}"
            )
        )
    )
    with _use_stream_defaults(stream_df.sparkSession):
        return writer.start()


def start_upserts(
    aggregates_df: DataFrame,
    output: str,
    keys: Sequence[str],
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregation into the stored table at ``output``, writing only the rows that change."""

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        table = StoredTable(batch_df.sparkSession, output, keys)
        if table.has(label):
            advance_state(batch_df)
        else:
            table.commit(batch_df, label)

    return start(aggregates_df, output, upsert_batch, "update", interval)


def run_stream(spark: SparkSession, start_stream: Callable[[], StreamingQuery]) -> None:
    """Start a query and await termination, keeping the file listing defaults in effect throughout."""
    with _use_stream_defaults(spark):
        start_stream().awaitTermination()


def get_batch_files(spark: SparkSession, output: str, label: str) -> DataFrame:
    """Return the ``uri`` of each file in a micro-batch, using the file source log instead of a directory listing."""
    checkpoint = Folder(spark, f"{output}/{_CHECKPOINT}")
    batch_id = int(label.removeprefix(_LABEL_PREFIX))

    def get_end_offset(batch_id: int) -> int:
        return (
            json.loads(checkpoint.read_text(f"offsets/{batch_id}").splitlines()[-1])[
                "logOffset"
            ]
            + 1
        )

    offsets = range(
        get_end_offset(batch_id - 1) if batch_id else 0, get_end_offset(batch_id)
    )
    log_names = (
        f"sources/0/{offset}{suffix}"
        for offset in offsets
        for suffix in ("", ".compact")
    )
    log_paths = [
        f"{checkpoint.path}/{name}" for name in log_names if checkpoint.exists(name)
    ]
    log_df = spark.read.json(log_paths, "path string, batchId bigint")
    return log_df.filter(f"batchId >= {offsets.start}").selectExpr("path as uri")


def advance_state(batch_df: DataFrame) -> None:
    """Write a replayed batch to the no-op sink, since Spark commits a batch's state only when the batch is consumed."""
    batch_df.write.format("noop").mode("append").save()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within a micro-batch. Lineage is preserved, so Spark can recover from executor loss."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _use_stream_defaults(spark: SparkSession) -> AbstractContextManager[None]:
    """Apply streaming config defaults. They can be temporary because a query keeps the state store it started with."""
    defaults = {
        # State grows with the number of keys, so store it on disk rather than on the executor heap.
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
        # Spark would otherwise launch one task per file just to list the files in a batch.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism,
        # The default open cost of 4 MB per file would launch a task for every 32 small documents.
        "spark.sql.files.openCostInBytes": "64k",
        # Each task reads many files from many nodes, so fetching block locations has no benefit.
        "spark.sql.sources.ignoreDataLocality": True,
    }
    return default_settings(spark, defaults)
