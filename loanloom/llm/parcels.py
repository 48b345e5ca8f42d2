"""Pack small records that share a bucket into one binary row to reduce per-row shuffle overhead."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.batches import Batches, find_runs

PACKED_RECORDS_SCHEMA = "bucket bigint, records binary"

_RECORDS_PER_BATCH = 2**19
_RECORDS_PER_TASK = 2**21


def coalesce_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small arrays into batches large enough to pack efficiently."""
    buffer, size = [], 0
    for array in arrays:
        buffer.append(array)
        if (size := size + len(array)) >= _RECORDS_PER_BATCH:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if size:
        yield np.concatenate(buffer)


def pack_records(buckets: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    """Pack each run of consecutive records with the same bucket into one row."""
    starts, sizes = find_runs(buckets)
    payloads = [
        records[start : start + size].tobytes()
        for start, size in zip(starts.tolist(), sizes.tolist())
    ]
    return pa.record_batch(
        [buckets[starts], pa.array(payloads, pa.binary())], ["bucket", "records"]
    )


def shuffle_packed_records(
    df: DataFrame, n_records: int, partition_expr: str = "bucket"
) -> DataFrame:
    """Repartition by the SQL ``partition_expr`` and sort each partition by bucket.

    ``n_records`` is an estimate used to choose the number of partitions.
    """
    n_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, n_records // _RECORDS_PER_TASK
    )
    return df.repartition(n_partitions, F.expr(partition_expr)).sortWithinPartitions(
        "bucket"
    )


def opened(
    batches: Batches, record_dtype: np.dtype
) -> Iterator[tuple[int, np.ndarray]]:
    """Unpack batches sorted by bucket, yielding each bucket with all its records."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["bucket"].to_pylist(), batch["records"])
    )
    for bucket, bucket_rows in groupby(rows, itemgetter(0)):
        yield bucket, np.frombuffer(
            b"".join(records.as_py() for _, records in bucket_rows), record_dtype
        )
