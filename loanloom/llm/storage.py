"""Direct binary file I/O from Spark tasks, in a directory shared by all executors."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from loanloom.sources.filesystem import Folder

_SUCCESS_MARKER = "_SUCCESS"


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create an output directory and return its full URI. Raise if the path exists rather than overwriting it."""
    folder = Folder(spark, path)
    folder.create()
    return folder.uri


@contextmanager
def task_file(folder_uri: str, suffix: str) -> Iterator[pa.NativeFile]:
    """Open an output stream for this task's ``part-<partition><suffix>`` file.

    Data is written to a hidden temporary file that is renamed on success, and a task retry overwrites the earlier
    output. A lost executor therefore never leaves a partial or duplicate file visible to readers.
    """
    fs, folder_path = _resolve_filesystem(folder_uri)
    temp_path = f"{folder_path}/.{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    fs.move(
        temp_path, f"{folder_path}/part-{TaskContext.get().partitionId():08d}{suffix}"
    )


def run_writers(writer_df: DataFrame, folder_uri: str) -> None:
    """Execute ``writer_df`` for its file-writing side effects, then create the ``_SUCCESS`` marker."""
    writer_df.write.format("noop").mode("append").save()
    Folder(writer_df.sparkSession, folder_uri).touch(_SUCCESS_MARKER)


def require_complete(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if the directory has no ``_SUCCESS`` marker."""
    if not Folder(spark, path).exists(_SUCCESS_MARKER):
        raise FileNotFoundError(
            f"{path} has no {_SUCCESS_MARKER} marker, so some of its files may be missing."
        )


def list_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Return the ``uri`` of each non-empty matching file, packed into partitions by size. Contents are not read."""
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path)
    )
    return files_df.selectExpr("path as uri")


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path. Arrow needs percent-encoding, and ``s3`` for ``s3a``."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}:{quote(rest, safe='/:@')}"
    )
