"""Read JSON exports as documents: one row per document, with a ``document_id`` and the full ``json_text``.

IDs sort in load order. A file's ID is its path relative to the input directory, which keeps it short in shuffles.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.sources.filesystem import Folder

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
# Matches the files and directories that Spark's readers ignore.
_HIDDEN_PATH_PATTERN = re.compile(r"(^|/)(\.|_[^=/]*(/|$))|\._COPYING_$")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read one document per file, including empty files. ``path`` may be a directory or a single file."""
    folder = Folder(spark, path)
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return _files_to_documents(files_df, folder).unionByName(
        _list_empty_files(spark, folder).withColumn("json_text", F.lit(""))
    )


def read_document_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one document per non-blank line. Unlike multi-line JSON, these files are read in parallel splits."""
    file_id_sql = _build_document_id_sql("_metadata.file_path", Folder(spark, path))
    document_id_sql = f"format_string('%s#%019d.%019d', {file_id_sql}, _metadata.file_block_start, line)"
    lines_df = spark.read.text(path, recursiveFileLookup=True)
    lines_df = lines_df.select(
        "value", "_metadata", F.monotonically_increasing_id().alias("line")
    )
    return lines_df.filter("trim(value) != ''").selectExpr(
        f"{document_id_sql} as document_id", "value as json_text"
    )


def stream_documents(spark: SparkSession, path: str, **options: object) -> DataFrame:
    """Stream one document per non-empty file. ``options`` are passed to Spark's file source."""
    files_df = spark.readStream.load(
        path, "binaryFile", _FILE_SCHEMA, recursiveFileLookup=True, **options
    )
    return _files_to_documents(files_df, Folder(spark, path))


def get_document_ids(files_df: DataFrame, path: str) -> DataFrame:
    """Return the ``document_id`` of each ``uri`` under the directory ``path``."""
    return files_df.selectExpr(
        f"{_build_document_id_sql('uri', Folder(files_df.sparkSession, path))} as document_id"
    )


def _files_to_documents(files_df: DataFrame, folder: Folder) -> DataFrame:
    document_id_sql = _build_document_id_sql("_metadata.file_path", folder)
    return files_df.selectExpr(
        f"{document_id_sql} as document_id", "string(content) as json_text"
    )


def _list_empty_files(spark: SparkSession, folder: Folder) -> DataFrame:
    """Find empty files by listing the directory on an executor, since Spark's readers return no rows for them."""
    uri = folder.arrow_uri

    def list_files(_: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        root_info = fs.get_file_info(root)
        entries = (
            [root_info]
            if root_info.is_file
            else fs.get_file_info(FileSelector(root, recursive=True))
        )
        names = (
            file.path[len(root) + 1 :] or file.base_name
            for file in entries
            if file.is_file and not file.size
        )
        visible_names = pa.array(
            (name for name in names if not _HIDDEN_PATH_PATTERN.search(name)),
            pa.string(),
        )
        yield pa.record_batch({"document_id": visible_names})

    return spark.range(1, numPartitions=1).mapInArrow(list_files, "document_id string")


def _build_document_id_sql(uri_col: str, folder: Folder) -> str:
    """Build SQL that converts the percent-encoded URI in ``uri_col`` to a path relative to ``folder``."""
    if not folder.exists():
        raise FileNotFoundError(f"There is no file or folder {folder.path}.")
    depth = len(re.split("/+", folder.uri))
    return f"url_decode(replace(regexp_replace({uri_col}, '^([^/]+/+){{0,{depth}}}', ''), '+', '%2B'))"
