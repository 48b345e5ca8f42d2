"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid
from contextlib import closing
from urllib.parse import quote

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop file system. Entry names are relative to this directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._files = self._hadoop.Path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, including scheme and host, so it resolves consistently across libraries and nodes."""
        return self._files.makeQualified(self._locate("")).toString()

    @property
    def arrow_uri(self) -> str:
        """The ``uri`` in the form PyArrow expects: percent-encoded, with ``s3`` in place of ``s3a``."""
        scheme, _, location = self.uri.partition(":")
        return f"{scheme.replace('s3a', 's3')}:{quote(location, safe='/:@')}"

    def create(self) -> None:
        """Create the directory, failing if it exists."""
        if self.exists():
            raise FileExistsError(f"{self.path} already exists.")
        self._files.mkdirs(self._locate(""))

    def exists(self, name: str = "") -> bool:
        """Return whether the entry exists, or whether the directory itself does if ``name`` is omitted."""
        return self._files.exists(self._locate(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names in the directory or a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        paths = self._hadoop.FileUtil.stat2Paths(
            self._files.listStatus(self._locate(name))
        )
        return sorted(
            path.rpartition("/")[2] for path in _to_string_list(self._spark, paths)
        )

    def touch(self, name: str) -> None:
        """Create an empty file, failing if it exists."""
        self._files.create(self._locate(name), False).close()

    def publish(self, name: str, text: str) -> None:
        """Atomically create a small text file, failing if it exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        with closing(self._files.create(self._locate(temp_name), False)) as file:
            file.write(text.encode())
        self.rename(temp_name, name)

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        with closing(self._files.open(self._locate(name))) as file:
            return bytes(file.readAllBytes()).decode()

    def size(self, name: str) -> int:
        """Return the size of a file or subdirectory in bytes."""
        return self._files.getContentSummary(self._locate(name)).getLength()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the destination exists."""
        if self.exists(new_name) or not self._files.rename(
            self._locate(name), self._locate(new_name)
        ):
            raise OSError(f"Cannot rename {name} to {new_name} in {self.path}.")

    def make_temporary(self, name: str) -> str:
        """Create a new subdirectory that is deleted on application exit, and return its path."""
        if self.exists(name):
            raise FileExistsError(f"{self.path}/{name} already exists.")
        hadoop_path = self._locate(name)
        self._files.mkdirs(hadoop_path)
        self._files.deleteOnExit(hadoop_path)
        return f"{self.path}/{name}"

    def _locate(self, name: str):
        return self._hadoop.Path(f"{self.path}/{name}")


def _to_string_list(spark: SparkSession, java_array) -> list[str]:
    """Fetch a Java array as strings in a single transfer, avoiding a Py4J round trip per element."""
    joined = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        java_array
    ).mkString("\0")
    return joined.split("\0") if joined else []
