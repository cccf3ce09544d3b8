"""Small-file I/O via the Hadoop FileSystem API, for any storage Spark can read (HDFS, S3, local)."""

from __future__ import annotations

from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, folder: str, prefix: str = "") -> list[str]:
        """Return the sorted names in ``folder`` starting with ``prefix``, or ``[]`` if it is missing."""
        if not self.exists(folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )
        return sorted(name for name in names if name.startswith(prefix))

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def rename(self, source: str, target: str, done_ok: bool = False) -> None:
        """Rename a file or directory, failing if ``target`` already exists.

        With ``done_ok``, errors are ignored if ``source`` no longer exists, as happens when a
        concurrent writer has already performed the same rename.
        """
        try:
            if self.exists(target):
                raise FileExistsError(target)
            if not self._fs.rename(self._path(source), self._path(target)):
                raise OSError(f"could not rename {source} to {target}")
        except (OSError, Py4JJavaError):
            if not done_ok or self.exists(source):
                raise

    def remove(self, folder: str) -> int:
        """Delete a directory recursively and return its size in bytes."""
        size_bytes = self._fs.getContentSummary(self._path(folder)).getLength()
        self._fs.delete(self._path(folder), True)
        return size_bytes

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)
