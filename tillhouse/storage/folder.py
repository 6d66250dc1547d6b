"""Read and write small metadata files on any file system Spark supports (HDFS, object storage, local)."""

from __future__ import annotations

from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop FileSystem wrapper that resolves paths relative to a root folder."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._path_class = sc._jvm.org.apache.hadoop.fs.Path
        self._files = self._path_class(path).getFileSystem(
            sc._jsc.hadoopConfiguration()
        )
        self.root = self._files.makeQualified(self._path_class(path)).toString()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._entry(name))

    def list(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._entry(name))
        )

    def make(self, name: str) -> None:
        self._files.mkdirs(self._entry(name))

    def modified_at(self, name: str) -> datetime:
        """Return the modification time of a file, or of a folder's latest file. Object stores have no folder timestamps."""
        status = self._files.getFileStatus(self._entry(name))
        if status.isDirectory() and (children := self.list(name)):
            # Spark writes the _SUCCESS marker last.
            candidates = ["_SUCCESS"] if "_SUCCESS" in children else children
            return max(self.modified_at(f"{name}/{entry}") for entry in candidates)
        return datetime.fromtimestamp(status.getModificationTime() / 1000, UTC)

    def read_bytes(self, name: str, offset: int = 0) -> bytes:
        stream = self._files.open(self._entry(name))
        try:
            stream.seek(offset)
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        return self.read_bytes(name).decode()

    def create_text(self, name: str, text: str) -> None:
        """Write a new file to a temporary path and rename it, so readers never see a partial write."""
        temp_path = self._entry(f"{name}.{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._entry(name)):
            raise FileExistsError(self.path(name))

    def _delete(self, name: str) -> bool:
        """Delete a path recursively. Callers must only delete paths they created."""
        return self._files.delete(self._entry(name), True)

    def _entry(self, name: str):
        return self._path_class(self.path(name))
