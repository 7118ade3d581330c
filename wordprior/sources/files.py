"""Read and write small metadata files through the Hadoop FileSystem API."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class MetadataFolder:
    """A folder of small, immutable files."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._folder = self._path(path)
        self._fs = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI of the folder, which resolves identically on every node."""
        return self._fs.makeQualified(self._folder).toString()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._folder)
        )

    def exists(self, name: str) -> bool:
        """Return whether the file exists."""
        return self._fs.exists(self._path(self._folder, name))

    def read(self, name: str) -> str:
        """Read the file as UTF-8 text."""
        stream = self._fs.open(self._path(self._folder, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: str | bytes) -> None:
        """Create a file atomically. Raises ``FileExistsError`` if it already exists."""
        target_path = self._path(self._folder, name)
        temp_path = self._path(self._folder, f".{name}.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(
                f"{target_path.toString()} was written by another job"
            )
