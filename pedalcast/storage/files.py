"""Read and write small metadata files on any file system that Spark can access."""

import uuid

from pyspark.sql import SparkSession


class HadoopPath:
    """Wrapper for accessing a path and its children with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._path(path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _resolve(self, name: str):
        return self._path(self._root, name) if name else self._root

    def absolute(self) -> str:
        """Return the fully qualified path."""
        return self._system.makeQualified(self._root).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the path, or its child ``name``, exists."""
        return self._system.exists(self._resolve(name))

    def is_file(self) -> bool:
        """Return whether the path is a regular file."""
        return self._system.isFile(self._root)

    def names(self) -> list[str]:
        """Return the names of direct children, or an empty list if the path does not exist."""
        statuses = self._system.listStatus(self._root) if self.exists() else []
        return [status.getPath().getName() for status in statuses]

    def read_text(self, name: str) -> str:
        """Read an entire file as UTF-8 text."""
        stream = self._system.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return ``False`` if it already exists."""
        temp_path = self._resolve(f"_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.exists(name) and self._system.rename(
            temp_path, self._resolve(name)
        )
