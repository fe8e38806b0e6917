"""Directory listing and small text file I/O on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory on a Hadoop file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, root: str):
        self._new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        path = self._new_path(root)
        self._system = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._system.makeQualified(path).toString()

    def locate(self, relative_path: str) -> str:
        """Return the fully qualified path, for use with Spark readers and writers."""
        return f"{self._root}/{relative_path}"

    def children(self, relative_path: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        path = self._path(relative_path)
        if not self._system.exists(path):
            return []
        return sorted(
            child.getPath().getName() for child in self._system.listStatus(path)
        )

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last file name matching a glob pattern, or None."""
        matches = self._system.globStatus(self._path(pattern))
        return matches[-1].getPath().getName() if matches else None

    def size(self, relative_path: str) -> int:
        """Return the size of a file or directory in bytes, or 0 if it does not exist."""
        path = self._path(relative_path)
        return (
            self._system.getContentSummary(path).getLength()
            if self._system.exists(path)
            else 0
        )

    def read_text(self, relative_path: str) -> str:
        stream = self._system.open(self._path(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, relative_path: str, text: str) -> None:
        """Create a text file atomically. Raise `FileExistsError` if it already exists.

        Only HDFS guarantees that the rename will not overwrite. On local disks and object stores,
        two concurrent callers can both succeed, and the last write wins.
        """
        target_path = self._path(relative_path)
        temp_path = self._path(f"{relative_path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(self.locate(relative_path))

    def _path(self, relative_path: str):
        return self._new_path(self.locate(relative_path))
