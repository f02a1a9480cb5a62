"""Access to small metadata files on any file system that Spark supports."""

import os
import uuid

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on the local disk, HDFS or an object store, accessed through Hadoop."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def file_size(self) -> int | None:
        """Return the size in bytes, or None if this path is not a file."""
        is_file = self._files.isFile(self._path)
        return self._files.getFileStatus(self._path).getLen() if is_file else None

    def fingerprint(self) -> str:
        """Return a fingerprint of the file's size and modification time, for change detection."""
        status = self._files.getFileStatus(self._path)
        return f"{status.getLen()}@{status.getModificationTime()}"

    def total_size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return (
            self._files.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def last_child(self, pattern: str) -> str | None:
        """Return the lexicographically last name in this directory matching a glob, or None."""
        matches = self._files.globStatus(self._path.suffix(f"/{pattern}"))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def remove(self) -> None:
        """Recursively delete a directory created by this run."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Like ``remove``, but deferred until the application exits."""
        self._files.deleteOnExit(self._path)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, content: str) -> None:
        """Create this file atomically. Raises ``FileExistsError`` if it already exists.

        On a local disk or HDFS, only one concurrent writer succeeds. Object stores have no atomic
        rename-if-absent, so callers must serialise writes there.
        """
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        if self._files.getUri().getScheme() == "file":
            # A local rename overwrites an existing target, whereas a hard link fails.
            try:
                os.link(temp_path.toUri().getPath(), self._path.toUri().getPath())
            finally:
                self._files.delete(temp_path, False)
        elif self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())
