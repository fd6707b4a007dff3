"""File operations that the DataFrame API lacks, on any file system Spark is configured for."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._make_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root = self._make_path(str(location))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location: str = self._fs.makeQualified(root).toString()

    def path(self, name: str) -> str:
        """Return the fully qualified path of an entry."""
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._fs.exists(self._entry(name))

    def names(self, pattern: str, levels: int = 1) -> list[str]:
        """Return the last ``levels`` path components of each entry that matches a glob, sorted."""
        statuses = self._fs.globStatus(self._entry(pattern)) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-levels:])
            for status in statuses
        )

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Write a small text file that must not exist yet."""
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Write a small file that must not exist yet."""
        stream = self._fs.create(self._entry(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish(self, staging_name: str, name: str) -> bool:
        """Rename a staged entry to its final name. Return False if the target already exists."""
        return not self.exists(name) and self._fs.rename(
            self._entry(staging_name), self._entry(name)
        )

    def create_temporary(self, name: str) -> None:
        """Create a subdirectory that is deleted on application exit or by :meth:`remove_temporary`."""
        if self.exists(name):
            raise FileExistsError(self.path(name))
        self._fs.mkdirs(self._entry(name))
        self._fs.deleteOnExit(self._entry(name))

    def remove_temporary(self, name: str) -> None:
        """Delete a subdirectory only if this application created it with :meth:`create_temporary`."""
        if self._fs.cancelDeleteOnExit(self._entry(name)):
            self._fs.delete(self._entry(name), True)

    def _entry(self, name: str):
        return self._make_path(self.path(name))
