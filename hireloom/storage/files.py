"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

from __future__ import annotations

from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Location:
    """A file or directory on the Hadoop file system resolved from its path."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = self._java("org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self._path.toString()}/{name}")

    def qualified(self) -> str:
        """Return the absolute path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name in this directory that matches a glob pattern."""
        statuses = self._system.globStatus(self._path.suffix(f"/{pattern}"))
        return statuses[-1].getPath().getName() if statuses else None

    def matches(self, pattern: str) -> list[str]:
        """List the paths under this directory that match a glob pattern."""
        statuses = self._system.globStatus(self._path.suffix(f"/{pattern}"))
        return [status.getPath().toString() for status in statuses or ()]

    def partition_folders(self, depth: int) -> list[str]:
        """List the partition directories ``depth`` levels below this directory."""
        return self.matches("/".join(["*=*"] * depth)) if depth else [self.qualified()]

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically, so that readers never see a partial write."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(self.qualified())

    def _java(self, name: str):
        return getattr(self._spark._jvm, name)


class TemporaryFolder(Location):
    """A temporary directory under ``parent``, deleted on application exit at the latest."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid4().hex}")
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def discard(self) -> None:
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)


def parse_partition_values(path: str, depth: int) -> tuple[str, ...]:
    """Parse partition values from the last ``depth`` path segments. Nulls become ``''``."""
    segments = path.split("/")[-depth:] if depth else []
    values = (segment.partition("=")[2] for segment in segments)
    return tuple("" if value == NULL_PARTITION else unquote(value) for value in values)
