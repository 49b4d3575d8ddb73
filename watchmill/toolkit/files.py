"""Small-file operations on any file system that Spark can read (HDFS, S3, local and so on)."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Writer options for large Parquet tables. The default codec compresses ids and JSON poorly.
PARQUET_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
# Writer options for JSON Lines. Gzip files are not splittable, so cap the records per file.
JSON_COMPRESSION_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "100000"}


class Folder:
    """A folder accessed through the Hadoop FileSystem API, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._entry("").getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return sorted(path.rpartition("/")[2] for path in self.paths(pattern))

    def paths(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this folder."""
        matches = self._files.globStatus(self._entry(pattern))
        depth = pattern.count("/") + 1
        split_paths = (match.getPath().toString().split("/") for match in matches or ())
        return sorted("/".join(parts[-depth:]) for parts in split_paths)

    def create(self, name: str) -> None:
        self._files.mkdirs(self._entry(name))

    def create_temporary(self, prefix: str) -> str:
        """Create a unique subfolder that is deleted on application exit, and return its path."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.create(name)
        self._files.deleteOnExit(self._entry(name))
        return f"{self.path}/{name}"

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Yield the path of a new subfolder that is deleted when the ``with`` block exits."""
        path = self.create_temporary(prefix)
        try:
            yield path
        finally:
            self._files.delete(self._hadoop_path(path), True)
            self._files.cancelDeleteOnExit(self._hadoop_path(path))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._entry(f"_draft-{uuid.uuid4().hex}")
        target_path = self._entry(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def move(self, name: str, new_name: str, modified_millis: int) -> None:
        """Move a file within the folder and set its modification time."""
        target_path = self._entry(new_name)
        if not self._files.rename(self._entry(name), target_path):
            raise OSError(f"could not move {name} to {new_name} in {self.path}")
        self._files.setTimes(target_path, modified_millis, -1)

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
