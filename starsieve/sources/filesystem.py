"""Small-file and directory operations on the cluster's configured file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop file system, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the absolute, percent-encoded form of the path."""
        return self._system.makeQualified(self._path).toUri().toString()

    def qualified(self) -> str:
        """Return the fully qualified path in Hadoop's format."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def claim(self) -> bool:
        """Create an empty file if the path does not exist, and return whether it was created."""
        return self._system.createNewFile(self._path)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a randomly named subdirectory, and delete only that subdirectory on exit."""
        temp_dir = self._path.suffix(f"/work-{uuid.uuid4().hex}")
        if self._system.exists(temp_dir) or not self._system.mkdirs(temp_dir):
            raise OSError(f"Could not create {temp_dir.toString()}")
        try:
            yield temp_dir.toString()
        finally:
            self._system.delete(temp_dir, True)

    def read(self) -> bytes:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = self._path.suffix(f".partial-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path):
            raise OSError(f"Could not create {self._path.toString()}")
