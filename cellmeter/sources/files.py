"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

import json
from typing import Any
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Files:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the directory is missing."""
        if not self.exists(directory):
            return []
        entries = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        )
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        if not self._fs.mkdirs(self._path(path)):
            raise OSError(f"cannot create {path}")

    def move(self, source: str, target: str) -> None:
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def touch(self, path: str) -> None:
        self._fs.create(self._path(path)).close()

    def read_json(self, path: str) -> Any:
        """Parse a small JSON file, or return ``None`` if it does not exist."""
        if not self.exists(path):
            return None
        try:
            stream = self._fs.open(self._path(path))
        except Py4JJavaError:
            # The file's owner may have deleted it since the existence check.
            if self.exists(path):
                raise
            return None
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, path: str, value: Any) -> None:
        """Atomically create a small JSON file."""
        self.write_bytes(path, json.dumps(value).encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Atomically create a small file by writing to a temporary path and renaming it."""
        temp_path = f"{path}.{uuid4().hex}"
        stream = self._fs.create(self._path(temp_path))
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)


class ManagedFolder(Files):
    """A new, uniquely named directory under ``parent``. Only managed directories may be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent)
        self.name = f"{prefix}-{uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self.make_folder(self.path)

    def remove(self) -> None:
        self._fs.delete(self._path(self.path), True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path(self.path))
