"""File operations not covered by Spark's readers and writers, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession

_HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"


class HadoopPath:
    """A file or folder accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        jvm_path = getattr(spark._jvm, _HADOOP_PATH_CLASS)(str(path))
        self._fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(jvm_path)
        self.path: str = self._path.toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        self.publish(text.encode())

    def publish(self, content: bytes) -> None:
        """Create the file atomically, raising `FileExistsError` if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(self.path)


class ManagedFolder(HadoopPath):
    """A uniquely named folder under `parent`. These are the only folders the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid.uuid4().hex}")

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)


def path_of_uri(uri: str) -> str:
    """Convert a file URI reported by Spark to the format of `HadoopPath.path`."""
    return unquote(uri).replace(":///", ":/", 1)


def without_wildcards(path: str) -> str:
    """Escape characters that Spark's readers would interpret as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def is_hidden(path: str) -> bool:
    """Return whether Spark skips the file because of its name, making it appear empty."""
    return path.rpartition("/")[2].startswith(("_", "."))
