"""Folder listings and small marker files on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_hadoop = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._to_hadoop(self.path).getFileSystem(hadoop_conf)

    def child(self, name: str) -> str:
        """Return the full path of an entry in this folder."""
        return f"{self.path}/{name}"

    def qualified(self, name: str) -> str:
        """Return an entry's fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._locate(name)).toUri().toASCIIString()

    def find(self, pattern: str, descending: bool = False) -> Iterator[str]:
        """Yield the relative paths that match a glob, sorted by name, or nothing if the folder is missing."""
        matches = self._files.globStatus(self._locate(pattern)) or []
        depth = pattern.count("/") + 1
        for match in reversed(matches) if descending else matches:
            yield "/".join(match.getPath().toString().split("/")[-depth:])

    def has(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._files.exists(self._locate(name))

    def has_file(self, name: str) -> bool:
        """Return whether the entry exists and is a file."""
        return self.has(name) and self._files.getFileStatus(self._locate(name)).isFile()

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, so that readers never see a partial write."""
        temp_path = self._locate(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._locate(name)):
            raise FileExistsError(f"could not publish {self.child(name)}")

    def make_temporary(self, name: str) -> str:
        """Create a new subfolder that is deleted when the application exits, and return its path."""
        if self.has(name):
            raise FileExistsError(self.child(name))
        self._files.mkdirs(self._locate(name))
        self._files.deleteOnExit(self._locate(name))
        return self.child(name)

    @contextmanager
    def temporary(self, name: str) -> Iterator[str]:
        """Create a new subfolder, yield its path, and delete it when the `with` block exits."""
        path = self.make_temporary(name)
        try:
            yield path
        finally:
            self._files.delete(self._locate(name), True)

    def _locate(self, name: str):
        return self._to_hadoop(self.child(name))
