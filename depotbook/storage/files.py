"""List directories and store small metadata files on any file system configured for Spark."""

from __future__ import annotations

import json
import posixpath
import re
from bisect import bisect_left
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers match the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Location:
    """A file or directory accessed through the Hadoop FileSystem API with Spark's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, posixpath.join(self.path, name))

    @property
    def qualified(self) -> str:
        """The fully qualified path, including its scheme, which resolves the same on every node."""
        return self._fs.makeQualified(self._path).toString()

    @property
    def absolute(self) -> str:
        """The absolute path within its file system."""
        return self._fs.makeQualified(self._path).toUri().getPath()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create this file atomically by writing a temporary file and renaming it."""
        temp_file = (
            Location(self.spark, posixpath.dirname(self.path)) / f".draft-{uuid4().hex}"
        )
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_file._path, self._path):
            raise FileExistsError(f"{self.path} was written by another run")


class ScratchFolder(Location):
    """A new, uniquely named temporary directory. The library never deletes anything else."""

    def __init__(self, parent: Location):
        super().__init__(
            parent.spark, posixpath.join(parent.path, f"scratch-{uuid4().hex}")
        )
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete the directory now instead of at application exit."""
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)


class Journal:
    """An append-only log of JSON entries, numbered consecutively from 1. The latest is current."""

    def __init__(self, folder: Location):
        self._folder = folder

    def has_entries(self) -> bool:
        return self._last_number() > 0

    def latest(self) -> dict[str, Any] | None:
        sequence_no = self._last_number()
        return json.loads(self._entry(sequence_no).read_text()) if sequence_no else None

    def record(self, entry: dict[str, Any]) -> None:
        self._entry(self._last_number() + 1).create_text(json.dumps(entry))

    def _entry(self, sequence_no: int) -> Location:
        return self._folder / f"{sequence_no:010d}.json"

    def _last_number(self) -> int:
        """Return the latest sequence number, or 0 if the journal is empty.

        Uses binary search because a stream's journal grows too large to list on every micro-batch.
        """
        bound = 1
        while self._entry(bound).exists():
            bound *= 2
        candidates = range(bound // 2 + 1, bound)
        return bound // 2 + bisect_left(
            candidates, True, key=lambda n: not self._entry(n).exists()
        )
