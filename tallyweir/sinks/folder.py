"""File operations used by sinks, for any file system that Spark can write to."""

from __future__ import annotations

import codecs
import uuid
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

BLOCK_BYTES = 2**20


class Folder:
    """A directory on a Hadoop file system. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())
        self.own_names: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def new_name(self, prefix: str) -> str:
        """Generate a unique entry name and record it as owned by this instance."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self.own_names.add(name)
        return name

    def exists(self, name: str = "") -> bool:
        """Return whether an entry, or the directory itself, exists."""
        return self._files.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """List this directory or a subdirectory. Return an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._at(name))
        )

    def make(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        if not self._files.mkdirs(self._at(name)):
            raise OSError(f"cannot make {self / name}")

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the target already exists."""
        target = self._at(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(self._at(name), target):
            raise OSError(f"cannot rename {self / name} to {self / new_name}")

    def size(self, name: str) -> int:
        """Return the total size in bytes of the files in a subdirectory."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def set_age(self, name: str, epoch_ms: int) -> None:
        """Set a file's modification time."""
        self._files.setTimes(self._at(name), epoch_ms, -1)
        if self._files.getFileStatus(self._at(name)).getModificationTime() != epoch_ms:
            raise OSError(f"cannot set the time of {self / name}")

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        return "".join(self.read_blocks(name))

    def read_blocks(self, name: str) -> Iterator[str]:
        """Read a text file of any size, one block at a time."""
        stream = self._files.open(self._at(name))
        try:
            blocks = iter(lambda: bytes(stream.readNBytes(BLOCK_BYTES)), b"")
            yield from codecs.iterdecode(blocks, "utf-8", "replace")
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_name = self.new_name("_draft-")
        self.write_text(temp_name, text)
        self.rename(temp_name, name)

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._files.create(self._at(name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def remove_own(self, name: str) -> None:
        """Delete a path, which must be at or under a name from this instance's :meth:`new_name`."""
        if name.partition("/")[0] not in self.own_names or ".." in name.split("/"):
            raise KeyError(f"{self / name} was not made by this run")
        self.own_names.discard(name)
        self._files.delete(self._at(name), True)

    def _at(self, name: str) -> JavaObject:
        return self._path_class(self / name)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from query plans."""
    return spark.sql(f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{schema}>>)) LIMIT 0")
