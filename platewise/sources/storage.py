"""Small files and folders under one root, on any file system that Spark can reach.

Folders are removed only if this process made them.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from platewise.session import new_work_dir

# Folders and files that this process wrote.
_MADE: set[str] = set()


class Storage:
    """Paths relative to ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._fs = self._path("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}" if name else self.root)

    def names(self, folder: str) -> list[str]:
        """What a folder holds; nothing if it does not exist."""
        path = self._path(folder)
        return [s.getPath().getName() for s in self._fs.listStatus(path)] if self._fs.exists(path) else []

    def size(self, folder: str) -> int:
        return self._fs.getContentSummary(self._path(folder)).getLength()

    def read(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_new(self, name: str, text: str) -> None:
        """Write a file that readers see whole or not at all; it must not exist yet."""
        part = self._path(f"{name}.part")
        stream = self._fs.create(part, True)
        stream.write(bytearray(text.encode("utf-8")))
        stream.close()
        if self._fs.exists(self._path(name)) or not self._fs.rename(part, self._path(name)):
            raise RuntimeError(f"{self.root}/{name} was written by somebody else at the same time")
        self.made(name)

    def made(self, name: str) -> None:
        """Note that this process writes ``name``, so that it may remove it later."""
        _MADE.add(f"{self.root}/{name}")

    def remove(self, name: str) -> None:
        """Remove a file or folder, if this process wrote it."""
        path = f"{self.root}/{name}"
        if path in _MADE:
            self._fs.delete(self._path(name), True)
            _MADE.discard(path)

    def remove_others(self, keep: set[str]) -> None:
        """Remove what this process wrote under the root, but for ``keep``."""
        made = {path[len(self.root) + 1:] for path in _MADE if path.startswith(f"{self.root}/")}
        for name in made - keep:
            self.remove(name)


@contextmanager
def passing_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """A new folder for intermediate tables, removed at the end."""
    folder = new_work_dir(spark, purpose)
    parent, _, name = folder.rpartition("/")
    storage = Storage(spark, parent)
    storage.made(name)
    try:
        yield folder
    finally:
        storage.remove(name)
