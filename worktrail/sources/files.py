"""Path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from copy import copy

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, which is the same on every node."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._files.makeQualified(self._path).depth()

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: StoragePath) -> None:
        """Move this file or directory to ``target``, which must not exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self} to {target}")

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        self.publish_bytes(text.encode("utf-8"))

    def publish_bytes(self, content: bytes) -> None:
        """Create this file atomically by renaming a temporary file. Fails if it already exists."""
        temp_path = StoragePath(self._spark, f"{self}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_path.move_to(self)


class OwnedFolder(StoragePath):
    """A randomly named directory that this object creates and that only it may delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = prefix + uuid.uuid4().hex
        super().__init__(spark, f"{parent}/{self.name}")
        self.make_folder()

    def subfolders(self, prefix: str) -> list[OwnedFolder]:
        """List subdirectories starting with ``prefix``, named relative to this directory's parent."""
        subdirs = []
        for name in self.names():
            if name.startswith(prefix):
                subdirs.append(subdir := copy(self))
                subdir.name, subdir._path = f"{self.name}/{name}", (self / name)._path
        return subdirs

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Fail fast if ``path`` exists, rather than at write time after the result is computed."""
    if StoragePath(spark, path).exists():
        raise FileExistsError(f"the output path {path} already exists")
