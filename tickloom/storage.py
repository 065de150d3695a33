"""Path utilities for any file system configured in Spark: local, HDFS or an object store."""

from __future__ import annotations

import json
import uuid
from collections import deque
from functools import cached_property

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _handle(self) -> JavaObject:
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self) -> JavaObject:
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._system.makeQualified(self._handle).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._handle)

    def create(self) -> None:
        """Create this directory and its parents if they do not exist."""
        if not self._system.mkdirs(self._handle):
            raise OSError(f"cannot create {self.path}")

    def file_size(self) -> int | None:
        """Return the file size in bytes, or None for a directory."""
        if not self.exists():
            raise FileNotFoundError(
                f"cannot read {self.path}: there is no such file or folder"
            )
        status = self._system.getFileStatus(self._handle)
        return status.getLen() if status.isFile() else None

    def names(self) -> list[str]:
        """List the entry names in this directory. Return an empty list if it does not exist."""
        if not self.exists() or not (statuses := self._system.listStatus(self._handle)):
            return []
        # One Py4J call per entry is slow for large listings, so fetch one "{path,path,...}" string.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return f",{listing[1:-1]}".split(f",{paths[0].getParent().toString()}/")[1:]

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_as(self, target: HadoopPath) -> HadoopPath:
        """Publish completed output by atomically renaming it to ``target``. Never overwrites."""
        if target.exists() or not self._system.rename(self._handle, target._handle):
            raise OSError(f"cannot publish {target.path}; is another writer running?")
        return target

    def draft(self, prefix: str) -> TempPath:
        """Return a unique temporary path in this directory."""
        return TempPath(self.spark, f"{self.path}/{prefix}-{uuid.uuid4().hex}")


class TempPath(HadoopPath):
    """A path generated by this process, and therefore the only kind it is allowed to delete."""

    def __truediv__(self, name: str) -> TempPath:
        return TempPath(self.spark, f"{self.path}/{name}")

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file."""
        stream = self._system.create(self._handle, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def publish_as(self, target: HadoopPath) -> TempPath:
        return TempPath(self.spark, super().publish_as(target).path)

    def remove(self) -> None:
        """Recursively delete this path immediately."""
        self._system.cancelDeleteOnExit(self._handle)
        self._system.delete(self._handle, True)

    def remove_at_exit(self) -> None:
        """Mark this path for deletion when the application exits."""
        self._system.deleteOnExit(self._handle)


class CommitLog:
    """A directory of small, versioned JSON entries, where the latest holds the current state.

    Entries are atomic and immutable, so writing one commits a change. If ``keep`` is set, this
    instance retains only the last ``keep`` entries it wrote; it never deletes anyone else's.
    """

    def __init__(self, folder: HadoopPath, keep: int | None = None) -> None:
        self._folder = folder
        self._keep = keep
        self._written: deque[TempPath] = deque()

    def newest(self, before: int | None = None) -> int | None:
        """Return the latest version (below ``before``, if given), or None if there is none."""
        versions = [
            int(name) for name in self._folder.names() if name.lstrip("-").isdigit()
        ]
        return max((v for v in versions if before is None or v < before), default=None)

    def read(self, before: int | None = None) -> dict:
        """Return the latest entry (below ``before``, if given), or ``{}`` if there is none."""
        version = self.newest(before)
        return (
            {}
            if version is None
            else json.loads((self._folder / str(version)).read_text())
        )

    def write(self, version: int, entry: dict) -> TempPath:
        """Commit an entry as ``version``, which must not already exist."""
        temp_path = self._folder.draft("_pending")
        temp_path.write_text(json.dumps(entry))
        commit_path = temp_path.publish_as(self._folder / str(version))
        if self._keep is not None:
            self._written.append(commit_path)
            if len(self._written) > self._keep:
                self._written.popleft().remove()
        return commit_path
