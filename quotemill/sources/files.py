"""Utilities for directories and small files on any Hadoop-compatible file system."""

import codecs
import copy
import os
import uuid

from pyspark.sql import SparkSession

_LINE_BYTES = 4096


class Location:
    """A path on a Hadoop-compatible file system, opened with the session's credentials."""

    def __init__(self, spark: SparkSession, path: "Folder"):
        self._make_path = spark._jvm.org.apache.hadoop.fs.Path
        unqualified = self._make_path(str(path))
        self._fs = unqualified.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(unqualified)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        child = copy.copy(self)
        child._path = self._make_path(self._path, name)
        return child

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def data_files(self) -> list["Location"]:
        """Return this file, or this directory's files excluding the hidden ones that Spark ignores."""
        return (
            [self / name for name in self.names() if name[0] not in "._"]
            if self.is_folder()
            else [self]
        )

    def size(self) -> int:
        """Return the size in bytes of this file or directory, including subdirectories."""
        return self._fs.getContentSummary(self._path).getLength()

    def first_line(self) -> str | None:
        """Return the first non-blank line, with any byte order mark removed."""
        stream, buffer = self._fs.open(self._path), b""
        try:
            while len(buffer.splitlines()) < 2 and (
                chunk := stream.readNBytes(_LINE_BYTES)
            ):
                buffer = (buffer + chunk).removeprefix(codecs.BOM_UTF8).lstrip()
        finally:
            stream.close()
        return buffer.splitlines()[0].decode(errors="replace") if buffer else None

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new(self, text: str) -> None:
        """Create this file, which must not already exist. It becomes visible only once fully written."""
        temp_file = self / f"../_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._fs.getScheme() != "file":
            temp_file.move_to(self)
            return
        # A local rename would overwrite a file created by a concurrent job, whereas a hard link fails.
        try:
            os.link(temp_file._path.toUri().getPath(), self._path.toUri().getPath())
        finally:
            self._fs.delete(temp_file._path, False)

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(str(target))
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")


Folder = str | os.PathLike | Location


class TemporaryFolder(Location):
    """A randomly named temporary directory, the only kind of directory this package ever deletes.

    It is deleted when its ``with`` block exits, or otherwise on application shutdown.
    """

    def __init__(self, spark: SparkSession, parent: Folder):
        super().__init__(spark, f"{parent}/quotemill-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def __enter__(self) -> "TemporaryFolder":
        return self

    def __exit__(self, *_) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
