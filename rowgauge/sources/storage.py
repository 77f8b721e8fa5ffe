"""File operations that Spark's reader and writer lack, for any Hadoop file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import SparkSession

# Hadoop's default local file system looks for a checksum file next to each file, which fails on names with a colon.
PLAIN_LOCAL_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class StoredFile(NamedTuple):
    """File metadata at listing time: relative path, URI, size in bytes and modification time in milliseconds."""

    name: str
    uri: str
    size: int
    modified: int


def literal(path: str) -> str:
    """Escape glob characters in a path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


class Folder:
    """A path on shared storage, with helpers for the small text files under it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._uri_of = getattr(spark._jvm, "java.net.URI")
        self._matching = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")
        self._path = self._path_of(path)
        self._new_settings = spark._jsparkSession.sessionState().newHadoopConf
        self._files = self._path.getFileSystem(self._new_settings())

    def location(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether the path is a directory. The path must exist."""
        return self._files.getFileStatus(self._path).isDirectory()

    def walk(self) -> Iterator[StoredFile]:
        """Recursively yield all files at or under the path, including hidden and empty ones."""
        pending_dirs = [("", self._path)]
        while pending_dirs:
            prefix, directory = pending_dirs.pop()
            for status in self._files.listStatus(directory):
                uri = status.getPath().toUri().toString()
                name = prefix + unquote(uri.rstrip("/").rpartition("/")[2])
                if status.isDirectory():
                    pending_dirs.append((f"{name}/", status.getPath()))
                else:
                    yield StoredFile(
                        name, uri, status.getLen(), status.getModificationTime()
                    )

    def still_has(self, file: StoredFile) -> bool:
        """Return whether a file from :meth:`walk` still exists with the same size and modification time."""
        path = self._path_of(self._uri_of(file.uri))
        status = self._files.getFileStatus(path) if self._files.exists(path) else None
        return status is not None and (
            status.getLen(),
            status.getModificationTime(),
        ) == (file.size, file.modified)

    def ends_of(self, file: StoredFile, num_bytes: int) -> tuple[bytes, bytes]:
        """Read the first and last ``num_bytes`` bytes of a file from :meth:`walk`, which must be at least that long."""
        path = self._path_of(self._uri_of(file.uri))
        hadoop_conf = self._new_settings()
        for key, value in PLAIN_LOCAL_FILES.items():
            hadoop_conf.set(key, value)
        stream = path.getFileSystem(hadoop_conf).open(path)
        try:
            head = bytes(stream.readNBytes(num_bytes))
            stream.seek(file.size - num_bytes)
            return head, bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    def names(self) -> Iterator[str]:
        """Yield the names of non-hidden entries, or nothing if the directory does not exist."""
        if self.exists():
            names = (
                status.getPath().getName()
                for status in self._files.listStatus(self._path)
            )
            yield from (name for name in names if not name.startswith(("_", ".")))

    def starting_with(self, prefix: str) -> list[str]:
        """List entry names starting with ``prefix``, including hidden ones. Empty if the directory does not exist."""
        if not self.exists():
            return []
        statuses = self._files.listStatus(
            self._path, self._matching(f"{literal(prefix)}*")
        )
        return [status.getPath().getName() for status in statuses]

    def move_to(self, path: str) -> None:
        """Move the directory within the same file system. Raises if the target already exists."""
        target = self._path_of(path)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target):
            raise FileExistsError(f"{path} is in the way of {self.location()}")
        if not self._files.rename(self._path, target):
            raise OSError(f"{self.location()} could not be moved to {path}")

    def file_count(self) -> int:
        """Return the number of files at or under the path, recursively."""
        return self._files.getContentSummary(self._path).getFileCount()

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._files.getContentSummary(self._path).getLength()

    def has(self, name: str) -> bool:
        """Return whether the directory contains a file with this name."""
        return self._files.exists(self._path_of(self._path, name))

    def read(self, name: str) -> str:
        """Read a file as text."""
        stream = self._files.open(self._path_of(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: str) -> None:
        """Create a file atomically. Raises if it already exists."""
        target = self._path_of(self._path, name)
        temp_path = self._path_of(self._path, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(target.toString())
