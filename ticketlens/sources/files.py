"""Publish directories on any Hadoop file system without exposing partial writes to readers."""

from __future__ import annotations

import re
from collections.abc import Iterable
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession

# Writer options for outputs that do not need a ``_SUCCESS`` marker to signal completion.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

_VERSION_PATTERN = re.compile(r"v\d{8}")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileSystem:
    """A wrapper for the Hadoop file system operations that PySpark does not expose."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(sc._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def names(self, directory: str, pattern: str) -> list[str]:
        """Return the base names of the paths under ``directory`` that match a glob pattern, sorted by path."""
        return [path.rpartition("/")[2] for path in self.matches(directory, pattern)]

    def matches(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to ``directory``."""
        statuses = self._fs.globStatus(
            self._path(f"{escape_glob(directory)}/{pattern}")
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses or []
        )

    def read_lines(self, path: str) -> list[str]:
        """Return the lines of a small text file, or an empty list if it does not exist."""
        if not self._fs.exists(self._path(path)):
            return []
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode().splitlines()

    def write_lines(self, path: str, lines: Iterable[str]) -> None:
        with closing(self._fs.create(self._path(path), False)) as stream:
            stream.write(bytearray("\n".join(lines).encode()))

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def discard(self, path: str) -> None:
        """Recursively delete a temporary directory created by this run."""
        self._fs.delete(self._path(path), True)

    def move(self, source: str, target: str) -> None:
        """Rename a directory. The target must not already exist."""
        destination = self._path(target)
        self._fs.mkdirs(destination.getParent())
        if self._fs.exists(destination) or not self._fs.rename(
            self._path(source), destination
        ):
            raise OSError(f"could not publish {target}; is another job writing there?")


class VersionedFolder:
    """A directory that is updated by adding numbered versions, where the highest version is current.

    Data is written to a staging path and then renamed into place, so an interrupted run leaves the
    current version intact. Nothing is deleted. Requires a single writer at a time and a file system
    with atomic directory renames.
    """

    def __init__(self, fs: FileSystem, path: str) -> None:
        self._files = fs
        self.path = path

    def versions(self) -> list[str]:
        return [
            name
            for name in self._files.names(self.path, "v*")
            if _VERSION_PATTERN.fullmatch(name)
        ]

    def current(self) -> str:
        """Return the path of the current version, or of version 1 if nothing has been published yet."""
        return self._version_path(max(self._last_number(), 1))

    def draft(self) -> str:
        """Return a unique staging path that readers ignore."""
        return f"{self.path}/_drafts/{uuid4().hex}"

    def publish(self, staging_path: str) -> str:
        """Promote a fully written staging directory to the current version and return its new path."""
        path = self._version_path(self._last_number() + 1)
        self._files.move(staging_path, path)
        return path

    def _last_number(self) -> int:
        return max((int(name[1:]) for name in self.versions()), default=0)

    def _version_path(self, version: int) -> str:
        return f"{self.path}/v{version:08d}"
