"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path as a literal."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def uri_to_path(file_uri: str) -> str:
    """Convert a file URI reported by a scan to a decoded path."""
    return re.sub(r"^([\w+.-]+):///", r"\1:/", unquote(file_uri))


def encode_path_segment(name: str) -> str:
    """Encode a name from data or configuration as a single safe path segment.

    Separators, glob metacharacters, non-ASCII characters and a leading dot or underscore are
    percent-encoded, which prevents path traversal and collisions with the zone's internal folders.
    """

    def percent_encode(match: re.Match) -> str:
        return "".join(f"%{byte:02X}" for byte in match[0].encode("utf-8"))

    return re.sub(r"^[._]|[%/:=\\*?\[\]{}]|[^ -~]", percent_encode, name) or "%"


class FileSystem:
    """Wrapper around the Hadoop file system for a location, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._hadoop = self._path(location).getFileSystem(hadoop_conf)
        self._own_names: set[str] = set()

    def qualified(self, path: str) -> str:
        """Return the path with its scheme and authority, in the form Spark reports file names."""
        return self._hadoop.makeQualified(self._path(path)).toString().rstrip("/")

    def sees_all_names(self) -> bool:
        """Return False for local disks under a non-UTF-8 JVM locale, which hides non-ASCII names."""
        encoding = self._jvm.System.getProperty("sun.jnu.encoding")
        return self._hadoop.getUri().getScheme() != "file" or encoding == "UTF-8"

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._hadoop.exists(self._path(path))

    def folders(self, path: str, with_hidden: bool = False) -> list[str]:
        """List the names of a path's immediate subfolders. Hidden ones start with ``_`` or ``.``."""
        statuses = self._hadoop.listStatus(self._path(path))
        names = (
            status.getPath().getName() for status in statuses if status.isDirectory()
        )
        return sorted(
            name for name in names if with_hidden or not name.startswith(("_", "."))
        )

    def matching_folders(self, pattern: str) -> list[str]:
        """List the paths of the folders that match a glob pattern."""
        statuses = self._hadoop.globStatus(self._path(pattern)) or ()
        return [
            status.getPath().toString() for status in statuses if status.isDirectory()
        ]

    def has_match(self, pattern: str) -> bool:
        """Return whether any file or folder matches a glob pattern."""
        return bool(self._hadoop.globStatus(self._path(pattern)))

    def read_text(self, path: str) -> str:
        """Read a small text file into a string."""
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8", errors="replace")
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if the path already exists."""
        stream = self._hadoop.create(self._path(path), False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> bool:
        """Rename a folder. If ``target`` is an existing folder, ``source`` is moved into it."""
        return self._hadoop.rename(self._path(source), self._path(target))

    def new_name(self, prefix: str) -> str:
        """Generate a unique folder name and register it as safe to ``discard``."""
        name = f"{prefix}{uuid4().hex[:16]}"
        self._own_names.add(name)
        return name

    def discard(self, path: str) -> None:
        """Delete a folder named by ``new_name``. Raises ``ValueError`` for any other path."""
        if path.rpartition("/")[2] not in self._own_names:
            raise ValueError(f"{path} was not created by this run")
        self._hadoop.delete(self._path(path), True)
