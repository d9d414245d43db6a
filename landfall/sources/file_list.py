"""Raw file listings, which may cover an entity's entire history."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    replace,
    try_url_decode,
    unix_micros,
)

from landfall.functions.frames import coalesce_file_listing

# A raw file's URI as reported by scans. It is the join key between a row and its listing entry.
SOURCE_FILE = "_raw_file"

# Overwriting a file changes its size or modification time, so it is treated as a new file.
FILE_KEY = ["path", "size_bytes", "file_micros"]

FILES_PER_CHUNK = 20_000


class FileListStats(NamedTuple):
    """A listing's total file count, unprocessed file count and total size in bytes."""

    n_files: int
    n_new: int
    n_bytes: int


def to_file_listing(binary_files: DataFrame) -> DataFrame:
    """Select ``FILE_KEY``, ``SOURCE_FILE`` and ``is_new`` from Spark's binary file source.

    Only metadata is read; no files are opened.
    """
    return binary_files.select(
        "path",
        col("length").alias("size_bytes"),
        unix_micros("modificationTime").alias("file_micros"),
        col("_metadata.file_path").alias(SOURCE_FILE),
        lit(True).alias("is_new"),
    )


def percent_decode(text: Column) -> Column:
    """Decode percent-encoded text. Text with invalid encoding is returned unchanged."""
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def source_file_path() -> Column:
    """Convert the ``SOURCE_FILE`` URI to the file's decoded ``path``."""
    return replace(percent_decode(col(SOURCE_FILE)), lit(":///"), lit(":/"))


class FileList:
    """A DataFrame-backed file listing, fetched to the driver in bounded chunks."""

    def __init__(self, listing: DataFrame) -> None:
        self.listing = listing

    def __bool__(self) -> bool:
        return bool(self._first_chunk)

    @property
    def is_long(self) -> bool:
        """Whether the listing may span more than one chunk."""
        return len(self._first_chunk) == FILES_PER_CHUNK

    def chunks(self) -> Iterator[list[Row]]:
        """Yield the listing's rows in chunks, sorted by path.

        A long listing is sorted once, and every iteration reuses the same shuffle output.
        """
        files = (
            self._by_path.toLocalIterator() if self.is_long else iter(self._first_chunk)
        )
        while chunk := list(islice(files, FILES_PER_CHUNK)):
            yield chunk

    def paths(self) -> Iterator[list[str]]:
        """Yield the file paths in each chunk."""
        return ([file.path for file in chunk] for chunk in self.chunks())

    @cached_property
    def totals(self) -> FileListStats:
        """File counts and total size for the entire listing."""
        n_files = n_new = n_bytes = 0
        for chunk in self.chunks():
            n_files += len(chunk)
            n_new += sum(file.is_new for file in chunk)
            n_bytes += sum(file.size_bytes for file in chunk)
        return FileListStats(n_files, n_new, n_bytes)

    @cached_property
    def _first_chunk(self) -> list[Row]:
        return self._by_path.take(FILES_PER_CHUNK)

    @cached_property
    def _by_path(self) -> DataFrame:
        return coalesce_file_listing(self.listing.select(*FILE_KEY, "is_new")).orderBy(
            "path"
        )
