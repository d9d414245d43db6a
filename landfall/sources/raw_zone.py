"""The raw zone: one folder of Parquet, JSON Lines or CSV files per entity."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from landfall.functions.frames import coalesce_file_listing
from landfall.functions.times import from_micros
from landfall.plans.spec import EntitySpec
from landfall.sources.file_list import SOURCE_FILE, FileList, to_file_listing
from landfall.sources.formats import ReadResult, FileSet, Materializer
from landfall.sources.schema_files import (
    SCHEMAS_FOLDER,
    parse_schema_file,
    schema_file_path,
)
from landfall.sources.storage_log import inventory
from landfall.storage.filesystem import FileSystem, escape_glob

log = logging.getLogger(__name__)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
# Spark's file source ignores files much older than the newest it has seen, and uploads preserve
# their original modification times.
_UNLIMITED_FILE_AGE = "365000d"
# Folders that writers use for in-progress files or internal state.
_WRITER_INTERNAL_FOLDERS = ("_temporary", "_spark_metadata", ".spark-staging")


class RawZone:
    """Entities under one root. With a ``suffix``, each is stored as ``<entity><suffix>``."""

    def __init__(self, spark: SparkSession, root: str, suffix: str = "") -> None:
        self.spark = spark
        self.fs = FileSystem(spark, root)
        self.root = self.fs.qualified(root)
        self.suffix = suffix

    def entities(self) -> list[str]:
        """List entities by top-level folder, excluding ``schemas``. Raises if the zone is unreachable."""
        if not self.fs.sees_all_names():
            log.warning(
                "Folders and files with non-ASCII names will be missed; set LANG=C.UTF-8"
            )
        folders = self.fs.folders(self.root, with_hidden=True)
        folders = [name for name in folders if name != SCHEMAS_FOLDER]
        return [
            name.removesuffix(self.suffix)
            for name in folders
            if name.endswith(self.suffix)
        ]

    def folder(self, entity: str) -> str:
        """Return the path of an entity's landing folder."""
        if "/" in entity or entity in ("", ".", ".."):
            raise ValueError(f"{entity!r} does not name a top-level folder")
        return f"{self.root}/{entity}{self.suffix}"

    def has_folder(self, entity: str) -> bool:
        """Check whether an entity's folder exists, even if it is empty."""
        return self.fs.exists(self.folder(entity))

    def declared_schema(self, entity: str) -> StructType | None:
        """Return the entity's declared schema, or ``None`` if it has no valid schema file."""
        path = f"{self.root}/{schema_file_path(entity)}"
        return (
            parse_schema_file(entity, self.fs.read_text(path))
            if self.fs.exists(path)
            else None
        )

    def listing(self, spec: EntitySpec) -> DataFrame:
        """List the entity's data files recursively, in the format of ``to_file_listing``."""
        return self._list([self.folder(spec.name)], spec.file_pattern)

    def hidden_folders(self, entity: str, any_depth: bool = False) -> list[str]:
        """List non-empty subfolders that loads skip because they start with ``_`` or ``.``.

        These prefixes mark incomplete uploads. Setting ``any_depth`` lists the whole tree again.
        """
        folder = self.folder(entity)
        level_glob, hidden_paths = escape_glob(folder), []
        while True:
            for path in self.fs.matching_folders(f"{level_glob}/[_.]*"):
                is_writer_internal = path.rpartition("/")[2].startswith(
                    _WRITER_INTERNAL_FOLDERS
                )
                if not is_writer_internal and self.fs.has_match(
                    f"{escape_glob(path)}/*"
                ):
                    hidden_paths.append(path.removeprefix(f"{folder}/"))
            level_glob += "/[^_.]*"
            if not any_depth or not self.fs.has_match(level_glob):
                return hidden_paths

    def inventory(self) -> DataFrame:
        """Return data file counts and sizes per non-empty entity, using file modification times."""
        writes = self._list([self.folder(name) for name in self.entities()]).select(
            expr(f"substring(path, {len(self.root) + 2})").alias("path"),
            "size_bytes",
            from_micros(col("file_micros")).alias("landed_at"),
            lit(0).alias("file_id"),
        )
        return inventory(writes)

    def arrivals(
        self, spec: EntitySpec, files_per_batch: int | None = None
    ) -> DataFrame:
        """Return the file listing as a stream that emits each path once."""
        reader = (
            self.spark.readStream.format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
            .options(recursiveFileLookup=True, maxFileAge=_UNLIMITED_FILE_AGE)
            .option("pathGlobFilter", spec.file_pattern)
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return to_file_listing(reader.load(escape_glob(self.folder(spec.name))))

    def scan(self, spec: EntitySpec) -> ReadResult:
        """Read all of an entity's data files."""
        result = self.read(spec, FileList(self.listing(spec)))
        bad_records = (
            None if result.bad_records is None else result.bad_records.drop(SOURCE_FILE)
        )
        return ReadResult(result.rows.drop(SOURCE_FILE), bad_records)

    def read(
        self,
        spec: EntitySpec,
        files: FileList,
        known_schema: StructType | None = None,
        materializer: Materializer | None = None,
    ) -> ReadResult:
        """Read the given files of an entity. ``known_schema`` is the schema from previous runs."""
        declared_schema = spec.schema or self.declared_schema(spec.name)
        folder = self.folder(spec.name)
        return FileSet(
            self.spark,
            spec.name,
            folder,
            files,
            spec.time_field,
            declared_schema,
            known_schema,
            materializer,
        ).read(spec.file_format)

    def _list(self, folders: list[str], pattern: str = "*") -> DataFrame:
        reader = self.spark.read.options(
            recursiveFileLookup=True, pathGlobFilter=pattern
        )
        files = reader.format("binaryFile").load(
            [escape_glob(folder) for folder in folders]
        )
        return coalesce_file_listing(to_file_listing(files))
