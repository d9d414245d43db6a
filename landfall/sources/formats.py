"""Read an explicit list of raw files in any supported format.

A declared schema takes precedence: undeclared columns are dropped and missing columns are null.
Otherwise the schema is inferred from all files and merged with the schema from previous runs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import chain

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import array_contains, col, lit, lower, split, when
from pyspark.sql.types import DataType, StructType, TimestampNTZType, VariantType

from landfall.concurrency import run_in_parallel
from landfall.functions.frames import quoted, union_all
from landfall.functions.schemas import find_field, widen
from landfall.functions.values import TEXT_KINDS
from landfall.session import FILE_LOOKUP_TASKS, apply_recommended_setting
from landfall.sources import csv_files, json_lines
from landfall.sources.file_list import SOURCE_FILE, FileList
from landfall.sources.folder_columns import (
    fill_partition_columns,
    parse_partition_keys,
    with_partition_fields,
)
from landfall.storage.filesystem import escape_glob
from landfall.storage.scratch import materialize

# With an inferred schema, this column holds the raw text of records that have a type mismatch.
RESCUED_TEXT = "_rescued_text"

# More distinct field names than this means IDs are used as keys, which requires a declared schema.
MAX_INFERRED_FIELDS = 2_000

# Spark counts each file as at least 4 MB, so a task gets only a few files however small they are.
# Coalesce files below this size. Larger files are excluded, or one task might get all of them.
_SMALL_FILE_BYTES = 128 * 1024
_SMALL_FILES_PER_TASK = 1_000

_TEXT_FORMATS = {"json": "json", "jsonl": "json", "ndjson": "json", "csv": "csv"}
_COMPRESSION_SUFFIXES = (".gz", ".bz2")
# Nested JSON is stored as a variant so that its structure can evolve without data loss.
_JSON_TYPES = {**TEXT_KINDS, "struct": VariantType(), "array": VariantType()}
_REASONS = "_reasons"

# Materializes a DataFrame so that it can be reused without recomputation.
Materializer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ReadResult:
    """Rows read from raw files, plus any bad records for text formats."""

    rows: DataFrame
    bad_records: DataFrame | None = None


@dataclass(frozen=True)
class FileSet:
    """A set of files in an entity's folder, with any declared or previously known schema."""

    spark: SparkSession
    entity: str
    folder: str
    files: FileList
    time_field: str
    declared: StructType | None = None
    known: StructType | None = None
    store: Materializer | None = None

    def read(self, file_format: str | None = None) -> ReadResult:
        """Read the files in the given format, or detect the format from their extensions.

        Every row includes ``SOURCE_FILE``. If ``store`` is set, text is parsed only once for both
        valid and bad records.
        """
        readers = {
            "parquet": self._read_parquet,
            "json": self._read_json,
            "csv": self._read_csv,
        }
        formats = (
            {file_format} if file_format else set(map(_detect_format, self._paths()))
        )
        if len(formats) != 1 or not formats <= readers.keys() or not self.files:
            raise ValueError(
                f"expected files in one of {list(readers)}, found {sorted(formats)}"
            )
        return readers[formats.pop()]()

    def _read_parquet(self) -> ReadResult:
        schema = self.declared or self._parquet_schema()
        rows = self._scan(self._reader("parquet").schema(schema))
        return ReadResult(fill_partition_columns(rows, self.folder, self._folder_keys))

    def _read_json(self) -> ReadResult:
        scan = self._scan(
            self._reader("text").option("lineSep", "\n"), "file_modification_time"
        )
        lines = scan.toDF("text", SOURCE_FILE, "landed_at").withColumn(
            "entity", lit(self.entity)
        )
        lines = lines.filter(json_lines.is_not_blank("text"))
        schema = self.declared or self._text_schema(
            json_lines.infer_json_fields(lines).filter("n_present > n_null"),
            _JSON_TYPES,
        )
        return self._sort_records(
            json_lines.parse_json_records(lines, schema, closed=not self.declared)
        )

    def _read_csv(self) -> ReadResult:
        scan = self._scan(csv_files.configure_record_reader(self._reader("csv")))
        materializer = self.store or partial(materialize, purpose="csv-records")
        records = csv_files.extract_scanned_records(scan, materializer).withColumn(
            "entity", lit(self.entity)
        )
        schema = self.declared or self._text_schema(
            csv_files.infer_csv_fields(records).filter("n_values > 0"), TEXT_KINDS
        )
        return self._sort_records(csv_files.parse_csv_records(records, schema))

    def _paths(self) -> Iterator[str]:
        return chain.from_iterable(self.files.paths())

    @cached_property
    def _folder_keys(self) -> list[str]:
        keys = (
            key
            for path in self._paths()
            for key in parse_partition_keys(self.folder, path)
        )
        return list(dict.fromkeys(keys))

    def _reader(self, file_format: str) -> DataFrameReader:
        apply_recommended_setting(self.spark, FILE_LOOKUP_TASKS)
        return self.spark.read.format(file_format).option("recursiveFileLookup", True)

    def _scan(self, reader: DataFrameReader, *metadata_fields: str) -> DataFrame:
        metadata = col("_metadata")
        metadata_cols = [
            metadata["file_path"].alias(SOURCE_FILE),
            *(metadata[name] for name in metadata_fields),
        ]
        n_cores = self.spark.sparkContext.defaultParallelism
        scans = []
        for chunk in self.files.chunks():
            if large_files := [
                file.path for file in chunk if file.size_bytes >= _SMALL_FILE_BYTES
            ]:
                scans.append(_load(reader, large_files).select("*", *metadata_cols))
            if small_files := [
                file.path for file in chunk if file.size_bytes < _SMALL_FILE_BYTES
            ]:
                n_tasks = max(n_cores, len(small_files) // _SMALL_FILES_PER_TASK)
                scans.append(
                    _load(reader, small_files)
                    .select("*", *metadata_cols)
                    .coalesce(n_tasks)
                )
        return union_all(scans)

    def _parquet_schema(self) -> StructType:
        schemas = chain.from_iterable(map(self._footer_schemas, self.files.paths()))
        return with_partition_fields(
            reduce(widen, schemas, self.known), self._folder_keys
        )

    def _footer_schemas(self, paths: Sequence[str]) -> list[StructType]:
        """Return schemas that together cover every column in the given Parquet files.

        Spark merges the footers in one job, but fails if integer widths differ. In that case,
        fall back to reading one file per distinct schema.
        """
        reader = self._reader("parquet").option("mergeSchema", True)
        try:
            return [_load(reader, paths).schema]
        except Py4JJavaError as error:
            if "CANNOT_MERGE_SCHEMAS" not in str(error):
                raise
        return [
            _load(reader, [path]).schema
            for path in _pick_file_per_schema(self.spark, paths)
        ]

    def _text_schema(
        self, fields: DataFrame, types_by_kind: Mapping[str, DataType]
    ) -> StructType:
        """Extend the known schema with any new inferred ``fields``.

        Inferred types can vary between runs, so known columns keep their types and a field is not
        typed until it has a non-null value. The modification time is a timestamp regardless of its
        inferred type, and a field that is also a partition key is a string.
        """
        inferred_fields = fields.select("field_name", "inferred_type").take(
            MAX_INFERRED_FIELDS + 1
        )
        if len(inferred_fields) > MAX_INFERRED_FIELDS:
            raise ValueError(
                f"over {MAX_INFERRED_FIELDS} distinct field names; declare a schema"
            )
        known_schema = StructType(
            [field for field in self.known or [] if field.name != RESCUED_TEXT]
        )
        schema = with_partition_fields(known_schema, self._folder_keys)
        for name, kind in sorted(inferred_fields):
            if find_field(schema, name) is None:
                is_time_field = name.lower() == self.time_field.lower()
                schema.add(
                    name, TimestampNTZType() if is_time_field else types_by_kind[kind]
                )
        return schema

    def _sort_records(self, records: DataFrame) -> ReadResult:
        """Split parsed records into valid rows and bad records.

        Declared types are enforced, so a type mismatch rejects the record. Inferred types may be
        wrong, so the record is loaded with a null in that column and its raw text is preserved.
        An unparsable modification time is always rejected, as watermark-based loads depend on it.
        """
        columns = [quoted(name) for name in records.schema["record"].dataType.names]
        rescued_text = when(col("reasons") != "", col("text")).alias(RESCUED_TEXT)
        parsed = records.select(
            "record.*", rescued_text, col("reasons").alias(_REASONS), SOURCE_FILE
        )
        parsed = self.store(parsed) if self.store else parsed

        reasons = col(_REASONS)
        is_valid = reasons == ""
        if not self.declared:
            invalid_time_reason = f"unfit_{self.time_field.lower()}"
            has_invalid_time = array_contains(
                split(lower(reasons), ","), invalid_time_reason
            )
            is_valid |= reasons.startswith("unfit_") & ~has_invalid_time
            columns.append(RESCUED_TEXT)
        rows = parsed.filter(is_valid).select(*columns, SOURCE_FILE)
        bad_records = parsed.filter(~is_valid).select(
            lit(self.entity).alias("entity"),
            col(SOURCE_FILE).alias("path"),
            col(RESCUED_TEXT).alias("text"),
            reasons.alias("reasons"),
            SOURCE_FILE,
        )
        return ReadResult(
            fill_partition_columns(rows, self.folder, self._folder_keys), bad_records
        )


def _load(reader: DataFrameReader, paths: Sequence[str]) -> DataFrame:
    return reader.load([escape_glob(path) for path in paths])


def _detect_format(path: str) -> str:
    if path.endswith(_COMPRESSION_SUFFIXES):
        path = path.rpartition(".")[0]
    return _TEXT_FORMATS.get(path.rpartition(".")[2].lower(), "parquet")


def _pick_file_per_schema(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Return one Parquet file per distinct schema, reading only the footers."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    parquet = getattr(spark._jvm, "org.apache.parquet")
    read_footer = parquet.hadoop.ParquetFileReader.readFooter
    skip_row_groups = parquet.format.converter.ParquetMetadataConverter.SKIP_ROW_GROUPS

    def hash_schema(path: str) -> int:
        footer = read_footer(hadoop_conf, hadoop_path(path), skip_row_groups)
        return hash(footer.getFileMetaData().getSchema().toString())

    return list(dict(zip(run_in_parallel(spark, hash_schema, paths), paths)).values())
