"""Ingestion steps shared by all load types: file selection and handling of rejected rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from landfall.functions.frames import has_rows, coalesce_file_listing, union_all
from landfall.functions.times import EPOCH, at
from landfall.jobs.erasure import exclude_erased_records
from landfall.operators.increments import to_utc_time
from landfall.operators.keyed import subtract_rows
from landfall.operators.validation import split_by_rules
from landfall.plans.spec import EntitySpec
from landfall.sources.file_list import FILE_KEY, SOURCE_FILE, FileList, source_file_path
from landfall.sources.formats import Materializer
from landfall.sources.raw_zone import RawZone
from landfall.storage.scratch import temporary_tables
from landfall.storage.table import BAD_RECORDS, QUARANTINE, Commit, Load

BATCH = "batch"
STREAM = "stream"

# State keys that persist the raw file schema and the watermark field for the next run.
SOURCE_SCHEMA = "source_schema"
TIME_FIELD = "time_field"

# The table section that holds the manifest of processed raw files.
READ_FILES = "read_files"
# Each load appends a small manifest part and reads all parts, so they are compacted periodically.
_MAX_LIST_PARTS = 30

# Target input per task when coalescing small raw files.
_BYTES_PER_TASK = 32 * 1024 * 1024
_FILES_PER_TASK = 1_000


class LoadModeMismatchError(RuntimeError):
    """Raised when a table uses the other load mode. Mixing modes would duplicate or skip rows."""


@dataclass(frozen=True)
class IngestResult:
    """Valid rows read from a set of files, plus rejected rows keyed by target section.

    ``located`` and ``rejects`` retain the ``SOURCE_FILE`` column.
    """

    files: FileList
    located: DataFrame
    rejects: Mapping[str, DataFrame]
    store: Materializer

    @property
    def rows(self) -> DataFrame:
        """The valid rows without the source file column."""
        return self.located.drop(SOURCE_FILE)

    def set_aside(self, load: Load) -> None:
        """Write rejected rows to the load so that they commit atomically with the valid rows.

        Each is written once, even if its file is reread after a watermark rewind or is appended to.
        """
        new_files_df = self.files.listing.filter("is_new")
        for section, rejected_df in self.rejects.items():
            if self.files.totals.n_new < self.files.totals.n_files:
                rejected_df = rejected_df.join(new_files_df, SOURCE_FILE, "left_semi")
            if load.has(section) and load.has(READ_FILES):
                changed_files_df = new_files_df.join(
                    load.read(READ_FILES), "path", "left_semi"
                )
                if has_rows(changed_files_df):
                    reread_df = rejected_df.join(
                        changed_files_df, SOURCE_FILE, "left_semi"
                    ).drop(SOURCE_FILE)
                    first_read_df = rejected_df.join(
                        changed_files_df, SOURCE_FILE, "left_anti"
                    )
                    rejected_df = union_all(
                        [first_read_df, subtract_rows(reread_df, load.read(section))]
                    )
            load.append(rejected_df.drop(SOURCE_FILE), section)

    def note_files_read(self, load: Load) -> None:
        """Add the files to the manifest, with each file's latest row time as ``covered_to``."""
        rebuild_manifest = _time_field_changed(load)
        files_df = (
            self.files.listing
            if rebuild_manifest
            else self.files.listing.filter("is_new")
        )
        dfs = [files_df.withColumn("covered_to", at(EPOCH))]
        if TIME_FIELD in load.state:
            row_time = to_utc_time(self.located, load.state[TIME_FIELD])
            dfs.append(self.located.select(SOURCE_FILE, row_time.alias("covered_to")))
        metadata_cols = ["size_bytes", "file_micros", "covered_to"]
        manifest_df = (
            union_all(dfs)
            .groupBy(SOURCE_FILE)
            .agg(*(F.max(name).alias(name) for name in metadata_cols))
            .filter(col("size_bytes").isNotNull())
            .select(source_file_path().alias("path"), *metadata_cols)
        )
        if rebuild_manifest or not load.has(READ_FILES):
            load.replace(manifest_df, READ_FILES)
        elif len(load.base.paths[READ_FILES]) >= _MAX_LIST_PARTS:
            load.replace(
                load.read(READ_FILES).unionByName(manifest_df).hint("rebalance"),
                READ_FILES,
            )
        else:
            load.append(manifest_df, READ_FILES)


def discover_entities(
    raw: RawZone, settings: Iterable[EntitySpec] = ()
) -> list[EntitySpec]:
    """Return a spec for each raw zone folder, using the default if ``settings`` has none."""
    specs_by_name = {spec.name: spec for spec in settings}
    return [specs_by_name.get(name) or EntitySpec(name) for name in raw.entities()]


def require_mode(commit: Commit, mode: str) -> None:
    """Raise ``LoadModeMismatchError`` if the table uses a different load mode."""
    if commit.state.get("mode", mode) != mode:
        raise LoadModeMismatchError(
            f"the table is fed by {commit.state['mode']} loads, not by {mode} loads"
        )


@contextmanager
def take_in(
    load: Load, raw: RawZone, spec: EntitySpec, files: FileList
) -> Iterator[IngestResult]:
    """Read files and validate their rows, excluding erased records.

    The schema is saved in the load state for the next run. Materialized DataFrames are only valid
    inside the ``with`` block.
    """
    schema_json = load.state.get(SOURCE_SCHEMA)
    known_schema = StructType.fromJson(schema_json) if schema_json else None
    with temporary_tables(raw.spark, "intake") as materialize:
        if files.is_long:
            # Otherwise, each use of the listing would look up all historical files again.
            files = FileList(materialize(coalesce_file_listing(files.listing)))
        read_result = raw.read(spec, files, known_schema, materialize)
        load.state[SOURCE_SCHEMA] = read_result.rows.drop(
            SOURCE_FILE
        ).schema.jsonValue()

        # Each task writes a file, so coalesce small input files to avoid many small output files.
        n_tasks = max(
            raw.spark.sparkContext.defaultParallelism,
            files.totals.n_bytes // _BYTES_PER_TASK,
            files.totals.n_files // _FILES_PER_TASK,
        )
        df, rejects = (
            exclude_erased_records(load, read_result.rows.coalesce(n_tasks)),
            {},
        )
        if read_result.bad_records is not None:
            rejects[BAD_RECORDS] = read_result.bad_records.coalesce(n_tasks)
        if spec.rules:
            df, rejects[QUARANTINE] = split_by_rules(df, spec.rules)
        yield IngestResult(files, df, rejects, materialize)


def get_files_to_read(
    load: Load, listing_df: DataFrame, lower_bound: datetime = datetime.max
) -> FileList:
    """Return unprocessed files, plus processed files with rows newer than ``lower_bound``.

    A run normally opens only new files, so its cost scales with the increment, not the history. A
    file is reread when a watermark rewind or lookback window covers its latest row, or when the
    entity's time field changes. File modification times are unreliable for this, because a new
    upload may have a timestamp that is months old.
    """
    if not load.has(READ_FILES):
        return FileList(listing_df)
    max_row_time = col("covered_to")
    files_df = listing_df.join(load.read(READ_FILES), FILE_KEY, "left")
    if not _time_field_changed(load):
        files_df = files_df.filter(
            max_row_time.isNull() | (max_row_time > at(lower_bound))
        )
    return FileList(
        files_df.withColumn("is_new", max_row_time.isNull()).drop("covered_to")
    )


def _time_field_changed(load: Load) -> bool:
    """Return whether the manifest was built with a different time field than this load uses."""
    return load.state.get(TIME_FIELD) != load.base.state.get(TIME_FIELD)
