"""Repair and maintenance jobs for curated tables.

Each job is one atomic commit: readers see the previous version until the new one is complete, and
the watermark and stream offset are preserved. No job restores erased records.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    xxhash64,
)
from pyspark.sql.types import DateType, IntegralType, StringType

from landfall.functions.schemas import conform_to_schema, find_field
from landfall.functions.times import floor_div, resolve_run_time
from landfall.jobs.erasure import exclude_erased_records
from landfall.jobs.intake import STREAM
from landfall.operators.increments import in_period
from landfall.operators.keyed import deduplicate_reloaded_rows, lookup, unseen
from landfall.operators.mapping import (
    PROCESSING_TIME,
    apply_column_mapping,
    add_processing_time,
)
from landfall.operators.validation import split_by_rules
from landfall.operators.versions import (
    LANDED_AT,
    VERSION_KEY,
    get_oldest_versions_to_keep,
    split_superseded,
)
from landfall.plans.spec import DEFAULT_TIME_FIELD, EntitySpec
from landfall.sources.file_list import percent_decode
from landfall.sources.folder_columns import NULL_PARTITION
from landfall.storage.scratch import materialize, materialize_with_metrics
from landfall.storage.table import FILE, LOAD_ID, QUARANTINE, Commit, CuratedTable, Load

ROWS_PER_FILE = 1_000_000


def backfill(
    table: CuratedTable, raw_df: DataFrame, clock: datetime | None = None
) -> DataFrame:
    """Deduplicate and append raw record versions missing from the table; return them as written.

    Rows are not filtered by modification time, so this recovers those skipped by the watermark.
    """

    def append_missing_versions(load: Load) -> DataFrame:
        existing_df = load.read()
        missing_df = unseen(
            exclude_erased_records(load, raw_df), existing_df, VERSION_KEY, LANDED_AT
        )
        n_rows = load.append(
            conform_to_schema(
                add_processing_time(missing_df, resolve_run_time(clock)),
                existing_df.schema,
            )
        )
        appended_df = load.written()
        if n_rows:
            load.publish("backfill")
        return appended_df

    return table.transact(append_missing_versions)


def reload_period(
    table: CuratedTable,
    raw_df: DataFrame,
    start: datetime,
    end: datetime,
    clock: datetime | None = None,
    time_field: str = DEFAULT_TIME_FIELD,
) -> Commit:
    """Replace the rows modified from ``start`` up to ``end`` by reloading them from raw data.

    Only files containing rows in that period are rewritten.
    """

    def overwrite_period(load: Load) -> None:
        is_stale = in_period(load.read(), time_field, start, end)
        files = load.files_with(lambda df: df.filter(is_stale))
        retained_df = load.read(paths=files).filter(~is_stale)
        reloaded_df = exclude_erased_records(
            load, raw_df.filter(in_period(raw_df, time_field, start, end))
        )
        load.rewrite(
            files,
            retained_df.unionByName(
                conform_to_schema(
                    add_processing_time(reloaded_df, resolve_run_time(clock)),
                    retained_df.schema,
                )
            ),
        )

    return table.update("reload", overwrite_period)


def release_quarantine(
    table: CuratedTable, spec: EntitySpec, clock: datetime | None = None
) -> int:
    """Revalidate quarantined rows against the spec's current rules and load those that pass.

    Returns the number of rows released. Run it after missing master data arrives or a rule is
    fixed. The watermark is ignored, so rows older than it are released too.
    """

    def release_valid_rows(load: Load) -> int:
        if not load.has(QUARANTINE):
            return 0
        valid_df, invalid_df = split_by_rules(
            load.read(QUARANTINE).drop("reasons"), spec.rules
        )
        if spec.lookback:
            existing_df = load.read() if load.has() else None
            valid_df = unseen(
                valid_df, existing_df, spec.lookback.keys, spec.lookback.earliest_by
            )
        released_df = apply_column_mapping(valid_df, spec.mapping)
        needs_processing_time = load.state.get("mode") == STREAM
        load.append(
            add_processing_time(released_df, resolve_run_time(clock))
            if needs_processing_time
            else released_df
        )
        load.replace(invalid_df, QUARANTINE)
        return load.publish("release").n_rows

    return table.transact(release_valid_rows)


def remove_duplicates(table: CuratedTable) -> DataFrame:
    """Deduplicate rows loaded more than once and return the retained rows with ``n_removed``."""

    def deduplicate(load: Load) -> DataFrame:
        deduplicated_df = materialize(
            deduplicate_reloaded_rows(load.read(), PROCESSING_TIME), "repair"
        )
        load.replace(deduplicated_df.drop("n_removed"))
        load.publish("repair")
        return deduplicated_df

    return table.transact(deduplicate)


def purge_superseded(table: CuratedTable, cutoff: datetime) -> Commit:
    """Delete versions superseded before the cutoff, always retaining each record's latest version.

    Only files containing those versions are rewritten.
    """

    def purge_versions(load: Load) -> None:
        oldest_retained_df = materialize(
            get_oldest_versions_to_keep(load.read(), cutoff), "purge"
        )
        files = load.files_with(lambda df: split_superseded(df, oldest_retained_df)[1])
        retained_df, _ = split_superseded(load.read(paths=files), oldest_retained_df)
        load.rewrite(files, retained_df)

    return table.update("purge", purge_versions)


def compact(
    table: CuratedTable,
    partition_col: str,
    partition_expr: Column,
    sort_by: Sequence[str] = (),
    rows_per_file: int = ROWS_PER_FILE,
) -> Commit:
    """Compact the table into evenly sized files in ``partition_col=value`` partitions.

    Each partition gets one file per ``rows_per_file`` rows, with its rows distributed across them.
    A small partition becomes a single file, while a large one is written by many tasks.
    """

    def rewrite_partitions(load: Load) -> None:
        if find_field(load.read().schema, partition_col):
            raise ValueError(f"the folder name {partition_col} is taken by a column")
        # Directly after the scan, this ID reflects a row's position in its files, so it is stable
        # across task retries. Unlike a hash of the values, it also distributes identical rows.
        salted_df = load.read().withColumns(
            {
                partition_col: partition_expr,
                "_place": xxhash64(monotonically_increasing_id()),
            }
        )
        n_files = greatest(floor_div(count("*"), rows_per_file), lit(1))
        preceding_window = Window.orderBy(partition_col).rowsBetween(
            Window.unboundedPreceding, -1
        )
        partitions_df, metrics = materialize_with_metrics(
            salted_df.groupBy(partition_col)
            .agg(n_files.alias("_n_files"))
            .withColumn(
                "_first_file",
                coalesce(F.sum("_n_files").over(preceding_window), lit(0)),
            ),
            "compaction",
            n_files=F.sum("_n_files"),
        )
        file_index = col("_first_file") + pmod("_place", "_n_files")
        repartitioned_df = (
            lookup(salted_df, partitions_df, [partition_col], "inner")
            .repartitionById(metrics["n_files"] or 1, file_index.cast("int"))
            .drop("_place", "_n_files", "_first_file")
        )
        load.replace(
            repartitioned_df.sortWithinPartitions(partition_col, *sort_by),
            folders=[partition_col],
        )

    return table.update("compact", rewrite_partitions)


def read_compacted(
    table: CuratedTable,
    partition_col: str,
    partition_expr: Column,
    predicate: Callable[[Column], Column],
) -> DataFrame:
    """Read rows whose ``partition_expr`` satisfies ``predicate``, pruning other partitions.

    The partition column and expression must match those passed to ``compact``, and the expression
    must be a date, integer or string. Files loaded since compaction are always scanned and
    filtered, as is the partition for null and empty values.
    """
    df = table.read(with_origin=True)
    data_type = df.select(partition_expr).schema[0].dataType
    if not isinstance(data_type, (DateType, IntegralType, StringType)):
        raise ValueError(
            f"a {data_type.simpleString()} cannot be read back from a folder's name"
        )
    encoded_value = regexp_extract(
        FILE, f"/{re.escape(partition_col)}=([^/]*)/[^/]*$", 1
    )
    # Decode twice: the writer escapes the value, and the file URI escapes it again.
    value = percent_decode(percent_decode(encoded_value)).try_cast(data_type)
    partition_filter = (
        encoded_value.isin("", NULL_PARTITION) | value.isNull() | predicate(value)
    )
    return df.filter(partition_filter & predicate(partition_expr)).drop(FILE, LOAD_ID)
