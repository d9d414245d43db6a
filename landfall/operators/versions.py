"""Operators for an append-only history of record versions.

A change feed has one row per delivered version: ``rec_id`` identifies the record, ``rec_version``
numbers its changes from 1, ``landed_at`` is the arrival time, and the optional ``is_deleted``
flag marks a deletion. Versions may be duplicated, out of order or missing. Timestamps are UTC,
stored as ``timestamp_ntz``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    desc,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from landfall.functions.schemas import find_field
from landfall.functions.times import EPOCH, at, floor_div, interval
from landfall.operators.keyed import KeySet, deduplicate_by_key, lookup
from landfall.operators.ordered import (
    WindowLookup,
    apply_window_lookups,
    max_before,
    next_row,
    previous_row,
)

RECORD_ID = "rec_id"
VERSION = "rec_version"
LANDED_AT = "landed_at"
DELETED = "is_deleted"
VERSION_KEY = [RECORD_ID, VERSION]

# Rows that take longer than this to arrive may be missed by a nightly load.
LATE_THRESHOLD = timedelta(hours=24)

# Maximum number of versions of one record that a single task has to sort.
VERSIONS_PER_BLOCK = 100_000


def is_deletion(df: DataFrame) -> Column:
    """Flag rows that delete their record. A null or missing ``is_deleted`` is treated as false."""
    return (
        col(DELETED).eqNullSafe(True) if find_field(df.schema, DELETED) else lit(False)
    )


def is_late(time_field: str = "modified_at") -> Column:
    """Flag rows that arrived more than a day after they were modified."""
    return col(LANDED_AT) > col(time_field) + interval(LATE_THRESHOLD)


def latest_version_order(*tie_breakers: str) -> Column:
    """Return a ``min_by`` sort key that picks the highest version, then the earliest arrival."""
    return struct(bitwise_not(VERSION), LANDED_AT, *tie_breakers)


def deduplicate_versions(history: DataFrame) -> DataFrame:
    """Keep the earliest-arriving row for each record version."""
    return deduplicate_by_key(history, VERSION_KEY, LANDED_AT)


def get_latest_versions(history: DataFrame) -> DataFrame:
    """Return the earliest-arriving row of each record's highest version, including deletions."""
    return deduplicate_by_key(history, [RECORD_ID], desc(VERSION), LANDED_AT)


def get_current_records(history: DataFrame) -> DataFrame:
    """Return the source table's current state: the latest version of each non-deleted record."""
    return get_latest_versions(history).filter(~is_deletion(history))


def add_validity_intervals(
    history: DataFrame, time_field: str = "modified_at"
) -> DataFrame:
    """Add the SCD Type 2 columns ``valid_from``, ``valid_to`` (exclusive) and ``is_current``.

    A version without a valid modification time falls back to its arrival time. No version starts
    before a lower one, so a record's intervals never overlap. A deletion only closes an interval.
    """
    effective_time = when(col(time_field) > at(EPOCH), col(time_field)).otherwise(
        col(LANDED_AT)
    )
    versions = _apply_version_lookups(
        history,
        deduplicate_versions(history).withColumn("_time", effective_time),
        _latest_before=max_before("_time"),
        _next=next_row("_time"),
    )
    valid_from = greatest("_time", "_latest_before")
    is_current = col("_next").isNull()
    return versions.filter(~is_deletion(history)).select(
        *history.columns,
        valid_from.alias("valid_from"),
        when(~is_current, greatest(valid_from, "_next._time")).alias("valid_to"),
        is_current.alias("is_current"),
    )


def get_column_changes(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per version and column that changed since the previous version.

    Values are cast to strings. Deletions carry no values and are skipped.
    """
    versions = _apply_version_lookups(
        history,
        deduplicate_versions(history).filter(~is_deletion(history)),
        _before=previous_row(VERSION, *columns),
    )
    comparisons = [
        struct(
            lit(name).alias("column_name"),
            col("_before")[name].cast("string").alias("old_value"),
            col(name).cast("string").alias("new_value"),
        )
        for name in columns
    ]
    return (
        versions.filter(col("_before").isNotNull())
        .select(
            *VERSION_KEY,
            col("_before")[VERSION].alias("previous_version"),
            inline(array(*comparisons)),
        )
        .filter(~col("old_value").eqNullSafe(col("new_value")))
        .select(
            *VERSION_KEY, "column_name", "previous_version", "old_value", "new_value"
        )
    )


def find_version_gaps(history: DataFrame) -> DataFrame:
    """Return each range of missing versions, with the arrival time of the next higher version."""
    versions = _apply_version_lookups(
        history,
        history.filter(col(VERSION) >= 1)
        .groupBy(*VERSION_KEY)
        .agg(F.min(LANDED_AT).alias("noticed_at")),
        _below=max_before(VERSION),
    )
    return versions.select(
        RECORD_ID,
        coalesce(col("_below") + 1, lit(1)).alias("first_missing"),
        (col(VERSION) - 1).alias("last_missing"),
        "noticed_at",
    ).filter(col("first_missing") <= col("last_missing"))


def get_oldest_versions_to_keep(history: DataFrame, cutoff: datetime) -> DataFrame:
    """Return ``oldest_kept``, the highest version at the cutoff, per record with rows to purge."""
    landed_before_cutoff = col(LANDED_AT) < at(cutoff)
    return (
        history.groupBy(RECORD_ID)
        .agg(
            F.max(when(landed_before_cutoff, col(VERSION))).alias("oldest_kept"),
            F.min(VERSION).alias("oldest"),
        )
        .filter(col("oldest") < col("oldest_kept"))
        .drop("oldest")
    )


def split_superseded(
    history: DataFrame, min_versions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows to retain and to purge, given ``get_oldest_versions_to_keep``'s result."""
    joined_df = lookup(
        history, min_versions.toDF(RECORD_ID, "_oldest_kept"), [RECORD_ID]
    )
    is_retained = col("_oldest_kept").isNull() | (col(VERSION) >= col("_oldest_kept"))
    return joined_df.filter(is_retained).drop("_oldest_kept"), joined_df.filter(
        ~is_retained
    ).drop("_oldest_kept")


def _apply_version_lookups(
    history: DataFrame, versions: DataFrame, **lookups: WindowLookup
) -> DataFrame:
    """Apply window lookups over each record's distinct ``versions``, in blocks for skewed keys.

    Usually no key is skewed, which Parquet statistics confirm cheaply. If only a few are, just
    those take the more expensive block-wise path.
    """
    overflow_df = history.filter(~col(VERSION).between(0, VERSIONS_PER_BLOCK))
    if overflow_df.isEmpty():
        return apply_window_lookups(versions, [RECORD_ID], VERSION, None, **lookups)
    block = floor_div(col(VERSION), VERSIONS_PER_BLOCK)
    skewed_keys = KeySet(overflow_df.select(RECORD_ID).distinct(), [RECORD_ID])
    if not skewed_keys.are_few:
        return apply_window_lookups(versions, [RECORD_ID], VERSION, block, **lookups)
    unskewed_df = apply_window_lookups(
        skewed_keys.removed_from(versions), [RECORD_ID], VERSION, None, **lookups
    )
    skewed_df = apply_window_lookups(
        skewed_keys.found_in(versions), [RECORD_ID], VERSION, block, **lookups
    )
    return unskewed_df.unionByName(skewed_df)
