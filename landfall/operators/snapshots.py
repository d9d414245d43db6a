"""Operators for entities that have no modification time and arrive as full snapshots.

All rows in a snapshot share one ``landed_at``. Within a snapshot, rows with the same key are
duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    least,
    lit,
    sequence,
    struct,
    when,
)

from landfall.functions.frames import get_columns_except, quoted
from landfall.functions.times import truncate_to_day
from landfall.operators.keyed import deduplicate_by_key, lookup
from landfall.operators.ordered import apply_window_lookups, next_row
from landfall.operators.versions import LANDED_AT
from landfall.storage.scratch import materialize


def get_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the rows of the latest snapshot, including duplicates."""
    return snapshots.filter(
        col(LANDED_AT) == snapshots.select(F.max(LANDED_AT)).scalar()
    )


def deduplicate_snapshots(snapshots: DataFrame, key: str) -> DataFrame:
    """Keep one row per key in each snapshot."""
    return deduplicate_by_key(snapshots, [key, LANDED_AT], LANDED_AT)


def diff_snapshots(snapshots: DataFrame, key: str) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive snapshots.

    Updates list their ``changed_columns``. Values are compared exactly, including nested ones.
    """
    value_columns = get_columns_except(snapshots, key, LANDED_AT)
    records = deduplicate_snapshots(snapshots, key).select(
        key, LANDED_AT, struct(*map(quoted, value_columns)).alias("now")
    )
    previous_records = records.join(
        _build_snapshot_intervals(snapshots).filter(col("replaced_at").isNotNull()),
        col(LANDED_AT) == col("export_at"),
    ).select(key, col("replaced_at").alias(LANDED_AT), col("now").alias("before"))

    new, old = col("now"), col("before")
    changed_columns = [
        when(~new[name].eqNullSafe(old[name]), name) for name in value_columns
    ]
    change_type = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return (
        records.join(previous_records, [key, LANDED_AT], "full")
        .filter(~new.eqNullSafe(old))
        .select(
            LANDED_AT,
            key,
            change_type.alias("change_type"),
            when(change_type == "update", concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
        )
    )


def join_snapshot_as_of(
    df: DataFrame, snapshots: DataFrame, key: str, time_field: str
) -> DataFrame:
    """Join each row to its record in the latest snapshot at or before the row's timestamp.

    Adds ``export_at``, ``found`` and the snapshot's columns. Never falls back to older snapshots.

    Each snapshot's validity interval is exploded by day, which turns the range join into an
    equi-join: a row is compared only with the snapshots valid on its day. Rows dated after the
    last snapshot use that snapshot's day as the join key.
    """
    intervals = _build_snapshot_intervals(snapshots)
    first_day = truncate_to_day("export_at")
    intervals_by_day = intervals.withColumn(
        "_day",
        explode(
            sequence(first_day, coalesce(truncate_to_day("replaced_at"), first_day))
        ),
    )
    last_day = intervals.select(F.max(first_day)).scalar()
    join_condition = (
        (col("_row_day") == col("_day"))
        & (col("export_at") <= col(time_field))
        & (col("replaced_at").isNull() | (col(time_field) < col("replaced_at")))
    )
    as_of_df = (
        df.withColumn("_row_day", least(truncate_to_day(time_field), last_day))
        .join(intervals_by_day, join_condition, "left")
        .select(*df.columns, "export_at")
    )
    records = deduplicate_snapshots(snapshots, key).withColumnRenamed(
        LANDED_AT, "export_at"
    )
    joined_df = lookup(
        as_of_df, records.withColumn("found", lit(True)), [key, "export_at"]
    )
    return joined_df.withColumn("found", col("found").isNotNull())


def _build_snapshot_intervals(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot's validity interval as ``export_at`` and ``replaced_at``.

    The result is materialized so that the planner knows its size before shuffling the other side
    of a join.
    """
    snapshot_times = snapshots.select(col(LANDED_AT).alias("export_at")).distinct()
    windowed_df = apply_window_lookups(
        snapshot_times, [], "export_at", None, following=next_row("export_at")
    )
    intervals = windowed_df.select(
        "export_at", col("following.export_at").alias("replaced_at")
    )
    return materialize(intervals, "export-calendar")
