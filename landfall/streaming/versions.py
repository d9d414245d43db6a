"""Streaming deduplication and upserts of record versions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from landfall.jobs.merge import merge_versions
from landfall.operators.keyed import unseen
from landfall.operators.versions import LANDED_AT, VERSION_KEY
from landfall.storage.table import CuratedTable, Load
from landfall.streaming.sink import stream_to_table


def append_distinct_versions(
    versions: DataFrame, table: CuratedTable, checkpoint: str
) -> None:
    """Append the first arrival of each version, dropping duplicates however late they arrive.

    Batches are deduplicated against the table itself. ``dropDuplicates`` would have to keep every
    key in the state store indefinitely, or evict old keys.
    """

    def append_new(load: Load, batch_df: DataFrame) -> None:
        load.append(
            unseen(
                batch_df, load.read() if load.has() else None, VERSION_KEY, LANDED_AT
            )
        )

    stream_to_table(versions, table, checkpoint, append_new)


def keep_current_records(
    versions: DataFrame, table: CuratedTable, checkpoint: str
) -> None:
    """Merge versions and deletions into a table in any order; read with ``get_current_records``."""
    stream_to_table(versions, table, checkpoint, merge_versions)
