"""Incremental upserts into keyed tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct

from landfall.functions.frames import get_columns_except, quoted, union_all
from landfall.functions.schemas import conform_to_schema
from landfall.jobs.intake import get_files_to_read, require_mode, take_in
from landfall.operators.keyed import KeySet, unseen
from landfall.operators.mapping import apply_column_mapping
from landfall.operators.versions import (
    LANDED_AT,
    RECORD_ID,
    VERSION_KEY,
    is_deletion,
    latest_version_order,
)
from landfall.plans.spec import EntitySpec
from landfall.sources.raw_zone import RawZone
from landfall.storage.table import FEW_FILES, ROWS, Commit, CuratedTable, Load

MERGE = "merge"

# The section where ``append_with_history`` stores deduplicated record versions.
HISTORY = "history"

# Applies newly landed rows to a load. Shared by batch and streaming jobs.
ApplyFn = Callable[[Load, DataFrame], object]


def apply_new_files(
    raw_zone: RawZone, spec: EntitySpec, table: CuratedTable, apply_fn: ApplyFn
) -> Commit | None:
    """Apply rows from unprocessed files exactly once. Return ``None`` if there are no new files."""

    def apply_and_commit(load: Load) -> Commit | None:
        require_mode(load.base, MERGE)
        if not raw_zone.has_folder(spec.name) or not (
            files := get_files_to_read(load, raw_zone.listing(spec))
        ):
            return None
        load.state["mode"] = MERGE
        with take_in(load, raw_zone, spec, files) as ingest:
            apply_fn(load, apply_column_mapping(ingest.rows, spec.mapping))
            ingest.set_aside(load)
            ingest.note_files_read(load)
        return load.publish(MERGE)

    return table.transact(apply_and_commit)


def append_with_history(load: Load, versions: DataFrame) -> None:
    """Append all rows as is, and add the earliest landed row of each new version to ``HISTORY``."""
    load.append(versions)
    history_df = load.read(HISTORY) if load.has(HISTORY) else None
    load.append(unseen(load.written(), history_df, VERSION_KEY, LANDED_AT), HISTORY)


def merge(
    load: Load,
    changes_df: DataFrame,
    keys: Sequence[str],
    reduce_fn: Callable[[DataFrame], DataFrame],
    section: str = ROWS,
) -> DataFrame:
    """Upsert changes into a keyed section and return the pre-merge rows of the rewritten files.

    ``reduce_fn`` must return at most one row per key, preserve the columns, and be associative and
    commutative. Changes are pre-aggregated, so a hot key is a single row before it is merged with
    the table. Only files containing a changed key are rewritten, and the output is
    range-partitioned by key so that updates to recent records keep touching few files. When a few
    changes span many files, the unaffected rows in those files are copied without a shuffle.
    """
    load.declare(changes_df.schema, section)
    changed_keys = KeySet(changes_df, keys)
    files = load.files_with(changed_keys.found_in, section)
    existing_df = load.read(section, files)
    affected_df, passthrough_dfs = existing_df, []
    if len(files) > FEW_FILES and changed_keys.are_few:
        affected_df = changed_keys.found_in(existing_df)
        passthrough_dfs = [changed_keys.removed_from(existing_df)]
    combined_df = affected_df.unionByName(
        conform_to_schema(reduce_fn(changes_df), existing_df.schema)
    ).repartitionByRange(*keys)
    load.rewrite(
        files,
        union_all([reduce_fn(combined_df) if files else combined_df, *passthrough_dfs]),
        section,
    )
    return existing_df


def merge_versions(load: Load, versions: DataFrame, section: str = ROWS) -> DataFrame:
    """Upsert record versions, keeping the highest version per record regardless of arrival order.

    Deletions are kept as tombstones so that a late-arriving older version cannot restore the
    record; ``get_current_records`` filters them out. Adds ``first_landed_at`` and ``last_load_id``,
    the last load that changed the record.
    """
    changes_df = versions.withColumns(
        {
            "first_landed_at": col(LANDED_AT),
            "last_load_id": lit(load.load_id).cast("bigint"),
        }
    )
    return merge(load, changes_df, [RECORD_ID], _get_latest_versions, section)


def get_current_records(table: CuratedTable) -> DataFrame:
    """Return the non-deleted records of a table maintained by ``merge_versions``."""
    records_df = table.read()
    return records_df.filter(~is_deletion(records_df))


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    value_cols = map(quoted, get_columns_except(versions, RECORD_ID, "first_landed_at"))
    return (
        versions.groupBy(RECORD_ID)
        .agg(
            min_by(struct(*value_cols), latest_version_order("last_load_id")).alias(
                "winner"
            ),
            F.min("first_landed_at").alias("first_landed_at"),
        )
        .select(RECORD_ID, "winner.*", "first_landed_at")
    )
