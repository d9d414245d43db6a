"""Apply erasure requests to a table, its auxiliary sections and all future loads.

``erase`` commits a table version without the records. The library never deletes files written by
an earlier run, so the replaced files remain in storage. ``find_files_with_erased_records`` lists
them for a cleanup process with delete permissions, and can then verify that none remain.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from landfall.functions.frames import create_empty_df, has_rows, quoted, union_all
from landfall.functions.schemas import find_field
from landfall.operators.keyed import KeySet
from landfall.operators.mapping import ColumnMapping, get_mapped_name
from landfall.sources.file_list import SOURCE_FILE, source_file_path
from landfall.storage.table import FILE, ROWS, Commit, CuratedTable, Load

# The section that stores the keys of all erased records.
ERASED = "erased"

# State key for the key column names after column mapping.
_CURATED_KEYS = "erased_keys"


def erase(
    table: CuratedTable, requests_df: DataFrame, mapping: ColumnMapping | None = None
) -> Commit | None:
    """Delete all rows matching the requested keys from all sections in a single commit.

    ``requests_df`` contains only the key columns, named as in the raw files. Pass the entity's
    ``mapping`` if it renames them. Null keys are ignored. Unmatched keys delete nothing but are
    still recorded. If there are no new requests, nothing is committed and ``None`` is returned.

    Only files with matching records are rewritten. Runs before an erasure cannot be rolled back.
    ``bad_records`` holds unparsed text without key columns and is not searched.
    """
    keys = requests_df.columns

    def apply_erasure(load: Load) -> Commit | None:
        new_requests_df = exclude_erased_records(load, requests_df.dropna().distinct())
        if not has_rows(new_requests_df):
            return None
        load.append(new_requests_df, ERASED)
        load.state[_CURATED_KEYS] = [get_mapped_name(mapping, key) for key in keys]
        load.state.pop("last_run", None)
        for section, key_cols in _get_key_columns_by_section(
            load.base, keys, load.state[_CURATED_KEYS]
        ).items():
            erased_keys = KeySet(
                load.written(ERASED).select(keys).toDF(*key_cols), key_cols
            )
            if files := load.files_with(erased_keys.found_in, section):
                load.rewrite(
                    files, erased_keys.removed_from(load.read(section, files)), section
                )
        return load.publish("erase")

    return table.transact(apply_erasure)


def exclude_erased_records(load: Load, raw_df: DataFrame) -> DataFrame:
    """Filter out raw rows whose keys have been erased from the load's table."""
    if not load.has(ERASED):
        return raw_df
    erased_df = load.read(ERASED)
    return raw_df.join(erased_df, erased_df.columns, "left_anti").select(
        *map(quoted, raw_df.columns)
    )


def find_files_with_erased_records(table: CuratedTable) -> DataFrame:
    """Return the ``path`` of every table file that still contains an erased record.

    All files are scanned, including adopted files and those from earlier versions and uncommitted
    loads. The current version references none of the returned files. Partial files from a crashed
    task are unreadable; their folders are listed in the table's ``obsolete_folders``.
    """
    head = table.head()
    file_dfs = [create_empty_df(table.spark, StructType().add(SOURCE_FILE, "string"))]
    if head.schema(ERASED):
        erased_df = table.read(ERASED, as_of=head.load_id)
        adopted_paths = (
            table.commit(1).paths[ROWS] if table.commit(1).operation == "adopt" else []
        )
        keys_by_section = _get_key_columns_by_section(
            head, erased_df.columns, head.state[_CURATED_KEYS]
        )
        for section, key_cols in keys_by_section.items():
            key_schema = StructType(
                [find_field(head.schema(section), name) for name in key_cols]
            )
            folders = [section] if table.fs.exists(table.resolve(section)) else []
            stored_df = table.scan(
                key_schema,
                folders + adopted_paths * (section == ROWS),
                with_origin=True,
            )
            matched_df = KeySet(erased_df.toDF(*key_cols), key_cols).found_in(stored_df)
            file_dfs.append(matched_df.select(col(FILE).alias(SOURCE_FILE)))
    return union_all(file_dfs).distinct().select(source_file_path().alias("path"))


def _get_key_columns_by_section(
    commit: Commit, raw_keys: Sequence[str], curated_keys: Sequence[str]
) -> Mapping[str, Sequence[str]]:
    """Map each section that contains records to its key column names."""
    keys_by_section = {
        section: key_cols
        for section in commit.schemas.keys() - {ERASED}
        for key_cols in (raw_keys, curated_keys)
        if all(find_field(commit.schema(section), name) for name in key_cols)
    }
    if commit.schema() and ROWS not in keys_by_section:
        raise ValueError(
            f"the table has no columns {', '.join(curated_keys)} to erase by"
        )
    return keys_by_section
