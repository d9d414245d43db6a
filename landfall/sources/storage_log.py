"""Queries on the raw zone's storage log, which has one row per write with a relative ``path``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    substring,
    substring_index,
    when,
)

from landfall.sources.schema_files import SCHEMAS_FOLDER

SMALL_FILE_BYTES = 1024 * 1024


def get_entity_writes(storage_log: DataFrame) -> DataFrame:
    """Return the writes under entity folders, adding ``entity`` and ``is_data_file``.

    Root-level files and the schemas folder belong to no entity. Folders and marker files (names
    starting with an underscore or a dot) are not data files.
    """
    file_name = substring_index("path", "/", -1)
    return (
        storage_log.filter(
            col("path").contains("/") & ~col("path").startswith(f"{SCHEMAS_FOLDER}/")
        )
        .withColumn("entity", substring_index("path", "/", 1))
        .withColumn("is_data_file", ~substring(file_name, 1, 1).isin("", "_", "."))
    )


def get_data_file_writes(storage_log: DataFrame) -> DataFrame:
    """Return data file writes, including overwrites, with their ``entity``."""
    return get_entity_writes(storage_log).filter("is_data_file").drop("is_data_file")


def get_logged_entities(storage_log: DataFrame) -> DataFrame:
    """Return every ``entity`` that has a folder, even an empty one."""
    return get_entity_writes(storage_log).select("entity").distinct()


def inventory(
    storage_log: DataFrame, small_file_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Return data file counts and sizes per entity, using the latest write to each path."""
    size = when(col("is_data_file"), col("newest.size_bytes"))
    return (
        get_entity_writes(storage_log)
        .groupBy("path", "entity", "is_data_file")
        .agg(F.max(struct("landed_at", "file_id", "size_bytes")).alias("newest"))
        .groupBy("entity")
        .agg(
            count(size).alias("n_files"),
            coalesce(F.sum(size), lit(0)).alias("total_bytes"),
            count_if(size < small_file_bytes).alias("small_files"),
            F.max(when(col("is_data_file"), col("newest.landed_at"))).alias(
                "last_landed_at"
            ),
        )
    )
