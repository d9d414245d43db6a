"""Read the tables of an ERP export, stored in one directory as ``<name>.parquet``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from landfall.functions.frames import union_entities
from landfall.storage.filesystem import FileSystem, escape_glob
from landfall.storage.scratch import new_scratch_path
from landfall.storage.zone import CuratedZone

TABLE_SUFFIX = ".parquet"

# Entities that deliver every version of their records, mapped to their modification
# time column.
CHANGE_FEEDS = {
    "ledger_postings": "modified_at",
    "journal_lines": "modifieddatetime",
    "stock_moves": "modified_at",
}

# All entity tables in the export.
ENTITY_TABLES = (*CHANGE_FEEDS, "debtor_snapshots", "ledger_accounts")

# Default as-of time for the predefined queries: midnight at the end of the exported quarter.
QUARTER_CLOSE = datetime(2024, 4, 1)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the export."""
    return f"{data_dir.rstrip('/')}/{name}{TABLE_SUFFIX}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the export."""
    return spark.read.parquet(escape_glob(table_path(data_dir, name)))


def read_change_feeds(
    spark: SparkSession, data_dir: str, *columns: str | Column
) -> DataFrame:
    """Union all change feeds, returning ``entity``, ``modified_at`` and the given columns."""
    return union_entities(
        {
            name: read_table(spark, data_dir, name).select(
                col(time_field).alias("modified_at"), *columns
            )
            for name, time_field in CHANGE_FEEDS.items()
        }
    )


def read_text_files(spark: SparkSession, data_dir: str, file_format: str) -> DataFrame:
    """Return one row per file in the given text format, with its full ``content``."""
    files = read_table(spark, data_dir, "text_files")
    return files.filter(col("file_format") == file_format).drop("file_format")


def create_working_zone(spark: SparkSession, data_dir: str) -> CuratedZone:
    """Create a curated zone seeded with the export's watermarks, if any."""
    zone = CuratedZone(spark, new_scratch_path(spark, "curated"))
    if FileSystem(spark, data_dir).exists(table_path(data_dir, "entity_watermarks")):
        zone.watermarks.upsert(read_table(spark, data_dir, "entity_watermarks"))
    return zone
