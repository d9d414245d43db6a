"""Predefined configuration and watermark queries over an ERP export directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from landfall.functions.frames import create_local_df, union_entities
from landfall.plans.config import get_due_settings, plan_loads
from landfall.plans.watermarks import (
    apply_requests,
    index_file_times,
    parse_requests,
    preview_increments,
    find_rewinds,
    with_watermarks,
)
from landfall.sources.storage_log import get_logged_entities
from landfall.sources.tables import (
    CHANGE_FEEDS,
    QUARTER_CLOSE,
    read_change_feeds,
    read_table,
    create_working_zone,
)


def watermark_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the starting watermark for each discovered entity's next load."""
    entities = get_logged_entities(read_table(spark, sf_dir, "landing_files"))
    return with_watermarks(
        entities, create_working_zone(spark, sf_dir).watermarks.read()
    )


def parse_watermark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each watermark update request into a UTC timestamp and a validity flag."""
    requests = parse_requests(read_table(spark, sf_dir, "watermark_updates"))
    return requests.select("update_id", "entity", "watermark", "is_valid")


def watermark_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge all update requests into the watermark table and return the result."""
    requests = read_table(spark, sf_dir, "watermark_updates")
    return apply_requests(create_working_zone(spark, sf_dir).watermarks, requests)


def watermark_rewinds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the requests that rewound a watermark, to help explain duplicate loads."""
    requests = read_table(spark, sf_dir, "watermark_updates")
    return find_rewinds(requests, read_table(spark, sf_dir, "entity_watermarks"))


def due_entities(
    spark: SparkSession, sf_dir: str, as_of: datetime = QUARTER_CLOSE
) -> DataFrame:
    """Return the active entities that are due for a refresh."""
    config = read_table(spark, sf_dir, "entity_config")
    return get_due_settings(config, as_of).select("entity", "frequency", "due_at")


def load_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the load mode or skip reason for each configured or discovered entity."""
    return plan_loads(
        read_table(spark, sf_dir, "entity_config"),
        get_logged_entities(read_table(spark, sf_dir, "landing_files")),
        read_table(spark, sf_dir, "entity_watermarks"),
    )


def pending_increments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows per entity that the next batch run would load or skip, without writing."""
    time_fields = {**CHANGE_FEEDS, "ledger_accounts": "modified_at"}
    modified_times = union_entities(
        {
            name: read_table(spark, sf_dir, name).select(
                col(field).alias("modified_at")
            )
            for name, field in time_fields.items()
        }
    )
    entities = create_local_df(
        spark, [(name,) for name in time_fields], "entity string"
    )
    return preview_increments(
        entities, modified_times, read_table(spark, sf_dir, "entity_watermarks")
    )
