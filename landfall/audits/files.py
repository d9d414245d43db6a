"""Audits of the raw zone's storage log."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from landfall.functions.times import EPOCH, at, interval, seconds_between, time_bucket
from landfall.operators.keyed import lookup
from landfall.operators.ordered import apply_window_lookups, max_before
from landfall.sources.storage_log import get_data_file_writes, get_entity_writes

# After this long without a delivery, a daily run finds no new data for the entity.
STALE_AFTER = timedelta(hours=24)


def find_unmatched_files(
    log_df: DataFrame, rows_df: DataFrame, entities: Iterable[str]
) -> DataFrame:
    """Find Parquet files that were logged but produced no rows, or produced rows but weren't logged.

    ``rows_df`` holds the ``entity`` and ``file_id`` of every row read from these entities.
    """
    logged_files_df = get_entity_writes(log_df).filter(
        col("entity").isin(list(entities)) & col("path").endswith(".parquet")
    )
    row_counts_df = rows_df.groupBy("entity", "file_id").agg(count("*").alias("n_rows"))
    finding = when(col("n_rows").isNull(), "no_rows").when(
        col("path").isNull(), "not_logged"
    )
    return (
        logged_files_df.join(row_counts_df, ["entity", "file_id"], "full")
        .filter(finding.isNotNull())
        .select(
            "entity",
            "file_id",
            finding.alias("finding"),
            coalesce("n_rows", lit(0)).alias("n_rows"),
            "path",
            "size_bytes",
        )
    )


def find_redelivered_files(log_df: DataFrame) -> DataFrame:
    """Find writes that duplicate an earlier file of the same entity under a different path."""
    content_keys = ["entity", "checksum", "size_bytes"]
    writes_df = get_data_file_writes(log_df).filter(
        (col("size_bytes") > 0) & col("checksum").isNotNull()
    )
    originals_df = (
        writes_df.groupBy(content_keys)
        .agg(
            F.min(struct("landed_at", "file_id", "path")).alias("original"),
            count("*").alias("n_writes"),
        )
        .filter(col("n_writes") > 1)
    )
    return (
        lookup(writes_df, originals_df, content_keys, "inner")
        .filter(col("path") != col("original.path"))
        .select(
            "file_id",
            "entity",
            "path",
            col("original.file_id").alias("original_file_id"),
            seconds_between(col("original.landed_at"), col("landed_at")).alias(
                "delay_seconds"
            ),
        )
    )


def compute_freshness(
    log_df: DataFrame, as_of: datetime, stale_after: timedelta = STALE_AFTER
) -> DataFrame:
    """Return each entity's last delivery time, longest gap between deliveries and staleness flag."""
    landed_at = col("landed_at")
    previous_landed_at = col("previous")
    # Non-data writes get a null timestamp so that their entity still appears in the report.
    deliveries_df = (
        get_entity_writes(log_df.filter(landed_at < at(as_of)))
        .select("entity", when(col("is_data_file"), landed_at).alias("landed_at"))
        .distinct()
    )
    gaps_df = apply_window_lookups(
        deliveries_df,
        ["entity"],
        "landed_at",
        time_bucket("landed_at"),
        previous=max_before("landed_at"),
    )
    last_landed_at = F.max(landed_at)
    return gaps_df.groupBy("entity").agg(
        last_landed_at.alias("last_landed_at"),
        seconds_between(last_landed_at, at(as_of)).alias("age_seconds"),
        F.max(seconds_between(previous_landed_at, landed_at)).alias(
            "longest_gap_seconds"
        ),
        count_if(landed_at > previous_landed_at + interval(stale_after)).alias(
            "n_long_gaps"
        ),
        coalesce(last_landed_at < at(as_of - stale_after), lit(True)).alias("is_stale"),
    )


def audit_watermarks(
    log_df: DataFrame,
    watermarks_df: DataFrame,
    as_of: datetime,
    stale_after: timedelta = STALE_AFTER,
) -> DataFrame:
    """Check stored watermarks against the storage log and return one ``finding`` per entity.

    ``no_folder``: no writes match the exact entity name. ``never_loaded``: there is data but no
    watermark. ``in_future``: the watermark is after ``as_of`` and blocks every load. ``behind``:
    files have been pending for longer than ``stale_after``. Otherwise ``ok``. The backlog consists
    of the files that landed after the watermark.
    """
    landed_at = col("landed_at")
    watermark = col("last_watermark")
    last_watermarks_df = watermarks_df.select("entity", "last_watermark")
    is_pending = col("is_data_file") & (landed_at > coalesce(watermark, at(EPOCH)))
    backlog_df = (
        lookup(
            get_entity_writes(log_df.filter(landed_at < at(as_of))),
            last_watermarks_df,
            ["entity"],
        )
        .groupBy("entity")
        .agg(
            count_if(is_pending).alias("pending_files"),
            F.sum(when(is_pending, col("size_bytes")).otherwise(0)).alias(
                "pending_bytes"
            ),
            F.min(when(is_pending, landed_at)).alias("pending_since"),
        )
    )
    finding = (
        when(col("pending_files").isNull(), "no_folder")
        .when(watermark.isNull() & (col("pending_files") > 0), "never_loaded")
        .when(watermark > at(as_of), "in_future")
        .when(col("pending_since") < at(as_of - stale_after), "behind")
        .otherwise("ok")
    )
    return last_watermarks_df.join(backlog_df, "entity", "full").withColumn(
        "finding", finding
    )
