"""Incrementally aggregated metrics on incoming data.

Each monitor reduces a micro-batch to partial aggregates and merges them with the stored ones, so
late data is never dropped and results do not depend on batch boundaries.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct

from landfall.functions.times import (
    EPOCH,
    HOUR,
    at,
    from_micros,
    interval,
    timedelta_to_micros,
    time_bucket,
)
from landfall.jobs.merge import merge
from landfall.ledger.postings import sum_amounts
from landfall.operators.versions import is_deletion, is_late
from landfall.sources.storage_log import get_data_file_writes
from landfall.storage.table import CuratedTable, Load
from landfall.streaming.sink import stream_to_table

# Maximum gap between consecutive files of the same export.
BURST_GAP = timedelta(minutes=30)


def track_hourly_volume(
    postings: DataFrame, accounts: DataFrame, table: CuratedTable, checkpoint: str
) -> None:
    """Maintain counts and the gross amount per modification hour and account type."""
    keys = ["hour_start", "account_type"]

    def aggregate_volume(df: DataFrame) -> DataFrame:
        counts = (
            F.sum(name).alias(name) for name in ("n_rows", "n_deletions", "n_late")
        )
        return df.groupBy(keys).agg(
            *counts, sum_amounts("gross_amount").alias("gross_amount")
        )

    def merge_batch(load: Load, batch_df: DataFrame) -> None:
        enriched_df = batch_df.join(
            accounts.select("account_id", "account_type"), "account_id", "left"
        )
        merge(load, aggregate_volume(enriched_df), keys, aggregate_volume)

    metrics_df = postings.filter(col("modified_at") > at(EPOCH)).select(
        "account_id",
        from_micros(time_bucket("modified_at") * timedelta_to_micros(HOUR)).alias(
            "hour_start"
        ),
        lit(1).alias("n_rows"),
        is_deletion(postings).cast("int").alias("n_deletions"),
        is_late().cast("int").alias("n_late"),
        F.abs("amount").alias("gross_amount"),
    )
    stream_to_table(metrics_df, table, checkpoint, merge_batch)


def track_files(log: DataFrame, table: CuratedTable, checkpoint: str) -> None:
    """Maintain one row per data file path in a storage log; read with ``read_file_registry``."""

    def aggregate_by_path(writes: DataFrame) -> DataFrame:
        return writes.groupBy("path", "entity").agg(
            F.sum("n_writes").alias("n_writes"),
            *(
                F.min(name).alias(name)
                for name in ("first_write", "min_size", "min_checksum")
            ),
            *(F.max(name).alias(name) for name in ("max_size", "max_checksum")),
        )

    writes = get_data_file_writes(log).select(
        "path",
        "entity",
        lit(1).cast("bigint").alias("n_writes"),
        struct("landed_at", "file_id", "checksum").alias("first_write"),
        *(col("size_bytes").alias(name) for name in ("min_size", "max_size")),
        *(col("checksum").alias(name) for name in ("min_checksum", "max_checksum")),
    )
    stream_to_table(
        writes,
        table,
        checkpoint,
        lambda load, df: merge(load, df, ["path"], aggregate_by_path),
    )


def read_file_registry(table: CuratedTable) -> DataFrame:
    """Return each path's first write, its overwrite count and whether its content changed.

    A stream loads only the first write; overwrites are never read.
    """
    sizes_differ = col("min_size") != col("max_size")
    checksums_differ = col("first_write.checksum").isNotNull() & (
        col("min_checksum") != col("max_checksum")
    )
    return table.read().select(
        "path",
        "entity",
        "first_write.file_id",
        "first_write.landed_at",
        (col("n_writes") - 1).alias("n_overwrites"),
        (sizes_differ | checksums_differ).alias("content_changed"),
    )


def track_bursts(
    log: DataFrame, table: CuratedTable, checkpoint: str, gap: timedelta = BURST_GAP
) -> None:
    """Sessionize writes into one row per entity and burst, splitting on gaps longer than ``gap``.

    Writes in the same ``gap``-sized time bucket always share a burst, so they are pre-aggregated.
    This leaves at most one row per bucket to sort, regardless of an entity's write volume.
    """

    def merge_batch(load: Load, batch_df: DataFrame) -> None:
        buckets = _aggregate_spans(
            batch_df.withColumn("span", time_bucket("first_landed_at", gap))
        )
        load.declare(buckets.schema)
        cutoff = batch_df.select(F.min("first_landed_at") - interval(gap)).scalar()
        files = load.files_with(
            lambda bursts: bursts.filter(col("last_landed_at") >= cutoff)
        )

        entity_window = Window.partitionBy("entity").orderBy("first_landed_at")
        preceding_window = entity_window.rowsBetween(Window.unboundedPreceding, -1)
        session_end = F.max("last_landed_at").over(preceding_window) + interval(gap)
        sessionized_df = (
            load.read(paths=files)
            .unionByName(buckets)
            .withColumn("starts_burst", col("first_landed_at") > session_end)
            .withColumn("span", count_if("starts_burst").over(entity_window))
        )
        load.rewrite(files, _aggregate_spans(sessionized_df))

    writes = get_data_file_writes(log).select(
        "entity",
        col("landed_at").alias("first_landed_at"),
        col("landed_at").alias("last_landed_at"),
        lit(1).alias("n_files"),
        col("size_bytes").alias("total_bytes"),
    )
    stream_to_table(writes, table, checkpoint, merge_batch)


def _aggregate_spans(df: DataFrame) -> DataFrame:
    return (
        df.groupBy("entity", "span")
        .agg(
            F.min("first_landed_at").alias("first_landed_at"),
            F.max("last_landed_at").alias("last_landed_at"),
            F.sum("n_files").alias("n_files"),
            F.sum("total_bytes").alias("total_bytes"),
        )
        .drop("span")
    )
