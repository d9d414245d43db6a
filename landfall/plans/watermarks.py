"""Watermark lookups, update requests and incremental load previews."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    max_by,
    struct,
    when,
)

from landfall.functions.frames import prevent_reevaluation
from landfall.functions.times import (
    EPOCH,
    at,
    parse_watermark_text,
    seconds_between,
    time_bucket,
)
from landfall.operators.keyed import lookup
from landfall.operators.ordered import apply_window_lookups, previous_row
from landfall.storage.control import WatermarkTable
from landfall.storage.scratch import materialize


def with_watermarks(df: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Add each ``entity``'s ``last_watermark``. If missing, use the epoch and set ``first_run``."""
    stored_watermark = col("last_watermark")
    return lookup(
        df, watermarks.select("entity", "last_watermark"), ["entity"]
    ).withColumns(
        {
            "last_watermark": coalesce(stored_watermark, at(EPOCH)),
            "first_run": stored_watermark.isNull(),
        }
    )


def get_watermark(watermarks: DataFrame, entity: str) -> datetime | None:
    """Collect an entity's watermark to the driver so that filters on it can be pushed down."""
    row = watermarks.filter(col("entity") == entity).select("last_watermark").first()
    return row.last_watermark if row else None


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse each request's ``watermark_text`` into a UTC ``watermark`` and add ``is_valid``."""
    watermark = prevent_reevaluation(parse_watermark_text(col("watermark_text")))
    parsed_df = requests.withColumn("watermark", watermark)
    return parsed_df.withColumn("is_valid", col("watermark").isNotNull())


def apply_requests(table: WatermarkTable, requests: DataFrame) -> DataFrame:
    """Upsert each entity's latest valid request and return the full watermark table.

    Requests are ordered by ``requested_at`` and ``update_id``. Each overwrites the previous value,
    so only the last needs to be written. ``action`` is ``inserted``, ``updated`` or ``kept``.
    """
    latest_requests = materialize(
        parse_requests(requests)
        .filter("is_valid")
        .groupBy("entity")
        .agg(
            max_by("watermark", struct("requested_at", "update_id")).alias(
                "last_watermark"
            ),
            count("*").alias("n_applied"),
        ),
        "watermark-requests",
    )
    existing_entities = table.read().select("entity", lit(True).alias("was_known"))
    table.upsert(latest_requests)
    action = (
        when(col("was_known").isNull(), "inserted")
        .when(col("n_applied").isNotNull(), "updated")
        .otherwise("kept")
    )
    return (
        table.read()
        .join(latest_requests.select("entity", "n_applied"), "entity", "left")
        .join(existing_entities, "entity", "left")
        .select(
            "entity",
            "last_watermark",
            coalesce("n_applied", lit(0)).alias("n_applied"),
            action.alias("action"),
        )
    )


def find_rewinds(requests: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Return the valid requests that rewind a watermark, causing rows to be appended again."""
    windowed_df = apply_window_lookups(
        parse_requests(requests)
        .filter("is_valid")
        .withColumn("turn", struct("requested_at", "update_id")),
        ["entity"],
        "turn",
        time_bucket("requested_at"),
        before=previous_row("watermark"),
    )
    previous_watermark = coalesce("before.watermark", "last_watermark")
    return (
        with_watermarks(windowed_df, watermarks)
        .filter(col("watermark") < previous_watermark)
        .select(
            "update_id",
            "entity",
            "requested_at",
            previous_watermark.alias("previous_watermark"),
            "watermark",
            seconds_between(col("watermark"), previous_watermark).alias("seconds_back"),
        )
    )


def preview_increments(
    entities: DataFrame, df: DataFrame, watermarks: DataFrame
) -> DataFrame:
    """Preview a batch run: each entity's row counts relative to its watermark, and the next one.

    ``df`` must have ``entity`` and ``modified_at`` columns.
    """
    modified_at = col("modified_at")
    watermark = col("last_watermark")
    conditions = {
        "n_new": modified_at > watermark,
        "n_tied": modified_at == watermark,
        "n_older": modified_at < watermark,
        "n_untimed": modified_at.isNull(),
    }
    counts = (
        with_watermarks(df, watermarks)
        .groupBy("entity")
        .agg(
            F.max(modified_at).alias("newest"),
            *(count_if(c).alias(n) for n, c in conditions.items()),
        )
    )
    return (
        with_watermarks(entities, watermarks)
        .join(counts, "entity", "left")
        .select(
            "entity",
            "last_watermark",
            *(coalesce(name, lit(0)).alias(name) for name in conditions),
            greatest("last_watermark", "newest").alias("next_watermark"),
        )
    )


def index_file_times(df: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Return each file's ``modified_at`` range and a ``must_read`` flag for the next run."""
    modified_at = col("modified_at")
    file_stats = df.groupBy("entity", "file_id").agg(
        count("*").alias("n_rows"),
        count_if(modified_at.isNull()).alias("n_untimed"),
        F.min(modified_at).alias("min_time"),
        F.max(modified_at).alias("max_time"),
    )
    must_read = coalesce(col("max_time") > col("last_watermark"), lit(False))
    return with_watermarks(file_stats, watermarks).select(
        *file_stats.columns, must_read.alias("must_read")
    )
