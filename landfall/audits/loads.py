"""Audits of load history and of the rows that watermark-based loading misses."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from landfall.functions.frames import union_all
from landfall.functions.times import (
    EPOCH,
    at,
    truncate_to_day,
    timedelta_to_micros,
    micros_between,
)
from landfall.operators.keyed import deduplicate_by_key
from landfall.operators.mapping import PROCESSING_TIME
from landfall.operators.ordered import apply_window_lookups, max_before, sum_before
from landfall.operators.versions import VERSION_KEY
from landfall.storage.scratch import materialize


def simulate_nightly_loads(df: DataFrame) -> DataFrame:
    """Return nightly batch watermarks and loaded/missed counts per ``entity`` and landing day."""
    return (
        _with_nightly_watermarks(df, ["entity"])
        .groupBy("entity", "day", "previous_watermark", "last_watermark")
        .agg(count("*").alias("n_landed"), count_if("loads").alias("n_loaded"))
        .withColumn("n_missed", col("n_landed") - col("n_loaded"))
    )


def find_missed_versions(history_df: DataFrame) -> DataFrame:
    """Find the versions of one entity that nightly batch runs never load, each with a ``reason``."""
    modified_at = col("modified_at")
    reason = (
        when(modified_at.isNull(), "no_time")
        .when(modified_at <= at(EPOCH), "placeholder")
        .when(modified_at == col("previous_watermark"), "tie")
        .otherwise("late")
    )
    watermarked_df = _with_nightly_watermarks(history_df, [])
    deduplicated_df = deduplicate_by_key(
        watermarked_df, VERSION_KEY, desc("loads"), "landed_at"
    )
    return deduplicated_df.filter(~col("loads")).select(
        *VERSION_KEY,
        "modified_at",
        "landed_at",
        col("previous_watermark").alias("watermark"),
        reason.alias("reason"),
    )


def evaluate_lookback_windows(
    df: DataFrame, windows_in_days: Sequence[int]
) -> DataFrame:
    """Count the versions nightly runs would load and miss, per ``entity`` and lookback window."""
    watermark_lag_micros = micros_between(col("modified_at"), col("previous_watermark"))
    lookback_counts = [
        struct(
            lit(days).alias("lookback_days"),
            count("*").alias("n_versions"),
            count_if(col("behind") < timedelta_to_micros(timedelta(days=days))).alias(
                "n_loaded"
            ),
        )
        for days in windows_in_days
    ]
    return (
        _with_nightly_watermarks(df, ["entity"])
        .groupBy("entity", *VERSION_KEY)
        .agg(
            F.min(when(col("modified_at") > at(EPOCH), watermark_lag_micros)).alias(
                "behind"
            )
        )
        .groupBy("entity")
        .agg(array(*lookback_counts).alias("outcomes"))
        .select("entity", inline("outcomes"))
        .withColumn("n_lost", col("n_versions") - col("n_loaded"))
    )


def get_load_history(curated_df: DataFrame) -> DataFrame:
    """Summarise the rows and new versions that each load added to a curated table.

    Rows with a null processing time count as the first load.
    """
    loaded_at = col(PROCESSING_TIME)
    first_loaded_at = when(count(loaded_at) == count("*"), F.min(loaded_at))
    first_seen_df = curated_df.groupBy(VERSION_KEY).agg(
        first_loaded_at.alias(PROCESSING_TIME)
    )
    load_stats_df = (
        union_all(
            [
                curated_df.select(
                    loaded_at, "modified_at", lit(False).alias("is_debut")
                ),
                first_seen_df.select(loaded_at, lit(True).alias("is_debut")),
            ]
        )
        .groupBy(loaded_at)
        .agg(
            count_if(~col("is_debut")).alias("n_rows"),
            count_if("is_debut").alias("new_versions"),
            F.max("modified_at").alias("newest"),
        )
    )
    return apply_window_lookups(
        load_stats_df,
        [],
        PROCESSING_TIME,
        truncate_to_day(PROCESSING_TIME),
        rows_before=sum_before("n_rows"),
        newest_before=max_before("newest"),
    ).select(
        PROCESSING_TIME,
        "n_rows",
        "new_versions",
        (coalesce("rows_before", lit(0)) + col("n_rows")).alias("total_rows"),
        greatest("newest_before", "newest").alias("high_watermark"),
    )


def count_processed_since(
    curated_df: DataFrame, watermark: datetime | None
) -> DataFrame:
    """Count the rows processed after ``watermark``, or all rows if it is None (first run)."""
    is_new = lit(True) if watermark is None else col(PROCESSING_TIME) > at(watermark)
    return curated_df.agg(
        at(watermark or EPOCH).alias("last_watermark"),
        lit(watermark is None).alias("first_run"),
        count_if(is_new).alias("n_processed"),
        count("*").alias("total_rows"),
    )


def _with_nightly_watermarks(df: DataFrame, keys: list[str]) -> DataFrame:
    """Add the watermarks before and after each row's next nightly run, plus a ``loads`` flag.

    The watermarks come from a daily aggregate. It is materialized so that the planner knows it is
    small enough to broadcast, which avoids shuffling the input rows.
    """
    with_day_df = df.withColumn("day", truncate_to_day("landed_at"))
    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    watermarks_df = (
        with_day_df.groupBy(*keys, "day")
        .agg(F.max("modified_at").alias("newest"))
        .withColumn(
            "previous_watermark",
            greatest(F.max("newest").over(prior_days_window), at(EPOCH)),
        )
        .withColumn("last_watermark", greatest("previous_watermark", "newest"))
        .drop("newest")
    )
    is_loaded = coalesce(col("modified_at") > col("previous_watermark"), lit(False))
    return with_day_df.join(
        materialize(watermarks_df, "nights"), [*keys, "day"]
    ).withColumn("loads", is_loaded)
