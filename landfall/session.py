"""SparkSession setup with the recommended settings for these jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

FORCE_SKEW_SPLIT = "spark.sql.adaptive.forceOptimizeSkewedJoin"
FILE_LOOKUP_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # INT96, the default, carries no statistics, so filters on it cannot skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if the next stage then needs an extra shuffle.
    FORCE_SKEW_SPLIT: "true",
    # Listing explicit file paths uses one task per path, up to this limit. The default is 10,000.
    FILE_LOOKUP_TASKS: "200",
    # Capturing the Python call site costs milliseconds per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The recommended settings affect only performance, not results."""
    builder = SparkSession.builder.appName("landfall")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def apply_recommended_setting(spark: SparkSession, setting: str) -> None:
    """Apply a recommended setting to an existing session, unless it is already set."""
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, RECOMMENDED_SETTINGS[setting])
