"""The configuration table, which defines each entity's target, load mode and schedule.

The table is maintained manually and has no constraints. Its columns are ``entity_name``,
``target_schema``, ``target_table``, ``refresh_frequency``, ``last_processed_timestamp``,
``is_active``, ``incremental_load`` and ``incremental_field``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    lit,
    lower,
    struct,
    timestamp_add,
    trim,
    when,
)

from landfall.functions.frames import get_columns_except
from landfall.functions.times import at
from landfall.plans.spec import DEFAULT_TIME_FIELD, EntitySpec
from landfall.plans.watermarks import with_watermarks
from landfall.storage.zone import Target

# Maps each refresh frequency to its calendar unit.
_PERIODS = {"hourly": "HOUR", "daily": "DAY", "weekly": "WEEK", "monthly": "MONTH"}


def get_entity_settings(config: DataFrame) -> DataFrame:
    """Return one row of settings per non-null ``entity``.

    An entity with conflicting rows is flagged ``is_conflict`` and must not be loaded.
    """
    settings = struct(get_columns_except(config, "entity_name"))
    return (
        config.filter(col("entity_name").isNotNull())
        .groupBy(col("entity_name").alias("entity"))
        .agg(F.min(settings).alias("least"), F.max(settings).alias("greatest"))
        .select(
            "entity", "least.*", (col("least") != col("greatest")).alias("is_conflict")
        )
    )


def get_due_settings(
    config: DataFrame, as_of: datetime, last_processed: DataFrame | None = None
) -> DataFrame:
    """Return the settings of active entities that have never run or are due for a refresh.

    Adds ``frequency`` and ``due_at``. An unknown frequency never triggers a refresh.
    ``last_processed`` holds the run times recorded by jobs; the last run is the later of that
    time and the one in the configuration table.
    """
    active_df = get_entity_settings(config).filter(
        col("is_active") & ~col("is_conflict")
    )
    last_run = col("last_processed_timestamp")
    if last_processed is not None:
        recorded_runs = last_processed.select("entity", last_run.alias("recorded_run"))
        active_df = active_df.join(recorded_runs, "entity", "left")
        last_run = greatest(last_run, "recorded_run")
    frequency = lower(trim("refresh_frequency"))
    due_at = coalesce(
        *(
            when(frequency == name, timestamp_add(unit, lit(1), last_run))
            for name, unit in _PERIODS.items()
        )
    )
    return (
        active_df.withColumns({"frequency": frequency, "due_at": due_at})
        .filter(last_run.isNull() | (col("due_at") <= at(as_of)))
        .drop("recorded_run")
    )


def get_due_specs(
    config: DataFrame, as_of: datetime, last_processed: DataFrame | None = None
) -> list[EntitySpec]:
    """Return an ``EntitySpec`` for each due entity that has a target."""
    return [
        EntitySpec(
            name=row.entity,
            target=Target(row.target_schema, row.target_table),
            incremental=row.incremental_load is not False,
            time_field=row.time_field,
        )
        for row in get_due_settings(config, as_of, last_processed)
        .filter(_qualified_target_name().isNotNull())
        .withColumn("time_field", _time_field())
        .collect()
    ]


def plan_loads(
    config: DataFrame, folders: DataFrame, watermarks: DataFrame
) -> DataFrame:
    """Return the load mode or skip reason for each configured or discovered ``entity``."""
    action = (
        when(col("is_conflict").isNull(), "unconfigured")
        .when(col("is_conflict"), "conflict")
        .when(~col("is_active").eqNullSafe(True), "inactive")
        .when(_qualified_target_name().isNull(), "no_target")
        .when(col("has_folder").isNull(), "no_folder")
        .when(col("incremental_load").eqNullSafe(False), "full")
        .otherwise("incremental")
    )
    is_incremental = col("action") == "incremental"
    entities = get_entity_settings(config).join(
        folders.select("entity", lit(True).alias("has_folder")), "entity", "full"
    )
    return (
        with_watermarks(entities, watermarks)
        .withColumn("action", action)
        .select(
            "entity",
            "action",
            when(
                col("action").isin("full", "incremental"), _qualified_target_name()
            ).alias("target"),
            when(is_incremental, _time_field()).alias("incremental_field"),
            when(is_incremental, col("last_watermark")).alias("from_watermark"),
        )
    )


def _qualified_target_name() -> Column:
    return concat("target_schema", lit("."), "target_table")


def _time_field() -> Column:
    return coalesce("incremental_field", lit(DEFAULT_TIME_FIELD))
