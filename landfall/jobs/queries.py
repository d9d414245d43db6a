"""Predefined job runs over an ERP export directory.

The export is never modified. Each run writes to a new directory in the cluster's shared scratch
space and returns the results read back from it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit

from landfall.audits.profile import count_populated_values
from landfall.audits.reconcile import filter_landed_before_last_load
from landfall.functions.frames import create_local_df, union_all
from landfall.functions.times import truncate_to_month
from landfall.jobs.batch import load_batch
from landfall.jobs.configured import run_configured_batch
from landfall.jobs.maintenance import (
    backfill,
    purge_superseded,
    release_quarantine,
    reload_period,
    remove_duplicates,
)
from landfall.jobs.report import LOADED, NO_NEW_DATA, raise_on_failure
from landfall.jobs.slices import load_in_slices
from landfall.ledger.postings import POSTING_MAPPING, build_posting_rules
from landfall.operators.increments import MissingTimeField
from landfall.operators.validation import ForeignKeyRule
from landfall.operators.versions import VERSION_KEY
from landfall.plans.spec import EntitySpec
from landfall.sources.raw_zone import RawZone
from landfall.sources.tables import (
    ENTITY_TABLES,
    QUARTER_CLOSE,
    TABLE_SUFFIX,
    read_table,
    table_path,
    create_working_zone,
)
from landfall.storage.scratch import new_scratch_path
from landfall.storage.zone import CuratedZone

_FEBRUARY = datetime(2024, 2, 1)
_MARCH = datetime(2024, 3, 1)


def configured_batch_load(
    spark: SparkSession, sf_dir: str, clock: datetime = QUARTER_CLOSE
) -> DataFrame:
    """Load the configured entities that are due and return one row per entity that ran.

    Incremental entities missing their timestamp column are skipped. Any other failure raises.
    """
    report_df = _run_configured(create_working_zone(spark, sf_dir), sf_dir, clock)
    return report_df.filter(col("status").isin(LOADED, NO_NEW_DATA)).select(
        "entity", "target", "mode", "n_rows", "last_watermark"
    )


def route_targets(
    spark: SparkSession, sf_dir: str, clock: datetime = QUARTER_CLOSE
) -> DataFrame:
    """Run the configured batch and return row and populated-value counts per target column."""
    zone = create_working_zone(spark, sf_dir)
    _run_configured(zone, sf_dir, clock)
    schema = "target string, column_name string, n_rows bigint, n_filled bigint"
    profile_dfs = (
        count_populated_values(spark.table(target.sql_name)).withColumn(
            "target", lit(str(target))
        )
        for target in zone.targets()
    )
    return union_all([create_local_df(spark, [], schema), *profile_dfs])


def append_to_existing_target(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append a batch to the curated stock movements with schema evolution and return all rows."""
    zone = create_working_zone(spark, sf_dir)
    table = zone.table("stock_moves")
    table.adopt(table_path(sf_dir, "curated_moves"))
    raise_on_failure(
        load_batch(_create_raw_zone(spark, sf_dir), zone, [EntitySpec("stock_moves")])
    )
    return table.read(like=read_table(spark, sf_dir, "stock_moves").schema).select(
        *VERSION_KEY,
        "quantity",
        "place.site",
        "place.bin",
        "serials",
        "modified_at",
        "processing_time",
        "landed_at",
    )


def _create_raw_zone(spark: SparkSession, data_dir: str) -> RawZone:
    return RawZone(spark, data_dir, TABLE_SUFFIX)


def _run_configured(zone: CuratedZone, data_dir: str, clock: datetime) -> DataFrame:
    config_df = read_table(zone.spark, data_dir, "entity_config")
    export_config_df = config_df.filter(col("entity_name").isin(*ENTITY_TABLES))
    report_df = run_configured_batch(
        _create_raw_zone(zone.spark, data_dir), zone, export_config_df, clock
    )
    return raise_on_failure(report_df, excused=MissingTimeField)
