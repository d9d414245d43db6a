"""Predefined queries that run the models on an ERP export directory."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from landfall.functions.frames import create_local_df, union_all
from landfall.functions.times import EPOCH, at
from landfall.ledger.postings import COMPANY_CODE
from landfall.models.deliveries import (
    compute_file_metrics,
    flag_anomalous_days,
    compute_row_metrics,
)
from landfall.models.lateness import LatenessModel
from landfall.models.renames import suggest_renames
from landfall.models.volume import compute_daily_volumes, forecast
from landfall.operators.versions import VERSION_KEY, deduplicate_versions, is_late
from landfall.sources.csv_files import explode_csv_fields, split_into_records
from landfall.sources.json_lines import explode_json_fields, split_into_lines
from landfall.sources.tables import (
    CHANGE_FEEDS,
    read_change_feeds,
    read_table,
    read_text_files,
)
from landfall.storage.scratch import materialize

_LATENESS_FEATURES = {"posting_type": "posting_type", "company": COMPANY_CODE}


def volume_forecast(
    spark: SparkSession,
    sf_dir: str,
    train_start: date = date(2024, 1, 1),
    forecast_start: date = date(2024, 3, 18),
    n_days: int = 14,
) -> DataFrame:
    """Return predicted and actual daily row counts per change feed, to size the nightly run."""
    entities = create_local_df(
        spark, [(name,) for name in CHANGE_FEEDS], "entity string"
    )
    changes = read_change_feeds(spark, sf_dir, "landed_at")
    forecast_end = forecast_start + timedelta(days=n_days - 1)
    return forecast(
        compute_daily_volumes(changes, entities, train_start, forecast_end),
        forecast_start,
    )


def late_row_model(
    spark: SparkSession, sf_dir: str, train_end: datetime = datetime(2024, 3, 1)
) -> DataFrame:
    """Fit a lateness model on postings that landed before ``train_end`` and score the rest."""
    versions = (
        deduplicate_versions(read_table(spark, sf_dir, "ledger_postings"))
        .filter(col("modified_at") > at(EPOCH))
        .withColumn("is_late", is_late())
    )
    is_training = col("landed_at") < at(train_end)
    model = LatenessModel.fit(versions.filter(is_training), _LATENESS_FEATURES)
    return model.score(versions.filter(~is_training)).select(
        *VERSION_KEY, "is_late", "score"
    )


def unusual_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag the days on which an entity's volume, nulls or lateness suggest a broken export."""
    metrics = [
        compute_row_metrics(name, read_table(spark, sf_dir, name), time_field)
        for name, time_field in CHANGE_FEEDS.items()
    ]
    metrics.append(compute_file_metrics(read_table(spark, sf_dir, "landing_files")))
    return flag_anomalous_days(materialize(union_all(metrics), "delivery-metrics"))


def suggest_column_renames(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect likely field renames in JSON and CSV entities and suggest a mapping for each."""
    cell_dfs = [
        explode_json_fields(split_into_lines(read_text_files(spark, sf_dir, "json"))),
        explode_csv_fields(split_into_records(read_text_files(spark, sf_dir, "csv"))),
    ]
    columns = ["entity", "landed_at", "field_name", col("value").cast("string")]
    return suggest_renames(union_all(df.select(columns) for df in cell_dfs))
