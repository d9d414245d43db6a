"""Built-in audit queries over an ERP export folder."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from landfall.audits.files import (
    compute_freshness,
    find_redelivered_files,
    find_unmatched_files,
    audit_watermarks,
)
from landfall.audits.loads import (
    get_load_history,
    evaluate_lookback_windows,
    find_missed_versions,
    simulate_nightly_loads,
    count_processed_since,
)
from landfall.audits.profile import profile_columns
from landfall.audits.reconcile import (
    find_mismatched_periods,
    filter_landed_before_last_load,
    find_orphan_keys,
    reconcile,
)
from landfall.audits.sizing import (
    find_hot_keys,
    estimate_lag_quantiles,
    estimate_records_per_period,
)
from landfall.functions.frames import union_entities
from landfall.functions.times import truncate_to_day, truncate_to_month
from landfall.operators.snapshots import get_latest_snapshot
from landfall.operators.versions import (
    VERSION_KEY,
    get_current_records,
    find_version_gaps,
)
from landfall.plans.watermarks import get_watermark
from landfall.sources.tables import (
    CHANGE_FEEDS,
    QUARTER_CLOSE,
    read_change_feeds,
    read_table,
)

_STOCK_MOVEMENT_VALUE_COLUMNS = ["item_no", "quantity", "cost", "modified_at"]


def rows_since(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the curated stock movements processed after the entity's stored watermark."""
    watermark = get_watermark(
        read_table(spark, sf_dir, "entity_watermarks"), "stock_moves"
    )
    counts_df = count_processed_since(
        read_table(spark, sf_dir, "curated_moves"), watermark
    )
    return counts_df.select(lit("stock_moves").alias("entity"), "*")


def curated_load_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise the rows and versions that each load added to the curated stock movements."""
    return get_load_history(read_table(spark, sf_dir, "curated_moves"))


def nightly_load_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report watermark progress and missed row counts per change feed and nightly run."""
    return simulate_nightly_loads(read_change_feeds(spark, sf_dir, "landed_at"))


def missed_rows_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find posting versions that the streaming job would load but nightly batch runs miss."""
    return find_missed_versions(read_table(spark, sf_dir, "ledger_postings"))


def lookback_coverage(
    spark: SparkSession,
    sf_dir: str,
    windows_in_days: Sequence[int] = (0, 1, 3, 7, 14, 30),
) -> DataFrame:
    """Count the versions nightly runs would still miss, per change feed and lookback window."""
    changes_df = read_change_feeds(spark, sf_dir, "landed_at", *VERSION_KEY)
    return evaluate_lookback_windows(changes_df, windows_in_days)


def drifted_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the modification dates on which raw and curated stock movements differ."""
    curated_df = read_table(spark, sf_dir, "curated_moves")
    raw_df = filter_landed_before_last_load(
        read_table(spark, sf_dir, "stock_moves"), curated_df
    )
    mismatched_df = find_mismatched_periods(
        raw_df,
        curated_df,
        truncate_to_day("modified_at"),
        [*VERSION_KEY, *_STOCK_MOVEMENT_VALUE_COLUMNS],
    )
    return mismatched_df.withColumnRenamed("period", "day")


def reconcile_raw_curated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find missing, unexpected, altered or duplicated stock movements in the curated table."""
    curated_df = read_table(spark, sf_dir, "curated_moves")
    raw_df = filter_landed_before_last_load(
        read_table(spark, sf_dir, "stock_moves"), curated_df
    )
    return reconcile(raw_df, curated_df, _STOCK_MOVEMENT_VALUE_COLUMNS)


def column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile every column of the ledger postings per landing month."""
    postings_df = read_table(spark, sf_dir, "ledger_postings")
    return profile_columns(
        postings_df, truncate_to_month("landed_at")
    ).withColumnRenamed("period", "month")


def version_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the version ranges missing from each change feed."""
    return union_entities(
        {
            name: find_version_gaps(read_table(spark, sf_dir, name))
            for name in CHANGE_FEEDS
        }
    )


def orphan_references(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find nonexistent accounts and debtors referenced by current postings and journal lines."""
    accounts_df = read_table(spark, sf_dir, "ledger_accounts").select("account_id")
    debtors_df = get_latest_snapshot(
        read_table(spark, sf_dir, "debtor_snapshots")
    ).select("debtor_id")
    foreign_key_checks = {
        "ledger_postings": {"account_id": accounts_df},
        "journal_lines": {"account_id": accounts_df, "debtor_id": debtors_df},
    }
    return union_entities(
        {
            name: find_orphan_keys(
                get_current_records(read_table(spark, sf_dir, name)),
                valid_ids_by_column,
            )
            for name, valid_ids_by_column in foreign_key_checks.items()
        }
    )


def file_completeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find change feed files that produced no rows or were never logged."""
    changes_df = read_change_feeds(spark, sf_dir, "file_id")
    return find_unmatched_files(
        read_table(spark, sf_dir, "landing_files"), changes_df, CHANGE_FEEDS
    )


def redelivered_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find files redelivered under a new path, which a stream would ingest a second time."""
    return find_redelivered_files(read_table(spark, sf_dir, "landing_files"))


def entity_freshness(
    spark: SparkSession, sf_dir: str, as_of: datetime = QUARTER_CLOSE
) -> DataFrame:
    """Report each entity's last delivery time and whether it is stale for the daily run."""
    return compute_freshness(read_table(spark, sf_dir, "landing_files"), as_of)


def watermark_health(
    spark: SparkSession, sf_dir: str, as_of: datetime = QUARTER_CLOSE
) -> DataFrame:
    """Flag missing, orphaned, future or lagging watermarks and report each entity's backlog."""
    log_df = read_table(spark, sf_dir, "landing_files")
    return audit_watermarks(
        log_df, read_table(spark, sf_dir, "entity_watermarks"), as_of
    )


def approx_changed_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the records changed per change feed and period, to help choose a load strategy."""
    return estimate_records_per_period(
        read_change_feeds(spark, sf_dir, "landed_at", "rec_id")
    )


def approx_lag_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate arrival lag percentiles per change feed, to help size a lookback window."""
    return estimate_lag_quantiles(
        read_change_feeds(spark, sf_dir, "landed_at"), [50, 90, 95, 99]
    )


def approx_hot_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate which accounts, debtors and items appear in at least 1% of rows."""
    key_by_entity = {
        "ledger_postings": "account_id",
        "journal_lines": "debtor_id",
        "stock_moves": "item_no",
    }
    return union_entities(
        {
            name: find_hot_keys(read_table(spark, sf_dir, name), key)
            for name, key in key_by_entity.items()
        }
    )
