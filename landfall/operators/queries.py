"""Predefined queries that transform the entities in an ERP export directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from landfall.functions.times import EPOCH
from landfall.operators.increments import filter_after_watermark
from landfall.operators.mapping import flatten
from landfall.operators.snapshots import (
    diff_snapshots,
    join_snapshot_as_of,
    get_latest_snapshot,
    deduplicate_snapshots,
)
from landfall.operators.versions import (
    VERSION_KEY,
    get_column_changes,
    get_current_records,
    add_validity_intervals,
)
from landfall.plans.watermarks import get_watermark
from landfall.sources.tables import read_table


def incremental_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ledger postings that changed since their stored watermark."""
    watermark = get_watermark(
        read_table(spark, sf_dir, "entity_watermarks"), "ledger_postings"
    )
    postings = read_table(spark, sf_dir, "ledger_postings")
    return filter_after_watermark(postings, "modified_at", watermark or EPOCH).select(
        *VERSION_KEY,
        "company",
        "account_id",
        "amount",
        "memo",
        "is_deleted",
        "modified_at",
    )


def current_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest version of each ledger posting, excluding deleted postings."""
    return get_current_records(read_table(spark, sf_dir, "ledger_postings")).select(
        *VERSION_KEY,
        "company",
        "voucher",
        "account_id",
        "accounting_date",
        "amount",
        "memo",
        "modified_at",
    )


def column_change_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a journal audit trail with the old and new value of each changed column per version."""
    audited_cols = ["debit", "credit", "currency", "due_date", "status", "description"]
    return get_column_changes(read_table(spark, sf_dir, "journal_lines"), audited_cols)


def lines_with_debtor_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each current journal line to its debtor snapshot as of the line's modification time."""
    lines = (
        get_current_records(read_table(spark, sf_dir, "journal_lines"))
        .filter(col("debtor_id").isNotNull())
        .select("rec_id", "debtor_id", "modifieddatetime")
    )
    debtors = read_table(spark, sf_dir, "debtor_snapshots")
    return join_snapshot_as_of(lines, debtors, "debtor_id", "modifieddatetime").select(
        "rec_id",
        "debtor_id",
        "export_at",
        "found",
        "debtor_group",
        "credit_limit",
        "blocked",
    )
