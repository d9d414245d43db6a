"""Predefined ledger control queries over an ERP export directory."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from landfall.ledger import controls
from landfall.sources.tables import read_table


def unbalanced_vouchers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return unbalanced vouchers, which indicate postings that were never loaded."""
    return controls.find_unbalanced_vouchers(
        read_table(spark, sf_dir, "ledger_postings")
    )


def closed_period_changes(
    spark: SparkSession,
    sf_dir: str,
    month: date = date(2024, 1, 1),
    closed_at: datetime = datetime(2024, 2, 1),
) -> DataFrame:
    """Return postings from later loads that changed a closed month."""
    postings_df = read_table(spark, sf_dir, "ledger_postings")
    return controls.find_changes_since_close(postings_df, month, closed_at)


def account_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return control totals per account and heading, for reconciliation with the source system."""
    postings_df = read_table(spark, sf_dir, "ledger_postings")
    return controls.roll_up_account_totals(
        postings_df, read_table(spark, sf_dir, "ledger_accounts")
    )


def correction_chains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each correction's original posting, or a status marking its chain broken or cyclic."""
    return controls.trace_corrections(read_table(spark, sf_dir, "ledger_postings"))


def audit_sample(spark: SparkSession, sf_dir: str, size: int = 25) -> DataFrame:
    """Return a deterministic sample of each company's current postings."""
    return controls.sample_per_company(
        read_table(spark, sf_dir, "ledger_postings"), size
    )
