"""Accounting controls for a loaded ledger. Each expects the full version history of postings."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    min_by,
    row_number,
    sha2,
    struct,
    when,
)

from landfall.functions.times import at, truncate_to_month
from landfall.ledger.postings import COMPANY_CODE, sum_amounts
from landfall.operators.keyed import lookup
from landfall.operators.links import roll_up, trace_to_origin
from landfall.operators.versions import (
    is_deletion,
    get_current_records,
    latest_version_order,
)
from landfall.storage.scratch import materialize


def find_unbalanced_vouchers(postings_df: DataFrame) -> DataFrame:
    """Return vouchers whose current postings have a nonzero sum or include a null amount."""
    return (
        get_current_records(postings_df)
        .filter(col("voucher").isNotNull())
        .groupBy("voucher")
        .agg(
            count("*").alias("n_postings"),
            count_if(col("amount").isNull()).alias("n_null_amounts"),
            sum_amounts("amount").alias("imbalance"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .filter((col("imbalance") != 0) | (col("n_null_amounts") > 0))
    )


def find_changes_since_close(
    postings_df: DataFrame, month: date, closed_at: datetime
) -> DataFrame:
    """Return records added to, removed from or restated in a month after it was closed.

    A single pass finds both each record's latest version as of the close and its current version.
    """
    is_active_in_month = ~is_deletion(postings_df) & (
        truncate_to_month("accounting_date") == lit(month)
    )
    entry = when(is_active_in_month, struct("account_id", "amount"))
    landed_before_close = col("landed_at") < at(closed_at)
    entry_at_close = col("then")
    current_entry = col("now")
    change_type = (
        when(entry_at_close.isNull(), "added")
        .when(current_entry.isNull(), "removed")
        .otherwise("restated")
    )
    return (
        postings_df.groupBy("rec_id")
        .agg(
            min_by(entry, when(landed_before_close, latest_version_order())).alias(
                "then"
            ),
            min_by(entry, latest_version_order()).alias("now"),
        )
        .filter(~entry_at_close.eqNullSafe(current_entry))
        .select(
            "rec_id",
            change_type.alias("change_type"),
            entry_at_close["account_id"].alias("account_then"),
            current_entry["account_id"].alias("account_now"),
            entry_at_close["amount"].alias("amount_then"),
            current_entry["amount"].alias("amount_now"),
        )
    )


def roll_up_account_totals(postings_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Return totals for each account, including all its descendants in the account hierarchy."""
    direct_totals_df = (
        get_current_records(postings_df)
        .groupBy("account_id")
        .agg(count("*").alias("n_postings"), sum_amounts("amount").alias("balance"))
    )
    nodes_df = accounts_df.join(direct_totals_df, "account_id", "left").select(
        col("account_id").alias("node"),
        col("parent_id").alias("link"),
        lit(1).cast("bigint").alias("n_accounts"),
        coalesce("n_postings", lit(0)).alias("n_postings"),
        coalesce("balance", lit(0)).alias("balance"),
    )
    totals_df = roll_up(nodes_df, ["n_accounts", "n_postings", "balance"])
    return totals_df.withColumnRenamed("node", "account_id")


def trace_corrections(postings_df: DataFrame) -> DataFrame:
    """Trace each correction to its original posting, using only current, non-deleted records."""
    nodes_df = get_current_records(postings_df).select(
        col("rec_id").alias("node"), col("corrects_id").alias("link")
    )
    return trace_to_origin(nodes_df).select(
        col("node").alias("rec_id"),
        "status",
        col("origin").alias("origin_id"),
        col("depth").cast("int"),
    )


def sample_per_company(postings_df: DataFrame, sample_size: int) -> DataFrame:
    """Return each company's first ``sample_size`` current records, ordered by SHA-256 of the ID.

    An auditor can reproduce the sample in the source system. Each task keeps only its first
    ``sample_size`` records per company before the shuffle, avoiding a full sort of large companies.
    """
    company_col = expr(COMPANY_CODE).alias("company_code")
    records_df = get_current_records(postings_df).select(
        company_col, "rec_id", "rec_version", "amount"
    )
    records_df = materialize(records_df, "live-postings")
    hash_window = Window.partitionBy("company_code").orderBy(
        sha2(col("rec_id").cast("string"), 256), "rec_id"
    )
    ranked_df = records_df.withColumn("position", row_number().over(hash_window))
    group_sizes_df = records_df.groupBy("company_code").agg(
        count("*").alias("group_size")
    )
    return lookup(
        ranked_df.filter(col("position") <= sample_size),
        group_sizes_df,
        ["company_code"],
    ).select(
        "company_code", "position", "rec_id", "rec_version", "amount", "group_size"
    )
