"""Monthly account balances, maintained incrementally from new postings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from landfall.functions.times import truncate_to_month
from landfall.jobs.merge import merge, merge_versions
from landfall.ledger.postings import sum_amounts
from landfall.operators.versions import DELETED, LANDED_AT, VERSION_KEY, is_deletion
from landfall.storage.table import Load

_RECORDS = "records"
_GROUP_KEYS = ["month", "account_id"]


def update_balances(load: Load, postings: DataFrame) -> None:
    """Apply new postings to a table of ``n_records`` and ``balance`` per account and month.

    The table also stores each record's current contribution so that revised, moved or deleted
    amounts can be retracted. A balance delta is the sum of the rewritten records after the merge
    minus their sum before it, so unchanged records cancel out.
    """
    versions_df = postings.select(
        *VERSION_KEY,
        LANDED_AT,
        DELETED,
        "account_id",
        truncate_to_month("accounting_date").alias("month"),
        "amount",
    )
    before_df = merge_versions(load, versions_df, _RECORDS)
    after_df = load.written(_RECORDS)
    deltas_df = _aggregate_balances(
        _compute_balance_deltas(after_df, 1).unionByName(
            _compute_balance_deltas(before_df, -1)
        )
    )
    merge(load, deltas_df, _GROUP_KEYS, _aggregate_balances)


def _compute_balance_deltas(records_df: DataFrame, sign: int) -> DataFrame:
    return records_df.filter(~is_deletion(records_df)).select(
        *_GROUP_KEYS,
        lit(sign).alias("n_records"),
        (col("amount") * sign).alias("balance"),
    )


def _aggregate_balances(contributions: DataFrame) -> DataFrame:
    return (
        contributions.groupBy(_GROUP_KEYS)
        .agg(
            F.sum("n_records").alias("n_records"),
            sum_amounts("balance").alias("balance"),
        )
        .filter((col("n_records") != 0) | (col("balance") != 0))
    )
