"""Validation rules and curated-zone column mapping for ledger postings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from landfall.functions.times import EPOCH, at
from landfall.operators.validation import ForeignKeyRule, Rule

# The source system uses this value for missing dates.
_NULL_DATE_SENTINEL = "DATE '1900-01-01'"

COMPANY_CODE = "upper(trim(company))"

POSTING_MAPPING = {
    "posting_id": "rec_id",
    "version": "rec_version",
    "company_code": COMPANY_CODE,
    "posted_on": f"if(accounting_date > {_NULL_DATE_SENTINEL}, accounting_date, NULL)",
    "debit": "if(amount < 0, 0, amount)",
    "credit": "if(amount > 0, 0, -amount)",
    "business_unit": "nullif(split_part(dimensions, '-', 1), '')",
    "cost_centre": "nullif(split_part(dimensions, '-', 2), '')",
    "project": "nullif(split_part(dimensions, '-', 3), '')",
    "deleted": "coalesce(is_deleted, false)",
    "changed_at": "modified_at",
}


def build_posting_rules(accounts_df: DataFrame) -> dict[str, Rule]:
    """Build the quarantine rules for postings. Deletions only require a modification timestamp."""
    is_not_deleted = ~col("is_deleted").eqNullSafe(True)
    return {
        "no_time": col("modified_at").isNull() | (col("modified_at") <= at(EPOCH)),
        "no_amount": is_not_deleted & col("amount").isNull(),
        "no_date": is_not_deleted
        & expr(f"accounting_date IS NULL OR accounting_date <= {_NULL_DATE_SENTINEL}"),
        "unknown_account": ForeignKeyRule(
            "account_id", accounts_df, "account_id", where=is_not_deleted
        ),
    }


def sum_amounts(amount_col: str | Column) -> Column:
    """Return the exact decimal sum of the amounts, treating nulls as zero."""
    return coalesce(F.sum(amount_col), lit(0)).cast("decimal(28,2)")
