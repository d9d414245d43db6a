"""Row-level validation against named rules."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, isnull, lit, when

from landfall.functions.frames import quoted
from landfall.functions.times import interval
from landfall.operators.keyed import lookup
from landfall.operators.mapping import to_column


@dataclass(frozen=True)
class ForeignKeyRule:
    """Rejects rows matching ``where`` whose ``column`` is null or missing from the master table.

    The check uses an outer join rather than a subquery, because only then can Spark split a skewed
    key when the master table is too large to broadcast.
    """

    column: str
    master: DataFrame
    key: str
    where: str | Column = "true"


# A condition that is true when a row violates the rule. A null result is not a violation.
Rule = str | Column | ForeignKeyRule


def is_future_dated(
    time_field: str, arrival_field: str, tolerance: timedelta
) -> Column:
    """Flag rows whose modification time is more than ``tolerance`` after their arrival time.

    A single such row would advance the watermark into the future and block all later loads.
    """
    return col(time_field) > col(arrival_field) + interval(tolerance)


def split_by_rules(
    df: DataFrame, rules: Mapping[str, Rule]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid and invalid. Invalid rows list the violated rules in ``reasons``."""
    checked_df, violations = df, []
    for index, (name, rule) in enumerate(rules.items()):
        if isinstance(rule, ForeignKeyRule):
            match_column = f"_is_known_{index}"
            master_keys = (
                rule.master.select(col(rule.key).alias(rule.column)).dropna().distinct()
            )
            checked_df = lookup(
                checked_df,
                master_keys.withColumn(match_column, lit(True)),
                [rule.column],
            )
            violations.append(when(to_column(rule.where) & isnull(match_column), name))
        else:
            violations.append(when(to_column(rule), name))
    columns = [quoted(name) for name in df.columns]
    reasons = concat_ws(",", *violations)
    return (
        checked_df.filter(reasons == "").select(columns),
        checked_df.filter(reasons != "").select(*columns, reasons.alias("reasons")),
    )
