"""A classifier that predicts late-arriving rows.

The model is naive Bayes over categorical features: each value shifts the log odds of being late
according to how its late rate differs from the overall rate. It is fitted in one aggregation and
stored as a human-readable table.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    inline,
    lit,
    log,
    struct,
)

from landfall.operators.mapping import to_column
from landfall.storage.scratch import materialize_with_metrics

# Pseudo-count that smooths each value's late rate towards the overall rate, so that a rare value
# cannot get an extreme weight from a small sample.
_PRIOR_ROWS = 200


@dataclass(frozen=True)
class LatenessModel:
    """A fitted model: base log odds and ``weights``, with one row per ``feature`` and ``value``."""

    features: Mapping[str, str | Column]
    base_log_odds: float
    weights: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, features: Mapping[str, str | Column]) -> LatenessModel:
        """Fit the model on rows with an ``is_late`` label. Null is treated as its own category."""
        feature_structs = [
            struct(lit(name).alias("feature"), _cast_to_string(expr).alias("value"))
            for name, expr in features.items()
        ]
        counts, totals = materialize_with_metrics(
            df.select("is_late", inline(array(*feature_structs)))
            .groupBy("feature", "value")
            .agg(count("*").alias("n"), count_if("is_late").alias("n_late")),
            "lateness-model",
            n=F.sum("n"),
            n_late=F.sum("n_late"),
        )
        n, n_late = ((totals[name] or 0) / len(features) for name in ("n", "n_late"))
        base_rate = (n_late + 1) / (n + 2)
        base_log_odds = math.log(base_rate / (1 - base_rate))
        smoothed_rate = (col("n_late") + _PRIOR_ROWS * base_rate) / (
            col("n") + _PRIOR_ROWS
        )
        weight = log(smoothed_rate / (1 - smoothed_rate)) - base_log_odds
        return cls(features, base_log_odds, counts.withColumn("weight", weight))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the probability that a row is late. Unseen values get zero weight."""
        log_odds = col("_log_odds")
        scored = df.withColumn("_log_odds", lit(self.base_log_odds))
        for name, expr in self.features.items():
            weights = self.weights.filter(col("feature") == name).select(
                col("value").alias("_value"), col("weight").alias("_weight")
            )
            scored = (
                scored.join(
                    weights, _cast_to_string(expr).eqNullSafe(col("_value")), "left"
                )
                .withColumn("_log_odds", log_odds + coalesce("_weight", lit(0.0)))
                .drop("_value", "_weight")
            )
        return scored.withColumn("score", 1 / (1 + exp(-log_odds))).drop("_log_odds")


def _cast_to_string(feature: str | Column) -> Column:
    return to_column(feature).cast("string")
