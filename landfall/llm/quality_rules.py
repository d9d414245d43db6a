"""Interpretable quality rules: a decision list learned from labelled text statistics.

Sequential covering (IREP; Fürnkranz and Widmer, 1994) grows a conjunction of thresholds on two
thirds of the examples, prunes it on the rest, removes the covered examples and repeats. The list
compiles to a single ordered ``CASE`` expression.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from landfall.functions.frames import prevent_reevaluation
from landfall.llm.relations import sample_labelled_documents, unique_column_name
from landfall.llm.text_statistics import COUNT_FIELDS, RATIO_FIELDS, text_statistics

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_EXAMPLES = 50_000

Features = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold test (``>`` or ``<=``) on one feature."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Features | Column) -> np.ndarray | Column:
        """Evaluate the condition on a mapping of NumPy arrays or a Spark struct column."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions that rejects matching documents."""

    conditions: tuple[Condition, ...]

    def holds(self, features: Features | Column) -> np.ndarray | Column:
        """Return whether all conditions hold for each row."""
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Rejection rules in evaluation order. Documents that match no rule are kept."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, statistics: Column) -> Column:
        """Return the text of the first matching rule, or null if none matches."""
        expression = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            expression = expression.when(rule.holds(statistics), str(rule))
        return expression


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    min_precision: float = 0.9,
    min_support: float = 0.001,
) -> DecisionList:
    """Learn rules that reject documents with ``label`` 0, from at most ``max_examples`` examples.

    Examples that fail the base check are excluded, since rules never apply to them. The list is
    empty if there are no bad examples. See ``sample_labelled_documents`` for null and duplicate
    label handling, and ``fit_decision_list`` for ``min_precision`` and ``min_support``.
    """
    sample = sample_labelled_documents(
        docs, labels, text_statistics("text"), max_examples
    )
    sample = sample.filter(~_fails_base_check(col("features"))).select(
        "draw", "label", "features.*"
    )
    examples = sample.toArrow().sort_by("draw")
    features = {name: examples[name].to_numpy() for name in RATIO_FIELDS}
    return fit_decision_list(
        features, examples["label"].to_numpy() == 0, min_precision, min_support
    )


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the ``text_statistics`` counts, ``base_failed``, ``kept`` and ``rejected_by``.

    The base check rejects texts with fewer than 50 words (including null and empty texts) or more
    than 50% repetition. The rules apply to the rest. Rows are evaluated independently, so duplicate
    rows and null ids need no special handling. Existing columns with the same names are replaced.
    """
    temp_col = unique_column_name(docs, "statistics")
    statistics = col(temp_col)
    reason = _rejection_reason(statistics, rules)
    columns = {field: statistics[field] for field in COUNT_FIELDS}
    columns.update(
        base_failed=_fails_base_check(statistics),
        kept=reason.isNull(),
        rejected_by=reason,
    )
    stats_df = docs.withColumn(temp_col, prevent_reevaluation(text_statistics("text")))
    return stats_df.withColumns(columns).drop(temp_col)


def drop_low_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that ``apply_quality_rules`` marks as kept, with their columns unchanged."""
    temp_col = unique_column_name(docs, "statistics")
    stats_df = docs.withColumn(temp_col, prevent_reevaluation(text_statistics("text")))
    return stats_df.filter(_rejection_reason(col(temp_col), rules).isNull()).drop(
        temp_col
    )


def fit_decision_list(
    features: Features, is_bad: np.ndarray, min_precision: float, min_support: float
) -> DecisionList:
    """Learn rules until the bad examples are covered or no candidate rule qualifies.

    A rule qualifies if its precision is at least ``min_precision``, and the bad examples it covers
    number at least two and make up at least a ``min_support`` fraction of all examples.
    """
    min_count = max(2, min_support * len(is_bad))
    rules = []
    while is_bad.sum() >= min_count:
        held_out = np.where(is_bad, np.cumsum(is_bad), np.cumsum(~is_bad)) % 3 == 0
        conditions = _grow_rule(_select_rows(features, ~held_out), is_bad[~held_out])
        prefix_scores = {}
        for length in range(1, len(conditions) + 1):
            covered = Rule(conditions[:length]).holds(features)
            if (covered & is_bad).sum() >= max(
                min_count, min_precision * covered.sum()
            ):
                prefix_scores[length] = np.where(is_bad, 1, -1)[
                    covered & held_out
                ].sum()
        if not prefix_scores:
            break
        rules.append(Rule(conditions[: max(prefix_scores, key=prefix_scores.get)]))
        uncovered = ~rules[-1].holds(features)
        features = _select_rows(features, uncovered)
        is_bad = is_bad[uncovered]
    return DecisionList(tuple(rules))


def _grow_rule(features: Features, is_bad: np.ndarray) -> tuple[Condition, ...]:
    """Greedily add conditions until only bad examples are covered or no split has positive gain."""
    conditions = []
    while not is_bad.all():
        splits = [
            split
            for column in features.items()
            for split in _find_best_splits(*column, is_bad)
        ]
        if not splits:
            break
        conditions.append(max(splits, key=operator.itemgetter(0))[1])
        covered = conditions[-1].holds(features)
        features, is_bad = _select_rows(features, covered), is_bad[covered]
    return tuple(conditions)


def _find_best_splits(
    feature: str, values: np.ndarray, is_bad: np.ndarray
) -> Sequence[tuple[tuple[float, float], Condition]]:
    """Find the best threshold in each direction by FOIL gain, with its margin as a tie-breaker."""
    order = np.argsort(values)
    values = values[order]
    cumulative_bad = np.cumsum(is_bad[order])
    split_idx = np.flatnonzero(np.diff(values) > 0)
    if not len(split_idx) or not cumulative_bad[-1]:
        return []
    counts_by_direction = {
        True: (
            cumulative_bad[-1] - cumulative_bad[split_idx],
            len(values) - split_idx - 1,
        ),
        False: (cumulative_bad[split_idx], split_idx + 1),
    }
    splits = []
    for above, (n_bad, n_covered) in counts_by_direction.items():
        gains = n_bad * np.log2(np.maximum(n_bad, 1) / n_covered / is_bad.mean())
        low, high = values[split_idx[gains.argmax()] :][:2]
        if gains.max() > 1e-9:
            score = (round(gains.max(), 9), (high - low) / values.std())
            splits.append((score, Condition(feature, above, float(low + high) / 2)))
    return splits


def _select_rows(features: Features, mask: np.ndarray) -> Features:
    return {name: values[mask] for name, values in features.items()}


def _fails_base_check(statistics: Column) -> Column:
    n_words = statistics["n_words"]
    n_repeated = statistics["n_repeat_words"]
    return (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEAT_PERCENT * n_words)


def _rejection_reason(statistics: Column, rules: DecisionList) -> Column:
    return when(_fails_base_check(statistics), "base check").otherwise(
        rules.first_match(statistics)
    )
