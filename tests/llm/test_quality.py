"""Test text statistics against a reference, and both quality models on held-out documents."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from landfall.llm import queries
from landfall.llm.batches import RaggedArray
from landfall.llm.quality_model import (
    FactorisationMachine,
    fit_quality_model,
    score_quality,
)
from landfall.llm.quality_rules import (
    Condition,
    DecisionList,
    Rule,
    fit_decision_list,
    drop_low_quality,
    apply_quality_rules,
)
from tests.llm.support import (
    corpus,
    documents,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)
from tests.support import assert_rows, export_dir, make_df, run_sql

LABEL_SCHEMA = "doc_id bigint, label int"


def reference_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        *(len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text))),
        *(len(lines) - len(set(lines)), len(repeated_positions)),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_statistics_match_reference_and_only_base_check_applies_without_labels(
    spark, tmp_path
):
    rng = random.Random(0)
    parts = ["a ", "b ", "é# ", "\n", "\r\n", " "]
    random_texts = [
        "".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(300)
    ]
    half_repeated = " ".join([*["w"] * 25, *map(str, range(25))])
    rows = make_edge_case_rows(
        prose(0, 49),
        prose(1, 50),
        half_repeated,
        "w " + half_repeated,
        "a b",
        "a b",
        "a b",
        *random_texts,
    )
    report = queries.quality_verdicts(spark, corpus(tmp_path, rows)).drop("rejected_by")
    expected = [(doc_id, *reference_statistics(text)) for doc_id, text in rows]
    assert_rows(report, [(*row, not row[-1]) for row in expected])


def test_sequential_covering_recovers_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(0)

    def generate_dataset():
        features = {name: rng.random(3000) for name in ("a", "b", "c", "noise")}
        return features, (features["a"] > 0.7) & (features["b"] <= 0.4) | (
            features["c"] > 0.9
        )

    (train_features, train_labels), (test_features, test_labels) = (
        generate_dataset(),
        generate_dataset(),
    )
    rules = fit_decision_list(
        train_features, train_labels ^ (rng.random(3000) < 0.02), 0.9, 0.005
    ).rules
    is_rejected = np.any([rule.holds(test_features) for rule in rules], axis=0)
    assert (is_rejected == test_labels).mean() > 0.98
    assert len(rules) <= 4 and max(len(rule.conditions) for rule in rules) <= 4
    assert (
        fit_decision_list({"tied": np.zeros(9)}, np.arange(9) < 4, 0.9, 0).rules == ()
    )


def test_rejects_by_first_matching_rule_and_preserves_other_columns(spark):
    uppercase_rule = Rule((Condition("upper_share", True, 0.5),))
    symbol_rule = Rule(
        (Condition("symbol_share", True, 0.05), Condition("digit_share", False, 0.1))
    )
    rules = DecisionList((uppercase_rule, symbol_rule))
    # Deliberately low-quality test text.
    symbol_heavy_text = prose(1).replace(" ", " | ")
    rows = [
        (1, symbol_heavy_text.upper()),
        (2, symbol_heavy_text),
        (None, prose(2)),
        (None, prose(2)),
        (4, None),
    ]
    docs = documents(spark, rows)

    reasons = ["upper_share > 0.5", "symbol_share > 0.05 AND digit_share <= 0.1"]
    verdicts = apply_quality_rules(docs.withColumnRenamed("node", "kept"), rules)
    assert [row.rejected_by for row in verdicts.collect()] == [
        *reasons,
        None,
        None,
        "base check",
    ]
    assert_rows(drop_low_quality(docs, rules), with_clashing_columns(rows[2:4]))


def test_learned_rules_reject_low_quality_and_keep_clean_documents(spark):
    data_dir = export_dir("sf0.01")
    labels = run_sql("SELECT * FROM labels", data_dir).to_pandas()
    labelled_pdf = (
        queries.quality_verdicts(spark, data_dir)
        .where("NOT base_failed")
        .toPandas()
        .merge(labels)
    )
    assert (
        labelled_pdf[labelled_pdf.quality == 1].kept.mean() > 0.99
        and labelled_pdf[labelled_pdf.quality == 0].kept.mean() < 0.05
    )


def test_classifier_is_accurate_on_held_out_documents(spark):
    data_dir = export_dir("sf0.01")
    labels = run_sql("SELECT * FROM labels", data_dir).to_pandas()
    scored_pdf = queries.quality_scores(spark, data_dir).toPandas()
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(labels)
    assert scored_pdf.score.between(0, 1).all() and len(held_out_pdf) > 50
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() > 0.9


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_id = 5
    data_dir = corpus(
        tmp_path,
        make_edge_case_rows(*map(prose, range(9))),
        labels=[(held_out_id, 0, 0)],
    )
    scored_rows = queries.quality_scores(spark, data_dir).collect()
    assert all(row.held_out for row in scored_rows if row.doc_id == held_out_id)
    assert {row.score for row in scored_rows} == {0.5}


def test_factorisation_machine_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=6)
    vectors = rng.normal(size=(6, 3))
    values = rng.random(6)
    model = FactorisationMachine(
        (), np.empty(0), np.empty(0), np.ones(1), weights, vectors
    )
    entries = np.rec.fromarrays([np.arange(6), values], names="feature,value")
    pairwise_sum = np.triu(vectors @ vectors.T * np.outer(values, values), 1).sum()
    (probability,) = model.forward(RaggedArray.of_lengths(entries, [6]))[0]
    assert probability == pytest.approx(
        1 / (1 + np.exp(-(1 + weights @ values + pairwise_sum)))
    )


def test_feature_interactions_learn_xor_pattern(spark):
    cases = [(n, n % 2, n // 2 % 2) for n in range(400)]
    texts = [f"{('hot', 'cold')[a]} {('tea', 'beer')[b]}" for _, a, b in cases]
    docs = documents(spark, make_edge_case_rows(*texts))
    labels = [(n, int(a == b)) for n, a, b in cases[:300]] + [(None, 1), (400, None)]
    model = fit_quality_model(
        docs, make_df(spark, LABEL_SCHEMA, labels), ["node"], max_examples=250
    )
    scored_rows = score_quality(docs.withColumnRenamed("key", "score"), model).collect()

    assert len(scored_rows) == docs.count() and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert all((scored_rows[n].score > 0.5) == (a == b) for n, a, b in cases[300:])
