"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from landfall.llm import queries
from landfall.llm.crf import LinearChainCRF
from landfall.llm.pii import PII_KINDS, find_pii, redact_pii, train_pii_tagger
from landfall.llm.pii_examples import EXAMPLES_SCHEMA, generate_synthetic_examples
from tests.llm.support import (
    corpus,
    documents,
    make_edge_case_rows,
    prose,
    sha256,
    format_spans,
    with_clashing_columns,
)
from tests.support import assert_rows, make_df

CARD_NUMBER = "4111 1111 1111 1111"


@pytest.fixture(scope="module")
def tagger(spark):
    return train_pii_tagger(generate_synthetic_examples(spark))


def find_spans(tagger, *texts):
    return tagger.spans(pa.array([text.encode() for text in texts]))


def reference_base_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_card_number(match):
        luhn_terms = (
            d * 2 if i % 2 else d for i, d in enumerate(reversed(extract_digits(match)))
        )
        return (
            14 <= len(extract_digits(match)) <= 19
            and sum(d // 10 + d % 10 for d in luhn_terms) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_base_spans_match_reference_and_are_always_reported(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        CARD_NUMBER,
        "a@b.co",
        "_x@y.z",
        "10.0.0.255",
        "0256",
        "+1 (555) 010-9999",
        *"..  -@+9é😀",
    ]
    texts = ["".join(rng.choices(parts, k=12)) for _ in range(300)]
    rows = make_edge_case_rows(
        *texts, "1.2.3.4.5 999.1.2.3.4 000.0255.1.1 +4111111111111111"
    )
    report_rows = queries.personal_data(spark, corpus(tmp_path, rows)).collect()

    assert len(report_rows) == len(rows)
    for row, (doc_id, text) in zip(report_rows, rows):
        base_spans = reference_base_spans(text)
        counts = [sum(span[0] == kind for span in base_spans) for kind in PII_KINDS]
        assert row[:6] == (doc_id, *counts, sha256(format_spans(base_spans, PII_KINDS)))
        assert set(format_spans(base_spans, PII_KINDS).split(",")) <= {
            "",
            *row.spans.split(","),
        }


def test_crf_detects_held_out_spans_missed_by_regexes(spark, tagger):
    held_out = generate_synthetic_examples(spark, 600, seed=1).collect()
    true_spans = {
        (i, *span) for i, example in enumerate(held_out) for span in example.spans
    }
    predictions = list(
        enumerate(find_spans(tagger, *(example.text for example in held_out)))
    )
    base_spans, crf_spans = (
        {
            (i, *span[:3])
            for i, spans in predictions
            for span in spans
            if span.is_base == is_base
        }
        for is_base in (True, False)
    )
    assert len(base_spans & true_spans) < 0.8 * len(true_spans)
    assert len((base_spans | crf_spans) & true_spans) > 0.95 * len(true_spans)
    assert len(crf_spans & true_spans) > 0.95 * len(crf_spans)


def test_no_false_positives_on_clean_text(tagger):
    clean_text = "On 2024-03-01 at 12:30:05, v2.10.3 cost $1,299.00; order 4111111111111112 is open."
    assert not any(
        find_spans(tagger, clean_text, *(prose(seed, 300) for seed in range(50)))
    )


def test_long_character_runs_take_linear_time(tagger):
    assert not any(find_spans(tagger, "a" * 300_000 + " @", "7" * 300_000))


def test_crf_decoding_matches_brute_force_best_path():
    rng = np.random.default_rng(0)
    model = LinearChainCRF(np.empty(0), rng.normal(size=(3, 3)))
    is_gap = np.arange(140) % 7 == 6
    emissions = rng.normal(size=(140, 3)) * 3 + [2, 0, 0]
    tags = model.decode(emissions, is_gap)
    for seq_emissions, decoded_path in zip(
        emissions.reshape(-1, 7, 3), tags.reshape(-1, 7)
    ):
        scores = {
            (*path, 0): seq_emissions[range(6), path].sum()
            + model.transitions[(0, *path), (*path, 0)].sum()
            for path in product(range(3), repeat=6)
        }
        assert tuple(decoded_path) == max(scores, key=scores.get)


def test_training_learns_new_kinds_and_tolerates_null_or_empty_examples(spark):
    rows = [
        (f"é {word} 078-05-1120 {word}", [{"kind": "ssn", "start": 6, "end": 17}, None])
        for word in ("one", "Two", "SIX")
    ]
    edge_case_rows = [
        (None, None),
        ("no 12-34 here", None),
        ("x", [{"kind": None, "start": 0, "end": 1}]),
    ]
    examples = make_df(spark, EXAMPLES_SCHEMA, rows * 5 + edge_case_rows)
    text = "😀 see 219-09-9999 now"
    assert find_spans(train_pii_tagger(examples), text) == [[("ssn", 6, 17, False)]]
    untrained_tagger = train_pii_tagger(examples.limit(0))
    assert find_spans(untrained_tagger, text, "a@b.co") == [[], [("email", 0, 6, True)]]


def test_redaction_masks_all_spans_and_preserves_other_data(spark, tagger):
    redacted_by_text = {
        f"é mail zoé.b@example.org or call (555) 010-9999 today, from 10.1.2.30 {CARD_NUMBER} ok": (
            "é mail [EMAIL] or call [PHONE] today, from [IP] [CARD] ok"
        ),
        "a@b.co": "[EMAIL]",
    }
    rows = make_edge_case_rows(*redacted_by_text)
    expected = [(doc_id, redacted_by_text.get(text, text)) for doc_id, text in rows]
    assert_rows(
        redact_pii(documents(spark, rows), tagger), with_clashing_columns(expected)
    )
    clashing_df = make_df(spark, "text string, pii int", [(None, 1)])
    assert_rows(find_pii(clashing_df, tagger), [(None, [])])
