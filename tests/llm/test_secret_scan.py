"""Tests for secret scanning. All credentials are synthetic."""

import random
import re

from landfall.llm import queries
from landfall.llm.secret_scan import BASE_KINDS, scan_secrets
from tests.llm.support import (
    DOC_TEXT_SCHEMA,
    corpus,
    make_edge_case_rows,
    sha256,
    format_spans,
)
from tests.support import assert_rows, make_df


def reference_base_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {
        "assign": (f"(?ai){assignment_pattern}", 2, 8),
        "access": ("AKIA[A-Z0-9]+", 0, 16),
        "hex": ("[0-9a-f]+", 0, 32),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]


def test_base_spans_match_reference(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        "token=",
        "API_Key': '",
        "paſſword=",
        "AKIA",
        "Q7ZP4M",
        "0f9e8d7c6b5a4321",
        *" \né😀",
    ]
    texts = ["".join(rng.choices(parts, k=15)) for _ in range(300)]
    rows = make_edge_case_rows(
        *texts, "token=token=1234567", "token=token: abcdefgh", "f" * 200_000
    )
    expected = []
    for doc_id, text in rows:
        base_spans = reference_base_spans(text)
        counts = [sum(span[0] == kind for span in base_spans) for kind in BASE_KINDS]
        expected.append((doc_id, *counts, sha256(format_spans(base_spans, BASE_KINDS))))
    report = queries.secret_findings(spark, corpus(tmp_path, rows))
    assert_rows(report.drop("spans", "n_live"), expected)


def test_owner_count_distinguishes_copied_examples_from_live_credentials(spark):
    example_token = "tok_9fK2mQ7xLp4Zr8Vb1Nc6Hy3Tw"
    live_token = "tok_5Gd8sW2qJk7Xm3Rt9Bz4Lv6Pn"
    cases = [
        *(
            (f"use {example_token} or secret=hunter2222", owner, "docs")
            for owner in ("ann", "bo", None)
        ),
        *(
            (f"{live_token} db://root:k3j5h7g9@host", "cy", f"app{i}")
            for i in range(12)
        ),
        *[("password = 'changeme'", "di", None)] * 2,
        (f"token={live_token[::-1]} /usr/share/some-long/path/name2", "di", "cli"),
    ]
    rows = [(doc_id, *case) for doc_id, case in enumerate(cases)]
    docs = make_df(spark, f"{DOC_TEXT_SCHEMA}, hex string, row string", rows)
    scanned_df = scan_secrets(docs, owner="hex", repository="row")
    findings = scanned_df.selectExpr("inline(secrets)").drop("start", "end", "digest")
    assert_rows(
        findings,
        [
            *[("assign", 3, 3, "copied")] * 3,
            *[("opaque", 12, 1, "live"), ("login", 12, 1, "live")] * 12,
            *[("assign", 1, 1, "placeholder")] * 2,
            ("assign", 1, 1, "live"),
        ],
    )
