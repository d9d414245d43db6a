"""Test each pipeline stage in isolation on edge-case rows that earlier stages would remove."""

import pytest

import corpus_pipeline
from landfall.llm import queries
from tests.llm.support import (
    corpus,
    documents,
    prose,
    sha256,
    tokenizer_file,
    with_clashing_columns,
)
from tests.support import assert_rows

# The benchmark item and email address are synthetic.
BENCHMARK_TEXT = prose(50, 15)
PII_TEMPLATE = prose(4, 300) + " write to {} today"

BLANK_ROWS = [(1, None), (2, ""), (None, None)]
DUPLICATE_ROW = (3, prose(3, 300))
PII_ROW = (4, PII_TEMPLATE.format("kim@example.org"))
CONTAMINATED_ROW = (5, f"{prose(5, 300)} {BENCHMARK_TEXT}")
CLEAN_ROWS = [(5, prose(6, 300)), (None, prose(7, 300)), (8, prose(8, 30_000))]
ROWS = [
    *BLANK_ROWS,
    DUPLICATE_ROW,
    DUPLICATE_ROW,
    PII_ROW,
    CONTAMINATED_ROW,
    *CLEAN_ROWS,
]

EXPECTED_ROWS_BY_STAGE = {
    "quality_rules": [
        DUPLICATE_ROW,
        DUPLICATE_ROW,
        PII_ROW,
        CONTAMINATED_ROW,
        *CLEAN_ROWS,
    ],
    "simhash_near_dedup": [
        BLANK_ROWS[0],
        DUPLICATE_ROW,
        PII_ROW,
        CONTAMINATED_ROW,
        *CLEAN_ROWS,
    ],
    "benchmark_decontamination": [
        *BLANK_ROWS,
        DUPLICATE_ROW,
        DUPLICATE_ROW,
        PII_ROW,
        *CLEAN_ROWS,
    ],
    "pii": [
        *BLANK_ROWS,
        DUPLICATE_ROW,
        DUPLICATE_ROW,
        (4, PII_TEMPLATE.format("[EMAIL]")),
        CONTAMINATED_ROW,
        *CLEAN_ROWS,
    ],
}


@pytest.mark.parametrize("name", EXPECTED_ROWS_BY_STAGE)
def test_stage_handles_edge_case_rows_and_preserves_other_columns(
    spark, tmp_path, name
):
    docs = documents(spark, ROWS).selectExpr(
        "*", "string(NULL) AS lang", "length(text) AS n_chars"
    )
    result = dict(corpus_pipeline.PIPELINE_STAGES)[name](
        spark, docs, corpus(tmp_path, ROWS, [(1, BENCHMARK_TEXT)])
    )
    expected = [
        (*row, None, None if row[1] is None else len(row[1]))
        for row in with_clashing_columns(EXPECTED_ROWS_BY_STAGE[name])
    ]
    assert result.dtypes == docs.dtypes
    assert_rows(result, expected)


def test_encode_tokens_handles_edge_case_rows(spark, tmp_path):
    tokenizer_file(queries.RANK_FILE)
    encoded_df = corpus_pipeline.encode_tokens(
        spark, documents(spark, ROWS), str(tmp_path)
    )
    report = encoded_df.selectExpr("doc_id", "n_tokens > 0", "decoded_sha256")
    assert_rows(
        report, [(doc_id, bool(text), sha256(text or "")) for doc_id, text in ROWS]
    )
