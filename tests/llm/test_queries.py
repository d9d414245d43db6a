"""Test report queries against reference SQL and on an empty corpus, and the pipeline end to end."""

from pathlib import Path

import pytest

import corpus_pipeline
from landfall.llm import queries
from landfall.llm.bpe import decode_documents
from tests.llm.support import corpus, prose, tokenizer_file
from tests.support import assert_rows, export_dir, run_sql

SQL_FILES = sorted(Path(queries.__file__).parent.glob("sql/*.sql"))


@pytest.fixture(autouse=True)
def needs_tokenizers():
    tokenizer_file(queries.RANK_FILE)


@pytest.mark.parametrize("statement", SQL_FILES, ids=lambda path: path.stem)
def test_query_matches_reference_sql(spark, statement):
    data_dir = export_dir("sf0.01")
    expected = run_sql(statement.read_text("utf-8"), data_dir)
    assert_rows(getattr(queries, statement.stem)(spark, data_dir), expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicates,
        queries.personal_data,
        queries.benchmark_contamination,
        queries.quality_verdicts,
        queries.secret_findings,
        queries.packed_tokens,
        queries.quality_scores,
        corpus_pipeline.run,
    ],
)
def test_empty_corpus_returns_empty_result(spark, tmp_path, query):
    assert query(spark, corpus(tmp_path, [])).collect() == []


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_rows = [(i, prose(i, 400)) for i in range(12)]
    # The low-quality text, leaked benchmark passage and email address are synthetic.
    low_quality_rows = [(20 + i, prose(20 + i).replace(" ", " ### ")) for i in range(6)]
    benchmark_text = prose(50, 15)
    duplicate_rows = [
        clean_rows[0],
        (30, clean_rows[1][1].replace("a", "A")),
        (31, clean_rows[2][1] + " more"),
    ]
    edge_case_rows = [
        (40, None),
        (41, ""),
        (42, "too short"),
        (43, f"{prose(43)} {benchmark_text}"),
    ]
    pii_template = prose(44) + " write to {} today"
    rows = [
        *clean_rows,
        *low_quality_rows,
        *duplicate_rows,
        *edge_case_rows,
        (None, pii_template.format("kim@example.org")),
    ]
    labels = [(doc_id, 1, 0) for doc_id, _ in clean_rows[:8]] + [
        (doc_id, 0, 0) for doc_id, _ in low_quality_rows[:4]
    ]

    encoded_df = corpus_pipeline.run(
        spark, corpus(tmp_path, rows, [(1, benchmark_text)], labels)
    )
    decoded_df = decode_documents(encoded_df, queries.load_byte_vocabulary())
    texts = decoded_df.selectExpr("doc_id", "string(decoded)")
    assert_rows(texts, [*clean_rows, (None, pii_template.format("[EMAIL]"))])
