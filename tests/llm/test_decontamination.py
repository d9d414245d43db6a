"""Tests for phrase search and decontamination against a brute-force reference implementation."""

import random
import re

import pytest

from landfall.llm import queries, relations
from landfall.llm.decontamination import detect_contamination, drop_contaminated
from landfall.llm.phrase_index import PositionalIndex
from tests.llm.support import (
    corpus,
    documents,
    make_edge_case_rows,
    prose,
    sha256,
    with_clashing_columns,
)
from tests.support import assert_rows, make_df

BENCHMARK_SCHEMA = "item_id bigint, text string"


def reference_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def reference_report(text, benchmark):
    words = reference_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in benchmark:
        item_words = reference_words(item_text)
        n = min(10, len(item_words))
        ngrams = {
            tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1) if n
        }
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in ngrams:
                matched_positions.update(range(i, i + n))
                matched_ids.add(item_id)
    sorted_ids = sorted(map(str, matched_ids - {None}))
    return (
        len(words),
        len(matched_positions),
        len(sorted_ids),
        sha256(",".join(sorted_ids)),
        bool(matched_positions),
    )


@pytest.mark.parametrize("broadcast_bytes", [relations.MAX_BROADCAST_BYTES, -1])
def test_contamination_report_matches_brute_force_reference(
    spark, tmp_path, monkeypatch, configure, broadcast_bytes
):
    monkeypatch.setattr(relations, "MAX_BROADCAST_BYTES", broadcast_bytes)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng, item_text = random.Random(0), prose(100, 25)
    words = item_text.split()
    benchmark = [
        *(
            (9, item_text),
            (10, item_text),
            (10, item_text),
            (None, "two words"),
            (3, None),
            (4, "?!"),
        ),
        *(
            (5, "École"),
            (6, "a " * 12),
            (7, "a b a b a a b b a b a"),
            (8, "never seen anywhere"),
        ),
    ]
    texts = [
        f"{prose(1)} {item_text} {prose(2)} {item_text}",
        "--".join(words[3:13]).replace("a", "A"),
        " ".join(words[3:12]),
        " ".join([*words[:11], "break", *words[11:]]),
        *(" ".join(rng.choices("aaab", k=150)) for _ in range(10)),
    ]
    rows = make_edge_case_rows(*texts)
    report = queries.benchmark_contamination(spark, corpus(tmp_path, rows, benchmark))
    assert_rows(
        report, [(doc_id, *reference_report(text, benchmark)) for doc_id, text in rows]
    )


def test_persisted_index_finds_exact_and_proximity_matches(spark, tmp_path):
    texts = [
        "x red fox runs",
        "red x fox runs",
        "fox red runs",
        "red x x x fox runs",
        "red fox",
    ]
    PositionalIndex.build(documents(spark, enumerate(texts)), str(tmp_path / "index"))
    index = PositionalIndex.open(spark, str(tmp_path / "index"))
    phrase_rows = [
        (1, ["red", "fox", "runs"]),
        (2, []),
        (3, None),
        (4, ["absent", "fox"]),
    ]
    phrases = make_df(spark, "phrase_id bigint, words array<string>", phrase_rows)

    def find_matches(slop):
        matches = index.find(phrases, slop).join(index.documents, "doc")
        return matches.select("key.doc_id", "start", "end")

    assert_rows(find_matches(0), [(0, 1, 4)])
    assert_rows(find_matches(2), [(0, 1, 4), (1, 0, 4), (2, 0, 3)])


def test_merges_consecutive_matched_words_into_passages(spark):
    docs = documents(spark, [(1, "x a b c d x b c x a b")])
    report = detect_contamination(
        docs, make_df(spark, BENCHMARK_SCHEMA, [(7, "a b c d")]), window_words=2
    )
    assert_rows(report, [(1, 11, 8, [7], [(1, 5), (6, 8), (9, 11)])])


def test_drops_only_contaminated_rows(spark):
    leaked_text = prose(50, 12)
    rows = make_edge_case_rows(f"Before. {leaked_text} After.", prose(1))
    clean_df = drop_contaminated(
        documents(spark, rows), make_df(spark, BENCHMARK_SCHEMA, [(1, leaked_text)])
    )
    assert_rows(
        clean_df,
        with_clashing_columns(row for row in rows if leaked_text not in (row[1] or "")),
    )
