"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import hashlib
import os
import random
from collections.abc import Iterable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df, land

DOC_TEXT_SCHEMA = "doc_id bigint, text string"
DOCUMENT_SCHEMA = f"{DOC_TEXT_SCHEMA}, lang string, source string, n_chars bigint"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two Words",
    "ÉCOLE École école İstanbul straße K",
    "no\u00a0break\u2003em\u0085next \x1c \x00 nul",
    "it's  <|endoftext|>  they'LL 12345 …\n\n\n  x\u00a0  y .. é, ü! e\u0301 \u0301",
    "😀😀 你好，世界。 مرحبا ١٢٣",
]

# Column names that the operators use internally.
CLASHING_NAMES = "key Salt statistics fingerprint node doc words row label".split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu é ß".split()


def prose(seed: int, n_words: int = 80) -> str:
    """Generate a few lines of sentences from random synthetic words."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    return "".join(word + rng.choice(separators) for word in words).capitalize().strip()


def make_edge_case_rows(*texts: str | None) -> list[tuple[int | None, str | None]]:
    """Build rows from ``texts``, edge cases and a long text, with duplicates and null or reused IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, prose(-1, 30_000)]))
    return [*rows, rows[0], (rows[1][0], prose(-2)), (None, rows[0][1]), (None, None)]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, with extra columns to test name collisions."""
    extra_columns = (f"'kept' AS {name}" for name in CLASHING_NAMES)
    return (
        make_df(spark, DOC_TEXT_SCHEMA, rows)
        .coalesce(2)
        .selectExpr("*", *extra_columns)
    )


def with_clashing_columns(rows: Iterable[tuple]) -> list[tuple]:
    return [(*row, *["kept"] * len(CLASHING_NAMES)) for row in rows]


def corpus(folder: Path, rows: Iterable[tuple], benchmark=(), labels=()) -> str:
    """Write the documents, benchmark and labels tables to a folder, and return its path."""
    document_rows = [
        (*row, None, "web", None if row[1] is None else len(row[1])) for row in rows
    ]
    land(folder, DOCUMENT_SCHEMA, document_rows, "documents.parquet")
    land(folder, "item_id bigint, text string", benchmark, "benchmark.parquet")
    land(folder, "doc_id bigint, quality int, toxic int", labels, "labels.parquet")
    return str(folder)


def tokenizer_file(name: str) -> Path:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("set TOKENIZER_DIR to the folder of the public tokenizers")
    return Path(os.environ["TOKENIZER_DIR"]) / name


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def format_spans(spans: Iterable[tuple[str, int, int]], kinds: tuple[str, ...]) -> str:
    sorted_spans = sorted(spans, key=lambda span: (span[1], kinds.index(span[0])))
    return ",".join(":".join(map(str, span)) for span in sorted_spans)
