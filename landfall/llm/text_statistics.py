"""Structural text counts and the derived ratios used as features by quality models."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from landfall.llm.batches import (
    WHITE_SPACE,
    RaggedArray,
    distinct,
    map_texts,
    split_words,
)

SYMBOLS = "#*$%&|<>"

COUNT_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RATIO_FIELDS = (
    "symbol_share",
    "upper_share",
    "repeat_share",
    "dup_line_share",
    "punctuation_share",
    "digit_share",
    "distinct_word_share",
    "chars_per_word",
    "words_per_line",
)
STATISTICS_TYPE = ", ".join(
    [
        *(f"{name} long" for name in COUNT_FIELDS),
        *(f"{name} double" for name in RATIO_FIELDS),
    ]
)


def text_statistics(text: Column | str) -> Column:
    """Return a struct of ``COUNT_FIELDS`` and ``RATIO_FIELDS`` computed over the full text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_symbols``
    counts characters in ``SYMBOLS``. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line. ``n_repeat_words`` counts words covered by a repeated trigram. All fields are zero
    for a null or blank text.
    """

    def compute(texts: pa.Array) -> pa.Array:
        stats = compute_batch_statistics(texts, split_words(texts)[1])
        names = COUNT_FIELDS + RATIO_FIELDS
        return pa.StructArray.from_arrays([stats[name] for name in names], names)

    return map_texts(text, compute, STATISTICS_TYPE)


def compute_batch_statistics(
    texts: pa.Array, words: RaggedArray
) -> dict[str, np.ndarray]:
    """Compute the statistics for a batch of texts, given their words as integer ids."""
    data = RaggedArray.of_bytes(texts)
    histograms = np.array(
        [np.bincount(data.row(row), minlength=256) for row in range(len(data))]
    )

    def count_bytes(byte_values: bytes | range) -> np.ndarray:
        return histograms[:, list(byte_values)].sum(1)

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    n_words = words.lengths
    word_chars = (
        data.lengths - count_bytes(WHITE_SPACE) - count_bytes(range(0x80, 0xC0))
    )
    n_symbols = count_bytes(SYMBOLS.encode())
    n_lines, n_dup_lines = np.array(
        [_count_lines(text) for text in texts.to_pylist()]
    ).T
    n_distinct_words, n_repeat_words = _count_repetition(words)
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "symbol_share": safe_divide(n_symbols, word_chars),
        "upper_share": safe_divide(
            count_bytes(string.ascii_uppercase.encode()), word_chars
        ),
        "repeat_share": safe_divide(n_repeat_words, n_words),
        "dup_line_share": safe_divide(n_dup_lines, n_lines),
        "punctuation_share": safe_divide(
            count_bytes(string.punctuation.encode()), word_chars
        ),
        "digit_share": safe_divide(count_bytes(string.digits.encode()), word_chars),
        "distinct_word_share": safe_divide(n_distinct_words, n_words),
        "chars_per_word": safe_divide(word_chars, n_words),
        "words_per_line": safe_divide(n_words, n_lines),
    }


def _count_lines(text: bytes) -> tuple[int, int]:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines), len(lines) - len(set(lines))


def _count_repetition(words: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Count distinct words and words in repeated trigrams per text, without lossy hashing."""
    text_indices = words.owners
    base = len(words.values) + 1
    text_word_keys, unigrams = distinct(text_indices * base + words.values)
    _, bigrams = distinct(unigrams[:-1] * base + unigrams[1:])
    _, trigrams = distinct(bigrams[:-1] * base + unigrams[2:])
    # Unigram ids are unique to each text, so a trigram that crosses a text boundary never repeats.
    starts = np.flatnonzero(np.bincount(trigrams)[trigrams] > 1)
    is_repeated = np.zeros(len(text_indices), bool)
    is_repeated[np.concatenate([starts, starts + 1, starts + 2])] = True
    return (
        np.bincount(text_word_keys.to_numpy() // base, minlength=len(words)),
        np.bincount(text_indices[is_repeated], minlength=len(words)),
    )
