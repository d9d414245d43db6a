"""Test BPE, token counts and token files against tiktoken and Hugging Face tokenizers."""

import base64
import math
import random
import zlib
from fractions import Fraction
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from landfall.llm import chunks, queries
from landfall.llm.bpe import (
    SPLIT_PATTERN,
    Vocabulary,
    decode_documents,
    encode_documents,
)
from landfall.llm.token_counts import length_quantiles, truncated_totals
from landfall.llm.token_files import TokenBlock, pack_token_ids, write_token_files
from tests.llm.support import (
    DOC_TEXT_SCHEMA,
    EDGE_CASE_TEXTS,
    corpus,
    documents,
    make_edge_case_rows,
    prose,
    sha256,
    tokenizer_file,
)
from tests.support import assert_rows, make_df

EDGE_CASE_CHARACTERS = " \n\t\r'stlAZ09.,!*<|éßà\u0301\u00a0\u0085\u2009\u3000\x1c你😀"


def load_tiktoken_encoding(name):
    lines = map(bytes.split, tokenizer_file(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def library():
    return load_tiktoken_encoding(queries.RANK_FILE)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(tokenizer_file(queries.RANK_FILE))


@pytest.fixture(scope="module")
def word_ids():
    tokenizer = Tokenizer.from_file(str(tokenizer_file(queries.WORD_TOKENIZER_FILE)))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def encode_texts(encoder, texts):
    return encoder(pa.array(texts, pa.string())).to_lists().to_pylist()


@settings(max_examples=60, deadline=None, database=None)
@given(
    texts=st.lists(st.text(EDGE_CASE_CHARACTERS, max_size=40), min_size=1, max_size=20)
)
def test_encoding_matches_tiktoken_and_round_trips(library, vocabulary, texts):
    ids = vocabulary.encoder()(pa.array(texts))
    assert ids.to_lists().to_pylist() == list(map(library.encode_ordinary, texts))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("name", [queries.RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_merges_match_tiktoken_across_lengths_with_leftmost_tie_break(name):
    rng = random.Random(0)
    reference_encoding = load_tiktoken_encoding(name)
    lengths = [*range(1, 40), 63, 64, 65, 255, 256, 257, 20_000]
    alphabets = ("a", "ethré", "=-", " ")
    texts = [
        "".join(rng.choices(alphabet, k=n)) for n in lengths for alphabet in alphabets
    ]
    encoder = Vocabulary.load(tokenizer_file(name)).encoder()
    assert encode_texts(encoder, texts) == list(
        map(reference_encoding.encode_ordinary, texts)
    )


def test_full_chunk_cache_does_not_change_token_ids(library, vocabulary, monkeypatch):
    monkeypatch.setattr(chunks, "MAX_KNOWN_CHUNKS", 100)
    encoder = vocabulary.encoder()
    for text in (prose(seed) + " " + "long" * (9 + seed) for seed in (0, 1, 2, 0, 3)):
        assert encode_texts(encoder, [text]) == [library.encode_ordinary(text)]


def test_round_trip_report_handles_edge_case_rows(spark, tmp_path, library):
    rows = make_edge_case_rows(prose(0), "x" * 50_000)
    expected = [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text or ""))
        for doc_id, text in rows
        for ids in [library.encode_ordinary(text or "")]
    ]
    assert_rows(queries.bpe_round_trip(spark, corpus(tmp_path, rows)), expected)


def test_output_columns_are_overwritten_and_unknown_ids_decode_to_replacement_char(
    spark, vocabulary
):
    docs = make_df(
        spark,
        f"{DOC_TEXT_SCHEMA}, token_ids string, N_TOKENS date",
        [(1, "a", "old", None)],
    )
    assert_rows(encode_documents(docs, vocabulary), [(1, "a", [64], 1)])
    token_ids_df = make_df(
        spark, "token_ids array<int>", [(None,), ([],), ([64, None, -1, 50256, 10**9],)]
    )
    decoded_df = decode_documents(token_ids_df, vocabulary).select("decoded")
    assert_rows(decoded_df, [(b"",), (b"",), (("a" + "\ufffd" * 4).encode(),)])


def test_token_length_report_matches_per_document_counts(spark, tmp_path, library):
    rows = make_edge_case_rows(*(prose(seed, seed % 40) for seed in range(100)))
    lengths = [len(library.encode_ordinary(text or "")) for _, text in rows]
    expected = [
        (
            *(limit, lengths.count(limit), sum(length > limit for length in lengths)),
            sum(length <= limit for length in lengths) / len(lengths),
            *(
                sum(min(length, limit) for length in lengths),
                len(lengths),
                sum(lengths),
            ),
        )
        for limit in {*lengths, *queries.CONTEXT_LIMITS}
    ]
    assert_rows(queries.token_lengths(spark, corpus(tmp_path, rows)), expected)


def test_quantiles_and_truncated_totals_from_unioned_histograms(spark):
    counts = [(0, 3), (5, 2), (5, 2), (4096, 1), (9000, 92)]
    lengths = [length for length, n_docs in counts for _ in range(n_docs)]
    histogram = make_df(spark, "length bigint, n_docs bigint", counts)
    probabilities = [0, 0.03, 0.031, 0.07, 0.08, 0.5, 1]
    ranks = (max(1, math.ceil(Fraction(str(p)) * len(lengths))) for p in probabilities)

    assert_rows(
        length_quantiles(histogram, probabilities),
        zip(probabilities, (lengths[r - 1] for r in ranks)),
    )
    totals = truncated_totals(histogram, [0, 6]).select("length", "truncated_tokens")
    assert_rows(totals, [(0, 0), (6, 20 + 93 * 6)])
    assert_rows(truncated_totals(histogram.limit(0), [8]), [(8, 0, 0, None, 0, 0, 0)])


@given(st.integers(1, 31), st.lists(st.integers(0, 2**31 - 1)))
def test_bit_packing_matches_integer_shift_reference(n_bits, values):
    ids = [value % (1 << n_bits) for value in values]
    packed = sum(token << i * n_bits for i, token in enumerate(ids))
    n_bytes = math.ceil(len(ids) * n_bits / 8)
    assert pack_token_ids(np.array(ids, np.int32), n_bits) == packed.to_bytes(
        n_bytes, "little"
    )


def test_packed_tokens_report_matches_reference_in_doc_id_order(
    spark, tmp_path, word_ids
):
    rng = random.Random(2)
    random_texts = [
        "".join(rng.choices(EDGE_CASE_CHARACTERS, k=60)) for _ in range(200)
    ]
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, *random_texts, prose(0, 30_000)], start=-5)
    )
    ids_per_doc = [word_ids(text) for _, text in rows]
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, _), ids, start in zip(
            rows, ids_per_doc, accumulate(map(len, ids_per_doc), initial=0)
        )
    ]
    data_dir = corpus(tmp_path, rng.sample(rows, len(rows)))
    assert_rows(queries.packed_tokens(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("end_id", "n_bits", "by_word"), [(2, 16, False), (2**18 + 1, 19, True)]
)
def test_token_files_use_minimum_bit_width_and_support_random_access(
    spark, tmp_path, configure, word_ids, end_id, n_bits, by_word
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    rows = make_edge_case_rows(*map(prose, range(40)))
    tokenizer_path = tokenizer_file(queries.WORD_TOKENIZER_FILE)
    expected = [(doc_id, [*word_ids(text)[:-1], end_id]) for doc_id, text in rows]
    path = str(tmp_path / "ids [1]")
    files = write_token_files(
        documents(spark, rows), path, tokenizer_path, end_id, by_word
    )

    stored_rows = files.read().orderBy("start").collect()
    assert_rows(files.read().select("doc_id", "token_ids"), expected)
    assert [row.doc_id for row in stored_rows] == [None] * 2 + sorted(
        row[0] for row in rows[:-2]
    )
    expected_subset = [row for row in expected if row[0] in (0, 17)]
    assert_rows(
        files.fetch([0, 17, 999]).select("doc_id", "token_ids"), expected_subset
    )

    token_stream = [token for row in stored_rows for token in row.token_ids]
    block_meta = files.blocks().orderBy("n_tokens").tail(1)[0]
    block = TokenBlock(
        Path(path, "shards", block_meta.file).read_bytes(), block_meta.offset
    )
    assert (
        block.n_bits == n_bits
        and block_meta.n_bytes < block_meta.n_tokens * n_bits / 8 + 80
    )
    assert block.ids(1001, 1010).tolist() == token_stream[block_meta.start :][1001:1010]
