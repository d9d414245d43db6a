"""Predefined reports over a corpus stored in a directory as ``<table>.parquet``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url). Large outputs are reported as
digests, which can be compared across runs or implementations.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from landfall.llm import (
    bpe,
    decontamination,
    pii,
    quality_model,
    quality_rules,
    secret_scan,
    simhash,
    token_counts,
    token_files,
    url_filter,
)
from landfall.llm.pii_examples import generate_synthetic_examples
from landfall.sources.tables import read_table
from landfall.storage.scratch import new_scratch_path

RANK_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
CONTEXT_LIMITS = tuple(1 << power for power in range(7, 21))
MIN_QUALITY_SCORE = 0.7

SITE_RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ``doc_id`` in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_and_verify(docs, tokenizer_dir).drop("token_ids")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document: email and IP addresses, card and phone numbers."""
    tagger = pii.train_pii_tagger(generate_synthetic_examples(spark))
    findings = pii.find_pii(read_table(spark, data_dir, "documents"), tagger)
    base_spans = F.filter("pii", lambda span: span["is_base"])
    return findings.select(
        "doc_id", *_span_digest(col("pii"), base_spans, pii.PII_KINDS)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by 10-grams shared with benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    serialized_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.detect_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(serialized_ids, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def token_lengths(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report coverage and truncation at each observed token length and common context limit."""
    docs = read_table(spark, data_dir, "documents")
    histogram = token_counts.length_histogram(docs, load_byte_vocabulary(tokenizer_dir))
    return token_counts.length_profile(histogram, CONTEXT_LIMITS)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base check and learned rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rules = quality_rules.learn_quality_rules(
        docs, load_quality_labels(spark, data_dir)
    )
    return quality_rules.apply_quality_rules(docs, rules).drop("text")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials in each document and how many are classified as live.

    ``source`` is used as the owner and ``lang`` as the repository within that owner.
    """
    docs = read_table(spark, data_dir, "documents")
    findings = secret_scan.scan_secrets(docs, owner="source", repository="lang")
    live_secrets = F.filter("secrets", lambda secret: secret["verdict"] == "live")
    base_secrets = F.filter(
        "secrets", lambda secret: secret["kind"].isin(*secret_scan.BASE_KINDS)
    )
    summary_cols = _span_digest(col("secrets"), base_secrets, secret_scan.BASE_KINDS)
    return findings.select(
        "doc_id", *summary_cols, size(live_secrets).cast("long").alias("n_live")
    )


def packed_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as packed token files, then read them back and summarise each document."""
    files = token_files.write_token_files(
        read_table(spark, data_dir, "documents"),
        new_scratch_path(spark, "token-files"),
        _resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir),
        END_OF_DOCUMENT,
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return files.read(as_bytes=True).select("doc_id", "start", "n_tokens", checksum)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out 25% for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    labels = load_quality_labels(spark, data_dir).filter(~held_out)
    model = quality_model.fit_quality_model(docs, labels, metadata=["n_chars"])
    return quality_model.score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def classify_pages(pages: DataFrame, labelled_urls: DataFrame) -> DataFrame:
    """Classify each page as allowed or blocked by ``SITE_RULES``, falling back to mined rules.

    Rules are mined from ``labelled_urls``, which has ``url`` and a boolean ``blocked`` column.
    """
    site_rules = url_filter.create_site_rules(pages.sparkSession, SITE_RULES)
    mined_rules = url_filter.mine_url_rules(labelled_urls)
    return url_filter.classify_urls(
        pages.select("page_id", "url"), site_rules, mined_rules
    ).drop("url")


def load_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``doc_id`` and ``label``, where 1 marks a high-quality document."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", col("quality").alias("label")
    )


def load_byte_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the 50k byte-level BPE ranks from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return bpe.Vocabulary.load(_resolve_tokenizer_path(RANK_FILE, tokenizer_dir))


def encode_and_verify(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the ``bpe_round_trip`` columns plus ``token_ids`` for the given documents."""
    encoded_df = bpe.encode_and_decode(
        docs.select("doc_id", "text"), load_byte_vocabulary(tokenizer_dir)
    )
    serialized_ids = concat_ws(" ", col("token_ids").cast("array<string>"))
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _resolve_tokenizer_path(name: str, tokenizer_dir: str | None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name


def _span_digest(
    spans: Column, base_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    """Build columns for base span counts by kind, the base spans' digest, and all spans as text."""

    def serialize_spans(span_col: Column) -> Column:
        texts = transform(
            span_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(texts, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(base_spans, lambda span: span.kind == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    digest = sha2(serialize_spans(base_spans), 256).alias("base_sha256")
    return [*map(count_spans, kinds), digest, serialize_spans(spans).alias("spans")]
