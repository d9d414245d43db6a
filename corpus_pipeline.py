"""Convert raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus folder that also holds
``labels`` and ``benchmark``. All stages except the last preserve their input columns, regardless of
name, and any column may contain nulls. Texts are never truncated, and an empty input produces an
empty output.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from landfall import build_session
from landfall.llm.decontamination import drop_contaminated
from landfall.llm.pii import redact_pii, train_pii_tagger
from landfall.llm.pii_examples import generate_synthetic_examples
from landfall.llm.quality_rules import drop_low_quality, learn_quality_rules
from landfall.llm.queries import encode_and_verify, load_quality_labels
from landfall.llm.simhash import drop_near_duplicates
from landfall.sources.tables import read_table
from landfall.storage.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base check or the quality rules learned from labelled data.

    Null and empty texts are dropped. The filter depends only on the text, so duplicates are either
    all kept or all dropped.
    """
    training_docs = read_table(spark, sf_dir, "documents")
    return drop_low_quality(
        docs, learn_quality_rules(training_docs, load_quality_labels(spark, sf_dir))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest ``doc_id`` in each cluster.

    Null and blank texts form one cluster. Null ids sort last, ties are broken by a hash of the
    text, and identical rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item.

    Null and empty texts are kept. Rows with a null or duplicate ``doc_id`` are checked individually
    on their own text.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if the column exists.

    All rows are kept, including duplicates. A null text stays null and gets a null ``n_chars``.
    """
    redacted_docs = redact_pii(
        docs, train_pii_tagger(generate_synthetic_examples(spark))
    )
    if "n_chars" not in docs.columns:
        return redacted_docs
    return redacted_docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids, with digests of the ids and of the decoded text.

    Returns one row per input row, with no token ids for a null or empty text. ``doc_id`` is the
    only input column retained.
    """
    return encode_and_verify(docs)


PIPELINE_STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("pii", mask_personal_data),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, storing each as Parquet under ``spark.checkpoint.dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
