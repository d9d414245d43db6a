"""Detect benchmark contamination in training documents using a positional index of the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from landfall.functions.frames import prevent_reevaluation
from landfall.llm.phrase_index import PositionalIndex, tokenize_words
from landfall.llm.relations import (
    document_key,
    unique_column_name,
    materialize_join_side,
)
from landfall.storage.scratch import materialize, new_scratch_path, stores_result

WINDOW_WORDS = 10


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``passages`` for each input row.

    ``benchmark`` has ``item_id`` and ``text`` columns. A window is ``window_words`` consecutive
    words of an item, or the entire item if it is shorter. A document word is a hit if it falls in
    a window match, either exact or within ``slop`` (see ``PositionalIndex.find``). ``passages``
    holds the ``start`` and ``end`` of each run of hits, and ``item_ids`` the sorted matching items.

    Null and empty texts have no words in either input. Rows with a null or duplicate ``doc_id`` are
    evaluated independently. Items with a null id produce hits but are not listed, and duplicate
    items are listed once. Other columns are ignored. An empty benchmark produces no hits.
    """
    report = _index_and_search(docs, benchmark, window_words, slop)
    return report.select("key.doc_id", *report.drop("key").columns)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop rows in which ``detect_contamination`` finds a hit, leaving all columns unchanged."""
    key_col = unique_column_name(docs, "key")
    contaminated = _index_and_search(docs, benchmark, window_words, slop).filter(
        "n_hit > 0"
    )
    keys = materialize_join_side(
        contaminated.select(col("key").alias(key_col)).distinct(), "contaminated"
    )
    return (
        docs.withColumn(key_col, document_key())
        .join(keys, key_col, "left_anti")
        .drop(key_col)
    )


def benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return distinct (``item_id``, ``words``) windows. Identical windows share a ``phrase_id``."""
    items = benchmark.select(
        "item_id", prevent_reevaluation(tokenize_words("text")).alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    exploded = items.filter(size("words") > 0).withColumn("first", explode(starts))
    windows = exploded.select(
        "item_id", F.slice("words", col("first"), window_words).alias("words")
    )
    return windows.distinct().withColumn("phrase_id", xxhash64("words"))


def search_index(
    index: PositionalIndex, windows: DataFrame, slop: int = 0
) -> DataFrame:
    """Build the ``detect_contamination`` report by ``key`` from a reusable index."""
    phrases = windows.select("phrase_id", "words").distinct()
    matches = materialize(index.find(phrases, slop), "benchmark-matches")
    item_lookup = materialize_join_side(
        windows.select("phrase_id", "item_id"), "benchmark-items"
    )
    items = (
        matches.select("doc", "phrase_id")
        .distinct()
        .join(item_lookup, "phrase_id")
        .groupBy("doc")
    )
    items = items.agg(sort_array(collect_set("item_id")).alias("item_ids"))
    report = index.documents.join(
        _merge_matches_into_passages(matches).join(items, "doc"), "doc", "left"
    )
    return report.select(
        "key",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("passages", array()).alias("passages"),
    )


@stores_result
def _index_and_search(
    docs: DataFrame, benchmark: DataFrame, window_words: int, slop: int
) -> DataFrame:
    windows = materialize(
        benchmark_windows(benchmark, window_words), "benchmark-windows"
    )
    words = windows.select(explode("words").alias("word"))
    index = PositionalIndex.build(
        docs, new_scratch_path(docs.sparkSession, "postings"), words
    )
    return search_index(index, windows, slop)


def _merge_matches_into_passages(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches within each document."""
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_run = coalesce(col("start") > prev_max_end, lit(True)).cast("int")
    with_run_id = matches.withColumn("opens", is_new_run).withColumn(
        "run", F.sum("opens").over(doc_window)
    )
    bounds = F.min("start").alias("start"), F.max("end").alias("end")
    runs = with_run_id.groupBy("doc", "run").agg(*bounds)
    return runs.groupBy("doc").agg(
        F.sum(col("end") - col("start")).alias("n_hit"),
        sort_array(collect_list(struct("start", "end"))).alias("passages"),
    )
