"""Exact corpus token counts, computed from a histogram of encoded document lengths.

The corpus is encoded once. The histogram has one row per distinct length, so it is small enough to
materialize, and its suffix sums give totals, quantiles and the effect of any context limit.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    try_divide,
)

from landfall.llm.bpe import Vocabulary, encoded_length
from landfall.llm.relations import add_running_totals
from landfall.storage.scratch import materialize

_LENGTHS_PER_BLOCK = 4096


def length_histogram(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count ``n_docs`` per encoded ``length`` of ``text``, and materialize the result for reuse.

    Null and empty texts have length zero, duplicate rows are all counted, and no other column is
    read. Histograms of several corpora can be combined with ``union``.
    """
    lengths = docs.select(encoded_length("text", vocabulary).alias("length"))
    return materialize(
        lengths.groupBy("length").agg(count("*").alias("n_docs")), "lengths"
    )


def length_profile(histogram: DataFrame, limits: Sequence[int] = ()) -> DataFrame:
    """Return one row per ``length`` in the histogram or ``limits``, treated as a context limit.

    ``n_docs`` counts documents of exactly that length and ``longer_docs`` those that exceed it.
    ``share_within`` is the fraction that fits, or null for an empty corpus. Truncating every
    document to that length retains ``truncated_tokens`` of ``total_tokens``. Until the next row's
    length, each extra token of context retains another ``longer_docs`` tokens.
    """
    if any(limit < 0 for limit in limits):
        raise ValueError("a context limit cannot be negative")
    length = col("length")
    limit_rows = histogram.sparkSession.range(1).select(
        explode(lit(list(limits)).cast("array<long>")).alias("length"),
        lit(0).alias("n_docs"),
    )
    counts = (
        histogram.select("length", "n_docs").unionByName(limit_rows).groupBy("length")
    )
    counts = counts.agg(F.sum("n_docs").alias("docs")).withColumn(
        "tokens", length * col("docs")
    )
    block = floor(length / _LENGTHS_PER_BLOCK)
    running_totals = add_running_totals(counts, -length, -block, ["docs", "tokens"])
    longer_docs = col("docs_before")
    total_docs = col("docs_total")
    dropped_tokens = col("tokens_before") - length * longer_docs
    return running_totals.select(
        "length",
        col("docs").alias("n_docs"),
        longer_docs.alias("longer_docs"),
        try_divide(total_docs - longer_docs, total_docs).alias("share_within"),
        (col("tokens_total") - dropped_tokens).alias("truncated_tokens"),
        total_docs.alias("total_docs"),
        col("tokens_total").alias("total_tokens"),
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return the ``length_profile`` rows for the given context limits only."""
    return length_profile(histogram, limits).filter(col("length").isin(list(limits)))


def length_quantiles(histogram: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """Return the smallest ``length`` that fits each ``share`` of documents, if there are any."""
    if any(not 0 <= q <= 1 for q in quantiles):
        raise ValueError("shares lie between 0 and 1")
    decimal_quantiles = lit([Decimal(str(q)) for q in quantiles]).cast(
        "array<decimal(13,12)>"
    )
    rank = greatest(ceil(col("share") * col("total_docs")), lit(1))
    cumulative_docs = col("total_docs") - col("longer_docs")
    return (
        length_profile(histogram)
        .withColumn("share", explode(decimal_quantiles))
        .filter(rank.between(cumulative_docs - col("n_docs") + 1, cumulative_docs))
        .select(col("share").cast("double"), "length")
    )
