"""Skew-resistant joins, running totals and sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from landfall.storage.scratch import materialize_with_metrics

MAX_BROADCAST_BYTES = 16 << 20

# Number of salt values used to distribute a hot key's rows across tasks.
N_SALTS = 1024


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def document_key() -> Column:
    """Build a non-null composite key that tolerates null or duplicate ``doc_id`` values."""
    return struct(
        col("doc_id"), xxhash64(col("text").cast("string")).alias("text_hash")
    )


def materialize_join_side(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize one side of a join, adding a broadcast hint only if it is small enough."""
    size = F.sum(octet_length(to_json(struct(*df.columns))))
    stored_df, metrics = materialize_with_metrics(df, purpose, n_bytes=size)
    return (
        broadcast(stored_df)
        if (metrics["n_bytes"] or 0) <= MAX_BROADCAST_BYTES
        else stored_df
    )


def salted_lookup(
    df: DataFrame, table: DataFrame, key: str, salt_by: Column
) -> DataFrame:
    """Left join to a lookup table with one row per key, salting the join key with ``salt_by``.

    Lookup rows are replicated only for the salts that occur with their key, from one copy for a
    rare key up to ``N_SALTS`` for the hottest.
    """
    salt_col = unique_column_name(df, "salt")
    salted_df = df.withColumn(salt_col, pmod(xxhash64(salt_by), lit(N_SALTS)))
    lookup_df = salted_df.select(key, salt_col).distinct().join(table, key)
    return salted_df.join(
        lookup_df.repartition(key, salt_col), [key, salt_col], "left"
    ).drop(salt_col)


def add_running_totals(
    df: DataFrame, order_by: Column, block: Column, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_before`` (the sum of all preceding rows) and ``<column>_total`` per column.

    ``order_by`` must be unique, and ``block`` must partition it into ranges. Rows are summed within
    each block, so the single-partition window processes only one row per block.
    """
    df = df.withColumn("block", block)
    preceding_frame = (Window.unboundedPreceding, -1)
    offset_window = Window.orderBy("block").rowsBetween(*preceding_frame)
    total_window = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_window = (
        Window.partitionBy("block").orderBy(order_by).rowsBetween(*preceding_frame)
    )

    def sum_over(name: str, window: Window) -> Column:
        return coalesce(F.sum(name).over(window), lit(0))

    block_totals = df.groupBy("block").agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    block_offsets = block_totals.select(
        "block",
        *(sum_over(name, offset_window).alias(f"{name}_before") for name in columns),
        *(sum_over(name, total_window).alias(f"{name}_total") for name in columns),
    )
    sums = {
        f"{name}_before": col(f"{name}_before") + sum_over(name, block_window)
        for name in columns
    }
    return df.join(block_offsets, "block").withColumns(sums).drop("block")


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, features: Column, max_examples: int
) -> DataFrame:
    """Return ``draw``, ``label`` and ``features`` for at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1. Null labels are ignored, conflicting labels
    resolve to the minimum, and examples are deduplicated by ``doc_id``. The sample takes the
    documents with the lowest ``draw`` (a hash of the id), so it does not depend on partitioning.
    """
    id_hash = xxhash64("doc_id").alias("draw")
    sampled_labels = (
        labels.filter(col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.min(col("label").cast("int")).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(id_hash)
        .limit(max_examples)
    )
    return (
        docs.join(broadcast(sampled_labels), "doc_id", "left_semi")
        .select("doc_id", features.alias("features"))
        .groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .join(broadcast(sampled_labels), "doc_id")
        .select(id_hash, "label", "features")
    )
