"""Near-duplicate detection with SimHash, pruning candidate pairs by the pigeonring principle.

A 64-bit fingerprint is split into a ring of ``m`` segments. If two fingerprints differ in at most
``d`` bits, some segment starts a chain whose first ``l`` segments differ in at most ``l * d / m``
bits in total, for every ``l`` (Qin and Xiao, 2018). The head of a chain provides the bucket keys
that generate candidate pairs, the rest of the chain prunes them, and only pairs within every prefix
budget get the full Hamming distance check. The filter has no false negatives, and candidate pairs
are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from landfall.llm.batches import map_texts, rebatch_by_key
from landfall.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from landfall.llm.relations import (
    document_key,
    salted_lookup,
    unique_column_name,
    materialize_join_side,
)
from landfall.storage.scratch import (
    materialize,
    materialize_with_metrics,
    stores_result,
)

N_BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCK_SIZE = 1024

# Comparing a fingerprint with this many random collisions is cheaper than shuffling it again.
_RANDOM_COLLISION_BUDGET = 32


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash, setting each bit by strict majority of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a
    shingle counts. A text with fewer than ``shingle_words`` words is a single shingle; a null or
    blank text has fingerprint zero.
    """

    def hash_text(content: bytes) -> bytes:
        words = content.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        digests = map(
            xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)
        )
        hashes = np.fromiter(digests, np.uint64)
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, N_BITS)
            .sum(0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(b"".join(map(hash_text, texts.to_pylist())), np.int64)
        )

    return map_texts(text, hash_batch, "long")


@dataclass(frozen=True)
class PigeonringFilter:
    """Segment masks and bit error budgets for a given maximum Hamming distance."""

    max_distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < N_BITS // 2:
            raise ValueError(f"max_distance must be from 0 to {N_BITS // 2 - 1}")

    @property
    def n_segments(self) -> int:
        """The segment count, chosen so that a chain's budget grows by one bit per two segments."""
        return 2 * self.max_distance + 1

    def budget(self, length: int) -> int:
        """Return how many bits may differ in the first ``length`` segments of a chain."""
        return length * self.max_distance // self.n_segments

    def mask(self, start: int, positions: range | set[int]) -> int:
        """Return the bit mask of the segments at ``positions`` in the chain from ``start``."""
        bounds = [
            1 << (N_BITS * index // self.n_segments)
            for index in range(self.n_segments + 1)
        ]
        segments = ((start + position) % self.n_segments for position in positions)
        return sum(bounds[segment + 1] - bounds[segment] for segment in segments)

    def head_length(self, n_fingerprints: int) -> int:
        """Return the shortest chain head length whose keys cause few random collisions.

        All lengths find the same matches; a longer head produces more keys and fewer collisions.
        """
        for length in range(4, self.n_segments, 2):
            key_bits = (length - self.budget(length)) * N_BITS / self.n_segments
            if n_fingerprints <= _RANDOM_COLLISION_BUDGET * 2**key_bits:
                return length
        return max(1, self.n_segments - 1)

    def keys(self, head_length: int) -> list[tuple[int, int]]:
        """Return (chain start, bit mask) pairs. A chain within budget matches on at least one."""
        head = range(head_length)
        match_sets = [
            set(head) - set(mismatches)
            for mismatches in combinations(head, self.budget(head_length))
            if all(
                n_errors <= self.budget(pos + 1)
                for n_errors, pos in enumerate(mismatches, 1)
            )
        ]
        starts = range(self.n_segments)
        return [
            (start, self.mask(start, positions))
            for start in starts
            for positions in match_sets
        ]

    def prefixes(self) -> list[tuple[np.ndarray, int]]:
        """Return (masks by chain start, budget) for the longest prefix at each partial budget."""
        starts = range(self.n_segments)
        lengths = range(4, self.n_segments, 2)
        masks = [
            [self.mask(start, range(length)) for start in starts] for length in lengths
        ]
        return list(zip(np.array(masks, np.uint64), map(self.budget, lengths)))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` per input row.

    Fingerprints within ``max_distance`` bits are connected, and ``component_id`` is the smallest
    ``doc_id`` in the connected component. Null and blank texts share fingerprint zero. Duplicate
    rows are preserved and count towards the size. A row with a null ``doc_id`` is clustered as
    usual but never supplies the component id. Other columns are ignored, and empty input gives an
    empty result. ``block_size`` sets how many fingerprints a task compares at a time and does not
    affect the result.
    """
    fingerprints, groups = _fingerprint_and_cluster(
        docs, shingle_words, PigeonringFilter(max_distance), block_size
    )
    return salted_lookup(fingerprints, groups, "fingerprint", col("key")).select(
        "key.doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``find_near_duplicate_groups`` group.

    The row with the smallest ``doc_id`` is kept, nulls last; a hash of the text breaks ties.
    """
    _, groups = _fingerprint_and_cluster(
        docs, shingle_words, PigeonringFilter(max_distance), block_size
    )
    key_col = unique_column_name(docs, "key")
    canonical_keys = groups.filter("is_first").select(col("first").alias(key_col))
    canonical_docs = docs.withColumn(key_col, document_key()).join(
        canonical_keys, key_col, "left_semi"
    )
    return canonical_docs.dropDuplicates([key_col]).drop(key_col)


@stores_result
def link_fingerprints(
    fingerprints: DataFrame,
    ring: PigeonringFilter,
    head_length: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add the connected component label ``node`` to rows that have a unique ``fingerprint``.

    Each bucket of fingerprints sharing a key is split into blocks of about ``block_size``, and
    pairs are compared within each block. This connects most of a large near-duplicate cluster. In
    oversized buckets, a second pass compares the fingerprints outside the largest component with
    every block of the bucket.
    """
    keys = ring.keys(head_length)
    nodes = fingerprints.withColumn("node", col("fingerprint"))
    bucket_sizes = (
        _assign_buckets(nodes, keys)
        .groupBy("bucket")
        .agg(_block_count(block_size).alias("n_blocks"))
    )
    oversized_buckets = materialize_join_side(
        bucket_sizes.filter("n_blocks > 1"), "crowded-buckets"
    )
    blocks = _assign_buckets(nodes, keys).join(oversized_buckets, "bucket", "left")
    tile = xxhash64("bucket", _assign_block(coalesce("n_blocks", lit(1))))
    nodes = _merge_connected_nodes(nodes, blocks.withColumn("tile", tile), ring)
    if oversized_buckets.isEmpty():
        return nodes
    members = materialize(
        _assign_buckets(nodes, keys).join(oversized_buckets, "bucket"), "crowds"
    )
    return _merge_connected_nodes(
        nodes, _build_residual_tiles(members, block_size), ring
    )


def _fingerprint_and_cluster(
    docs: DataFrame, shingle_words: int, ring: PigeonringFilter, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint, and each fingerprint's canonical row and component size."""
    simhash = fingerprint("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(
        docs.select(document_key().alias("key"), simhash), "fingerprints"
    )
    rank = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
    deduped = fingerprints.groupBy("fingerprint").agg(
        F.min(rank).alias("rank"), F.count("*").alias("n")
    )
    deduped, metrics = materialize_with_metrics(deduped, "distinct-fingerprints")
    clustered = link_fingerprints(
        deduped, ring, ring.head_length(metrics["n_rows"]), block_size
    )
    components = clustered.groupBy("node").agg(
        F.min("rank").alias("best"), F.sum("n").alias("size")
    )
    groups = salted_lookup(clustered, components, "node", col("fingerprint")).select(
        "fingerprint",
        col("best.key").alias("first"),
        (col("best") == col("rank")).alias("is_first"),
        col("size").alias("component_size"),
    )
    return fingerprints, groups


def _assign_buckets(nodes: DataFrame, keys: list[tuple[int, int]]) -> DataFrame:
    """Emit one row per fingerprint and key. Bucket hash collisions only add comparisons."""
    starts = lit([start for start, _ in keys])
    masks = np.array([mask for _, mask in keys], np.uint64).view(np.int64).tolist()
    indexed_masks = posexplode(array(*(lit(mask).cast("long") for mask in masks)))
    return nodes.select(
        "fingerprint", "node", indexed_masks.alias("number", "mask")
    ).select(
        "fingerprint",
        "node",
        starts[col("number")].alias("start"),
        xxhash64("number", col("fingerprint").bitwiseAND(col("mask"))).alias("bucket"),
    )


def _block_count(block_size: int) -> Column:
    return ceil(F.count("*") / block_size)


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("fingerprint", "bucket"), n_blocks)


def _build_residual_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Pair every block of a bucket with every block of rows outside its largest component."""
    component_sizes = members.groupBy("bucket", "node").count()
    buckets = component_sizes.groupBy("bucket").agg(
        F.max(struct("count", "node"))["node"].alias("largest"),
        ceil((F.sum("count") - F.max("count")) / block_size).alias("n_stray_blocks"),
    )
    members = members.join(
        materialize_join_side(buckets.filter("n_stray_blocks > 0"), "strays"), "bucket"
    )
    n_blocks = col("n_blocks")
    n_residual_blocks = col("n_stray_blocks")

    def explode_range(n: Column) -> Column:
        return explode(sequence(lit(0), n - 1))

    all_members = members.withColumn("row", _assign_block(n_blocks))
    residuals = members.filter("node != largest").withColumn(
        "column", _assign_block(n_residual_blocks)
    )
    tiles = all_members.withColumn(
        "column", explode_range(n_residual_blocks)
    ).unionByName(residuals.withColumn("row", explode_range(n_blocks)))
    return tiles.withColumn("tile", xxhash64("bucket", "row", "column"))


def _merge_connected_nodes(
    nodes: DataFrame, tiles: DataFrame, ring: PigeonringFilter
) -> DataFrame:
    """Relabel nodes by connected component, using the edges found within each tile."""
    edges = (
        tiles.select("tile", "start", "fingerprint", "node")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(partial(_link_tiles, ring), EDGE_SCHEMA)
    )
    merged = nodes.join(connected_components(edges), "node", "left")
    return merged.withColumn("node", coalesce("parent", "node")).drop("parent")


def _link_tiles(
    ring: PigeonringFilter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare all row pairs in each tile, one offset at a time, and yield spanning tree edges."""
    prefixes = ring.prefixes()
    for rows in rebatch_by_key(batches, "tile"):
        fingerprints = rows["fingerprint"].view(np.uint64)
        starts = rows["start"]
        union_find = UnionFind(rows["node"])
        pending = np.arange(len(fingerprints))
        n_following = np.searchsorted(rows["tile"], rows["tile"], "right") - pending - 1
        for offset in count(1):
            left = pending = pending[n_following[pending] >= offset]
            if not len(pending):
                break
            diff_bits = fingerprints[left] ^ fingerprints[left + offset]
            for masks, budget in prefixes:
                within_budget = (
                    np.bitwise_count(diff_bits & masks[starts[left]]) <= budget
                )
                left = left[within_budget]
                diff_bits = diff_bits[within_budget]
            left = left[np.bitwise_count(diff_bits) <= ring.max_distance]
            union_find.join(left, left + offset)
        yield union_find.links()
