"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from landfall.llm.batches import rebatch_by_key
from landfall.llm.relations import salted_lookup
from landfall.storage.scratch import materialize_with_metrics

EDGE_SCHEMA = "node long, parent long"


class UnionFind:
    """Union-find over the rows of one batch. Rows with the same node start in the same set."""

    def __init__(self, nodes: np.ndarray) -> None:
        self._nodes, self._index_of_row = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def join(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        """Merge the sets of each left row and its corresponding right row."""
        left = self._index_of_row[left_rows]
        right = self._index_of_row[right_rows]
        while (is_disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[is_disjoint]]
            right = self._roots[right[is_disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def links(self) -> pa.RecordBatch:
        """Return exactly one edge from each non-root node to the smallest node in its set."""
        parents = self._nodes[self._roots]
        is_child = parents != self._nodes
        return pa.record_batch(
            {"node": self._nodes[is_child], "parent": parents[is_child]}
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its connected component, as ``parent``.

    Every input edge must point from a ``node`` to a smaller ``parent``. The smallest node of each
    component has no output row. Large-star and small-star steps (Kiveris et al., 2014) alternate
    until convergence. The edge count never grows, and each iteration is written to shared storage.
    """
    parent_sum = F.sum(col("parent").cast("decimal(38,0)"))
    prev_metrics = None
    while True:
        edges, metrics = materialize_with_metrics(edges, "links", height=parent_sum)
        if metrics == prev_metrics or not metrics["n_rows"]:
            return edges
        prev_metrics = metrics
        edges_by_node = (
            _large_star(edges).repartition("node").sortWithinPartitions("node")
        )
        edges = edges_by_node.mapInArrow(_small_star, EDGE_SCHEMA)


def _large_star(edges: DataFrame) -> DataFrame:
    """Run the large-star step. The join is salted because nodes skew toward a few parents."""
    min_parents = (
        edges.groupBy("node")
        .agg(F.min("parent").alias("elder"))
        .toDF("parent", "elder")
    )
    with_grandparents = salted_lookup(edges, min_parents, "parent", col("node"))
    return with_grandparents.select("node", coalesce("elder", "parent").alias("parent"))


def _small_star(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run the small-star step, also merging any other nodes connected within the same batch."""
    for edges in rebatch_by_key(batches, "node"):
        rows = np.arange(len(edges["node"]))
        union_find = UnionFind(np.concatenate([edges["node"], edges["parent"]]))
        union_find.join(rows, rows + len(rows))
        yield union_find.links()
