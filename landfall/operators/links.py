"""Graph traversal over linked records, supporting arbitrary depth and cycles.

Every ``node`` has at most one ``link``. Both operators use pointer jumping: after k passes each node
points at least 2^k links ahead. A path of a million links takes at most twenty passes, each over
one row per node, and the transitive closure is never materialized.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, least, lit, struct, when

from landfall.functions.frames import union_all
from landfall.storage.scratch import (
    materialize,
    materialize_with_metrics,
    stores_result,
)

# Number of jumps that reuse one shuffle of the path lookup. Three jumps quadruple the path length.
_JUMPS_PER_PASS = 3


@stores_result
def trace_to_origin(nodes: DataFrame) -> DataFrame:
    """Resolve the path ``status``, ``origin`` and ``depth`` for every node that has a link.

    A path is ``rooted`` if it ends at a node without a link, and ``broken`` if it ends at a node
    with a dangling link. If it enters a cycle it is a ``loop``, with null origin and depth.
    """
    nodes = materialize(nodes.select("node", "link"), "links")
    targets = nodes.select(
        col("node").alias("link"), col("link").isNull().alias("is_root")
    )
    is_broken = col("is_root").isNull()
    paths = (
        nodes.filter(col("link").isNotNull())
        .join(targets, "link", "left")
        .select(
            "node",
            when(is_broken, "broken").when(col("is_root"), "rooted").alias("status"),
            when(is_broken, col("node")).otherwise(col("link")).alias("origin"),
            when(is_broken, 0).otherwise(1).cast("bigint").alias("depth"),
        )
    )

    is_unresolved = col("status").isNull()
    added_depth = when(is_unresolved, col("ahead.depth")).otherwise(0)
    # Resolved paths join on their own node, since joining on a shared origin would cause skew.
    join_key = when(is_unresolved, col("origin")).otherwise(col("node"))
    resolved = []
    while True:
        paths, counts = materialize_with_metrics(
            paths, "paths", n_open=count_if(is_unresolved)
        )
        resolved.append(paths.filter(~is_unresolved))
        unresolved = paths.filter(is_unresolved)
        # Each pass resolves a path while acyclic ones remain, so no progress means only cycles do.
        if counts["n_open"] in (0, counts["n_rows"]):
            return union_all(
                [*resolved, unresolved.select("node", lit("loop").alias("status"))]
            )
        path_lookup = union_all([*resolved[:-1], paths]).select(
            col("node").alias("asked"),
            struct("status", "origin", "depth").alias("ahead"),
        )
        paths = unresolved
        for _ in range(_JUMPS_PER_PASS):
            paths = paths.join(path_lookup, join_key == col("asked"), "left").select(
                "node",
                coalesce("status", "ahead.status").alias("status"),
                when(is_unresolved, col("ahead.origin"))
                .otherwise(col("origin"))
                .alias("origin"),
                (col("depth") + added_depth).alias("depth"),
            )


@stores_result
def roll_up(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum the measures over each node and all its descendants, counting each once.

    A null or dangling link ends a path. Every node in a cycle gets the total of all nodes that
    reach the cycle.
    """
    base_nodes = materialize(nodes.select("node", "link", *measures), "tree")
    types = {name: base_nodes.schema[name].dataType for name in measures}
    sums = [F.sum(name).cast(types[name]).alias(name) for name in measures]

    # After k passes, ``link`` points 2^k hops ahead, ``least`` is the minimum node on the path
    # before it, and the measures cover the descendants fewer than 2^k hops away.
    state = base_nodes.withColumn("least", col("node"))
    prev_n_reached = None
    while True:
        targets = state.select(
            col("node").alias("link"), struct("link", "least").alias("ahead")
        )
        subtotals = state.groupBy(col("link").alias("node")).agg(
            struct(*sums).alias("inflow")
        )
        next_state = (
            state.join(targets, "link", "left")
            .join(subtotals, "node", "left")
            .select(
                "node",
                "ahead.link",
                least("least", "ahead.least").alias("least"),
                col("inflow").isNotNull().alias("is_reached"),
                (col("ahead.least") < col("least")).alias("found_less"),
                *(
                    coalesce(col(n) + col("inflow")[n], n).cast(types[n]).alias(n)
                    for n in measures
                ),
            )
        )
        is_unresolved = col("link").isNotNull()
        state, counts = materialize_with_metrics(
            next_state,
            "tree",
            n_open=count_if(is_unresolved),
            n_reached=count_if("is_reached"),
            n_unsettled=count_if(is_unresolved & col("found_less")),
        )
        if counts["n_open"] == 0:
            return state.select("node", *measures)
        # Once doubling the jump stops shrinking the set of reached nodes, only cycle nodes remain.
        if counts["n_reached"] == prev_n_reached and counts["n_unsettled"] == 0:
            break
        prev_n_reached = counts["n_reached"]

    cycle_nodes = state.filter("is_reached").select("node", col("least").alias("loop"))
    cycle_totals = (
        state.select("node", "link")
        .join(cycle_nodes.withColumnRenamed("node", "link"), "link")
        .join(base_nodes.drop("link"), "node")
        .groupBy("loop")
        .agg(*sums)
    )
    non_cycle_nodes = state.filter(~col("is_reached")).select("node", *measures)
    return non_cycle_nodes.unionByName(
        cycle_nodes.join(cycle_totals, "loop").drop("loop")
    )
