"""Skew-tolerant window functions over ordered groups.

A plain window sorts each group in a single task. Here each group is split into blocks that are
windowed independently, and a second window over one summary row per block carries values across
block boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    lead,
    max_by,
    min_by,
    struct,
)


@dataclass(frozen=True)
class WindowLookup:
    """A window computation over the other rows of a group.

    Attributes:
        value: The input expression.
        over: Applies the window function; used for both rows and block summaries.
        summarise: Aggregates a block's values, given their sort key, into a block summary.
        combine: Merges the result from a row's own block with the result from the other blocks.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def previous_row(*columns: str | Column) -> WindowLookup:
    """Look up the previous row's columns as a struct; null for the first row of a group."""
    return WindowLookup(struct(*columns), lambda v, w: lag(v).over(w), max_by, coalesce)


def next_row(*columns: str | Column) -> WindowLookup:
    """Look up the next row's columns as a struct; null for the last row of a group."""
    return WindowLookup(
        struct(*columns), lambda v, w: lead(v).over(w), min_by, coalesce
    )


def max_before(column: str) -> WindowLookup:
    """Look up the maximum over all preceding rows; null if they have no non-null values."""
    return WindowLookup(
        col(column),
        lambda v, w: F.max(v).over(_preceding_rows_frame(w)),
        lambda v, _: F.max(v),
        greatest,
    )


def sum_before(column: str) -> WindowLookup:
    """Look up the sum over all preceding rows; null if they have no non-null values."""
    return WindowLookup(
        col(column),
        lambda v, w: F.sum(v).over(_preceding_rows_frame(w)),
        lambda v, _: F.sum(v),
        lambda in_block, cross_block: coalesce(
            in_block + cross_block, in_block, cross_block
        ),
    )


def apply_window_lookups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    block: Column | None,
    **lookups: WindowLookup,
) -> DataFrame:
    """Add one column per lookup, partitioned by ``keys`` and sorted by ``order_by`` ascending.

    ``order_by`` must be unique within a group, and ``block`` must be non-decreasing in that order,
    e.g. the date of a timestamp. Pass ``block=None`` if the groups are known to be small.
    """
    if block is None:
        window = Window.partitionBy(*keys).orderBy(order_by)
        return df.withColumns(
            {n: spec.over(spec.value, window) for n, spec in lookups.items()}
        )

    with_block = df.withColumn("_block", struct(*keys, block.alias("_position")))
    summaries = with_block.groupBy("_block").agg(
        *(
            spec.summarise(spec.value, struct(order_by)).alias(n)
            for n, spec in lookups.items()
        )
    )
    by_group = Window.partitionBy(*(col("_block")[key] for key in keys)).orderBy(
        "_block._position"
    )
    cross_block = struct(
        *(spec.over(col(n), by_group).alias(n) for n, spec in lookups.items())
    )
    by_block = Window.partitionBy("_block").orderBy(order_by)
    result_cols = {
        name: spec.combine(spec.over(spec.value, by_block), col("_far")[name])
        for name, spec in lookups.items()
    }
    joined = with_block.join(
        summaries.select("_block", cross_block.alias("_far")), "_block"
    )
    return joined.withColumns(result_cols).drop("_block", "_far")


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
