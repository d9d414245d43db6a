"""Event counts within a time tolerance, computed without a range join."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lit,
    stack,
    when,
)

from landfall.functions.frames import union_all
from landfall.functions.times import floor_div, timedelta_to_micros
from landfall.operators.keyed import lookup


def count_nearby(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """For each probe row, aggregate the events with the same key within ``tolerance`` (inclusive).

    Adds ``n_nearby``, the distinct count of ``value_col``, and ``first_nearby``, the earliest event
    time. Times are in microseconds.

    A range join would emit every pair for a hot key, so this uses a sweep line. Time is bucketed
    into slots as wide as a probe's window, so a window covers the end of one slot and the start of
    the next. As the window's start moves through a slot, a value leaves after its last event in
    that slot and enters with its first event in the next. Running sums over these two boundaries
    per value give every count, and a window partition never holds more than one key's distinct
    times in two slots.
    """
    slot_width = 2 * timedelta_to_micros(tolerance)
    timestamp = col(time_col)
    event_slot = floor_div(timestamp, slot_width)
    bucketed = events.select(
        key,
        value_col,
        time_col,
        explode(array(event_slot, event_slot - 1)).alias("slot"),
    )
    is_event_slot = col("slot") == event_slot

    value_bounds = bucketed.groupBy(key, "slot", value_col).agg(
        F.max(when(is_event_slot, timestamp)).alias("until"),
        F.min(when(~is_event_slot, timestamp - slot_width)).alias("since"),
    )
    enters_at = when(col("since").isNotNull(), greatest("since", col("until") + 1))
    deltas = stack(lit(2), col("until"), lit(1), lit(0), enters_at, lit(0), lit(1))
    window_start = timestamp - timedelta_to_micros(tolerance)
    sweep_points = union_all(
        [
            value_bounds.select(
                key, "slot", deltas.alias("position", "leaving", "entering")
            ),
            bucketed.select(
                key, "slot", timestamp.alias("position"), timestamp.alias("event")
            ),
            probes.select(
                key,
                floor_div(window_start, slot_width).alias("slot"),
                window_start.alias("position"),
                time_col,
            ),
        ]
    )
    sweep_points = (
        sweep_points.filter(col("position").isNotNull())
        .groupBy(key, "slot", "position")
        .agg(
            *(
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in ("leaving", "entering")
            ),
            *(F.min(name).alias(name) for name in ("event", time_col)),
        )
    )

    desc_window = Window.partitionBy(key, "slot").orderBy(desc("position"))
    running_frame = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_frame = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_pending = F.sum("entering").over(running_frame) - col("entering")
    n_nearby = (
        F.sum("leaving").over(running_frame)
        + F.sum("entering").over(full_frame)
        - n_pending
    )
    nearby_counts = sweep_points.select(
        key,
        time_col,
        n_nearby.alias("n_nearby"),
        when(n_nearby > 0, F.min("event").over(running_frame)).alias("first_nearby"),
    )
    return lookup(
        probes, nearby_counts.filter(timestamp.isNotNull()), [key, time_col], "inner"
    )
