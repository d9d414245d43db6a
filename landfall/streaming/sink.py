"""Exactly-once streaming sink for curated tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from landfall.jobs.erasure import exclude_erased_records
from landfall.jobs.merge import ApplyFn
from landfall.storage.table import Commit, CuratedTable, Load


class CheckpointMismatch(RuntimeError):
    """A table has been fed under another checkpoint, so this one would load its rows again."""


def run_available_now(
    stream_df: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], object]
) -> str:
    """Process all available data with ``on_batch``, then stop. Its errors are re-raised unwrapped.

    Returns the query ID, which is stable for the lifetime of the checkpoint.
    """
    errors: list[Exception] = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            on_batch(batch_df, batch_id)
        except Exception as error:
            errors.append(error)
            raise

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if errors:
            raise errors[0] from None
        raise
    finally:
        query.stop()
    return query.id


def record_stream_progress(load: Load, query_id: str, last_batch_id: int = -1) -> None:
    """Record the query ID and the last applied batch ID in the load's state."""
    load.state["stream_position"] = (query_id, last_batch_id)


def apply_batch_once(
    table: CuratedTable, batch_df: DataFrame, batch_id: int, apply_fn: ApplyFn
) -> Commit | None:
    """Idempotently apply a micro-batch to a table as a single load.

    The batch ID is committed with the load. If the job fails before Spark checkpoints the batch,
    the replay on restart is detected and skipped. A stream that has lost its checkpoint restarts
    from the first file, and is rejected with ``CheckpointMismatch``.
    """
    query_id = table.spark.sparkContext.getLocalProperty("sql.streaming.queryId")

    def commit_batch(load: Load) -> Commit | None:
        stored_query_id, last_batch_id = load.state.get(
            "stream_position", (query_id, -1)
        )
        if stored_query_id != query_id:
            raise CheckpointMismatch(
                f"{table.location} has been fed under another checkpoint"
            )
        if batch_id <= last_batch_id:
            return None
        apply_fn(load, batch_df)
        record_stream_progress(load, query_id, batch_id)
        return load.publish("stream")

    return table.transact(commit_batch)


def stream_to_table(
    stream_df: DataFrame, table: CuratedTable, checkpoint: str, apply_fn: ApplyFn
) -> None:
    """Apply each available micro-batch to the table exactly once, then stop.

    Job state is kept in the table rather than in a state store, so it is not bounded by memory or
    a lateness threshold. Records that have been erased from the table are filtered out.
    """

    def filter_and_apply(load: Load, df: DataFrame) -> None:
        apply_fn(load, exclude_erased_records(load, df))

    run_available_now(
        stream_df,
        checkpoint,
        lambda df, batch_id: apply_batch_once(table, df, batch_id, filter_and_apply),
    )
