"""Streaming ingestion: append each raw entity's new files with a processing time, then stop.

Modification times are ignored, so late rows and rows without a timestamp load like any other.

Spark's file source is used only for file discovery; each micro-batch then reads its own files.
Streaming the rows directly would fix the schema at query start and drop any column added while the
query runs. This way a new column is populated from the first file that contains it, and the
checkpoint stays valid across schema changes.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from landfall.concurrency import DEFAULT_WORKERS
from landfall.functions.times import resolve_run_time
from landfall.jobs.batch import load_in_full
from landfall.jobs.intake import (
    BATCH,
    READ_FILES,
    STREAM,
    discover_entities,
    require_mode,
    take_in,
)
from landfall.jobs.report import NO_NEW_DATA, Outcome, build_report, run_loads
from landfall.operators.mapping import apply_column_mapping, add_processing_time
from landfall.plans.spec import EntitySpec
from landfall.sources.file_list import FileList
from landfall.sources.raw_zone import RawZone
from landfall.storage.control import WatermarkState
from landfall.storage.table import Load
from landfall.storage.zone import CuratedZone
from landfall.streaming.sink import (
    apply_batch_once,
    run_available_now,
    record_stream_progress,
)

# Maximum number of files per micro-batch. A larger backlog is split into batches that are committed
# separately, so an interrupted run keeps its progress.
FILES_PER_BATCH = 50_000


def run_stream(
    spark: SparkSession,
    raw: str,
    curated: str,
    clock: datetime | None = None,
    settings: Iterable[EntitySpec] = (),
    files_per_batch: int = FILES_PER_BATCH,
    workers: int = DEFAULT_WORKERS,
) -> DataFrame:
    """Ingest new files from every folder of the raw zone, and return a per-entity report.

    ``clock`` defaults to the current time. It becomes each row's ``processing_time`` and the
    watermark of each entity that ran, even if no rows were loaded.
    """
    raw_zone = RawZone(spark, raw)
    zone = CuratedZone(spark, curated)
    specs = discover_entities(raw_zone, settings)
    return load_stream(raw_zone, zone, specs, clock, files_per_batch, workers)


def load_stream(
    raw: RawZone,
    zone: CuratedZone,
    specs: Sequence[EntitySpec],
    clock: datetime | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    workers: int = DEFAULT_WORKERS,
) -> DataFrame:
    """Like ``run_stream``, but only for the given entities."""
    now = resolve_run_time(clock)
    watermarks = zone.watermarks.lookup(spec.name for spec in specs)

    def load_entity(spec: EntitySpec, outcome: Outcome) -> None:
        table = zone.table(spec.name, spec.target)
        if not spec.incremental:
            watermark = watermarks.get(spec.name)
            table.transact(
                partial(load_in_full, raw, spec, watermark, outcome, clock=now)
            )
            return

        def process_batch(arrivals: DataFrame, batch_id: int) -> None:
            commit = apply_batch_once(
                table, arrivals, batch_id, partial(_append_files, raw, spec, now)
            )
            if commit:
                outcome.add_load(commit)

        outcome.start_from(watermarks.get(spec.name, WatermarkState()).time)
        require_mode(table.head(), STREAM)
        if table.exists():
            outcome.status = NO_NEW_DATA
        if raw.has_folder(spec.name):
            checkpoint = zone.checkpoint(spec.name, spec.target)
            run_available_now(
                raw.arrivals(spec, files_per_batch), checkpoint, process_batch
            )
        if outcome.ran:
            outcome.last_watermark = now

    outcomes = run_loads(raw, zone, specs, load_entity, workers)
    streamed_specs = [
        spec
        for spec, outcome in zip(specs, outcomes)
        if spec.incremental and outcome.ran
    ]
    zone.watermarks.set({spec.name: now for spec in streamed_specs})
    return build_report(zone.spark, outcomes)


def migrate_to_streaming(
    raw: RawZone, zone: CuratedZone, spec: EntitySpec, checkpoint_lost: bool = False
) -> None:
    """Migrate an entity from batch loads to streaming without reloading its existing files.

    Every landed file is marked as processed, so run the batch job one last time first. The table
    switches mode only once the checkpoint lists all these files; later batch runs are rejected.

    With ``checkpoint_lost``, rebuild a streaming entity's checkpoint in the same way. Files that
    landed since that entity's last run must then be backfilled.
    """
    table = zone.table(spec.name, spec.target)
    require_mode(table.head(), STREAM if checkpoint_lost else BATCH)
    query_id = run_available_now(
        raw.arrivals(spec), zone.checkpoint(spec.name, spec.target), lambda *_: None
    )

    def switch_to_stream_mode(load: Load) -> None:
        load.state["mode"] = STREAM
        load.clear(READ_FILES)
        record_stream_progress(load, query_id)

    table.update("handover", switch_to_stream_mode)


def _append_files(
    raw: RawZone, spec: EntitySpec, now: datetime, load: Load, arrivals: DataFrame
) -> None:
    require_mode(load.base, STREAM)
    load.state["mode"] = STREAM
    if load.has(READ_FILES):
        # Skip files already ingested by a full load, which bypasses the checkpoint.
        arrivals = arrivals.join(load.read(READ_FILES), "path", "left_anti")
    if files := FileList(arrivals):
        with take_in(load, raw, spec, files) as intake:
            load.append(
                add_processing_time(
                    apply_column_mapping(intake.rows, spec.mapping), now
                )
            )
            intake.set_aside(load)
