"""Incremental batch ingestion of raw entities, using a high-water mark per entity.

Each run appends the rows modified strictly after the entity's watermark, then advances the
watermark to their latest timestamp. Record versions and duplicates are loaded like any other row.
Rows with a null timestamp and late-arriving rows are skipped; use a ``Lookback`` or the streaming
job for those.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from landfall.concurrency import DEFAULT_WORKERS, meanwhile
from landfall.functions.frames import has_rows
from landfall.functions.times import EPOCH
from landfall.jobs.intake import (
    BATCH,
    READ_FILES,
    SOURCE_SCHEMA,
    STREAM,
    TIME_FIELD,
    discover_entities,
    get_files_to_read,
    require_mode,
    take_in,
)
from landfall.jobs.report import LOADED, NO_NEW_DATA, Outcome, build_report, run_loads
from landfall.operators.increments import (
    has_time_field,
    filter_after_watermark,
    compute_watermark,
    to_utc_time,
)
from landfall.operators.keyed import unseen
from landfall.operators.mapping import apply_column_mapping, add_processing_time
from landfall.plans.spec import EntitySpec
from landfall.sources.file_list import FileList
from landfall.sources.raw_zone import RawZone
from landfall.storage.control import WatermarkState, get_effective_watermark
from landfall.storage.table import (
    BAD_RECORDS,
    QUARANTINE,
    ROWS,
    Commit,
    CuratedTable,
    Load,
)
from landfall.storage.zone import CuratedZone

# State key for the watermark field used by a full load. The next incremental load clears it.
_REFRESHED_BY = "refreshed_by"


def run_batch(
    spark: SparkSession,
    raw: str,
    curated: str,
    settings: Iterable[EntitySpec] = (),
    workers: int = DEFAULT_WORKERS,
) -> DataFrame:
    """Load every raw zone folder into the curated zone and return a per-entity report.

    ``settings`` holds optional per-entity overrides. All state is stored in the curated zone, so
    the job can be retried after a crash or while an earlier attempt is still running.
    """
    raw_zone = RawZone(spark, raw)
    return load_batch(
        raw_zone,
        CuratedZone(spark, curated),
        discover_entities(raw_zone, settings),
        workers,
    )


def load_batch(
    raw: RawZone,
    zone: CuratedZone,
    specs: Sequence[EntitySpec],
    workers: int = DEFAULT_WORKERS,
) -> DataFrame:
    """Run a batch load like ``run_batch``, but only for the given entities."""
    stored_watermarks = zone.watermarks.lookup(spec.name for spec in specs)

    def load_entity(spec: EntitySpec, outcome: Outcome) -> None:
        table = zone.table(spec.name, spec.target)
        watermark = stored_watermarks.get(spec.name)
        if spec.incremental:
            resume_after_full_load(table, spec, watermark)
        load_fn = load_increment if spec.incremental else load_in_full
        table.transact(partial(load_fn, raw, spec, watermark, outcome))

    outcomes = run_loads(raw, zone, specs, load_entity, workers)
    specs_to_sync = [
        spec
        for spec, outcome in zip(specs, outcomes)
        if spec.incremental and outcome.ran
    ]
    zone.watermarks.catch_up(
        {spec.name: zone.table(spec.name, spec.target) for spec in specs_to_sync}
    )
    return build_report(zone.spark, outcomes)


def load_increment(
    raw: RawZone,
    spec: EntitySpec,
    stored: WatermarkState | None,
    outcome: Outcome,
    load: Load,
) -> None:
    """Incrementally load one entity. Nothing is committed if the increment is empty."""
    watermark = get_effective_watermark(stored, load.base)
    outcome.start_from(watermark.time)
    mark_as_batch_table(load, spec)
    if not raw.has_folder(spec.name):
        return
    lower_bound = (
        max(EPOCH, watermark.time - spec.lookback.window)
        if spec.lookback
        else watermark.time
    )
    files = get_files_to_read(load, raw.listing(spec), lower_bound)
    if files or load.base.load_id:
        outcome.status = NO_NEW_DATA
    if not files:
        return

    with take_in(load, raw, spec, files) as ingest_result:
        increment_df = filter_after_watermark(
            ingest_result.rows, spec.time_field, lower_bound
        )
        if spec.lookback:
            # Materialize so that the stats, lookup and ranking share one scan of the raw files.
            increment_df = ingest_result.store(increment_df)
        if ingest_result.files.totals.n_new:
            ingest_result.set_aside(load)
        if has_rows(increment_df):
            if spec.lookback:
                existing_df = load.read() if load.has() else None
                increment_df = unseen(
                    increment_df,
                    existing_df,
                    spec.lookback.keys,
                    spec.lookback.earliest_by,
                )
            with meanwhile(raw.spark, ingest_result.note_files_read, load):
                watermark = append_and_advance_watermark(
                    load, spec, increment_df, watermark
                )
        elif load.n_set_aside:
            ingest_result.note_files_read(load)
        if load.n_rows or load.n_set_aside:
            publish_batch(load, watermark, outcome)


def load_in_full(
    raw: RawZone,
    spec: EntitySpec,
    stored: WatermarkState | None,
    outcome: Outcome,
    load: Load,
    clock: datetime | None = None,
) -> None:
    """Overwrite an entity's table with the full contents of its raw folder.

    The streaming job passes ``clock``, which is used as the processing time. Batch and streaming
    jobs reject each other's tables. An empty folder means the export has not arrived yet, so the
    table is left unchanged.
    """
    mode = STREAM if clock else BATCH
    require_mode(load.base, mode)
    if not raw.has_folder(spec.name) or not (files := FileList(raw.listing(spec))):
        return
    for section in (ROWS, QUARANTINE, BAD_RECORDS, READ_FILES):
        load.clear(section)
    for key in (SOURCE_SCHEMA, TIME_FIELD):
        load.state.pop(key, None)
    load.state.update(mode=mode, last_run={"load_id": load.load_id})
    watermark = WatermarkState(request=stored.request if stored else None)
    with take_in(load, raw, spec, files) as ingest_result:
        if mode == BATCH and has_time_field(ingest_result.rows, spec.time_field):
            load.state[TIME_FIELD] = spec.time_field.lower()
        ingest_result.set_aside(load)
        # Record progress so that a switch to incremental loading resumes without a reload.
        with meanwhile(raw.spark, ingest_result.note_files_read, load):
            if TIME_FIELD in load.state:
                watermark = append_and_advance_watermark(
                    load, spec, ingest_result.rows, watermark
                )
            else:
                mapped_df = apply_column_mapping(ingest_result.rows, spec.mapping)
                load.append(
                    add_processing_time(mapped_df, clock) if clock else mapped_df
                )
    if mode == BATCH:
        watermark.store_in(load)
        load.state[_REFRESHED_BY] = load.state.get(TIME_FIELD)
    outcome.add_load(load.publish("full"))
    outcome.status = LOADED


def resume_after_full_load(
    table: CuratedTable, spec: EntitySpec, stored: WatermarkState | None
) -> None:
    """Recompute the watermark from the table if the full load did not use the spec's time field.

    A watermark set manually since that load is preserved.
    """
    time_field = spec.time_field.lower()

    def needs_recompute(head: Commit) -> bool:
        return (
            head.state.get("mode") == BATCH
            and head.state.get(_REFRESHED_BY, time_field) != time_field
            and get_effective_watermark(stored, head)
            == get_effective_watermark(None, head)
        )

    def recompute_watermark(load: Load) -> None:
        if needs_recompute(load.base):
            request = get_effective_watermark(stored, load.base).request
            WatermarkState(
                compute_watermark(load.read(), spec.stored_time_field), request
            ).store_in(load)
            load.state[_REFRESHED_BY] = time_field
            load.publish("resume")

    table.transact(recompute_watermark)


def mark_as_batch_table(load: Load, spec: EntitySpec) -> None:
    """Mark the table as batch-loaded and record the spec's time field."""
    require_mode(load.base, BATCH)
    load.state.update({"mode": BATCH, TIME_FIELD: spec.time_field.lower()})


def append_and_advance_watermark(
    load: Load, spec: EntitySpec, df: DataFrame, watermark: WatermarkState
) -> WatermarkState:
    """Append rows and return the updated watermark.

    The maximum timestamp is observed during the write, which avoids a second scan and reflects
    exactly the rows written.
    """
    observation = Observation()
    observed_df = df.observe(
        observation, F.max(to_utc_time(df, spec.time_field)).alias("newest")
    )
    if not load.append(apply_column_mapping(observed_df, spec.mapping)):
        return watermark
    return WatermarkState(
        max(watermark.time, observation.get["newest"] or watermark.time),
        watermark.request,
    )


def publish_batch(load: Load, watermark: WatermarkState, outcome: Outcome) -> None:
    """Atomically commit a load's rows, watermark and rollback metadata."""
    watermark.store_in(load)
    load.state.pop(_REFRESHED_BY, None)
    previous_watermark = outcome.previous_watermark.isoformat()
    load.state["last_run"] = {
        "load_id": load.load_id,
        "started_from": previous_watermark,
    }
    outcome.add_load(load.publish("incremental"))
    outcome.last_watermark = watermark.time
