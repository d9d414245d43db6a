"""Jobs that select entities from the configuration table instead of by folder discovery."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from landfall.concurrency import DEFAULT_WORKERS
from landfall.functions.frames import create_local_df
from landfall.functions.times import resolve_run_time
from landfall.jobs.batch import load_batch
from landfall.jobs.report import FAILED
from landfall.plans.config import get_due_specs
from landfall.plans.spec import EntitySpec
from landfall.sources.raw_zone import RawZone
from landfall.storage.zone import CuratedZone
from landfall.streaming.ingest import load_stream


def run_configured_batch(
    raw: RawZone,
    zone: CuratedZone,
    config: DataFrame,
    clock: datetime | None = None,
    settings: Iterable[EntitySpec] = (),
    workers: int = DEFAULT_WORKERS,
) -> DataFrame:
    """Batch-load each entity that is due into its target and return a per-entity report.

    ``settings`` supplies options that the configuration table cannot express, such as validation
    rules or a column mapping. The table takes precedence when both set an option.
    """
    run_time = resolve_run_time(clock)
    report_df = load_batch(
        raw, zone, _get_due_specs(zone, config, run_time, settings), workers
    )
    _record_run(raw, zone, report_df, run_time)
    return report_df


def run_configured_stream(
    raw: RawZone,
    zone: CuratedZone,
    config: DataFrame,
    clock: datetime | None = None,
    settings: Iterable[EntitySpec] = (),
    workers: int = DEFAULT_WORKERS,
) -> DataFrame:
    """Run like ``run_configured_batch``, but stream unprocessed files for incremental entities."""
    run_time = resolve_run_time(clock)
    report_df = load_stream(
        raw,
        zone,
        _get_due_specs(zone, config, run_time, settings),
        run_time,
        workers=workers,
    )
    _record_run(raw, zone, report_df, run_time)
    return report_df


def _get_due_specs(
    zone: CuratedZone,
    config: DataFrame,
    run_time: datetime,
    settings: Iterable[EntitySpec],
) -> list[EntitySpec]:
    specs_by_name = {spec.name: spec for spec in settings}
    return [
        replace(
            specs_by_name.get(spec.name, spec),
            target=spec.target,
            incremental=spec.incremental,
            time_field=spec.time_field,
        )
        for spec in get_due_specs(config, run_time, zone.last_processed.read())
    ]


def _record_run(
    raw: RawZone, zone: CuratedZone, report_df: DataFrame, run_time: datetime
) -> None:
    """Upsert each entity's last run time. Entities that failed or have no folder remain due."""
    processed_rows = [
        (row.entity, run_time)
        for row in report_df.collect()
        if row.status != FAILED and raw.has_folder(row.entity)
    ]
    if processed_rows:
        zone.last_processed.upsert(
            create_local_df(zone.spark, processed_rows, zone.last_processed.schema)
        )
