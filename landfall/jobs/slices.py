"""Resumable historical loads, committed month by month so an interruption loses little progress."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, datetime, time
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trunc

from landfall.jobs.batch import (
    append_and_advance_watermark,
    mark_as_batch_table,
    publish_batch,
    resume_after_full_load,
)
from landfall.jobs.intake import (
    SOURCE_SCHEMA,
    TIME_FIELD,
    IngestResult,
    get_files_to_read,
    take_in,
)
from landfall.jobs.report import Outcome, build_report
from landfall.operators.increments import in_period, filter_after_watermark, to_utc_time
from landfall.plans.spec import EntitySpec
from landfall.sources.file_list import SOURCE_FILE, FileList
from landfall.sources.raw_zone import RawZone
from landfall.storage.control import WatermarkState, get_effective_watermark
from landfall.storage.table import ConcurrentLoad, Load
from landfall.storage.zone import CuratedZone


def load_in_slices(
    raw_zone: RawZone,
    zone: CuratedZone,
    spec: EntitySpec,
    max_slices: int | None = None,
) -> DataFrame:
    """Load an entity's new rows by calendar month, oldest first, with one report row per slice.

    Each slice is committed with its watermark, so a restart resumes from the next month. The final
    result matches a single batch run. One scan of the timestamp column maps months to source
    files, and each slice reads only the files for its month.
    """
    if spec.lookback or not spec.incremental:
        raise ValueError("only a plain incremental load can be cut into slices")
    table = zone.table(spec.name, spec.target)
    stored_watermark = zone.watermarks.lookup([spec.name]).get(spec.name)
    resume_after_full_load(table, spec, stored_watermark)
    outcomes = []
    with table.begin() as planning_load:
        mark_as_batch_table(planning_load, spec)
        watermark = get_effective_watermark(stored_watermark, planning_load.base)
        if files := get_files_to_read(
            planning_load, raw_zone.listing(spec), watermark.time
        ):
            with take_in(planning_load, raw_zone, spec, files) as full_ingest:
                for outcome in islice(
                    _load_monthly_slices(
                        raw_zone, spec, planning_load, full_ingest, watermark
                    ),
                    max_slices,
                ):
                    zone.watermarks.catch_up({spec.name: table})
                    zone.publish(spec.target)
                    outcomes.append(outcome)
    return build_report(zone.spark, outcomes)


def _load_monthly_slices(
    raw_zone: RawZone,
    spec: EntitySpec,
    planning_load: Load,
    full_ingest: IngestResult,
    watermark: WatermarkState,
) -> Iterator[Outcome]:
    """Commit each month in order. The last commit also records rejects and the processed files."""
    pending_df = filter_after_watermark(
        full_ingest.located, spec.time_field, watermark.time
    )
    month_col = trunc(
        to_utc_time(pending_df, spec.time_field).cast("date"), "month"
    ).alias("month")
    files_by_month_df = full_ingest.store(
        pending_df.select(month_col, SOURCE_FILE).distinct()
    )
    months = sorted(
        row.month for row in files_by_month_df.select("month").distinct().collect()
    )

    for load_id, (month_start, next_month) in enumerate(
        zip(months, [*months[1:], None]), start=planning_load.load_id
    ):
        outcome = Outcome.of(spec)
        outcome.start_from(watermark.time)
        with planning_load.table.begin() as load:
            if load.load_id != load_id:
                raise ConcurrentLoad(
                    f"{load.table.location} changed between two slices"
                )
            load.state.update(
                {key: planning_load.state[key] for key in ("mode", SOURCE_SCHEMA)}
            )
            slice_files_df = files_by_month_df.filter(col("month") == month_start)
            files = FileList(
                full_ingest.files.listing.join(slice_files_df, SOURCE_FILE, "left_semi")
            )
            with take_in(load, raw_zone, spec, files) as slice_ingest:
                slice_df = filter_after_watermark(
                    slice_ingest.rows, spec.time_field, watermark.time
                )
                if next_month:
                    bounds = _start_of_day(month_start), _start_of_day(next_month)
                    slice_df = slice_df.filter(
                        in_period(slice_df, spec.time_field, *bounds)
                    )
                watermark = append_and_advance_watermark(
                    load, spec, slice_df, watermark
                )
            if not next_month:
                load.state[TIME_FIELD] = planning_load.state[TIME_FIELD]
                full_ingest.set_aside(load)
                full_ingest.note_files_read(load)
            publish_batch(load, watermark, outcome)
        yield outcome


def _start_of_day(day: date) -> datetime:
    return datetime.combine(day, time.min)
