"""Parallel entity loads with failure isolation and per-entity reporting."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from landfall.concurrency import run_in_parallel
from landfall.functions.frames import create_local_df
from landfall.plans.spec import EntitySpec
from landfall.sources.raw_zone import RawZone
from landfall.storage.table import Commit
from landfall.storage.zone import CuratedZone

log = logging.getLogger(__name__)

LOADED = "loaded"
NO_NEW_DATA = "no_new_data"
SKIPPED = "skipped"
FAILED = "failed"

REPORT_SCHEMA = """
    entity string, target string, mode string, status string, n_rows bigint, n_set_aside bigint,
    previous_watermark timestamp_ntz, last_watermark timestamp_ntz, load_id bigint, error string,
    hidden_folders array<string>
"""


class LoadFailed(RuntimeError):
    """Raised when one or more entities in a run have failed."""


@dataclass
class Outcome:
    """The result of a run for one entity, corresponding to one report row.

    ``status`` is skipped if no data has landed yet, failed if ``error`` is set, and otherwise
    loaded or no_new_data. ``load_id`` identifies the last load the run published, if any.
    ``hidden_folders`` lists folders whose files are ignored because of the folder name.
    """

    entity: str
    target: str | None
    mode: str
    status: str = SKIPPED
    n_rows: int = 0
    n_set_aside: int = 0
    previous_watermark: datetime | None = None
    last_watermark: datetime | None = None
    load_id: int | None = None
    error: str | None = None
    hidden_folders: list[str] | None = None

    @classmethod
    def of(cls, spec: EntitySpec) -> Outcome:
        """Create the initial outcome for an entity that has not run yet."""
        target = str(spec.target) if spec.target else None
        return cls(spec.name, target, "incremental" if spec.incremental else "full")

    @property
    def ran(self) -> bool:
        """Whether the entity loaded successfully, with or without new rows."""
        return self.status in (LOADED, NO_NEW_DATA)

    def start_from(self, watermark: datetime) -> None:
        """Record the starting watermark, which is also the final one unless the run updates it."""
        self.previous_watermark = self.last_watermark = watermark

    def add_load(self, commit: Commit) -> None:
        """Update the load ID, row counts and status from a published load."""
        self.load_id = commit.load_id
        self.n_rows += commit.n_rows
        self.n_set_aside += commit.n_set_aside
        self.status = LOADED if self.n_rows else NO_NEW_DATA


def run_isolated(
    spark: SparkSession,
    specs: Sequence[EntitySpec],
    load_fn: Callable[[EntitySpec, Outcome], None],
    max_workers: int,
) -> list[Outcome]:
    """Run ``load_fn`` to populate each entity's outcome. An exception fails only that entity."""

    def run_entity(spec: EntitySpec) -> Outcome:
        outcome = Outcome.of(spec)
        try:
            load_fn(spec, outcome)
            log.info("%s: %s, %d rows", spec.name, outcome.status, outcome.n_rows)
        except Exception as error:
            outcome.status, outcome.error = FAILED, _summarize_error(error)
            log.error("%s failed: %s", spec.name, outcome.error)
            log.debug("How %s failed", spec.name, exc_info=error)
        return outcome

    return run_in_parallel(spark, run_entity, specs, max_workers)


def run_loads(
    raw_zone: RawZone,
    zone: CuratedZone,
    specs: Sequence[EntitySpec],
    load_fn: Callable[[EntitySpec, Outcome], None],
    max_workers: int,
) -> list[Outcome]:
    """Load entities with ``run_isolated``, republish each target and report hidden folders."""

    def load_and_publish(spec: EntitySpec, outcome: Outcome) -> None:
        load_fn(spec, outcome)
        zone.publish(spec.target)
        if hidden_folders := raw_zone.hidden_folders(
            spec.name, any_depth=outcome.status == SKIPPED
        ):
            outcome.hidden_folders = hidden_folders
            log.warning(
                "%s: rename these folders to load them: %s",
                spec.name,
                ", ".join(hidden_folders),
            )

    return run_isolated(zone.spark, specs, load_and_publish, max_workers)


def build_report(spark: SparkSession, outcomes: Sequence[Outcome]) -> DataFrame:
    """Build a report DataFrame with one row per outcome."""
    return create_local_df(
        spark, [astuple(outcome) for outcome in outcomes], REPORT_SCHEMA
    )


def raise_on_failure(
    report_df: DataFrame, excused: type[Exception] | None = None
) -> DataFrame:
    """Return the report, or raise if any entity failed with an error other than ``excused``."""
    failures = report_df.filter(report_df.status == FAILED).collect()
    if excused:
        failures = [
            row for row in failures if not row.error.startswith(f"{excused.__name__}:")
        ]
    if failures:
        raise LoadFailed("; ".join(f"{row.entity}: {row.error}" for row in failures))
    return report_df


def _summarize_error(error: Exception) -> str:
    """Return a one-line summary: the JVM root cause if present, else the error's first line."""
    lines = str(error).strip().splitlines() or [""]
    causes = [
        line.removeprefix("Caused by: ")
        for line in lines
        if line.startswith("Caused by: ")
    ]
    return causes[-1] if causes else f"{type(error).__name__}: {lines[0]}"
