"""Manual recovery operations: reset a watermark, roll back a run, or rebuild lost watermarks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from landfall.concurrency import DEFAULT_WORKERS
from landfall.functions.times import EPOCH, parse_watermark_text
from landfall.jobs.intake import BATCH, require_mode
from landfall.jobs.report import Outcome, build_report, run_isolated
from landfall.operators.increments import compute_watermark
from landfall.plans.spec import EntitySpec
from landfall.storage.control import WatermarkState, get_effective_watermark
from landfall.storage.table import Load
from landfall.storage.zone import CuratedZone, Target

RECOVERED = "recovered"


class NothingToRollBackError(RuntimeError):
    """Raised when the table's current state is not the direct result of a batch run."""


def set_watermark(zone: CuratedZone, entity: str, watermark_text: str) -> datetime:
    """Set an entity's watermark from an ISO 8601 string and return the parsed UTC timestamp.

    The watermark may move backwards. The next run then re-appends later rows; nothing is deleted.
    """
    watermark = (
        zone.spark.range(1).select(parse_watermark_text(lit(watermark_text))).first()[0]
    )
    if watermark is None:
        raise ValueError(f"{watermark_text!r} is not a date or time")
    zone.watermarks.set({entity: watermark})
    return watermark


def roll_back(zone: CuratedZone, entity: str, target: Target | None = None) -> int:
    """Roll back an entity's latest batch run and return the ID of the reverted load.

    A single commit atomically restores the rows, schema, quarantine and watermark without
    rewriting any data. Calling it again rolls back the previous run.
    """
    table = zone.table(entity, target)
    stored_watermark = zone.watermarks.lookup([entity]).get(entity)

    def revert_last_run(load: Load) -> int:
        require_mode(load.base, BATCH)
        last_run = load.state.get("last_run")
        if last_run is None:
            raise NothingToRollBackError(f"{entity} has no batch run left to undo")
        if table.commit(last_run["load_id"]).paths != load.base.paths:
            raise NothingToRollBackError(
                f"{entity} has been changed since its last batch run"
            )
        load.restore(table.commit(last_run["load_id"] - 1))
        if "started_from" in last_run:
            request = get_effective_watermark(stored_watermark, load.base).request
            WatermarkState(
                datetime.fromisoformat(last_run["started_from"]), request
            ).store_in(load)
        load.publish("rollback")
        return last_run["load_id"]

    reverted_load_id = table.transact(revert_last_run)
    zone.watermarks.catch_up({entity: table})
    zone.publish(target)
    return reverted_load_id


def recover_watermarks(zone: CuratedZone, specs: Sequence[EntitySpec]) -> DataFrame:
    """Set each entity's watermark to the maximum timestamp in its curated table.

    Returns ``entity``, ``status``, ``last_watermark`` and ``error``. An entity whose table has no
    ``stored_time_field`` fails without blocking recovery of the others.
    """

    def recover_watermark(spec: EntitySpec, outcome: Outcome) -> None:
        table = zone.table(spec.name, spec.target)
        is_loaded = table.head().schema() is not None
        watermark = (
            compute_watermark(table.read(), spec.stored_time_field)
            if is_loaded
            else EPOCH
        )
        outcome.status, outcome.last_watermark = RECOVERED, watermark

    outcomes = run_isolated(zone.spark, specs, recover_watermark, DEFAULT_WORKERS)
    zone.watermarks.set(
        {o.entity: o.last_watermark for o in outcomes if o.status == RECOVERED}
    )
    return build_report(zone.spark, outcomes).select(
        "entity", "status", "last_watermark", "error"
    )
