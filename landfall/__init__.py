"""Incremental loading of exported tables from a raw zone into curated tables, on stock Spark."""

from landfall.jobs.batch import load_batch, run_batch
from landfall.jobs.configured import run_configured_batch, run_configured_stream
from landfall.plans.spec import EntitySpec, Lookback
from landfall.session import build_session
from landfall.sources.raw_zone import RawZone
from landfall.storage.zone import CuratedZone, Target
from landfall.streaming.ingest import load_stream, run_stream

__all__ = [
    "CuratedZone",
    "EntitySpec",
    "Lookback",
    "RawZone",
    "Target",
    "build_session",
    "load_batch",
    "load_stream",
    "run_batch",
    "run_configured_batch",
    "run_configured_stream",
    "run_stream",
]
