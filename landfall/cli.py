"""Command-line interface, run as ``python -m landfall <command>`` or through ``spark-submit``.

Results are printed as JSON lines. The exit status is 1 if any entity failed, so that a scheduler
retries the run; a retry loads only what is still missing.
"""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from landfall.catalog import purpose, parse_query_arguments, discover_queries
from landfall.concurrency import DEFAULT_WORKERS
from landfall.functions.frames import create_local_df, quoted
from landfall.functions.schemas import find_field
from landfall.functions.times import as_utc, resolve_run_time
from landfall.jobs.batch import run_batch
from landfall.jobs.configured import run_configured_batch, run_configured_stream
from landfall.jobs.erasure import erase, find_files_with_erased_records
from landfall.jobs.maintenance import compact, release_quarantine
from landfall.jobs.recovery import recover_watermarks, roll_back, set_watermark
from landfall.jobs.report import FAILED
from landfall.jobs.slices import load_in_slices
from landfall.plans.settings_file import parse_settings
from landfall.plans.spec import EntitySpec
from landfall.session import build_session
from landfall.sources.raw_zone import RawZone
from landfall.storage.filesystem import FileSystem
from landfall.storage.scratch import write_with_metrics
from landfall.storage.table import CuratedTable
from landfall.storage.zone import CuratedZone
from landfall.streaming.ingest import migrate_to_streaming, run_stream


class Commands:
    """CLI command handlers. Each returns the DataFrame to print; its docstring is the help text."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace) -> None:
        self.spark, self.args = spark, args
        self.raw = RawZone(spark, args.raw) if "raw" in args else None
        self.zone = CuratedZone(spark, args.curated) if "curated" in args else None
        path = getattr(args, "settings", None)
        self.settings = (
            parse_settings(FileSystem(spark, path).read_text(path)) if path else []
        )

    def batch(self) -> DataFrame:
        """Append the rows newer than each entity's watermark."""
        options = {"settings": self.settings, "workers": self.args.workers}
        if self.args.config:
            config_df = self.spark.read.parquet(self.args.config)
            return run_configured_batch(
                self.raw, self.zone, config_df, self.args.clock, **options
            )
        return run_batch(self.spark, self.raw.root, self.zone.root, **options)

    def stream(self) -> DataFrame:
        """Ingest the files not yet recorded in each entity's checkpoint."""
        options = {"settings": self.settings, "workers": self.args.workers}
        if self.args.config:
            config_df = self.spark.read.parquet(self.args.config)
            return run_configured_stream(
                self.raw, self.zone, config_df, self.args.clock, **options
            )
        return run_stream(
            self.spark, self.raw.root, self.zone.root, self.args.clock, **options
        )

    def slices(self) -> DataFrame:
        """Backfill an entity's history one month at a time."""
        return load_in_slices(self.raw, self.zone, self._spec(), self.args.max_slices)

    def hand_over(self) -> DataFrame:
        """Migrate an entity from batch to streaming ingestion."""
        migrate_to_streaming(
            self.raw, self.zone, self._spec(), self.args.checkpoint_lost
        )
        return self.history()

    def set_watermark(self) -> DataFrame:
        """Advance or rewind an entity's watermark to the given time."""
        set_watermark(self.zone, self.args.entity, self.args.time)
        return self.watermarks()

    def roll_back(self) -> DataFrame:
        """Roll back an entity's latest batch run."""
        roll_back(self.zone, self.args.entity, self._spec().target)
        return self.history()

    def recover_watermarks(self) -> DataFrame:
        """Rebuild the watermarks of the given entities from their curated rows."""
        return recover_watermarks(
            self.zone, [self._spec(name) for name in self.args.entities]
        )

    def release(self) -> DataFrame:
        """Load an entity's quarantined rows that pass its current validation rules."""
        if all(spec.name != self.args.entity for spec in self.settings):
            raise SystemExit(
                "release needs --settings for the entity, or every row would pass"
            )
        release_quarantine(self._table(), self._spec())
        self.zone.publish(self._spec().target)
        return self.history()

    def compact(self) -> DataFrame:
        """Compact an entity's table into a few files per month of the given column."""
        table = self._table()
        field = find_field(table.read().schema, self.args.column)
        if field is None:
            raise SystemExit(f"the table has no column {self.args.column}")
        day = as_utc(col(quoted(field.name)), field.dataType).cast("date")
        compact(table, f"{field.name}_month", trunc(day, "month"), [quoted(field.name)])
        self.zone.publish(self._spec().target)
        return self.history()

    def erase(self) -> DataFrame:
        """Erase the requested records from an entity's table and list the files left to delete."""
        requests_df = self.spark.read.parquet(self.args.requests).select(
            *self.args.keys
        )
        erase(self._table(), requests_df, self._spec().mapping)
        self.zone.publish(self._spec().target)
        return find_files_with_erased_records(self._table())

    def sql(self) -> DataFrame:
        """Run a SQL statement that references the target and watermark tables by name."""
        self.zone.publish_all()
        return self.spark.sql(self.args.statement)

    def inventory(self) -> DataFrame:
        """List the entities in a raw zone with their file counts and sizes."""
        return self.raw.inventory().orderBy("entity")

    def watermarks(self) -> DataFrame:
        """Show the watermark table."""
        return self.zone.watermarks.read().orderBy("entity")

    def history(self) -> DataFrame:
        """Show the load history of an entity's table."""
        return self._table().history().orderBy("load_id")

    def obsolete(self) -> DataFrame:
        """List the folders of an entity's table that recent loads no longer reference."""
        folders = self._table().obsolete_folders(self.args.keep_loads)
        return create_local_df(
            self.spark, [(folder,) for folder in folders], "folder string"
        )

    def queries(self) -> DataFrame:
        """List the built-in audits, controls and models."""
        rows = [(name, purpose(query)) for name, query in discover_queries().items()]
        return create_local_df(self.spark, rows, "query string, purpose string")

    def query(self) -> DataFrame:
        """Run a built-in query on an export and write its result as Parquet."""
        query = discover_queries()[self.args.name]
        overrides = dict(assignment.split("=", 1) for assignment in self.args.set)
        arguments = parse_query_arguments(
            query, resolve_run_time(self.args.as_of), overrides
        )
        result_df = query(self.spark, self.args.export, **arguments)
        summary_rows = [
            (
                self.args.output,
                write_with_metrics(result_df, self.args.output)["n_rows"],
            )
        ]
        return create_local_df(self.spark, summary_rows, "output string, n_rows bigint")

    def _table(self) -> CuratedTable:
        return self.zone.table(self.args.entity, self._spec().target)

    def _spec(self, entity: str | None = None) -> EntitySpec:
        name = entity or self.args.entity
        return next(
            (spec for spec in self.settings if spec.name == name), EntitySpec(name)
        )


_ARGUMENTS = {
    "raw": {"help": "root of the raw zone"},
    "curated": {"help": "root of the curated zone"},
    "entity": {"help": "name of the entity's folder"},
    "entities": {"nargs": "+", "help": "names of the entities' folders"},
    "time": {"help": "a date, or a date and time in ISO 8601"},
    "column": {"help": "a date or time column"},
    "name": {
        "choices": discover_queries(),
        "metavar": "name",
        "help": "see the queries command",
    },
    "export": {"help": "folder that holds the tables as <table>.parquet"},
    "output": {"help": "a folder that does not exist yet"},
    "requests": {"help": "Parquet table that names the records to erase"},
    "keys": {"nargs": "+", "help": "the columns that identify a record"},
    "statement": {"help": "a SQL query with a small result"},
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "time to judge by (default: now)",
    },
    "--set": {
        "action": "append",
        "default": [],
        "help": "a parameter of the query, as name=value",
    },
    "--settings": {"help": "JSON file with per-entity settings"},
    "--config": {
        "help": "Parquet configuration table; loads what is due instead of every folder"
    },
    "--clock": {
        "type": datetime.fromisoformat,
        "help": "time of the run (default: now)",
    },
    "--workers": {
        "type": int,
        "default": DEFAULT_WORKERS,
        "help": "entities to load at a time",
    },
    "--keep-loads": {
        "type": int,
        "default": 30,
        "help": "loads to keep readable (default: 30)",
    },
    "--checkpoint-lost": {
        "action": "store_true",
        "help": "renew a streamed entity's checkpoint",
    },
    "--max-slices": {"type": int, "help": "stop after this many months"},
}
_RUN_ARGUMENTS = ["raw", "curated", "--settings", "--config", "--clock", "--workers"]
_COMMANDS = {
    Commands.batch: _RUN_ARGUMENTS,
    Commands.stream: _RUN_ARGUMENTS,
    Commands.slices: ["raw", "curated", "entity", "--settings", "--max-slices"],
    Commands.hand_over: ["raw", "curated", "entity", "--settings", "--checkpoint-lost"],
    Commands.set_watermark: ["curated", "entity", "time"],
    Commands.roll_back: ["curated", "entity", "--settings"],
    Commands.recover_watermarks: ["curated", "entities", "--settings"],
    Commands.release: ["curated", "entity", "--settings"],
    Commands.compact: ["curated", "entity", "column", "--settings"],
    Commands.erase: ["curated", "entity", "requests", "keys", "--settings"],
    Commands.sql: ["curated", "statement"],
    Commands.inventory: ["raw"],
    Commands.watermarks: ["curated"],
    Commands.history: ["curated", "entity", "--settings"],
    Commands.obsolete: ["curated", "entity", "--settings", "--keep-loads"],
    Commands.queries: [],
    Commands.query: ["name", "export", "output", "--as-of", "--set"],
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(prog="landfall", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for method, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(
            method.__name__.replace("_", "-"), help=method.__doc__
        )
        subparser.set_defaults(run=method)
        for name in arguments:
            subparser.add_argument(name, **_ARGUMENTS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("landfall").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    rows = [row.asDict() for row in args.run(Commands(spark, args)).collect()]
    for row in rows:
        print(json.dumps(row, default=str, ensure_ascii=False))
    return int(any(row.get("status") == FAILED for row in rows))
