"""Control tables that track load progress, with one row per entity."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from landfall.functions.frames import create_local_df
from landfall.functions.schemas import conform_to_schema
from landfall.functions.times import EPOCH
from landfall.storage.names import publish_view
from landfall.storage.table import ROWS, Commit, CuratedTable, Load

# Session setting for the watermark table's catalog name. An empty string disables registration.
WATERMARK_NAME_SETTING = "spark.landfall.watermarkTable"
DEFAULT_WATERMARK_NAME = "incremental_control"


class ControlTable:
    """A persistent table keyed by ``entity``, created empty on first use."""

    def __init__(self, spark: SparkSession, location: str, schema: str) -> None:
        self.spark = spark
        self.schema = schema
        self.table = CuratedTable(spark, location)

    def create_if_missing(self) -> None:
        """Create an empty table if it does not already exist."""

        def create(load: Load) -> None:
            if not load.has():
                load.declare(StructType.fromDDL(self.schema))
                load.publish("create")

        if not self.table.exists():
            self.table.transact(create)

    def read(self) -> DataFrame:
        """Return the current row for each entity."""
        self.create_if_missing()
        return self.table.read()

    def upsert(self, rows: DataFrame) -> None:
        """Upsert ``rows`` by entity, leaving other entities unchanged."""
        self.table.update("upsert", lambda load: self._upsert(load, rows))

    def _upsert(self, load: Load, rows: DataFrame | Sequence[tuple]) -> None:
        load.declare(StructType.fromDDL(self.schema))
        if isinstance(rows, DataFrame):
            unchanged_rows = load.read().join(rows, "entity", "left_anti")
        else:
            unchanged_rows = load.read().filter(
                ~col("entity").isin([entity for entity, *_ in rows])
            )
            rows = create_local_df(self.spark, rows, self.schema)
        # There is only one row per entity, so a single file is enough.
        load.replace(unchanged_rows.unionByName(rows).coalesce(1))


@dataclass(frozen=True)
class WatermarkState:
    """An entity's watermark, and the request that last set it from outside a batch load."""

    time: datetime = EPOCH
    request: str | None = None

    def store_in(self, load: Load) -> None:
        """Store this watermark in the load's state so that it commits atomically with the rows."""
        load.state["watermark"] = {
            "time": self.time.isoformat(),
            "request": self.request,
        }


def get_effective_watermark(
    stored: WatermarkState | None, head: Commit
) -> WatermarkState:
    """Return the starting watermark for the next batch load.

    A load commits its watermark with its rows before updating the watermark table, so the table
    may be stale after a crash. The committed value therefore takes precedence, unless the watermark
    has been set externally since that load began.
    """
    committed = head.state.get("watermark")
    if committed and (stored is None or stored.request == committed["request"]):
        return WatermarkState(
            datetime.fromisoformat(committed["time"]), committed["request"]
        )
    return stored or WatermarkState()


class WatermarkTable(ControlTable):
    """The high-water mark of every entity: ``entity`` and ``last_watermark``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        schema = "entity string, last_watermark timestamp_ntz, request string"
        super().__init__(spark, location, schema)
        self._last_lookup: tuple[str, frozenset[str], dict[str, WatermarkState]] = (
            "",
            frozenset(),
            {},
        )

    def read(self) -> DataFrame:
        return super().read().drop("request")

    def upsert(self, rows: DataFrame) -> None:
        """Set watermarks unconditionally. An earlier time makes the next batch load replay data."""

        def upsert_watermarks(load: Load) -> None:
            watermarks = conform_to_schema(rows, StructType.fromDDL(self.schema))
            self._upsert(load, watermarks.withColumn("request", lit(load.attempt)))

        self.table.update("upsert", upsert_watermarks)
        self.publish()

    def set(self, watermarks: Mapping[str, datetime]) -> None:
        """Set watermarks like ``upsert``, from an in-memory mapping of entity to timestamp."""

        def upsert_watermarks(load: Load) -> None:
            self._upsert(
                load, [(name, time, load.attempt) for name, time in watermarks.items()]
            )

        if watermarks:
            self.table.update("upsert", upsert_watermarks)
        self.publish()

    def publish(self) -> None:
        """Publish the current watermarks as a SQL view. Called after every update."""
        if name := self.spark.conf.get(WATERMARK_NAME_SETTING, DEFAULT_WATERMARK_NAME):
            self.create_if_missing()
            publish_view(
                self.spark, name.split("."), [self.table], ["entity", "last_watermark"]
            )

    def lookup(self, entities: Iterable[str]) -> dict[str, WatermarkState]:
        """Read the stored watermarks of the given entities in a single Spark job."""
        self.create_if_missing()
        return self._marks(self.table.head(), entities)

    def catch_up(self, tables: Mapping[str, CuratedTable]) -> None:
        """Sync this table with the watermarks committed by each entity's loads."""

        def sync_watermarks(load: Load) -> None:
            stored = self._marks(load.base, tables)
            updates = []
            for entity, table in tables.items():
                watermark = get_effective_watermark(stored.get(entity), table.head())
                if watermark != stored.get(entity, WatermarkState()):
                    updates.append((entity, watermark.time, watermark.request))
            if updates:
                self._upsert(load, updates)
                load.publish("upsert")

        self.table.transact(sync_watermarks)
        self.publish()

    def _marks(
        self, commit: Commit, entities: Iterable[str]
    ) -> dict[str, WatermarkState]:
        """Return watermarks as of a commit. Commits are immutable, so the last lookup is cached."""
        names = frozenset(entities)
        if not names or not commit.paths.get(ROWS):
            return {}
        cached_attempt, cached_names, watermarks = self._last_lookup
        if cached_attempt != commit.attempt or not names <= cached_names:
            rows = self.table.read(as_of=commit.load_id).filter(
                col("entity").isin(*names)
            )
            watermarks = {
                r.entity: WatermarkState(r.last_watermark or EPOCH, r.request)
                for r in rows.collect()
            }
            self._last_lookup = commit.attempt, names, watermarks
        return {name: watermarks[name] for name in names if name in watermarks}
