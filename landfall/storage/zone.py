"""Directory layout of a curated zone.

::

    <zone>/<entity>/                       an entity without a configured target
    <zone>/<schema>.db/<table>/<entity>/   an entity routed to schema.table
    <zone>/_checkpoints/<entity>/          the entity's streaming checkpoint
    <zone>/_watermarks/                    the watermark table
    <zone>/_last_processed/                the last run time of each configured entity
"""

from __future__ import annotations

from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.frames import union_all
from landfall.storage.control import ControlTable, WatermarkTable
from landfall.storage.filesystem import FileSystem, encode_path_segment
from landfall.storage.names import publish_view, sql_name
from landfall.storage.table import CuratedTable, MissingTable

_SCHEMA_SUFFIX = ".db"


class Target(NamedTuple):
    """The schema and table name under which an entity's curated rows are published."""

    schema: str
    table: str

    def __str__(self) -> str:
        return f"{self.schema}.{self.table}"

    @property
    def sql_name(self) -> str:
        """The catalog identifier, lowercased and with any special characters encoded."""
        return sql_name(*self)


class CuratedZone:
    """Curated tables and job state under one root."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.fs = FileSystem(spark, root)
        self.root = self.fs.qualified(root)
        self.watermarks = WatermarkTable(spark, f"{self.root}/_watermarks")
        self.last_processed = ControlTable(
            spark,
            f"{self.root}/_last_processed",
            "entity string, last_processed_timestamp timestamp_ntz",
        )

    def entities(self, target: Target | None = None) -> list[str]:
        """List the entities loaded into ``target``, or by default those loaded without a target."""
        names = map(unquote, self._folders(_target_folder(target) if target else ""))
        return [name for name in names if self.table(name, target).head().schema()]

    def table(self, entity: str, target: Target | None = None) -> CuratedTable:
        """Return the table that an entity loads into.

        Entities that share a target have separate folders under it, so a full refresh or a
        rollback of one cannot affect the rows of another.
        """
        return CuratedTable(self.spark, f"{self.root}/{_table_folder(entity, target)}")

    def checkpoint(self, entity: str, target: Target | None = None) -> str:
        """Return the checkpoint location of the stream that writes to an entity's table."""
        return f"{self.root}/_checkpoints/{_table_folder(entity, target)}"

    def targets(self) -> list[Target]:
        """List the targets that have at least one loaded entity."""
        return [target for target in self._target_names() if self.entities(target)]

    def read_target(self, target: Target) -> DataFrame:
        """Read the union of all entity tables routed to a target."""
        entities = self.entities(target)
        if not entities:
            raise MissingTable(f"nothing has been loaded into {target}")
        return union_all(self.table(entity, target).read() for entity in entities)

    def publish(self, target: Target | None) -> None:
        """Create or replace the catalog view over a target's current rows.

        Jobs call this automatically. Call it after modifying a table directly, as maintenance does.
        Catalogs are case-insensitive, so targets that differ only in case share one view.
        """
        if target is not None:
            matching = (
                other
                for other in self._target_names()
                if other.sql_name == target.sql_name
            )
            tables = [
                self.table(unquote(folder), other)
                for other in matching
                for folder in self._folders(_target_folder(other))
            ]
            publish_view(self.spark, target, tables)

    def publish_all(self) -> None:
        """Register the watermark table and all targets, for a session with an empty catalog."""
        self.watermarks.publish()
        for target in self._target_names():
            self.publish(target)

    def _target_names(self) -> list[Target]:
        return [
            Target(unquote(schema.removesuffix(_SCHEMA_SUFFIX)), unquote(table))
            for schema in self._folders("")
            if schema.endswith(_SCHEMA_SUFFIX)
            for table in self._folders(schema)
        ]

    def _folders(self, relative_path: str) -> list[str]:
        path = f"{self.root}/{relative_path}"
        return self.fs.folders(path) if self.fs.exists(path) else []


def _target_folder(target: Target) -> str:
    return f"{encode_path_segment(target.schema)}{_SCHEMA_SUFFIX}/{encode_path_segment(target.table)}"


def _table_folder(entity: str, target: Target | None) -> str:
    return (
        f"{_target_folder(target)}/{encode_path_segment(entity)}"
        if target
        else encode_path_segment(entity)
    )
