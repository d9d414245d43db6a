"""Load specification for a single entity."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql.types import StructType

from landfall.operators.mapping import ColumnMapping, get_mapped_name
from landfall.operators.validation import Rule
from landfall.storage.zone import Target

DEFAULT_TIME_FIELD = "modified_at"


@dataclass(frozen=True)
class Lookback:
    """A window before the watermark to re-read for late-arriving rows, deduplicated on ``keys``."""

    window: timedelta
    keys: Sequence[str]
    earliest_by: str = "landed_at"


@dataclass(frozen=True)
class EntitySpec:
    """Load settings for one entity. The defaults suit an unconfigured folder.

    Attributes:
        name: The entity's folder in the raw zone.
        target: The target schema and table. Defaults to a table named after the entity.
        incremental: If false, every run overwrites the table with the folder's full contents.
        time_field: The modification time column (case-insensitive).
        file_format: ``parquet``, ``json`` or ``csv``. Inferred from the file names by default.
        file_pattern: The pattern that data file names match, to exclude files such as manifests.
        schema: The read schema. Defaults to the schema file if present, otherwise inferred.
        rules: Conditions that quarantine a row, keyed by the rule name to report.
        mapping: Column renames and transformations applied before writing.
        lookback: The lookback window for batch loads. The mapping must leave its keys unchanged.
        curated_time_field: The curated table's modification time column, if the mapping does more
            than rename it.
    """

    name: str
    target: Target | None = None
    incremental: bool = True
    time_field: str = DEFAULT_TIME_FIELD
    file_format: str | None = None
    file_pattern: str = "*"
    schema: StructType | None = None
    rules: Mapping[str, Rule] = field(default_factory=dict)
    mapping: ColumnMapping | None = None
    lookback: Lookback | None = None
    curated_time_field: str | None = None

    @property
    def stored_time_field(self) -> str:
        """The name of the modification time column in the curated table."""
        return self.curated_time_field or get_mapped_name(self.mapping, self.time_field)
