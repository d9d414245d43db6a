"""Catalog views that expose curated tables to Spark SQL.

Each view selects from external Parquet tables that cover exactly the published folders. A new load
creates new external tables and then replaces the view atomically, so readers always see a complete
load and never need to refresh. No data files are written or deleted.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby
from os.path import commonprefix
from threading import Lock

from pyspark.sql import SparkSession

from landfall.functions.frames import quoted
from landfall.functions.schemas import widen
from landfall.storage.filesystem import escape_glob
from landfall.storage.table import ROWS, CuratedTable

# Catalog schema that holds the external tables backing the views.
FILES_SCHEMA = "landfall_files"

# Metastores limit the length of a table's location.
_PATHS_PER_TABLE = 40

_publish_lock = Lock()


def sql_name(*parts: str) -> str:
    """Build a catalog-safe identifier, encoding all but letters, digits and ``_`` as ``_<hex>_``."""

    def sanitize(part: str) -> str:
        return re.sub(
            r"(?a)\W|^\Z", lambda match: f"_{match[0].encode().hex()}_", part
        ).lower()

    return ".".join(quoted(sanitize(part)) for part in parts)


def publish_view(
    spark: SparkSession,
    name: Sequence[str],
    tables: Sequence[CuratedTable],
    columns: Sequence[str] = ("*",),
) -> None:
    """Create or replace a view over the tables' current rows.

    ``name`` may be schema-qualified. The view is dropped if there are no loaded tables.
    """
    view = sql_name(*name)
    table_prefix = f"t{_digest(view)}_"
    with _publish_lock:
        heads = [(table, head) for table in tables if (head := table.head()).schema()]
        schema = reduce(widen, (head.schema() for _, head in heads), None)
        required = {
            table_prefix + _digest(location, schema.json()): location
            for table, head in heads
            for location in _build_path_globs(table, head.paths[ROWS])
        }
        for database in (FILES_SCHEMA, *name[:-1]):
            spark.sql(f"CREATE SCHEMA IF NOT EXISTS {sql_name(database)}")
        catalog_rows = spark.sql(
            f"SHOW TABLES IN {FILES_SCHEMA} LIKE '{table_prefix}*'"
        ).collect()
        existing = {row.tableName for row in catalog_rows}
        for table_name in required.keys() - existing:
            spark.catalog.createTable(
                f"{FILES_SCHEMA}.{table_name}",
                required[table_name],
                "parquet",
                schema,
                recursiveFileLookup="true",
            )
        selects = [
            f"SELECT {', '.join(columns)} FROM {FILES_SCHEMA}.{table_name}"
            for table_name in required
        ]
        if selects:
            spark.sql(f"CREATE OR REPLACE VIEW {view} AS {' UNION ALL '.join(selects)}")
        else:
            spark.sql(f"DROP VIEW IF EXISTS {view}")
        for table_name in existing - required.keys():
            spark.sql(f"DROP TABLE IF EXISTS {FILES_SCHEMA}.{table_name}")


def _build_path_globs(table: CuratedTable, paths: Sequence[str]) -> Iterator[str]:
    """Yield globs that together match exactly ``paths``, or one that matches nothing if empty."""
    resolved = [table.resolve(path) for path in paths or [f"{ROWS}/none"]]
    for _, path_group in groupby(
        resolved, lambda path: path.startswith(f"{table.location}/")
    ):
        escaped = [escape_glob(path) for path in path_group]
        for start in range(0, len(escaped), _PATHS_PER_TABLE):
            chunk = escaped[start : start + _PATHS_PER_TABLE]
            parent = commonprefix(chunk).rpartition("/")[0] + "/"
            names = ",".join(
                path.removeprefix(parent).replace(",", r"\,") for path in chunk
            )
            yield f"{parent}{{{names}}}" if len(chunk) > 1 else chunk[0]


def _digest(*texts: str) -> str:
    return hashlib.sha256("\n".join(texts).encode()).hexdigest()[:16]
