"""Column mapping and reshaping of entities for the curated tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, posexplode_outer

from landfall.functions.times import at

PROCESSING_TIME = "processing_time"

# Either a mapping of target column names to expressions, or a DataFrame transform function.
ColumnMapping = Mapping[str, str | Column] | Callable[[DataFrame], DataFrame]


def to_column(expr: str | Column) -> Column:
    """Parse a SQL expression string, as used in config files. Columns are returned unchanged."""
    return F.expr(expr) if isinstance(expr, str) else expr


def apply_column_mapping(df: DataFrame, mapping: ColumnMapping | None) -> DataFrame:
    """Apply an entity's column mapping, or return ``df`` unchanged if there is none."""
    if mapping is None:
        return df
    if callable(mapping):
        return df.transform(mapping)
    return df.select([to_column(expr).alias(name) for name, expr in mapping.items()])


def get_mapped_name(mapping: ColumnMapping | None, column: str) -> str:
    """Return a raw column's target name if the mapping simply renames it, else its original name."""
    entries = () if mapping is None or callable(mapping) else mapping.items()
    target_names = (
        name
        for name, expr in entries
        if isinstance(expr, str) and expr.strip("` ").lower() == column.lower()
    )
    return next(target_names, column)


def add_processing_time(df: DataFrame, clock: datetime) -> DataFrame:
    """Add the load timestamp to each row. ``clock`` is fixed for a whole run, including retries."""
    return df.withColumn(PROCESSING_TIME, at(clock))


def flatten(df: DataFrame, array_col: str) -> DataFrame:
    """Explode an array column into one row per ``element``, with a 1-based ``position``.

    Rows with a null or empty array are kept, with position 0 and a null element.
    """
    exploded = df.select("*", posexplode_outer(array_col).alias("position", "element"))
    position = coalesce(col("position") + 1, lit(0))
    return exploded.withColumn("position", position).drop(array_col)
