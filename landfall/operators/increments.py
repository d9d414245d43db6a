"""Watermarks and modification-time filters for incremental loads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest
from pyspark.sql.types import StructField, TimestampNTZType, TimestampType

from landfall.functions.frames import quoted
from landfall.functions.schemas import find_field
from landfall.functions.times import EPOCH, as_utc, at


class MissingTimeField(ValueError):
    """Raised when an entity lacks the timestamp column needed for incremental loading."""


def has_time_field(df: DataFrame, name: str) -> bool:
    """Return whether ``df`` has a timestamp column with this name (case-insensitive)."""
    field = find_field(df.schema, name)
    return field is not None and isinstance(
        field.dataType, (TimestampType, TimestampNTZType)
    )


def filter_after_watermark(
    df: DataFrame, time_field: str, watermark: datetime
) -> DataFrame:
    """Return rows modified strictly after the watermark, excluding ties and null timestamps."""
    field = _find_time_field(df, time_field)
    return df.filter(col(quoted(field.name)) > at(watermark, like=field.dataType))


def in_period(df: DataFrame, time_field: str, start: datetime, end: datetime) -> Column:
    """Build a predicate for timestamps from ``start`` (inclusive) to ``end`` (exclusive)."""
    field = _find_time_field(df, time_field)
    timestamp = col(quoted(field.name))
    return (
        timestamp.isNotNull()
        & (timestamp >= at(start, like=field.dataType))
        & (timestamp < at(end, like=field.dataType))
    )


def to_utc_time(df: DataFrame, time_field: str) -> Column:
    """Convert the modification time from either timestamp type to ``timestamp_ntz`` in UTC."""
    field = _find_time_field(df, time_field)
    return as_utc(col(quoted(field.name)), field.dataType)


def compute_watermark(df: DataFrame, time_field: str) -> datetime:
    """Return the high watermark of ``df``: its latest timestamp, or the epoch if none is later."""
    return df.agg(greatest(F.max(to_utc_time(df, time_field)), at(EPOCH))).first()[0]


def _find_time_field(df: DataFrame, name: str) -> StructField:
    if not has_time_field(df, name):
        raise MissingTimeField(f"there is no timestamp column named {name}")
    return find_field(df.schema, name)
