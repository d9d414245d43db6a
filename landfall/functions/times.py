"""Timestamp arithmetic that is independent of the system and session time zones.

All timestamps in this library are UTC: ``timestamp_ntz`` in Spark and naive ``datetime`` in Python.
``date_trunc``, ``timestampdiff`` and ``lit(datetime)`` convert through a local time zone and shift
around daylight saving transitions, so these helpers replace them.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    length,
    lit,
    pmod,
    regexp_extract,
    right,
    trim,
    trunc,
    unix_micros,
    when,
)
from pyspark.sql.types import DataType, TimestampType

# The initial watermark for an entity that has never been loaded.
EPOCH = datetime(1970, 1, 1)

HOUR = timedelta(hours=1)
MICROS_PER_SECOND = 1_000_000

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_ZONE_PATTERN = r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?"
# In both patterns, group 1 captures the local time and the remainder is the UTC offset.
TIMESTAMP_PATTERN = rf"^({DATE_PATTERN}{_TIME_PATTERN}(?:\.\d+)?){_ZONE_PATTERN}\z"
_WATERMARK_PATTERN = (
    rf"^({DATE_PATTERN}(?:\z|{_TIME_PATTERN}(?:\.\d{{1,6}})?)){_ZONE_PATTERN}\z"
)


def resolve_run_time(clock: datetime | None) -> datetime:
    """Return ``clock``, or the current time, in UTC. A naive ``clock`` is assumed to be UTC."""
    clock = clock or datetime.now(timezone.utc)
    return (
        clock.astimezone(timezone.utc).replace(tzinfo=None) if clock.tzinfo else clock
    )


def at(timestamp: datetime, like: DataType | None = None) -> Column:
    """Build a timestamp literal. Pass a column's type as ``like`` to allow predicate pushdown."""
    text = resolve_run_time(timestamp).isoformat()
    if isinstance(like, TimestampType):
        return expr(f"TIMESTAMP_LTZ '{text}Z'")
    return expr(f"TIMESTAMP_NTZ '{text}'")


def as_utc(ts: Column, data_type: DataType) -> Column:
    """Convert either timestamp type to ``timestamp_ntz`` in UTC."""
    return from_micros(unix_micros(ts)) if isinstance(data_type, TimestampType) else ts


def timedelta_to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def interval(duration: timedelta) -> Column:
    """Convert a duration to an interval literal."""
    return expr(f"INTERVAL {timedelta_to_micros(duration)} MICROSECONDS")


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide an integer column. The result is exact over the full ``bigint`` range."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return call_function("div", end - start, interval(timedelta(microseconds=1)))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded down."""
    return floor_div(micros_between(start, end), MICROS_PER_SECOND)


def to_epoch_micros(ts: Column) -> Column:
    """Convert a timestamp to microseconds since the epoch."""
    return micros_between(at(EPOCH), ts)


def from_micros(micros: Column) -> Column:
    """Convert microseconds since the epoch to a timestamp."""
    return at(EPOCH) + interval(timedelta(microseconds=1)) * micros


def time_bucket(time_col: str, bucket_size: timedelta = HOUR) -> Column:
    """Return the index of the time bucket (hourly by default) containing each timestamp."""
    return floor_div(to_epoch_micros(col(time_col)), timedelta_to_micros(bucket_size))


def truncate_to_day(time_col: str) -> Column:
    """Truncate a timestamp column to its date."""
    return col(time_col).cast("date")


def truncate_to_month(time_col: str) -> Column:
    """Truncate a date or timestamp column to the first day of the month."""
    return trunc(truncate_to_day(time_col), "month")


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp with optional fractional seconds and offset; return null if invalid."""
    return _parse(text, TIMESTAMP_PATTERN)


def parse_watermark_text(text: Column) -> Column:
    """Parse a watermark written by a user or a job; return null if invalid.

    Surrounding spaces and date-only values (midnight) are accepted. Sub-microsecond precision is
    rejected, because truncating it would shift the boundary of a strict comparison.
    """
    return _parse(trim(text), _WATERMARK_PATTERN)


def _parse(text: Column, pattern: str) -> Column:
    local_time = regexp_extract(text, pattern, 1)
    has_offset = length(text) - length(local_time) == len("+hh:mm")
    offset_text = when(has_offset, right(text, lit(len("+hh:mm"))))
    offset = coalesce(
        offset_text.try_cast("interval hour to minute"), interval(timedelta(0))
    )
    return local_time.try_cast("timestamp_ntz") - offset
