"""Deduplication, joins and set operations that tolerate key skew."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    octet_length,
    row_number,
    sequence,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import DatetimeType, NumericType, StructField, TimestampNTZType

from landfall.functions.frames import get_columns_except, quoted
from landfall.functions.schemas import conform_to_schema, find_field, contains_variant
from landfall.functions.times import at
from landfall.session import FORCE_SKEW_SPLIT, apply_recommended_setting

# Maximum size of a broadcast key set; above this, both sides of the join are shuffled.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
# Estimated hash table entry size for numeric and datetime keys. Other types add their byte length.
_BYTES_PER_KEY = 64
# JSON serialization truncates timestamps to milliseconds by default.
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row for each key in the given order.

    Spark optimizes this into a window group limit that also runs before the shuffle, so each task
    shuffles only one row per key.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup_df`` (one row per key). The join is null-safe.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle. ``lookup_df`` has usually just been grouped by the keys and would skip its shuffle, so
    the join key is a struct of the keys, by which neither side is partitioned yet. Unless the
    session overrides it, the split is forced even if a later stage then needs another shuffle.
    """
    apply_recommended_setting(df.sparkSession, FORCE_SKEW_SPLIT)
    keyed_lookup = lookup_df.withColumn("_key", struct(*keys)).drop(*keys)
    return df.join(keyed_lookup, struct(*keys) == col("_key"), how).drop("_key")


class KeySet:
    """The keys of a DataFrame, such as an increment, for null-safe filtering of a large table.

    Key statistics are computed lazily and cached. The range of the leading key lets the scan skip
    row groups, and small key sets are broadcast to avoid shuffling the table.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]) -> None:
        self._rows, self._keys = df, keys
        self._types = [find_field(df.schema, key).dataType for key in keys]

    @property
    def are_few(self) -> bool:
        """Whether the key set is small enough to broadcast."""
        return (self._measured.n_bytes or 0) <= MAX_BROADCAST_BYTES

    def found_in(self, target: DataFrame) -> DataFrame:
        """Return the rows of ``target`` whose key is in this set (semi join)."""
        is_ntz = isinstance(self._types[0], TimestampNTZType)
        bounds = (self._measured.low, self._measured.high)
        low, high = (at(bound) if is_ntz and bound else lit(bound) for bound in bounds)
        leading_key = col(self._keys[0])
        return self._join(
            target.filter(leading_key.between(low, high) | leading_key.isNull()),
            "left_semi",
        )

    def removed_from(self, target: DataFrame) -> DataFrame:
        """Return the rows of ``target`` whose key is not in this set (anti join)."""
        return self._join(target, "left_anti")

    @cached_property
    def _measured(self) -> Row:
        byte_lengths = (
            coalesce(octet_length(col(key).cast("string")), lit(0))
            for key, data_type in zip(self._keys, self._types)
            if not isinstance(data_type, (NumericType, DatetimeType))
        )
        return self._rows.agg(
            F.sum(sum(byte_lengths, lit(_BYTES_PER_KEY))).alias("n_bytes"),
            F.min(self._keys[0]).alias("low"),
            F.max(self._keys[0]).alias("high"),
        ).first()

    def _join(self, target: DataFrame, how: str) -> DataFrame:
        keys_df = self._rows.select([col(key).alias(f"_{key}") for key in self._keys])
        keys_df = broadcast(keys_df) if self.are_few else keys_df.distinct()
        join_condition = [col(key).eqNullSafe(col(f"_{key}")) for key in self._keys]
        return target.join(keys_df, join_condition, how)


def unseen(
    df: DataFrame, target: DataFrame | None, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Return the first row, by ``order_by``, for each key not already in ``target``."""
    deduped = deduplicate_by_key(df, keys, order_by)
    if target is None:
        return deduped
    existing_keys = (
        KeySet(df, keys).found_in(target.select(*keys)).toDF(*(f"_{k}" for k in keys))
    )
    return deduped.join(
        existing_keys.distinct(), [col(k) == col(f"_{k}") for k in keys], "left_anti"
    )


def deduplicate_reloaded_rows(df: DataFrame, loaded_at: str) -> DataFrame:
    """Deduplicate rows that differ only in ``loaded_at``, counting duplicates in ``n_removed``.

    The earliest row is kept. A null timestamp sorts first, as it predates load-time tracking.
    """
    earliest = when(count(loaded_at) == count("*"), F.min(loaded_at))
    load_time_aggs = (
        [earliest.alias(loaded_at)] if find_field(df.schema, loaded_at) else []
    )
    grouping_fields = [df.schema[name] for name in get_columns_except(df, loaded_at)]
    variant_cols = [
        field.name for field in grouping_fields if contains_variant(field.dataType)
    ]
    variant_aggs = [first(quoted(name)).alias(name) for name in variant_cols]
    return (
        df.groupBy(*map(_to_grouping_column, grouping_fields))
        .agg((count("*") - 1).alias("n_removed"), *load_time_aggs, *variant_aggs)
        .select(*map(quoted, df.columns), "n_removed")
    )


def subtract_rows(df: DataFrame, other: DataFrame) -> DataFrame:
    """Return the multiset difference ``df - other``. Unlike ``exceptAll``, it supports any type."""
    columns = [quoted(name) for name in df.columns]
    signed = df.withColumn("_sign", lit(1)).unionByName(
        conform_to_schema(other, df.schema).withColumn("_sign", lit(-1))
    )
    return (
        signed.groupBy(*map(_to_grouping_column, df.schema))
        .agg(first(struct(*columns)).alias("_row"), F.sum("_sign").alias("_n"))
        .filter(col("_n") > 0)
        .select("_row", explode(sequence(lit(1), "_n")))
        .select("_row.*")
    )


def _to_grouping_column(field: StructField) -> Column:
    """Return the field as a grouping expression, serialized to JSON if it contains a variant."""
    column = col(quoted(field.name))
    return (
        to_json(struct(column), _JSON_TIMESTAMP_OPTIONS)
        if contains_variant(field.dataType)
        else column
    )
