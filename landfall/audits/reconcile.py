"""Raw-to-curated reconciliation and referential integrity checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnull,
    lit,
    when,
    xxhash64,
)

from landfall.functions.frames import union_all
from landfall.functions.times import at
from landfall.operators.mapping import PROCESSING_TIME
from landfall.operators.versions import LANDED_AT, VERSION_KEY


def filter_landed_before_last_load(
    raw_df: DataFrame, curated_df: DataFrame
) -> DataFrame:
    """Return the raw rows that landed before the curated table's latest load.

    Returns all raw rows if no curated row has a processing time.
    """
    last_loaded_at = curated_df.agg(F.max(PROCESSING_TIME)).first()[0]
    return (
        raw_df
        if last_loaded_at is None
        else raw_df.filter(col(LANDED_AT) < at(last_loaded_at))
    )


def reconcile(
    raw_df: DataFrame, curated_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Find versions that are missing, unexpected, altered in ``columns`` or differ in row count.

    The two sides are unioned and aggregated rather than joined, so duplicates cannot fan out.
    """
    raw_count = col("raw_rows")
    curated_count = col("curated_rows")
    finding = (
        when(curated_count == 0, "missing")
        .when(raw_count == 0, "unexpected")
        .when(col("values_differ"), "altered")
        .when(curated_count > raw_count, "extra_copies")
        .when(curated_count < raw_count, "fewer_copies")
    )
    combined_df = union_all(
        df.select(*VERSION_KEY, *columns, lit(is_raw).alias("is_raw"))
        for df, is_raw in ((raw_df, True), (curated_df, False))
    )
    return (
        combined_df.groupBy(*VERSION_KEY, *columns)
        .agg(
            count_if("is_raw").alias("raw_rows"),
            count_if(~col("is_raw")).alias("curated_rows"),
        )
        .groupBy(VERSION_KEY)
        .agg(
            F.sum(raw_count).alias("raw_rows"),
            F.sum(curated_count).alias("curated_rows"),
            bool_or((raw_count == 0) | (curated_count == 0)).alias("values_differ"),
        )
        .select(*VERSION_KEY, finding.alias("finding"), raw_count, curated_count)
        .filter(col("finding").isNotNull())
    )


def find_mismatched_periods(
    raw_df: DataFrame, curated_df: DataFrame, period: Column, columns: Sequence[str]
) -> DataFrame:
    """Find the periods in which the checksums of the raw and curated rows differ.

    Only one sum per period is shuffled, so this is cheap enough to run on a whole table every day.
    Use the result to narrow the scope of ``reconcile`` or a reload.
    """
    # xxhash64 skips nulls, so include a null flag for each column in the hash.
    row_hash = xxhash64(*columns, *(isnull(name) for name in columns)).cast(
        "decimal(28,0)"
    )
    combined_df = union_all(
        df.select(
            period.alias("period"), lit(sign).alias("sign"), row_hash.alias("digest")
        )
        for df, sign in ((raw_df, 1), (curated_df, -1))
    )
    return (
        combined_df.groupBy("period")
        .agg(
            count_if(col("sign") > 0).alias("raw_rows"),
            count_if(col("sign") < 0).alias("curated_rows"),
            F.sum(col("digest") * col("sign")).alias("difference"),
        )
        .filter(col("difference") != 0)
        .drop("difference")
    )


def find_orphan_keys(
    df: DataFrame, valid_ids_by_column: Mapping[str, DataFrame]
) -> DataFrame:
    """Find foreign key values that reference a nonexistent id. Null keys are ignored.

    ``valid_ids_by_column`` maps each column to check to a single-column DataFrame of valid ids.
    Records are aggregated per id before the join, so hot keys do not cause skew.
    """
    foreign_keys_df = df.unpivot(
        LANDED_AT, list(valid_ids_by_column), "column_name", "missing_id"
    )
    valid_ids_df = union_all(
        ids_df.toDF("missing_id").withColumn("column_name", lit(name))
        for name, ids_df in valid_ids_by_column.items()
    )
    return (
        foreign_keys_df.filter(col("missing_id").isNotNull())
        .groupBy("column_name", "missing_id")
        .agg(count("*").alias("n_records"), F.min(LANDED_AT).alias("first_landed_at"))
        .join(valid_ids_df.distinct(), ["column_name", "missing_id"], "left_anti")
    )
