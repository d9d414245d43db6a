"""Helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit
from pyspark.sql.types import StructType

# An autoscaling cluster has very few cores at the start of a run.
_MIN_LISTING_PARTITIONS = 200


def quoted(name: str) -> str:
    """Quote a column name from source data so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def get_columns_except(df: DataFrame, *names: str) -> list[str]:
    """Return all column names except the given ones. Matching is case-insensitive, as in Spark."""
    excluded = {name.lower() for name in names}
    return [name for name in df.columns if name.lower() not in excluded]


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of metadata rows, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    if not rows:
        return create_empty_df(spark, struct_type)
    columns = {
        name: list(values) for name, values in zip(struct_type.names, zip(*rows))
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(null_columns).limit(0)


def has_rows(df: DataFrame) -> bool:
    """Return whether any row exists. Unlike ``isEmpty``, this avoids a task per partition."""
    return bool(df.select().take(1))


def coalesce_file_listing(listing_df: DataFrame) -> DataFrame:
    """Coalesce a file listing. Spark partitions by file size even when it only fetches names."""
    n_cores = listing_df.sparkSession.sparkContext.defaultParallelism
    return listing_df.coalesce(max(n_cores, _MIN_LISTING_PARTITIONS))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_entities(entity_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, adding each one's mapping key as a leading ``entity`` column."""
    return union_all(
        df.select(lit(name).alias("entity"), "*") for name, df in entity_dfs.items()
    )


def prevent_reevaluation(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters reuse its result.

    Predicate pushdown inlines a projected expression into the filter once per reference. Spark
    cannot push the filter below a generator, so a single-element ``explode`` acts as a barrier.
    """
    return explode(array(expr))
