"""Column statistics."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnull,
    length,
    lit,
    posexplode,
    struct,
    trim,
    when,
)
from pyspark.sql.types import StringType

from landfall.functions.frames import quoted, union_all
from landfall.functions.schemas import get_leaf_columns


def profile_columns(df: DataFrame, period: Column) -> DataFrame:
    """Compute exact row, null and distinct counts for every column, per ``period``.

    String columns also get ``n_blank`` and ``max_length``. Columns of the same type are profiled
    together, so each is read once and no value has to be cast to a string.
    """
    columns_by_type = defaultdict(list)
    for field in df.schema:
        columns_by_type[field.dataType].append(field.name)
    return union_all(
        _profile_same_type_columns(
            df, period, columns, isinstance(data_type, StringType)
        )
        for data_type, columns in columns_by_type.items()
    )


def count_populated_values(df: DataFrame) -> DataFrame:
    """Return the total (``n_rows``) and non-null (``n_filled``) counts, one row per leaf column."""
    counts = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            count(column).alias("n_filled"),
        )
        for name, column in get_leaf_columns(df.schema).items()
    ]
    return df.agg(array(*counts).alias("counts")).select(inline("counts"))


def _profile_same_type_columns(
    df: DataFrame, period: Column, columns: list[str], is_string: bool
) -> DataFrame:
    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    n_blank = count_rows_where(trim("value") == "") if is_string else lit(None)
    max_length = F.max(length("value")) if is_string else lit(None)
    statistics = [
        lit(columns)[col("column_no")].alias("column_name"),
        F.sum("count").alias("n_rows"),
        count_rows_where(isnull("value")).alias("n_null"),
        count("value").alias("n_distinct"),
        n_blank.cast("bigint").alias("n_blank"),
        max_length.cast("int").alias("max_length"),
    ]
    exploded_values = posexplode(array(*map(quoted, columns))).alias(
        "column_no", "value"
    )
    return (
        df.select(period.alias("period"), exploded_values)
        .groupBy("period", "column_no", "value")
        .count()
        .groupBy("period", "column_no")
        .agg(*statistics)
        .drop("column_no")
    )
