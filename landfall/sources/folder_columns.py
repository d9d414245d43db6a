"""Hive-style partition columns parsed from an entity's subfolders, such as ``month=2024-01/``.

Spark's partition discovery infers their types from the files being read and fails on mixed
layouts. Here each value is parsed from its own file's path, so the result does not depend on which
files arrive in the same batch.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    regexp_extract,
    substr,
    when,
)
from pyspark.sql.types import StringType, StructType

from landfall.functions.frames import quoted
from landfall.functions.schemas import find_field
from landfall.functions.values import try_cast_text
from landfall.sources.file_list import source_file_path, percent_decode

# The placeholder that Spark and Hive use for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def parse_partition_keys(entity_folder: str, path: str) -> Iterator[str]:
    """Yield the keys of the ``key=value`` subfolders in a file's path, without decoding them."""
    for subfolder in path.removeprefix(entity_folder).split("/")[1:-1]:
        key, separator, _ = subfolder.partition("=")
        if key and separator:
            yield key


def with_partition_fields(
    schema: StructType, partition_keys: Iterable[str]
) -> StructType:
    """Return the schema with a string field added for each partition key it lacks."""
    extended_schema = StructType(list(schema))
    for name in map(unquote, partition_keys):
        if find_field(extended_schema, name) is None:
            extended_schema.add(name, StringType())
    return extended_schema


def fill_partition_columns(
    df: DataFrame, entity_folder: str, partition_keys: Iterable[str]
) -> DataFrame:
    """Populate partition columns from each row's source file path.

    If the path lacks a partition key, the row keeps its existing value. A value that cannot be cast
    to the column's type raises an error rather than producing nulls in many rows.
    """
    relative_path = substr(source_file_path(), lit(len(entity_folder) + 1))
    for key in partition_keys:
        field = find_field(df.schema, unquote(key))
        if field is None:
            continue
        value_suffix = regexp_extract(relative_path, f"/{re.escape(key)}(=[^/]*)/", 1)
        decoded_value = percent_decode(substr(value_suffix, lit(2)))
        error_message = concat(
            lit(f"not a {field.dataType.simpleString()}: folder {key}"), value_suffix
        )
        value = (
            when(value_suffix == "", col(quoted(field.name)))
            .when(value_suffix == f"={NULL_PARTITION}", None)
            .otherwise(
                coalesce(
                    try_cast_text(decoded_value, field.dataType),
                    raise_error(error_message),
                )
            )
        )
        df = df.withColumn(field.name, value)
    return df
