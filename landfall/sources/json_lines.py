"""Parse JSON Lines into Spark variants, once per line.

Spark's JSON reader coerces values, loses track of which keys were present and ignores text after
the closing brace. Variants preserve the type of every value, so loads can distinguish bad records
from nulls and schema inference sees every field.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    from_json,
    lit,
    map_filter,
    map_keys,
    map_zip_with,
    posexplode,
    schema_of_variant,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    MapType,
    StructField,
    StructType,
)

from landfall.functions.frames import prevent_reevaluation, get_columns_except
from landfall.functions.values import (
    resolve_common_kind,
    try_cast_json,
    json_is_not_null,
    infer_json_kind,
)

# A JSON path and the expected type of its value.
Extraction = tuple[str, DataType]

# Matches values with an exponent of 1000 or more. Expanding one to a decimal could stall a task.
_HUGE_EXPONENT = r'[:,\["]\s*+[+-]?[\d.]++[eE][+-]?0*+\d{4}'


def is_not_blank(text_col: str) -> Column:
    """Check whether a text column contains any non-whitespace character."""
    return col(text_col).rlike(r"(?U)\S")


def split_into_lines(files: DataFrame) -> DataFrame:
    """Split each file's ``content`` into ``line_no`` and ``text``, skipping blank lines."""
    passthrough_cols = get_columns_except(files, "content")
    lines = files.select(
        *passthrough_cols, posexplode(split("content", "\n")).alias("line_no", "text")
    )
    return lines.filter(is_not_blank("text")).withColumn("line_no", col("line_no") + 1)


def parse_json_objects(
    lines: DataFrame, text_col: str = "text", as_type: str = "variant"
) -> DataFrame:
    """Add ``object``: the parsed text if it is exactly one complete JSON object, otherwise null.

    Duplicate keys resolve to the last value. Spark only supports this through a session setting,
    which this function enables.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser ignores anything after the first value. Wrap the text in an array with its own hash
    # as a sentinel, so that trailing content either fails to parse or displaces the sentinel.
    sentinel = xxhash64(text_col)
    wrapped_json = concat(
        lit("["), text_col, lit(","), sentinel.cast("string"), lit("]")
    )
    is_single_value = try_variant_get("sealed", "$[1]", "bigint") == sentinel
    is_object = col(text_col).rlike(r"^\s*\{")
    return (
        lines.withColumn(
            "sealed",
            prevent_reevaluation(when(is_object, try_parse_json(wrapped_json))),
        )
        .withColumn(
            "object", when(is_single_value, variant_get("sealed", "$[0]", as_type))
        )
        .drop("sealed")
    )


def parse_json_records(
    lines: DataFrame, schema: StructType, closed: bool = False
) -> DataFrame:
    """Parse each line into a typed ``record`` and add ``reasons``, which is empty for valid lines.

    Keys must match exactly. A line is invalid if it is not a JSON object or has a type mismatch;
    missing and null fields are allowed. Extra keys are dropped, or reported as mismatches if the
    schema is ``closed``.
    """
    invalid_fields = col("unfit")
    if closed:
        extra_members = map_filter(
            "members", lambda key, v: ~key.isin(schema.names) & json_is_not_null(v)
        )
        invalid_fields = concat(invalid_fields, map_keys(extra_members))
    field_errors = concat_ws(
        ",", transform(invalid_fields, lambda name: concat(lit("unfit_"), name))
    )
    reasons = when(col("members").isNull(), "not_an_object").otherwise(field_errors)
    records = _parse_declared_fields(lines, schema)
    return records.select(*lines.columns, "record", reasons.alias("reasons"))


def parse_with_rescue(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each line against the schema, preserving any data that does not conform.

    Undeclared keys and type mismatches are listed in ``rescued_keys`` and stored as JSON in
    ``rescued_data``. Lines that are not JSON objects set ``is_corrupt`` and ``corrupt_text``.
    """

    def is_rescued(key: Column, _: Column) -> Column:
        return ~key.isin(schema.names) | array_contains("unfit", key)

    is_corrupt = col("members").isNull()
    records = _parse_declared_fields(lines, schema).withColumn(
        "rescued", map_filter("members", is_rescued)
    )
    return records.select(
        *get_columns_except(lines, "text"),
        "record.*",
        sort_array(map_keys("rescued")).alias("rescued_keys"),
        when(size("rescued") > 0, to_json("rescued")).alias("rescued_data"),
        is_corrupt.alias("is_corrupt"),
        when(is_corrupt, col("text")).alias("corrupt_text"),
    )


def with_object_keys(lines: DataFrame) -> DataFrame:
    """Add ``keys``, the top-level keys of each line that is a JSON object."""
    return _with_members(lines).select(
        *lines.columns, map_keys("members").alias("keys")
    )


def explode_json_fields(lines: DataFrame) -> DataFrame:
    """Return one row per top-level key of each object, with ``field_name`` and variant ``value``."""
    passthrough_cols = get_columns_except(lines, "text")
    return _with_members(lines).select(
        *passthrough_cols, explode("members").alias("field_name", "value")
    )


def infer_json_fields(lines: DataFrame) -> DataFrame:
    """Infer the type and count the occurrences of each top-level key per ``entity``, using all lines."""
    return (
        explode_json_fields(lines)
        .withColumn("kind", infer_json_kind(col("value")))
        .groupBy("entity", "field_name", "kind")
        .agg(count("*").alias("n"), F.min("landed_at").alias("landed_at"))
        .groupBy("entity", "field_name")
        .agg(
            resolve_common_kind(collect_set("kind")).alias("inferred_type"),
            F.sum("n").alias("n_present"),
            F.sum(when(col("kind").isNull(), col("n")).otherwise(0)).alias("n_null"),
            F.min("landed_at").alias("first_landed_at"),
        )
    )


def explode_json_array(
    lines: DataFrame,
    array_path: str,
    parent_fields: Mapping[str, Extraction],
    element_fields: Mapping[str, Extraction],
) -> DataFrame:
    """Explode an array in each line into one row per element, with a 1-based ``position``.

    Missing values and type mismatches become null without affecting other values.
    """

    def extract_fields(
        source_col: str, extractions: Mapping[str, Extraction]
    ) -> list[Column]:
        return [
            try_cast_json(variant_get(source_col, path, "variant"), data_type).alias(
                name
            )
            for name, (path, data_type) in extractions.items()
        ]

    passthrough_cols = get_columns_except(lines, "text")
    elements = try_variant_get("object", array_path, "array<variant>")
    return (
        parse_json_objects(lines)
        .select(*passthrough_cols, *extract_fields("object", parent_fields), "object")
        .select(
            *passthrough_cols,
            *parent_fields,
            posexplode(elements).alias("position", "element"),
        )
        .select(
            *passthrough_cols,
            (col("position") + 1).alias("position"),
            *parent_fields,
            *extract_fields("element", element_fields),
        )
    )


def _with_members(lines: DataFrame) -> DataFrame:
    objects = parse_json_objects(lines, as_type="map<string, variant>")
    return objects.withColumnRenamed("object", "members")


def _parse_declared_fields(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add ``members`` (all entries), the typed ``record`` and ``unfit`` (mismatched field names)."""

    def get_member(name: str) -> Column:
        return try_element_at("members", lit(name))

    record = struct(
        *(_cast_member(get_member(f.name), f).alias(f.name) for f in schema)
    )
    invalid_fields = [
        when(json_is_not_null(get_member(name)) & col("record")[name].isNull(), name)
        for name in schema.names
    ]
    return (
        _with_members(lines)
        .withColumn("record", prevent_reevaluation(record))
        .withColumn("unfit", array_compact(array(*invalid_fields)))
    )


def _cast_member(value: Column, field: StructField) -> Column:
    """Cast a member of the JSON object in ``text`` to the field's type.

    Variants store numbers with an exponent or more than 38 digits as doubles. Where a decimal would
    be more precise, at any nesting depth, the number is reparsed from the raw text.
    """
    cast_value = try_cast_json(value, field.dataType)
    if "decimal(" not in field.dataType.simpleString():
        return cast_value
    variant_type = schema_of_variant(value)
    exact_value = from_json("text", StructType().add(field.name, field.dataType))[
        field.name
    ]
    if isinstance(field.dataType, DecimalType):
        is_rounded = (variant_type == "DOUBLE") & F.abs(
            value.try_cast("double")
        ).between(1e-40, 1e39)
    else:
        is_rounded = variant_type.rlike("DOUBLE|VARIANT") & ~col("text").rlike(
            _HUGE_EXPONENT
        )
        exact_value = _restore_exact_decimals(cast_value, exact_value, field.dataType)
    return when(is_rounded, exact_value).otherwise(cast_value)


def _restore_exact_decimals(
    cast_value: Column, exact_value: Column, data_type: DataType
) -> Column:
    """Recursively replace each decimal in ``cast_value`` with its counterpart in ``exact_value``."""
    match data_type:
        case DecimalType():
            restored = exact_value
        case ArrayType(elementType=inner):
            restored = zip_with(
                cast_value,
                exact_value,
                lambda a, b: _restore_exact_decimals(a, b, inner),
            )
        case MapType(valueType=inner):
            restored = map_zip_with(
                cast_value,
                exact_value,
                lambda _, a, b: _restore_exact_decimals(a, b, inner),
            )
        case StructType():
            members = (
                _restore_exact_decimals(
                    cast_value[f.name], exact_value[f.name], f.dataType
                ).alias(f.name)
                for f in data_type
            )
            restored = when(cast_value.isNotNull(), struct(*members))
        case _:
            return cast_value
    return coalesce(restored, cast_value)
