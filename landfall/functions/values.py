"""Strict casting of text and JSON values to declared types.

Spark's casts are lenient: they trim whitespace, coerce ``"1"`` to a number and accept partial
timestamps. A load must detect such values, so the casts here return null for any value that does
not match the type. Callers compare the result with the input to find invalid values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    expr,
    is_variant_null,
    lit,
    schema_of_variant,
    size,
    substring,
    timestamp_micros,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FractionalType,
    IntegralType,
    LongType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from landfall.functions.times import DATE_PATTERN, parse_timestamp, to_epoch_micros

_INTEGER_PATTERN = r"[+-]?\d+"
_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
_BOOLEAN_PATTERN = r"(?i:true|false)"
_TEXT_PATTERNS = (
    (IntegralType, _INTEGER_PATTERN),
    (FractionalType, _NUMBER_PATTERN),
    (BooleanType, _BOOLEAN_PATTERN),
    (DateType, DATE_PATTERN),
)

# The types that can be inferred from text, in order of precedence.
TEXT_KINDS = {
    "long": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp": TimestampNTZType(),
    "string": StringType(),
}

_JSON_KINDS = (
    (IntegralType, ["long"]),
    (FractionalType, ["long", "double"]),
    (BooleanType, ["boolean"]),
    (ArrayType, ["array"]),
    ((StructType, MapType), ["struct"]),
)


def try_cast_text(text: Column, data_type: DataType) -> Column:
    """Cast text to the given type without trimming; return null if invalid."""
    if isinstance(data_type, TimestampNTZType):
        return parse_timestamp(text)
    if isinstance(data_type, TimestampType):
        return timestamp_micros(to_epoch_micros(parse_timestamp(text)))
    for type_class, pattern in _TEXT_PATTERNS:
        if isinstance(data_type, type_class):
            return when(text.rlike(rf"^{pattern}\z"), text.try_cast(data_type))
    return text.try_cast(data_type)


def infer_text_kind(text: Column) -> Column:
    """Return the name of the first matching type in ``TEXT_KINDS``, or null for null input."""
    matches = [
        when(try_cast_text(text, dtype).isNotNull(), name)
        for name, dtype in TEXT_KINDS.items()
    ]
    return coalesce(*matches)


def infer_json_kind(value: Column) -> Column:
    """Infer a variant's type: long, double, boolean, string, struct or array (null if null)."""
    # The output of ``schema_of_variant`` starts with a type name; three letters identify it.
    types_by_prefix = expr(
        "map('BIG', 'long', 'DEC', 'double', 'DOU', 'double', 'BOO', 'boolean',"
        " 'STR', 'string', 'OBJ', 'struct', 'ARR', 'array')"
    )
    return try_element_at(types_by_prefix, substring(schema_of_variant(value), 1, 3))


def json_is_not_null(value: Column) -> Column:
    """Return whether a variant is neither SQL null nor JSON ``null``."""
    return value.isNotNull() & ~is_variant_null(value)


def try_cast_json(value: Column, data_type: DataType) -> Column:
    """Cast a variant to the given type; return null on a type mismatch or failed cast.

    Dates and timestamps are parsed from strings. For nested types, only the top-level type is
    checked; nested values follow Spark's casting rules.
    """
    if isinstance(data_type, VariantType):
        return value
    for type_class, json_types in _JSON_KINDS:
        if isinstance(data_type, type_class):
            return when(
                infer_json_kind(value).isin(json_types), value.try_cast(data_type)
            )
    return when(
        infer_json_kind(value) == "string",
        try_cast_text(value.cast("string"), data_type),
    )


def resolve_common_kind(types: Column) -> Column:
    """Return the common type for an array of type names, falling back to string."""
    all_numeric = array_sort(types) == array(lit("double"), lit("long"))
    return (
        when(size(types) == 1, types[0]).when(all_numeric, "double").otherwise("string")
    )
