"""Schema evolution rules for incoming data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, transform, when
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

from landfall.functions.frames import quoted
from landfall.functions.times import as_utc

_INTEGERS_BY_WIDTH = [ByteType(), ShortType(), IntegerType(), LongType()]


class IncompatibleSchemaError(ValueError):
    """Raised when an incoming column's type is incompatible with the stored type."""

    def __init__(self, column: str, stored: DataType, delivered: DataType) -> None:
        super().__init__(
            f"column {column} is {stored.simpleString()} but arrives as {delivered.simpleString()}"
        )
        self.column = column


def find_field(schema: StructType, name: str) -> StructField | None:
    """Return the field with the given name (case-insensitive), or ``None``."""
    return next((field for field in schema if field.name.lower() == name.lower()), None)


def contains_variant(data_type: DataType) -> bool:
    """Return whether the type is or contains a variant, which Spark cannot compare."""
    if isinstance(data_type, StructType):
        return any(contains_variant(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return contains_variant(data_type.elementType)
    if isinstance(data_type, MapType):
        return contains_variant(data_type.valueType)
    return isinstance(data_type, VariantType)


def widen(stored: StructType | None, delivered: StructType) -> StructType:
    """Return a merged schema that can read both stored and incoming data without a rewrite.

    New columns and nested fields are added, and integers take the wider of the two types. Any
    other difference raises ``IncompatibleSchemaError``; Spark's union would coerce it silently.
    """
    return _widen_struct(stored or StructType(), delivered, "").toNullable()


def _widen_struct(stored: StructType, delivered: StructType, prefix: str) -> StructType:
    delivered_fields = {field.name.lower(): field for field in delivered}
    fields = []
    for field in stored:
        delivered_field = delivered_fields.pop(field.name.lower(), field)
        data_type = _widen_type(
            field.dataType, delivered_field.dataType, prefix + field.name
        )
        fields.append(StructField(field.name, data_type))
    new_fields = [
        StructField(field.name, field.dataType) for field in delivered_fields.values()
    ]
    return StructType(fields + new_fields)


def _widen_type(stored: DataType, delivered: DataType, column: str) -> DataType:
    if isinstance(stored, StructType) and isinstance(delivered, StructType):
        return _widen_struct(stored, delivered, f"{column}.")
    if isinstance(stored, ArrayType) and isinstance(delivered, ArrayType):
        return ArrayType(_widen_type(stored.elementType, delivered.elementType, column))
    if isinstance(stored, MapType) and isinstance(delivered, MapType):
        return MapType(
            _widen_type(stored.keyType, delivered.keyType, column),
            _widen_type(stored.valueType, delivered.valueType, column),
        )
    if stored in _INTEGERS_BY_WIDTH and delivered in _INTEGERS_BY_WIDTH:
        return max(stored, delivered, key=_INTEGERS_BY_WIDTH.index)
    if stored != delivered:
        raise IncompatibleSchemaError(column, stored, delivered)
    return stored


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast a DataFrame to the schema, dropping extra columns and filling missing ones with null.

    Name matching is case-insensitive, including for nested fields.
    """
    columns = []
    for field in schema:
        source = find_field(df.schema, field.name)
        if source is None:
            column = lit(None).cast(field.dataType)
        else:
            column = _conform_value(
                col(quoted(source.name)), source.dataType, field.dataType
            )
        columns.append(column.alias(field.name))
    return df.select(columns)


def _conform_value(value: Column, source: DataType, target: DataType) -> Column:
    if source == target:
        return value
    if isinstance(source, ArrayType) and isinstance(target, ArrayType):
        return transform(
            value,
            lambda element: _conform_value(
                element, source.elementType, target.elementType
            ),
        )
    if isinstance(source, StructType) and isinstance(target, StructType):
        columns = []
        for field in target:
            match = find_field(source, field.name)
            if match is None:
                column = lit(None).cast(field.dataType)
            else:
                column = _conform_value(
                    value[match.name], match.dataType, field.dataType
                )
            columns.append(column.alias(field.name))
        return when(value.isNotNull(), struct(*columns))
    if isinstance(target, TimestampNTZType):
        value = as_utc(value, source)
    return value.cast(target)


def get_leaf_columns(
    schema: StructType, parents: tuple[str, ...] = ()
) -> dict[str, Column]:
    """Flatten nested structs and return the leaf columns keyed by dotted path."""
    leaves = {}
    for field in schema:
        path = (*parents, field.name)
        if isinstance(field.dataType, StructType):
            leaves.update(get_leaf_columns(field.dataType, path))
        else:
            leaves[".".join(path)] = col(".".join(map(quoted, path)))
    return leaves
