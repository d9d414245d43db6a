"""Declared schemas: ``schemas/<entity>_schema.json`` in the raw zone, in Spark's JSON form."""

from __future__ import annotations

import json
import logging
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    flatten,
    forall,
    lit,
    lower,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    sequence,
    transform,
    try_variant_get,
    variant_get,
    when,
)
from pyspark.sql.types import BooleanType, StringType, StructType

from landfall.functions.values import try_cast_json
from landfall.sources.json_lines import (
    split_into_lines,
    with_object_keys,
    parse_json_objects,
)

log = logging.getLogger(__name__)

SCHEMAS_FOLDER = "schemas"
_PATH_PATTERN = rf"^{SCHEMAS_FOLDER}/([^/]+)_schema\.json\z"

# Type names in Spark's JSON schema format. They differ from SQL: "long" is valid, "bigint" is not.
_TIME_UNIT = "(?:day|hour|minute|second)"
_SIMPLE_TYPES = "|".join(
    (
        "string|binary|boolean|decimal|float|double|byte|short|integer|long",
        "date|timestamp|timestamp_ntz|void|variant|interval",
        r"(?:char|varchar|time)\( *[0-9]+ *\)",
        r"decimal\( *[0-9]+ *, *-?[0-9]+ *\)",
        f"interval {_TIME_UNIT}(?: to {_TIME_UNIT})?",
        "interval (?:year|month|year to month)",
        r"string +collate +[A-Za-z0-9_]+",
    )
)
# For arrays and maps: the keys that hold nested types, and the required nullability flag.
_CONTAINER_TYPES = {
    "array": (("elementType",), "containsNull"),
    "map": (("keyType", "valueType"), "valueContainsNull"),
}


def schema_file_path(entity: str) -> str:
    """Return the path of an entity's schema file, relative to the raw zone."""
    return f"{SCHEMAS_FOLDER}/{entity}_schema.json"


def parse_schema_file(entity: str, content: str) -> StructType | None:
    """Parse a schema file. Return ``None`` (use inference) if it is invalid or has no fields."""
    try:
        document = json.loads(content)
        if (
            document["type"] == "struct"
            and document["fields"]
            and _is_valid_type(document)
        ):
            return StructType.fromJson(document)
        reason = "it is not a struct with fields of valid types"
    except (ValueError, KeyError, TypeError, AttributeError, AssertionError) as error:
        reason = repr(error)
    log.warning("Ignoring the schema file of %s: %s", entity, reason)
    return None


def declared_schema(schema_files: DataFrame, entity: str) -> StructType | None:
    """Look up an entity's schema, if any, in a table of schema files (``path``, ``content``)."""
    file = schema_files.filter(col("path") == schema_file_path(entity)).first()
    return parse_schema_file(entity, file.content) if file else None


def get_declared_fields(schema_files: DataFrame) -> DataFrame:
    """Return one row per top-level field of each schema file, given as ``path`` and ``content``.

    An unusable file produces a single row with position 0 and source ``inferred``.
    """
    fields = _get_struct_fields("object")
    is_valid = (_text("object", "$.type") == "struct") & _is_valid_type_variant(
        col("object"), "content"
    )
    exploded = parse_json_objects(
        schema_files.filter(col("path").rlike(_PATH_PATTERN)), "content"
    ).select(
        regexp_extract("path", _PATH_PATTERN, 1).alias("entity"),
        posexplode_outer(when(is_valid, fields)).alias("index", "field"),
    )
    return exploded.select(
        "entity",
        coalesce(col("index") + 1, lit(0)).alias("position"),
        when(col("index").isNull(), "inferred")
        .otherwise("declared")
        .alias("schema_source"),
        _text("field", "$.name").alias("field_name"),
        coalesce(_text("field", "$.type"), _text("field", "$.type.type")).alias(
            "field_type"
        ),
        try_cast_json(
            variant_get("field", "$.nullable", "variant"), BooleanType()
        ).alias("nullable"),
    )


def detect_schema_drift(json_files: DataFrame, schema_files: DataFrame) -> DataFrame:
    """Compare declared field names with the keys observed in JSON records, ignoring case.

    ``undeclared`` fields are dropped by every load, and ``never_seen`` fields are always null.
    Entities without JSON files or without a valid schema file are excluded.
    """
    fields = get_declared_fields(schema_files).filter(
        col("schema_source") == "declared"
    )
    declared_fields = (
        fields.join(json_files.select("entity").distinct(), "entity")
        .groupBy("entity", lower("field_name").alias("field_name"))
        .agg(lit(True).alias("is_declared"))
    )
    normalized_keys = array_distinct(transform("keys", lambda key: lower(key)))
    observed_fields = (
        with_object_keys(
            split_into_lines(json_files.join(fields, "entity", "left_semi"))
        )
        .select("entity", "landed_at", explode(normalized_keys).alias("field_name"))
        .groupBy("entity", "field_name")
        .agg(
            count("*").alias("n_records"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
    finding = (
        when(col("is_declared").isNull(), "undeclared")
        .when(col("n_records").isNull(), "never_seen")
        .otherwise("matched")
    )
    return declared_fields.join(
        observed_fields, ["entity", "field_name"], "full"
    ).select(
        "entity",
        "field_name",
        finding.alias("finding"),
        coalesce("n_records", lit(0)).alias("n_records"),
        "first_landed_at",
        "last_landed_at",
    )


def _is_valid_type(value: object) -> bool:
    """Check recursively whether parsed JSON describes a valid Spark data type."""
    if not isinstance(value, dict):
        return isinstance(value, str) and re.fullmatch(_SIMPLE_TYPES, value) is not None
    if value["type"] == "struct":
        fields = value["fields"]
        return isinstance(fields, list) and all(
            isinstance(field["name"], str) and _is_valid_type(field["type"])
            for field in fields
        )
    type_keys, nullable_key = _CONTAINER_TYPES[value["type"]]
    return isinstance(value[nullable_key], bool) and all(
        _is_valid_type(value[name]) for name in type_keys
    )


def _is_valid_type_variant(root: Column, text_col: str) -> Column:
    """Validate a variant like ``_is_valid_type``, breadth-first because expressions cannot recurse."""

    def get_member(value: Column, name: str) -> Column:
        return variant_get(value, f"$.{name}", "variant")

    def get_child_types(value: Column) -> Column:
        """Return the directly nested types, or null if the value is not a valid type."""
        kind = _text(value, "$.type")
        fields = _get_struct_fields(value)
        all_fields_named = forall(
            fields, lambda field: _text(field, "$.name").isNotNull()
        )
        child_types = when(
            _text(value, "$").rlike(rf"^(?:{_SIMPLE_TYPES})\z"), array()
        ).when(
            (kind == "struct") & all_fields_named,
            transform(fields, lambda f: get_member(f, "type")),
        )
        for container, (type_keys, nullable_key) in _CONTAINER_TYPES.items():
            has_nullable_flag = try_cast_json(
                get_member(value, nullable_key), BooleanType()
            ).isNotNull()
            types = array(*(get_member(value, name) for name in type_keys))
            child_types = child_types.when(
                (kind == container) & has_nullable_flag, types
            )
        return child_types

    depth_range = sequence(lit(0), regexp_count(text_col, lit("[{]")))
    remaining_types = aggregate(
        depth_range,
        array(root),
        lambda types, _: flatten(transform(types, get_child_types)),
    )
    return remaining_types.isNotNull()


def _text(value: Column | str, path: str) -> Column:
    return try_cast_json(variant_get(value, path, "variant"), StringType())


def _get_struct_fields(struct: Column | str) -> Column:
    return try_variant_get(struct, "$.fields", "array<variant>")
