"""Rename detection that matches dropped fields to newly added ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    create_map,
    desc,
    explode,
    format_string,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    sequence,
    size,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from landfall.functions.times import micros_between
from landfall.operators.keyed import deduplicate_by_key
from landfall.storage.scratch import materialize

MIN_SCORE = 0.4

# Weight of each similarity measure. Any two can reach ``MIN_SCORE``, but none can alone:
# unrelated fields often share a format, and related ones may have no values in common.
_WEIGHTS = {"name_similarity": 0.35, "shape_similarity": 0.3, "value_similarity": 0.35}
# Maximum score penalties, reached when a gap or overlap spans the two fields' combined lifetime.
# Gaps in deliveries are normal, but fields that coexist are rarely a rename.
_GAP_PENALTY = 0.2
_OVERLAP_PENALTY = 0.7
_FIELD_KEY = ["entity", "field_name"]


def suggest_renames(cells: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Suggest renames from ``cells`` (``entity``, ``landed_at``, ``field_name``, ``value``).

    Each field is profiled by its name trigrams, its value patterns (``R-132`` has the pattern
    ``a-9``) and its values. The similarity of two fields is the overlap of these distributions,
    and only fields that share a feature are compared. A gap or overlap in time does not rule out a
    rename; its share of the fields' combined lifetime lowers ``timing``, which multiplies the
    score. Old and new fields are matched one-to-one. ``mapping`` is an expression for the entity's
    column mapping that coalesces both into one column.
    """
    changed_fields = materialize(_find_changed_fields(cells), "changed-fields")
    features = materialize(
        _compute_feature_shares(cells, changed_fields), "field-features"
    )
    join_keys = ["entity", "evidence", "feature"]
    field = struct("field_name", "first_seen_at", "last_seen_at", "share")
    old_features = features.filter("has_vanished").select(
        *join_keys, field.alias("old")
    )
    new_features = features.filter("has_appeared").select(
        *join_keys, field.alias("new")
    )

    gap_ratio = try_divide(
        micros_between(col("old.last_seen_at"), col("new.first_seen_at")),
        micros_between(col("old.first_seen_at"), col("new.last_seen_at")),
    )
    timing = F.round(
        1 - greatest(_GAP_PENALTY * gap_ratio, -_OVERLAP_PENALTY * gap_ratio), 4
    )
    weighted_similarity = sum(col(name) * weight for name, weight in _WEIGHTS.items())
    overlap = least("old.share", "new.share")
    similarities = {
        name: F.sum(when(col("evidence") == name, overlap).otherwise(0))
        for name in _WEIGHTS
    }
    candidates = (
        old_features.join(new_features, join_keys)
        .filter(
            "old.first_seen_at < new.first_seen_at AND old.last_seen_at < new.last_seen_at"
        )
        .groupBy(
            "entity",
            col("old.field_name").alias("old_field"),
            col("new.field_name").alias("new_field"),
            col("old.last_seen_at").alias("old_last_seen_at"),
            col("new.first_seen_at").alias("new_first_seen_at"),
            timing.alias("timing"),
        )
        .agg(
            *(
                F.round(similarity, 4).alias(name)
                for name, similarity in similarities.items()
            )
        )
        .withColumn("score", F.round(weighted_similarity * col("timing"), 4))
        .filter(col("score") >= min_score)
    )
    best_per_old = deduplicate_by_key(
        candidates, ["entity", "old_field"], desc("score"), "new_field"
    )
    matches = deduplicate_by_key(
        best_per_old, ["entity", "new_field"], desc("score"), "old_field"
    )
    escaped = (
        replace(name, lit("`"), lit("``")) for name in ("new_field", "old_field")
    )
    return matches.withColumn(
        "mapping", format_string("coalesce(`%s`, `%s`)", *escaped)
    )


def _find_changed_fields(cells: DataFrame) -> DataFrame:
    """Return the fields missing from their entity's first or last delivery."""
    field_stats = cells.groupBy(_FIELD_KEY).agg(
        F.min("landed_at").alias("first_seen_at"),
        F.max("landed_at").alias("last_seen_at"),
        count("value").alias("n_values"),
    )
    by_entity = Window.partitionBy("entity")
    return field_stats.withColumns(
        {
            "has_vanished": col("last_seen_at") < F.max("last_seen_at").over(by_entity),
            "has_appeared": col("first_seen_at")
            > F.min("first_seen_at").over(by_entity),
        }
    ).filter("has_vanished OR has_appeared")


def _compute_feature_shares(cells: DataFrame, fields: DataFrame) -> DataFrame:
    """Compute each feature's relative frequency (``share``) per field and ``evidence`` type."""
    pattern = regexp_replace(regexp_replace("value", r"\p{L}+", "a"), r"\d+", "9")
    feature_hashes = create_map(
        lit("value_similarity"),
        xxhash64("value"),
        lit("shape_similarity"),
        xxhash64(pattern),
    )
    value_features = (
        cells.filter(col("value").isNotNull())
        .join(fields, _FIELD_KEY)
        .select(*fields.columns, explode(feature_hashes).alias("evidence", "feature"))
        .groupBy(*fields.columns, "evidence", "feature")
        .agg((count("*") / col("n_values")).alias("share"))
    )
    name_features = fields.withColumn(
        "triples", _trigram_hashes(col("field_name"))
    ).select(
        *fields.columns,
        lit("name_similarity").alias("evidence"),
        explode("triples").alias("feature"),
        (1 / size("triples")).alias("share"),
    )
    return value_features.unionByName(name_features)


def _trigram_hashes(name: Column) -> Column:
    """Hash the distinct character trigrams of a name, ignoring case and separators."""
    padded = concat(lit("  "), regexp_replace(lower(name), r"[^\p{L}\d]", ""), lit(" "))
    starts = sequence(lit(1), length(padded) - 2)
    return array_distinct(
        transform(starts, lambda i: xxhash64(substring(padded, i, 3)))
    )
