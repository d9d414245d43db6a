"""CSV (RFC 4180) parsing that uses each file's own header.

Spark's CSV reader uses one header for all files, matches columns by position and cannot distinguish
missing fields from empty ones. Exports reorder and add columns between files, so that reader is
used only to stream raw records, which are split into fields with Spark's string functions.

``extract_scanned_records`` and ``split_into_records`` return one row per record: its ``text``, an
``in_header`` flag, and its file's lowercased ``header``, in which repeats of a name are null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    inline,
    left,
    length,
    lit,
    lower,
    ltrim,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import StructType

from landfall.functions.frames import prevent_reevaluation, get_columns_except
from landfall.functions.values import (
    resolve_common_kind,
    try_cast_text,
    infer_text_kind,
)
from landfall.operators.keyed import lookup

# Possessive quantifiers keep matching linear and avoid stack overflows on long records.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+[^,\n]*+'
_RECORD_PATTERN = rf"(?!\r?(?:\n|\z)){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_RECORD_COLUMNS = ("text", "in_header", "header")


def configure_record_reader(reader: DataFrameReader) -> DataFrameReader:
    """Configure a CSV reader to stream raw records for ``extract_scanned_records``.

    With a single-field schema, any record with more fields is treated as malformed and returned as
    raw text. Quoted fields may span lines, so each file is read by one task, one record at a time.
    """
    return reader.schema("only_field string, raw_text string").options(
        mode="PERMISSIVE",
        columnNameOfCorruptRecord="raw_text",
        columnPruning=False,
        multiLine=True,
        lineSep="\n",
        escape='"',
        inputBufferSize=1 << 16,
    )


def extract_scanned_records(
    scan: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Extract records from files of any size. The scan's other columns identify the source file.

    Records are materialized as they are read, so that joining them to their headers and splitting
    their fields can run in parallel across any number of tasks.
    """
    file_columns = get_columns_except(scan, "only_field", "raw_text")
    field = _strip_carriage_return(col("only_field"))
    text = col("text")
    quoted_field = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
    record_text = coalesce(
        "raw_text", when(field.rlike('^"|[,\n]'), quoted_field), field, lit('""')
    )
    # An unclosed quote consumes the rest of the file, so split that text back into records.
    split_records = when(
        text.contains("\n"), regexp_extract_all(text, lit(_RECORD_PATTERN), 0)
    )
    records = materialize(
        scan.select(*file_columns, record_text.alias("text"))
        .withColumn("text", explode(coalesce(split_records, array(text))))
        .withColumn("text", _strip_carriage_return(text))
        .filter(~text.isin("", _BYTE_ORDER_MARK))
        .withColumn("number", monotonically_increasing_id())
    )
    first_records = records.groupBy(*file_columns).agg(
        F.min("number").alias("header_number"), min_by(text, "number").alias("text")
    )
    headers = _with_header(
        first_records, _parse_header_names(ltrim(text, lit(_BYTE_ORDER_MARK)))
    ).drop("text")
    # An inner join may broadcast the records and process them all in the task holding the headers.
    # The null-safe comparison stops a later filter from turning this outer join into an inner join.
    in_header = col("number").eqNullSafe(col("header_number")).alias("in_header")
    return lookup(records, headers, file_columns).select(
        *file_columns, "text", in_header, "header"
    )


def split_into_records(files: DataFrame) -> DataFrame:
    """Split each ``content`` value, which holds an entire file, into one row per record."""
    records = regexp_extract_all(
        ltrim("content", lit(_BYTE_ORDER_MARK)), lit(_RECORD_PATTERN), 0
    )
    header_names = _parse_header_names(_strip_carriage_return(get("records", 0)))
    return (
        _with_header(
            files.withColumn("records", prevent_reevaluation(records)), header_names
        )
        .select("*", posexplode("records").alias("record_no", "line"))
        .select(
            *get_columns_except(files, "content"),
            _strip_carriage_return(col("line")).alias("text"),
            (col("record_no") == 0).alias("in_header"),
            "header",
        )
    )


def parse_csv_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse non-header records, returning ``text``, a typed ``record`` and ``reasons``.

    Columns are matched by name, case-insensitively. Empty fields and columns missing from the
    header are null. ``reasons`` is empty unless the record has the wrong number of fields or a
    value that cannot be cast.
    """
    positions = (
        array_position("header", name.lower()).cast("int") - 1 for name in schema.names
    )
    raw_values = array(*(_unquote(get("fields", position)) for position in positions))
    indexed_fields = list(enumerate(schema))
    record = struct(
        *(
            try_cast_text(col("texts")[i], f.dataType).alias(f.name)
            for i, f in indexed_fields
        )
    )
    cast_errors = [
        when(
            col("texts")[i].isNotNull() & col("record")[f.name].isNull(),
            f"unfit_{f.name}",
        )
        for i, f in indexed_fields
    ]
    reasons = when(size("fields") != size("header"), "field_count").otherwise(
        concat_ws(",", *cast_errors)
    )
    passthrough_columns = get_columns_except(records, *_RECORD_COLUMNS)
    return (
        _with_fields(records.filter(~col("in_header")))
        .withColumn("texts", prevent_reevaluation(raw_values))
        .withColumn("record", prevent_reevaluation(record))
        .select(*passthrough_columns, "text", "record", reasons.alias("reasons"))
    )


def explode_csv_fields(records: DataFrame) -> DataFrame:
    """Explode well-formed records into one row per field, with ``field_name`` and ``value``.

    Header fields are included, with ``in_header`` set and a null value.
    """
    return (
        _with_fields(records)
        .filter(size("fields") == size("header"))
        .select(
            *get_columns_except(records, *_RECORD_COLUMNS),
            "in_header",
            inline(arrays_zip("header", "fields")).alias("field_name", "value"),
        )
        .filter(col("field_name").isNotNull())
        .withColumn("value", when(~col("in_header"), _unquote(col("value"))))
    )


def infer_csv_fields(records: DataFrame) -> DataFrame:
    """Infer each column's type and count its usage per ``entity``, from all well-formed records."""
    return (
        explode_csv_fields(records)
        .groupBy("entity", "field_name", infer_text_kind(col("value")).alias("kind"))
        .agg(count_if("in_header").alias("n_files"), count("value").alias("n_values"))
        .groupBy("entity", "field_name")
        .agg(
            resolve_common_kind(collect_set("kind")).alias("inferred_type"),
            F.sum("n_files").alias("n_files"),
            F.sum("n_values").alias("n_values"),
        )
    )


def _parse_header_names(header_text: Column) -> Column:
    return transform(
        _split_fields(header_text),
        lambda field: lower(coalesce(_unquote(field), lit(""))),
    )


def _with_header(df: DataFrame, header_names: Column) -> DataFrame:
    def null_if_duplicate(name: Column, index: Column) -> Column:
        return when(array_position("names", name) == index + 1, name)

    names_df = df.withColumn("names", header_names)
    return names_df.withColumn("header", transform("names", null_if_duplicate)).drop(
        "names"
    )


def _with_fields(records: DataFrame) -> DataFrame:
    """Add each record's ``fields`` without unquoting them."""
    return records.withColumn(
        "fields", prevent_reevaluation(_split_fields(col("text")))
    )


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _split_fields(record: Column) -> Column:
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def _unquote(field: Column) -> Column:
    """Return a field's unquoted value, or null if it is empty."""
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    is_quoted = field.startswith('"') & field.endswith('"') & (length(field) > 1)
    return when(~field.isin("", '""'), when(is_quoted, unescaped).otherwise(field))
