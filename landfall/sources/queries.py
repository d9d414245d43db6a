"""Predefined queries on the raw zone. Each takes a Spark session and an ERP export directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from landfall.functions.schemas import conform_to_schema
from landfall.plans.spec import EntitySpec
from landfall.sources import csv_files, json_lines
from landfall.sources.raw_zone import RawZone
from landfall.sources.schema_files import (
    get_declared_fields,
    declared_schema,
    detect_schema_drift,
)
from landfall.sources.storage_log import inventory
from landfall.sources.tables import TABLE_SUFFIX, read_table, read_text_files

# Fields shared by all entities delivered in a text format.
TEXT_RECORD_SCHEMA = (
    "id bigint, amount decimal(18,2), modified_at timestamp_ntz, note string"
)

_JOURNAL_COLUMNS = """
    rec_id bigint, rec_version bigint, voucher string, debit decimal(18,2), credit decimal(18,2),
    status bigint, tax_group string, description string, modifieddatetime timestamp_ntz
"""


def entity_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the entities in the raw zone with the count and size of their data files."""
    return inventory(read_table(spark, sf_dir, "landing_files"))


def schema_file_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the fields of every schema file and the entities that fall back to schema inference."""
    return get_declared_fields(read_table(spark, sf_dir, "schema_files"))


def schema_drift_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report schema drift between the declared and observed fields of JSON entities."""
    files = read_text_files(spark, sf_dir, "json")
    return detect_schema_drift(files, read_table(spark, sf_dir, "schema_files"))


def scan_declared(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the journal lines with their declared schema. Undeclared columns are null."""
    schema = declared_schema(read_table(spark, sf_dir, "schema_files"), "journal_lines")
    result = RawZone(spark, sf_dir, TABLE_SUFFIX).scan(
        EntitySpec("journal_lines", schema=schema)
    )
    return conform_to_schema(result.rows, StructType.fromDDL(_JOURNAL_COLUMNS))


def scan_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse all JSON records with the shared schema, including any rejection ``reasons``."""
    lines = json_lines.split_into_lines(read_text_files(spark, sf_dir, "json"))
    records = json_lines.parse_json_records(
        lines, StructType.fromDDL(TEXT_RECORD_SCHEMA)
    )
    return records.select("entity", "file_id", "record.*", "reasons")


def scan_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse all CSV records with the shared schema, including any rejection ``reasons``."""
    raw_records = csv_files.split_into_records(read_text_files(spark, sf_dir, "csv"))
    records = csv_files.parse_csv_records(
        raw_records, StructType.fromDDL(TEXT_RECORD_SCHEMA)
    )
    return records.select("entity", "file_id", "record.*", "reasons")


def infer_json_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the fields and types of each JSON entity from all of its records."""
    lines = json_lines.split_into_lines(read_text_files(spark, sf_dir, "json"))
    return json_lines.infer_json_fields(lines)


def infer_csv_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the columns and types of each CSV entity from all of its files."""
    records = csv_files.split_into_records(read_text_files(spark, sf_dir, "csv"))
    return csv_files.infer_csv_fields(records)
