"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landfall import CuratedZone, EntitySpec, RawZone, run_batch, run_stream

MICROSECOND = timedelta(microseconds=1)
BASIC_SCHEMA = "id bigint, modified_at timestamp_ntz"


class Lake:
    """A raw zone and a curated zone in a per-test directory."""

    def __init__(self, spark: SparkSession, root: Path) -> None:
        self.spark = spark
        self.raw_path = root / "raw"
        self.curated_path = root / "curated"
        self.raw_path.mkdir(parents=True)
        self.raw = RawZone(spark, str(self.raw_path))
        self.zone = CuratedZone(spark, str(self.curated_path))

    def land(
        self,
        folder: str,
        rows: Iterable[tuple],
        schema: str = BASIC_SCHEMA,
        name: str = "",
    ) -> Path:
        return land(self.raw_path / folder, schema, rows, name)

    def land_text(self, path: str, content: str) -> None:
        land_text(self.raw_path / path, content)

    def batch(self, *specs: EntitySpec) -> dict[str, Row]:
        return collect_by_entity(
            run_batch(self.spark, self.raw.root, self.zone.root, specs)
        )

    def stream(self, clock: datetime, *specs: EntitySpec, **options) -> dict[str, Row]:
        report_df = run_stream(
            self.spark, self.raw.root, self.zone.root, clock, specs, **options
        )
        return collect_by_entity(report_df)

    def rows_stream(self, entity: str, schema: str) -> DataFrame:
        (self.raw_path / entity).mkdir(exist_ok=True)
        return self.spark.readStream.schema(schema).parquet(self.raw.folder(entity))

    def ids(self, entity: str) -> list[int]:
        return column(self.zone.table(entity).read(), "id")

    def watermarks(self) -> dict[str, datetime]:
        return dict(self.zone.watermarks.read().collect())


def collect_by_entity(report_df: DataFrame) -> dict[str, Row]:
    return {row.entity: row for row in report_df.collect()}


def export_dir(name: str) -> str:
    """Return the path of an ERP export under ``TEST_DATA_DIR``, or skip the test if it is unset."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip("set TEST_DATA_DIR to the folder of the sample exports")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def day(day_number: float) -> datetime:
    """Return midnight on the given day of January 2024, rolling over into later months."""
    return datetime(2024, 1, 1) + timedelta(days=day_number - 1)


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def land(
    folder: Path, schema: str, rows: Iterable[tuple], name: str | None = None
) -> Path:
    """Write a single Parquet file to a folder to simulate an export."""
    folder.mkdir(parents=True, exist_ok=True)
    path = folder / (name or f"{uuid4().hex}.parquet")
    pq.write_table(make_arrow_table(schema, rows), path)
    return path


def land_text(path: Path, content: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode("utf-8"))


def to_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset, making nested values hashable."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(map(_to_hashable, rows))


def column(df: DataFrame, name: str) -> list:
    """Collect the values of one column as a sorted list."""
    return sorted(row[0] for row in df.select(name).collect())


def assert_rows(
    actual: DataFrame, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = list((actual_rows - expected_rows).items())
    missing = list((expected_rows - actual_rows).items())
    assert (extra[:5], missing[:5]) == (
        [],
        [],
    ), f"{len(extra)} surplus, {len(missing)} missing"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the tables of an export."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_glob = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_glob)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert actual.columns == expected.column_names
    assert_rows(actual, expected)


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def counted_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs run in the block."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )
