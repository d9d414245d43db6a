"""Working folders in the cluster's shared storage."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Concatenate, ParamSpec
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from landfall.storage.filesystem import FileSystem, escape_glob

Options = ParamSpec("Options")
Operator = Callable[Concatenate[DataFrame, Options], DataFrame]

# The folder that takes the working tables while a function with ``stores_result`` runs.
_working_folder: ContextVar[str | None] = ContextVar("working_folder", default=None)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A path that nothing uses yet, under the folder named by ``spark.checkpoint.dir``."""
    return f"{_working_folder.get() or _scratch_root(spark)}/{purpose}-{uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Like ``scratch_folder``, but removed again at the end of the block."""
    root = _scratch_root(spark)
    fs = FileSystem(spark, root)
    path = f"{root}/" + fs.new_name(f"{purpose}-")
    try:
        yield path
    finally:
        fs.discard(path)


@contextmanager
def temporary_tables(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function like ``materialize``, whose tables are removed at the end of the block."""
    with ExitStack() as folders:

        def store(rows: DataFrame) -> DataFrame:
            path = folders.enter_context(temporary_folder(spark, purpose))
            rows.write.parquet(path)
            return spark.read.schema(rows.schema).parquet(escape_glob(path))

        yield store


def write_with_metrics(
    rows: DataFrame, path: str, *folders: str, **metrics: Column
) -> dict:
    """Write Parquet to a new path, and measure ``n_rows`` and ``metrics`` in the same pass."""
    seen = Observation()
    measures = [value.alias(name) for name, value in metrics.items()]
    observed = rows.observe(seen, count("*").alias("n_rows"), *measures)
    observed.write.partitionBy(*folders).parquet(path)
    return seen.get


def materialize_with_metrics(
    rows: DataFrame, purpose: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like ``materialize``, with the measurements of ``write_measured``."""
    path = new_scratch_path(rows.sparkSession, purpose)
    measured = write_with_metrics(rows, path, **metrics)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path)),
        measured,
    )


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write the rows to shared storage and read them back.

    This cuts the lineage in a way that survives lost executors, and tells the planner the true
    size of the rows.
    """
    return materialize_with_metrics(rows, purpose)[0]


def stores_result(operator: Operator[Options]) -> Operator[Options]:
    """Have an operator ``materialize`` its result, and remove the tables it made on the way."""
    purpose = operator.__name__.strip("_")

    @wraps(operator)
    def stored(
        rows: DataFrame, *args: Options.args, **options: Options.kwargs
    ) -> DataFrame:
        with temporary_folder(rows.sparkSession, purpose) as folder:
            outer = _working_folder.set(folder)
            try:
                result = operator(rows, *args, **options)
            finally:
                _working_folder.reset(outer)
            return materialize(result, purpose)

    return stored


def _scratch_root(spark: SparkSession) -> str:
    """Only a single-machine session may fall back to a temporary folder of that machine.

    On a cluster, files on a local disk are lost with the executor that wrote them.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if context.master.split("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="landfall-"))
        root = context.getCheckpointDir()
    return f"{root.rstrip('/')}/landfall"
