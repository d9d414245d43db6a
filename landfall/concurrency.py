"""Helpers for submitting independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_WORKERS = 8


def run_in_parallel(
    spark: SparkSession,
    work: Callable[[Item], Result],
    items: Iterable[Item],
    workers: int = DEFAULT_WORKERS,
) -> list[Result]:
    """Apply ``work`` to each item in a thread pool and return the results in input order.

    Most entities in a zone are too small to saturate a cluster on their own. The threads inherit
    the caller's job group and tags, so cancelling the caller's jobs also cancels theirs.
    """
    with ThreadPoolExecutor(workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]


@contextmanager
def meanwhile(
    spark: SparkSession, work: Callable[[Item], object], item: Item
) -> Iterator[None]:
    """Run ``work(item)`` in a background thread while the ``with`` block executes.

    Waits for the thread on exit, even if the block raises. If both fail, the block's exception is
    the one propagated.
    """
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(work), item)
        yield
        future.result()
