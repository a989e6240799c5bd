"""Utilities for running Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_in_parallel(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Sequence[Item],
    max_workers: int = 3,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool and return the results in input order.

    The Spark jobs inherit the caller's job group, so they can be cancelled.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        # Each thread needs its own wrapper because Spark mutates the local properties that the wrapper passes on.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
