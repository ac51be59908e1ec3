"""Helpers for running independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_in_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item concurrently to make use of idle executors, and return the results in input order.

    Exceptions propagate only after all jobs finish, so no write is in progress when the caller releases its lock.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], object]) -> None:
    """Run ``jobs`` concurrently using :func:`map_in_parallel`."""
    map_in_parallel(spark, lambda job: job(), jobs)
