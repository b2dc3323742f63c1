"""Helpers for running independent Spark actions concurrently."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tablemend.session import get_core_count

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_job_parallelism(spark: SparkSession, n_tasks: int) -> int:
    """Return how many jobs of ``n_tasks`` tasks to run concurrently to keep all cores busy between iterations."""
    return 2 * math.ceil(get_core_count(spark) / n_tasks)


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool and return the results in input order.

    The threads inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run ``actions`` concurrently and return their results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)
