"""Concurrent execution of independent Spark jobs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8


def run_concurrently(
    spark: SparkSession,
    *jobs: Callable[[], Any],
    max_workers: int = MAX_CONCURRENT_JOBS
) -> list[Any]:
    """Run the jobs on up to ``max_workers`` threads and return their results in input order.

    Iterative training leaves executors idle between steps, so concurrent jobs improve utilisation.
    The threads inherit the caller's job group and scheduler pool. If a job fails, the others are
    allowed to finish before its exception is raised.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
