"""Concurrent submission of independent Spark jobs, so that one job can use the task slots another leaves idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 6


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run the jobs concurrently and return their results in input order."""
    return run_pipelined(spark, jobs)


def run_pipelined(
    spark: SparkSession,
    jobs: Iterable[Callable[[], Any]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Any]:
    """Submit jobs as they are yielded, run up to ``max_workers`` at a time, and return the results in input order.

    Each job inherits the caller's scratch scope and job group, so cancelling the caller also cancels the jobs.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
