"""Run independent Spark jobs concurrently so that straggler tasks do not leave executors idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run jobs concurrently in the caller's job group, raising any failure after all finish."""
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        thread_targets = [inheritable_thread_target(spark)(job) for job in jobs]
        futures = [pool.submit(copy_context().run, job) for job in thread_targets]
    return [future.result() for future in futures]
