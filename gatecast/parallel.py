"""Run independent Spark jobs concurrently, so that small jobs do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Submit independent Spark jobs concurrently and return their results in order.

    Waits for all jobs before returning or raising, so none is left writing in the background.
    """
    with ThreadPoolExecutor(max_workers=len(jobs) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
