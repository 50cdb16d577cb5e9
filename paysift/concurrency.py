"""Submit independent Spark jobs concurrently, so that one job's stragglers do not leave the cluster idle."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Name = TypeVar("Name")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, jobs: Mapping[Name, Callable[[], Result]]
) -> dict[Name, Result]:
    """Run each job in its own thread, under the caller's job group, scheduler pool and scratch scope; wait for all."""
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = {
            name: pool.submit(copy_context().run, make_inheritable(job))
            for name, job in jobs.items()
        }
        return {name: future.result() for name, future in futures.items()}
