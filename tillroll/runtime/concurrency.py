"""Concurrent submission of independent Spark jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 4

Key = TypeVar("Key")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Key], Result],
    keys: Iterable[Key],
    cached_bytes: int = 0,
) -> dict[Key, Result]:
    """Run ``action`` for each key in a thread pool, using cores that would otherwise be idle between stages.

    If each action caches about ``cached_bytes``, concurrency is limited to what fits in executor memory.
    Threads inherit the caller's job group. If an action fails, its exception is raised after all actions finish.
    """
    concurrency_limit = (
        cache_capacity(spark) // cached_bytes if cached_bytes else MAX_CONCURRENT_JOBS
    )
    with ThreadPoolExecutor(
        max(1, min(concurrency_limit, MAX_CONCURRENT_JOBS))
    ) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(action), key)
            for key in keys
        }
    return {key: future.result() for key, future in futures.items()}


def cache_capacity(spark: SparkSession) -> int:
    """Return a lower bound on the total storage memory of the current executors, in bytes."""
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    storage_bytes = sorted(
        executor.totalOnHeapStorageMemory() for executor in executors
    )
    # The list includes the driver, which runs tasks only if it is the sole entry. It is unlabeled, so drop the largest.
    return sum(storage_bytes[:-1] or storage_bytes)
