"""Submit independent Spark jobs concurrently so that small jobs don't leave the cluster idle."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Condition
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


class CapacityLimiter:
    """Weighted semaphore that limits the total size of concurrently running jobs."""

    def __init__(self, limit: int) -> None:
        self._limit = self._free = limit
        self._released = Condition()

    @contextmanager
    def reserved(self, size: int) -> Iterator[None]:
        """Wait for capacity and hold it until the context exits. Jobs over the limit run alone."""
        size = min(size, self._limit)
        with self._released:
            self._released.wait_for(lambda: self._free >= size)
            self._free -= size
        try:
            yield
        finally:
            with self._released:
                self._free += size
                self._released.notify_all()


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on each item concurrently and return the results in input order.

    Jobs inherit the caller's job group and tags. Exceptions are raised only after all jobs finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run zero-argument callables concurrently, with the same semantics as ``map_concurrently``."""
    return map_concurrently(spark, lambda job: job(), jobs)
