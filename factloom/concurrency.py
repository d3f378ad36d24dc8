"""Run independent loads concurrently to use cores that would otherwise be idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *loads: Callable[[], None]) -> None:
    """Run the loads under the caller's job group, wait for all of them, and raise the first failure."""
    with ThreadPoolExecutor(max_workers=max(1, len(loads))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(load)) for load in loads
        ]
    for future in futures:
        future.result()
