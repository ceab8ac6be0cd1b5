"""Concurrent submission of independent Spark jobs that would each underutilize the cluster."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    actions: Sequence[Callable[[], Result]],
    at_once: int | None = None,
) -> list[Result]:
    """Run the actions in a thread pool and return their results in input order.

    The actions inherit the caller's job group, so cancelling the group cancels their jobs.
    """
    with ThreadPoolExecutor(max_workers=at_once or len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
