"""Run independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 6

Key = TypeVar("Key")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    actions: Mapping[Key, Callable[[], Result]],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> dict[Key, Result]:
    """Run the actions concurrently and return their results under the same keys.

    This lets one action use the cores that another leaves idle between stages. The threads inherit
    the caller's job group and tags, so cancelling the caller's jobs cancels these too.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(action))
            for key, action in actions.items()
        }
        return {key: future.result() for key, future in futures.items()}
