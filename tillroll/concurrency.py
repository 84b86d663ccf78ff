"""Submit independent Spark actions concurrently so that straggler tasks don't leave the cluster idle."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Outcome = TypeVar("Outcome")


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], Outcome]]
) -> dict[str, Outcome]:
    """Run all actions to completion, then return their results by name or raise the first failure.

    The actions inherit the caller's job group, so cancelling it cancels them too.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
    for name, future in futures.items():
        if error := future.exception():
            error.add_note(f"while computing {name}")
            raise error
    return {name: future.result() for name, future in futures.items()}
