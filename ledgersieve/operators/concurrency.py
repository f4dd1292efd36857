"""Submit independent Spark jobs side by side, so that one job's tail does not idle the cluster."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import wraps
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], at_once: int = 8
) -> list[Result]:
    """Run the actions concurrently in the caller's job group and return their results in order."""
    actions = list(actions)
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(at_once) as pool:
        started = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in started]
        finally:
            pool.shutdown(cancel_futures=True)


def once(compute: Callable) -> property:
    """A cached property that is computed only once even if several threads ask for it."""
    name = f"_{compute.__name__}"

    @wraps(compute)
    def read(self):
        state = vars(self)
        with state.setdefault(f"{name}_lock", Lock()):
            if name not in state:
                state[name] = compute(self)
            return state[name]

    return property(read)
