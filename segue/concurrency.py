"""Running independent Spark actions at the same time, so that a narrow stage does not idle the cluster."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import wraps
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run the steps concurrently, in the caller's job group, and return their results in order."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        running = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [step.result() for step in running]


def computed_once(method: Callable[[Any], Any]) -> property:
    """Like ``functools.cached_property``, but concurrent readers wait for one computation."""

    @wraps(method)
    def read(self: Any) -> Any:
        kept, name = vars(self), f"_{method.__name__}"
        with kept.setdefault(f"{name}_lock", Lock()):
            if name not in kept:
                kept[name] = method(self)
        return kept[name]

    return property(read)
