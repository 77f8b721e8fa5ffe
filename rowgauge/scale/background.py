"""Run independent Spark actions concurrently so that straggler tasks do not leave cores idle."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from types import TracebackType
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


class BackgroundTasks:
    """Context manager that waits for all submitted tasks on exit and re-raises the first failure."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._pool = ThreadPoolExecutor(thread_name_prefix="rowgauge")
        self._futures: list[Future] = []

    def submit(self, action: Callable[..., Result], *args: object) -> Future[Result]:
        """Run ``action`` in a thread that inherits the caller's job group and tags."""
        self._futures.append(
            self._pool.submit(inheritable_thread_target(self._spark)(action), *args)
        )
        return self._futures[-1]

    def __enter__(self) -> BackgroundTasks:
        return self

    def __exit__(
        self,
        kind: type | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        self._pool.shutdown(wait=True, cancel_futures=error is not None)
        if error is None:
            for future in self._futures:
                future.result()
