"""Helpers for running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_THREADS = 8


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list:
    """Run callables that submit Spark jobs in a thread pool and return their results in order.

    One job can use cores that another leaves idle. All inherit the caller's job group and scratch
    scope.
    """
    if len(tasks) < 2:
        return [task() for task in tasks]
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        wrapped_tasks = [inheritable_thread_target(spark)(task) for task in tasks]
        futures = [pool.submit(copy_context().run, task) for task in wrapped_tasks]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, task: Callable[[Any], Any], items: Iterable
) -> dict:
    """Apply ``task`` to each distinct item with ``run_concurrently`` and key the results by item."""
    items = list(dict.fromkeys(items))
    return dict(
        zip(items, run_concurrently(spark, *(partial(task, item) for item in items)))
    )
