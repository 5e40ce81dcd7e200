"""Helpers to create and configure a SparkSession and run independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 5


def build_session(
    app_name: str = "topicmill",
    master: str | None = None,
    options: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Unspecified settings come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map=dict(options or {})).getOrCreate()


@contextmanager
def default_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the ``options`` that are not already set on the session."""
    missing_keys = [key for key in options if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, options[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on each item in a bounded thread pool and return the results in input order.

    An iterative fit leaves executors idle between iterations, so a concurrent fit can use them.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
