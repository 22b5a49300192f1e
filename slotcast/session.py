"""Spark session configuration and concurrent execution of independent Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

REQUIRED_SETTINGS = {
    # JSON with duplicate keys must fail the initial parse so that it is rewritten without them.
    "spark.sql.variant.allowDuplicateKeys": "false",
    # Split skewed join partitions even if a downstream join or aggregate needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

MAX_CONCURRENT_JOBS = 12


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the settings the query plans rely on. Called automatically when a source is opened."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on each item concurrently so that stragglers do not leave the cluster idle.

    Waits for every action to finish before returning or raising. The jobs inherit the caller's job
    group and scheduler pool.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
