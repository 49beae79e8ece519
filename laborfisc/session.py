"""Spark session setup and concurrent execution of independent actions."""

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8
# A full source row takes about 300 bytes in a hash table.
ROWS_PER_TASK = 500_000

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # An end-to-end run generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("laborfisc").config(
        map=_DEFAULT_SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def with_settings(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Return a new session with `spark`'s SQL config plus overrides, isolated from other jobs."""
    session = spark.newSession()
    for name, value in (spark.conf.getAll | dict(settings)).items():
        if name in settings or session.conf.isModifiable(name):
            session.conf.set(name, value)
    return session


def session_for_row_count(spark: SparkSession, n_rows: int) -> SparkSession:
    """Return a session configured to process at most about `ROWS_PER_TASK` rows per task.

    Grouping by all columns barely reduces the data, so each task holds its entire input, both
    before and after the shuffle. Spark sizes partitions by compressed bytes, which can put millions
    of rows in one task. The table must be read through the returned session. Parquet row groups
    are never split.
    """
    n_partitions = max(
        math.ceil(n_rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    settings = {
        "spark.sql.files.minPartitionNum": n_partitions,
        "spark.sql.shuffle.partitions": n_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    return with_settings(spark, settings)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
