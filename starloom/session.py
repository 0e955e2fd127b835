"""Utilities for Spark session setup, configuration and parallelism."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# These settings do not affect results; every job also runs with Spark's defaults.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Spark's minimum file split size, and the minimum amount of rating data that justifies a task.
_SMALLEST_SPLIT_BYTES = 4 * 1024 * 1024
_TASK_WORTH_BYTES = 384 * 1024

# Target row count per task when sorting or grouping narrow rows.
TASK_ROWS = 1_000_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("starloom")
    if master is not None:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], at_once: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    This lets one action's tasks use the cores that another leaves idle between stages.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def estimate_num_partitions(n_rows: int) -> int:
    """Estimate a partition count that bounds per-task memory, since Spark only considers compressed size."""
    return n_rows // TASK_ROWS + 1


def repartition_across_cores(rows: DataFrame) -> DataFrame:
    """Repartition input from a few small files. Use before work that costs more per row than a shuffle.

    A million ratings compress into a single split, which would be processed on one core. Input
    that is large enough to give every core a split is returned unchanged.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_bytes = int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    if n_bytes >= n_cores * _SMALLEST_SPLIT_BYTES:
        return rows
    n_partitions = min(n_cores, n_bytes // _TASK_WORTH_BYTES)
    return (
        rows.repartition(n_partitions, *rows.columns)
        if n_partitions > 2 * len(rows.inputFiles()) > 0
        else rows
    )
