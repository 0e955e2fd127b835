"""Fault injection that simulates executor loss while jobs run."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from starloom.session import setting

# Stay below the test session's stage attempt limit so that every job can finish.
N_FAILURES = 15
FAILURE_INTERVAL_SECONDS = 0.5


@contextmanager
def losing_executors(spark) -> Iterator[None]:
    """Repeatedly drop all shuffle output and cached blocks while stages run in multiple task waves."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def inject_failures() -> None:
        for _ in range(N_FAILURES):
            if stop_event.wait(FAILURE_INTERVAL_SECONDS):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in spark.sparkContext._jsc.getPersistentRDDs().keySet():
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    failure_thread = threading.Thread(target=inject_failures)
    with (
        setting(spark, "spark.sql.shuffle.partitions", "24"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        failure_thread.start()
        try:
            yield
        finally:
            stop_event.set()
            failure_thread.join()
