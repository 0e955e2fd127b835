"""Test helpers for measuring a job's disk usage."""

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.folders import Folder
from starloom.sources.scratch import get_shared_folder


def generate_skewed_ratings(spark: SparkSession, n_rows: int = 20_000) -> DataFrame:
    """Generate ratings spanning six years, skewed toward a few movies, with ten ratings per user."""
    return spark.range(0, n_rows, 1, 4).selectExpr(
        f"id % {n_rows // 10} AS user_id",
        "bigint(pow(2000, pmod(xxhash64(id), 10000) / 1e4)) AS movie_id",
        "pmod(xxhash64(id, 1), 11) / 2 AS rating",
        "pmod(xxhash64(id, 2), 6) * 366 * 86400 AS ts",
    )


def list_shuffle_files(spark: SparkSession) -> set[str]:
    """Return the names of the local session's shuffle files."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    )
    return {
        file.name
        for local_dir in local_dirs
        for file in Path(local_dir.getPath()).glob("*/shuffle_*.data")
    }


def list_checkpoints(spark: SparkSession) -> set[str]:
    """Return the names of the RDD checkpoints in the shared folder."""
    return {
        name
        for name in Folder(spark, get_shared_folder(spark)).list("")
        if name.startswith("rdd-")
    }


def measure_shuffle_write_bytes(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Run the action and return the number of shuffle bytes it writes."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_write_bytes() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorList(True).head().totalShuffleWrite()

    bytes_before = get_total_shuffle_write_bytes()
    action()
    return get_total_shuffle_write_bytes() - bytes_before
