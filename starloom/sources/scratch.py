"""Checkpoints and staging tables, written to shared storage so that they survive executor loss."""

import gc
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.folders import Folder, join_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Parquet v2 delta-encodes integers, so sequential IDs take almost no space.
_PARQUET_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_shared_folder_lock = threading.Lock()

# Folder names generated by ``allocate_temporary_folder`` within the innermost ``temporary_tables`` block.
_temporary_paths: ContextVar[list[str]] = ContextVar("temporary")


def get_shared_folder(spark: SparkSession) -> str:
    """This application's own subfolder of ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. On a cluster the setting is required,
    because a temporary folder would be visible to one machine only.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _shared_folder_lock:
        current_dir = sc.getCheckpointDir()
        if configured_dir:
            if current_dir is None or urlparse(configured_dir).path not in current_dir:
                sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
        return sc.getCheckpointDir()


def generate_unique_name(prefix: str) -> str:
    """Return a file or folder name with a random suffix to avoid collisions between runs."""
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


def resolve_output_folder(
    spark: SparkSession, prefix: str, output_folder: str | None = None
) -> str:
    """Return ``output_folder`` if given, otherwise a unique path in the shared folder."""
    return (
        str(output_folder)
        if output_folder
        else join_path(get_shared_folder(spark), generate_unique_name(prefix))
    )


def allocate_temporary_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, deleted when the enclosing :func:`temporary_tables` block exits."""
    name = generate_unique_name(prefix)
    _temporary_paths.get([]).append(name)
    return join_path(get_shared_folder(spark), name)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate the lineage. Intended for tables with one row per user or movie.

    Upstream shuffle files are deleted immediately. By default Spark keeps them until the next garbage collection.
    """
    get_shared_folder(rows.sparkSession)
    # The copy has its own shuffle dependencies, so ``rows`` stays usable after the cleanup.
    copy_df = rows.select("*")
    checkpointed_df = copy_df.checkpoint()
    copy_df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


class CheckpointGroup:
    """Checkpoints that are deleted together, without waiting for garbage collection."""

    def __init__(self) -> None:
        self._made: list[tuple[Folder, str]] = []

    def add(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows``. The result is readable until :meth:`release` is called."""
        checkpointed_df = checkpoint(rows)
        spark = rows.sparkSession
        name = f"rdd-{checkpointed_df._jdf.queryExecution().logical().rdd().id()}"
        self._made.append((Folder(spark, get_shared_folder(spark)), name))
        return checkpointed_df

    def release(self) -> None:
        """Delete all checkpoints in the group."""
        while self._made:
            folder, name = self._made.pop()
            folder.delete(name)


class RollingCheckpoint:
    """Checkpointed state of an iterative algorithm. Only the latest version is retained."""

    def __init__(self) -> None:
        self._latest = CheckpointGroup()

    def advance(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows``, then delete the previous version, which must not be read afterwards."""
        new_group = CheckpointGroup()
        checkpointed_df = new_group.add(rows)
        self.release()
        self._latest = new_group
        return checkpointed_df

    def extend(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows`` as an additional table in the latest version."""
        return self._latest.add(rows)

    def release(self) -> None:
        """Delete the latest version."""
        self._latest.release()


def stage(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet: for tables the size of the rating log, read often or by column.

    ``compact`` overrides the session's Parquet settings with the most space-efficient encodings for numeric data.
    """
    spark = rows.sparkSession
    path = allocate_temporary_folder(spark, "stage")
    rows.write.options(**(_PARQUET_WRITE_OPTIONS if compact else {})).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def trigger_shuffle_cleanup(spark: SparkSession) -> None:
    """Run garbage collection to free unused shuffle files, which an idle driver keeps for up to 30 minutes."""
    gc.collect()
    spark._jvm.System.gc()


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged within the block on exit. Write or checkpoint any results needed afterwards."""
    names: list[str] = []
    token = _temporary_paths.set(names)
    try:
        yield
    finally:
        _temporary_paths.reset(token)
        for name in names:
            Folder(spark, get_shared_folder(spark)).delete(name)
