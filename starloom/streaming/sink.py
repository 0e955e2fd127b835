"""A transactional sink that applies each micro-batch to stored tables exactly once."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom.sources.folders import join_path
from starloom.sources.scratch import temporary_tables
from starloom.sources.store import Transaction

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def _get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return the settings that keep streaming state on disk in RocksDB.

    Every micro-batch commits every state partition, so local mode uses only one partition per core.
    """
    settings = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if spark.sparkContext.master.startswith("local"):
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set on the session. Queries started in the block retain them."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _bind_to_query(txn: Transaction) -> None:
    """Bind the store to the running query's ID. A new query restarts its batch IDs, so its batches would be skipped."""
    query_id = txn.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    if txn.notes.setdefault("query_id", query_id) != query_id:
        raise RuntimeError(
            "these tables were filled by a stream whose progress is lost; start in a new folder"
        )


def start_transactional_sink(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, Transaction], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and a transaction on the store in ``folder``.

    The batch ID is committed with the tables, so a batch that Spark replays after a restart is
    detected and skipped. The query's checkpoint is kept in the same folder, and a restart resumes from it.
    With a trigger interval ``every``, such as ``"1 minute"``, the query runs until stopped; otherwise
    it stops once all available input is processed.
    """

    def write_batch_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        txn = Transaction(batch_df.sparkSession, folder)
        _bind_to_query(txn)
        if batch_id <= txn.notes.get("batch_id", -1):
            # The batch must still run so that upstream stateful operators commit their state.
            batch_df.write.format("noop").mode("append").save()
            return
        with temporary_tables(batch_df.sparkSession):
            process_batch(batch_df, txn)
        txn.notes["batch_id"] = batch_id
        txn.commit()

    writer = stream.writeStream.foreachBatch(write_batch_idempotently).outputMode(
        "update"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _use_default_settings(
        stream.sparkSession, _get_state_store_settings(stream.sparkSession)
    ):
        return writer.start(checkpointLocation=join_path(folder, "_progress"))
