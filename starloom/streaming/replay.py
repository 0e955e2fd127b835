"""Backfill a streaming job from a stored table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod
from pyspark.sql.streaming import StreamingQuery

from starloom.sources.folders import Folder, join_path
from starloom.sources.scratch import generate_unique_name

N_DELIVERIES = 3


def _stage_deliveries(df: DataFrame, job_folder: Folder, n_deliveries: int) -> None:
    """Write the rows unchanged, partitioned by delivery, then atomically rename the output to ``_outbox``."""
    staging_dir = generate_unique_name("_draft")
    delivery_id = pmod(monotonically_increasing_id(), lit(n_deliveries))
    df.withColumn("delivery", delivery_id).write.parquet(
        join_path(job_folder.path, staging_dir), partitionBy="delivery"
    )
    if not job_folder.exists(f"{staging_dir}/delivery=0") and df.isEmpty():
        df.write.parquet(join_path(job_folder.path, staging_dir, "delivery=0"))
    job_folder.move(staging_dir, "_outbox")


def replay(
    df: DataFrame,
    folder: str,
    start_query: Callable[[DataFrame, str], StreamingQuery],
    n_deliveries: int = N_DELIVERIES,
) -> None:
    """Replay ``df`` through the job started by ``start_query(stream, folder)``, in up to ``n_deliveries`` batches.

    The job processes one delivery, stops, and resumes from its checkpoint for the next, as a scheduled
    incremental job would. An interrupted replay resumes where it stopped.
    """
    spark = df.sparkSession
    job_folder = Folder(spark, folder)
    if not job_folder.exists("_outbox"):
        _stage_deliveries(df, job_folder, n_deliveries)

    def process_available() -> None:
        reader = spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
        start_query(
            reader.parquet(join_path(folder, "inbox")), folder
        ).awaitTermination()

    if job_folder.list("inbox"):
        process_available()
    for name in job_folder.list("_outbox"):
        if name.startswith("delivery="):
            job_folder.move(f"_outbox/{name}", f"inbox/{name.replace('=', '-')}")
            process_available()
