"""Test that streaming jobs match their batch results regardless of interruptions or micro-batch boundaries."""

import itertools
import shutil

import pytest
from pyspark.errors import StreamingQueryException

from starloom.plans import streams, streams_sql
from starloom.sources.store import Transaction, TableStore
from starloom.sources.tables import SCHEMAS, read_table
from starloom.streaming import feeds
from starloom.streaming.replay import replay
from tests.helpers import assert_same_rows, run_sql


def _stop_at_second_batch(monkeypatch, after_commit: bool) -> None:
    original_commit = Transaction.commit
    batch_counter = itertools.count(1)

    def commit_with_injected_failure(txn: Transaction) -> None:
        should_fail = "batch_id" in txn.notes and next(batch_counter) == 2
        if after_commit or not should_fail:
            original_commit(txn)
        if should_fail:
            raise RuntimeError("this stop is made up for the test")

    monkeypatch.setattr(Transaction, "commit", commit_with_injected_failure)


@pytest.mark.parametrize(
    ("name", "after_commit"),
    [
        ("stream_weekly_mean", False),
        ("stream_weekly_mean", True),
        ("stream_movie_effects", True),
        ("stream_weekly_rmse", False),
        ("stream_latest_ratings", False),
        ("stream_ingest_lines", False),
        ("stream_score_requests", True),
    ],
)
def test_failed_stream_resumes_without_data_loss_or_duplicates(
    spark, awkward, tmp_path, monkeypatch, name, after_commit
):
    job = getattr(streams, name)
    _stop_at_second_batch(monkeypatch, after_commit)
    with pytest.raises(StreamingQueryException, match="made up"):
        job(spark, awkward, tmp_path)
    assert_same_rows(
        job(spark, awkward, tmp_path),
        run_sql(getattr(streams_sql, name.upper()), awkward),
    )


def test_stream_rejects_existing_tables_without_checkpoint(spark, awkward, tmp_path):
    streams.stream_latest_ratings(spark, awkward, tmp_path / "original")
    shutil.copytree(
        tmp_path / "original",
        tmp_path / "copy",
        ignore=shutil.ignore_patterns("_progress"),
    )
    with pytest.raises(StreamingQueryException, match="progress is lost"):
        streams.stream_latest_ratings(spark, awkward, tmp_path / "copy")


def test_every_streamed_line_is_either_appended_or_quarantined(
    spark, awkward, tmp_path
):
    valid_df = streams.stream_ingest_lines(spark, awkward, tmp_path)
    table_store = TableStore(spark, tmp_path)
    assert table_store.notes["batch_id"] >= 2
    processed_ids_df = valid_df.select("line_id").union(
        table_store.read("quarantine").select("line_id")
    )
    assert_same_rows(
        processed_ids_df, read_table(spark, awkward, "rating_lines").select("line_id")
    )


def test_local_mode_uses_one_state_partition_per_core_and_preserves_session_config(
    spark, awkward, tmp_path
):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    conf_before = session.conf.getAll
    replay(
        read_table(session, awkward, "rating_feed"),
        tmp_path,
        feeds.start_weekly_means,
        n_deliveries=1,
    )
    assert (
        len(list(tmp_path.glob("_progress/state/0/[0-9]*")))
        == spark.sparkContext.defaultParallelism
    )
    assert session.conf.getAll == conf_before


def test_running_stream_deduplicates_redelivered_events(spark, awkward, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "tables"
    input_dir.mkdir()
    stream_df = spark.readStream.schema(SCHEMAS["rating_feed"]).parquet(str(input_dir))
    query = feeds.start_movie_statistics(
        stream_df, output_dir, every="100 milliseconds"
    )
    try:
        for _ in range(3):
            read_table(spark, awkward, "rating_feed").write.mode("append").parquet(
                str(input_dir)
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        feeds.read_movie_statistics(spark, output_dir),
        run_sql(streams_sql.STREAM_MOVIE_EFFECTS, awkward),
    )
