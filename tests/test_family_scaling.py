"""Test that a family of bias models shuffles no more data than a single model."""

from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id

from starloom import session
from starloom.models.tuning import PENALTY_GRID, compute_error_surface
from starloom.session import setting
from starloom.sources.tables import RATING_COLUMNS, read_valid_events
from tests.helpers import assert_same_rows
from tests.usage import generate_skewed_ratings


def test_large_feed_is_deduplicated_with_bounded_partition_size(
    spark, monkeypatch, tmp_path
):
    n_rows = 2000 * spark.sparkContext.defaultParallelism
    events_df = generate_skewed_ratings(spark, n_rows).select(
        monotonically_increasing_id().alias("event_id"), *RATING_COLUMNS
    )
    redelivered_df = (
        events_df.where("event_id = 7").crossJoin(spark.range(n_rows)).drop("id")
    )
    events_df.union(redelivered_df).union(
        events_df.where("event_id < 100")
    ).write.parquet(f"{tmp_path}/rating_feed.parquet")
    monkeypatch.setattr(session, "TASK_ROWS", 1000)
    deduplicated = (
        read_valid_events(spark, tmp_path)
        .withColumn("task", spark_partition_id())
        .toArrow()
    )
    assert deduplicated["task"].to_pandas().value_counts().max() <= 1000
    assert_same_rows(deduplicated.drop_columns("task"), events_df)
