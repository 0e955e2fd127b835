"""Test that an upsert shuffles the existing table only once."""

from starloom.operators.upserts import CurrentRatings
from starloom.sources.store import TableStore
from starloom.sources.tables import create_small_dataframe
from tests.usage import generate_skewed_ratings, measure_shuffle_write_bytes


def test_upsert_into_all_buckets_shuffles_table_once(spark, tmp_path):
    current_ratings = CurrentRatings(spark, tmp_path)
    current_ratings.merge_log(generate_skewed_ratings(spark))
    single_shuffle_bytes = measure_shuffle_write_bytes(
        spark,
        TableStore(spark, tmp_path)
        .read("current_ratings")
        .repartition(8, "ts")
        .toArrow,
    )
    schema = "event_id long, user_id long, movie_id long, rating double, ts long"
    events_df = create_small_dataframe(
        spark, [(i, i, 1, 3.0, 0) for i in range(100)], schema
    )
    assert (
        0
        < measure_shuffle_write_bytes(
            spark, lambda: current_ratings.merge_events(events_df)
        )
        < 1.5 * single_shuffle_bytes
    )
