"""Test that the dataset summary aggregates a bounded number of rows per task."""

import re

from starloom import session
from starloom.operators.summaries import summarize_dataset
from tests.helpers import get_physical_plan
from tests.usage import generate_skewed_ratings


def test_distinct_pair_count_scales_partitions_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 1000)
    ratings_df = generate_skewed_ratings(spark)
    summary_df = summarize_dataset(ratings_df)
    assert re.search(
        r"hashpartitioning\(user_id#\w+, 21\)", get_physical_plan(summary_df)
    )
    assert (
        summary_df.first().n_pairs
        == ratings_df.select("user_id", "movie_id").distinct().count()
    )
