"""Test that physical plans have the properties needed to scale to large tables."""

import re

import pytest

from starloom.cli import get_jobs
from starloom.session import repartition_across_cores
from starloom.sources.tables import read_table
from tests.helpers import get_physical_plan


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("movie_popularity", "movie_id:bigint,rating:double"),
        ("user_rating_spread", "user_id:bigint,rating:double"),
        ("weekly_mean_rating", "rating:double,ts:bigint"),
        ("genre_error_bars", "movie_id:bigint,rating:double"),
    ],
)
def test_summaries_use_column_pruning_and_predicate_pushdown(
    spark, tiny, name, columns
):
    plan = get_physical_plan(get_jobs()[name](spark, tiny))
    assert f"ReadSchema: struct<{columns}>" in plan
    assert "GreaterThanOrEqual(rating,0.0)" in plan


@pytest.mark.parametrize(
    "name", ["year_mean_rating", "latest_rating_per_pair", "check_assumptions"]
)
def test_ratings_are_partially_aggregated_before_shuffle(
    spark, tiny, no_broadcasts, name
):
    plan_above_scan = get_physical_plan(get_jobs()[name](spark, tiny)).partition(
        "FileScan"
    )[0]
    assert "partial_" in plan_above_scan.rpartition("Exchange")[2]


@pytest.mark.parametrize(
    "name",
    ["stratified_split", "approx_stable_holdout", "rating_weeks", "cast_rating_fields"],
)
def test_row_labelling_avoids_shuffles_and_python_udfs(spark, tiny, name):
    assert not re.search(
        "Exchange|Python|Arrow", get_physical_plan(get_jobs()[name](spark, tiny))
    )


@pytest.mark.parametrize(
    "name", ["enrich_ratings", "rating_features", "filter_users", "predict_bias_year"]
)
def test_tables_over_broadcast_limit_use_salted_joins(spark, tiny, no_broadcasts, name):
    plan = get_physical_plan(get_jobs()[name](spark, tiny))
    assert "_salt" in plan and not re.search("Broadcast|Cartesian|Window", plan)


def test_tiny_and_large_inputs_are_not_repartitioned(spark, tiny):
    for df in (read_table(spark, tiny, "ratings"), spark.range(10**12)):
        assert repartition_across_cores(df) is df
