"""Tests that approximate activity metrics stay within their error bounds of the exact counts."""

import numpy as np
import pytest

from starloom.operators import activity
from starloom.plans import exploration
from starloom.plans.common_sql import USABLE_RATINGS_CTE, WEEK_EXPR, query
from starloom.sources.store import TableStore
from tests.helpers import assert_same_rows, run_sql, read_valid_ratings_pandas

EXACT_AUDIENCE = query(
    USABLE_RATINGS_CTE,
    f"""
SELECT if(grouping(week_date) = 1, 'all', 'week') AS scope, week_date, count(*) AS n_ratings,
       count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies
FROM (SELECT *, {WEEK_EXPR} AS week_date FROM usable) GROUP BY ROLLUP (week_date)""",
)


@pytest.fixture(params=["small", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_percentiles_are_within_rank_error_bound(spark, folder):
    rows = exploration.approx_activity_quantiles(spark, folder).collect()
    assert len(rows) == 12
    for entity, pct, n_ids, n_ratings in rows:
        counts = np.sort(
            read_valid_ratings_pandas(folder).groupby(f"{entity}_id").size()
        )
        assert n_ids == len(counts)
        assert (
            abs(np.flatnonzero(counts == n_ratings) + 1 - n_ids * pct / 100).min()
            <= n_ids / 1000 + 1
        )


def test_popular_movies_match_exact_counts_above_frequency_threshold(spark, folder):
    counts = read_valid_ratings_pandas(folder).groupby("movie_id").size()
    expected = [
        (movie_id, n, counts.sum())
        for movie_id, n in counts[counts > counts.sum() / 500].items()
    ]
    assert_same_rows(
        exploration.approx_popular_movies(spark, folder),
        [tuple(map(int, row)) for row in expected],
    )


def test_audience_estimates_match_stored_sketches_and_are_within_five_percent(
    spark, folder, tmp_path
):
    estimates_df = exploration.approx_weekly_audience(spark, folder, tmp_path)
    assert_same_rows(
        activity.estimate_distinct_counts(
            TableStore(spark, tmp_path).read("weekly_sketches")
        ),
        estimates_df,
    )

    estimates = {(row.scope, row.week_date): row for row in estimates_df.collect()}
    exact = {
        (row["scope"], row["week_date"]): row
        for row in run_sql(EXACT_AUDIENCE, folder).to_pylist()
    }
    assert estimates.keys() == exact.keys()
    for key, row in estimates.items():
        assert row.n_ratings == exact[key]["n_ratings"]
        assert row.approx_users == pytest.approx(exact[key]["users"], rel=0.05, abs=3)
        assert row.approx_movies == pytest.approx(exact[key]["movies"], rel=0.05, abs=3)
