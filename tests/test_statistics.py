"""Test summaries, histograms, correlation tests and smoothed curves against independently computed values."""

import math

import numpy as np
import pandas as pd
import pytest

from starloom.operators import summaries
from starloom.plans import exploration
from starloom.sources.tables import create_small_dataframe
from tests.helpers import assert_same_rows, create_ratings_df, read_valid_ratings_pandas


def _create_points_df(spark, xs, ys):
    return create_small_dataframe(
        spark, zip(map(float, xs), map(float, ys)), "x double, y double"
    )


def _compute_moments(spark, xs, ys):
    return summaries.compute_moments(_create_points_df(spark, xs, ys), "x", value="y")


def _collect_curve(curve_df) -> pd.DataFrame:
    return curve_df.toArrow().to_pandas().sort_values("grid_index")


def _pearson_test(x: pd.Series, y: pd.Series) -> tuple:
    """Run a Pearson correlation test, integrating the density of r under independence to get the p-value."""
    n, r = len(x), np.corrcoef(x, y)[0, 1]

    def integrate_upper_tail(lower_bound: float) -> float:
        grid = np.linspace(lower_bound, 1, 400_001)
        return np.trapezoid((1 - grid**2) ** ((n - 4) / 2), grid)

    p_value = integrate_upper_tail(abs(r)) / integrate_upper_tail(0)
    confidence_interval = np.tanh(
        np.arctanh(r) + np.array([-1, 1]) * 1.959963984540054 / math.sqrt(n - 3)
    )
    return (
        n,
        r,
        r * math.sqrt((n - 2) / (1 - r * r)),
        n - 2,
        p_value,
        *confidence_interval,
    )


def test_weighted_mean_does_not_overflow_with_billions_of_ratings(spark):
    movie_totals_df = create_small_dataframe(
        spark,
        [(6 * 10**9, 24e9), (3 * 10**9, 6e9)],
        "n_ratings long, rating_sum double",
    )
    assert_same_rows(
        movie_totals_df.agg(*summaries.overall_means()), [(9 * 10**9, 30 / 9, 3.6)]
    )


def test_stddev_is_zero_for_identical_ratings_and_null_for_single_rating(spark):
    ratings_df = create_ratings_df(spark, [(1, 1, 3.3)] * 7 + [(1, 2, 4.0)])
    summary_df = summaries.summarize_moments(
        summaries.compute_moments(ratings_df, "movie_id")
    )
    assert {row.movie_id: row.sd_rating for row in summary_df.collect()} == {
        1: 0.0,
        2: None,
    }


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_correlation_jobs_match_numpy(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    ratings = read_valid_ratings_pandas(data_dir)
    by_movie = ratings.groupby("movie_id").rating
    expected = _pearson_test(by_movie.size(), by_movie.mean())
    assert_same_rows(
        exploration.popularity_correlation(spark, data_dir), [expected], tolerance=1e-7
    )

    enriched_ratings = ratings.merge(
        pd.read_parquet(f"{data_dir}/movies.parquet"), on="movie_id"
    )
    years = (
        enriched_ratings.title.str.extract(r"\(([0-9]{4})\)")[0].dropna().astype(int)
    )
    expected = _pearson_test(years, enriched_ratings.rating[years.index])
    assert_same_rows(
        exploration.year_rating_correlation(spark, data_dir), [expected], tolerance=1e-7
    )


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_popularity_curve_spans_all_movies_and_stays_within_rating_range(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    counts = read_valid_ratings_pandas(data_dir).groupby("movie_id").size()
    curve = _collect_curve(exploration.popularity_trend(spark, data_dir))
    assert curve.x.iloc[[0, -1]].tolist() == pytest.approx([counts.min(), counts.max()])
    assert ((curve.band_low < curve.fit) & (curve.fit < curve.band_high)).all()
    assert curve.fit.between(0, 5).all()
