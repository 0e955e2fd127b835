"""Exploratory analysis jobs for the factors that affect ratings. Each returns the data for a plot or statistical test."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.operators import activity, smoothing, summaries
from starloom.operators.statistics import (
    correlation_test,
    histogram,
    popularity_moments,
)
from starloom.operators.summaries import summarize_moments, compute_moments
from starloom.sources.scratch import resolve_output_folder
from starloom.sources.store import changing
from starloom.sources.tables import read_table, read_valid_ratings
from starloom.study import store_exploration


def _aggregate_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_moments(read_valid_ratings(spark, data_dir), "movie_id")


def _aggregate_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_moments(read_valid_ratings(spark, data_dir), "user_id")


def _aggregate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.year_moments(
        _aggregate_by_movie(spark, data_dir), read_table(spark, data_dir, "movies")
    )


def _aggregate_by_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.genre_moments(
        _aggregate_by_movie(spark, data_dir), read_table(spark, data_dir, "movies")
    )


def _aggregate_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.weekly_moments(read_valid_ratings(spark, data_dir))


def _compute_means(moments: DataFrame) -> DataFrame:
    return summarize_moments(moments).drop("sd_rating")


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating, user and movie counts and the density of the rating matrix."""
    return summaries.summarize_dataset(read_table(spark, data_dir, "ratings"))


def weighted_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unweighted mean rating and the popularity-weighted mean used as the bias models' baseline."""
    return _aggregate_by_movie(spark, data_dir).agg(*summaries.overall_means())


def movie_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean rating per movie."""
    return _compute_means(_aggregate_by_movie(spark, data_dir))


def user_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean rating per user."""
    return _compute_means(_aggregate_by_user(spark, data_dir))


def year_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating per release year."""
    return _compute_means(_aggregate_by_year(spark, data_dir))


def weekly_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating per week, based on the rating timestamp."""
    return _compute_means(_aggregate_by_week(spark, data_dir))


def frequent_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre combinations with enough ratings to compare (at least 5,000)."""
    genre_counts = _aggregate_by_genres(spark, data_dir).select("genres", "n_ratings")
    return genre_counts.filter(col("n_ratings") >= summaries.MIN_GENRE_RATINGS)


def genre_error_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating and its error bar for each genre combination with at least 5,000 ratings."""
    return summaries.compute_error_bars(_aggregate_by_genres(spark, data_dir))


def genres_by_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all genre combinations by mean rating in ascending order."""
    return summaries.rank_by_mean(_aggregate_by_genres(spark, data_dir), "genres")


def movie_rating_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean and standard deviation for each movie with more than two ratings."""
    return summaries.compute_rating_stats(
        read_valid_ratings(spark, data_dir), "movie_id"
    )


def user_rating_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean and standard deviation for each user with more than two ratings."""
    return summaries.compute_rating_stats(
        read_valid_ratings(spark, data_dir), "user_id"
    )


def spread_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range of means and standard deviations per rating-count band, to show regression to the mean."""
    return summaries.summarize_by_activity_band(read_valid_ratings(spark, data_dir))


def movie_mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a ten-bin histogram of the mean rating per movie."""
    return histogram(movie_popularity(spark, data_dir), "mean_rating", "n_movies")


def user_mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a ten-bin histogram of the mean rating per user."""
    return histogram(user_mean_rating(spark, data_dir), "mean_rating", "n_users")


def year_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Pearson correlation test between release year and rating."""
    return correlation_test(_aggregate_by_year(spark, data_dir), "release_year")


def popularity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Pearson correlation test between a movie's rating count and its mean rating."""
    return correlation_test(
        popularity_moments(_aggregate_by_movie(spark, data_dir)), "popularity"
    )


def year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a LOESS curve with a confidence band to the mean rating per release year."""
    return smoothing.year_curve(_aggregate_by_year(spark, data_dir))


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a LOESS curve with a confidence band to the mean rating per week."""
    return smoothing.week_curve(_aggregate_by_week(spark, data_dir))


def popularity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a spline with a confidence band to mean movie rating as a function of rating count."""
    return smoothing.popularity_curve(
        popularity_moments(_aggregate_by_movie(spark, data_dir))
    )


def variance_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of rating variance explained by each of movie, user, release year, week and genres."""
    movies = read_table(spark, data_dir, "movies")
    return summaries.explained_variance(
        summaries.moments_by_dimension(read_valid_ratings(spark, data_dir), movies)
    )


def activity_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of ratings in each user and movie decile, ranked by descending rating count."""
    return activity.compute_concentration(read_valid_ratings(spark, data_dir))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of the rating count per user and per movie."""
    return activity.activity_percentiles(read_valid_ratings(spark, data_dir))


def approx_popular_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters (movies with more than 1/500 of all ratings) without counting every movie."""
    return activity.find_popular_movies(
        read_valid_ratings(spark, data_dir)
    ).withColumnRenamed("n_ratings", "approx_ratings")


def approx_weekly_audience(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write mergeable sketches and use them to estimate distinct users and movies per week and overall."""
    with changing(
        spark, resolve_output_folder(spark, "audience", output_dir)
    ) as transaction:
        sketches = transaction.replace(
            "weekly_sketches",
            activity.weekly_sketches(read_valid_ratings(spark, data_dir)),
        )
    return activity.estimate_distinct_counts(sketches)


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all report tables and return the count, mean and standard deviation per dimension and group."""
    movies = read_table(spark, data_dir, "movies")
    return store_exploration(
        read_valid_ratings(spark, data_dir),
        movies,
        resolve_output_folder(spark, "exploration", output_dir),
    )
