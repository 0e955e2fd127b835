"""Rating counts, means and standard deviations by group.

Groups are first aggregated to *moments*: ``n_ratings``, ``rating_sum`` and ``square_sum``. Moments are
additive, so per-movie moments roll up to release years and genres without joining the rating log to
the movie catalogue.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
)

from starloom.functions.dates import nearest_week
from starloom.functions.numeric import power_of_two_band, total, weighted_mean
from starloom.functions.records import union_with_label
from starloom.operators.features import movie_years
from starloom.operators.grouping import apply_by_key_frequency
from starloom.operators.ranking import with_row_index
from starloom.sources.scratch import checkpoint
from starloom.sources.tables import (
    USER_MOVIE_KEY,
    ENTITY_ID_COLUMNS,
    filter_valid_ratings,
)

MOMENT_COLUMNS = ("n_ratings", "rating_sum", "square_sum")

# Standard deviations are only reported for groups with more than this many ratings.
LOW_COUNT_THRESHOLD = 2

# Error bar half-width in standard errors, and the minimum number of ratings for a group to get a bar.
BAR_STANDARD_ERRORS = 2
MIN_GENRE_RATINGS = 5_000

# A sum of squared deviations below this fraction of the sum of squares is floating-point noise.
_EPSILON = 1e-13


def compute_moments(
    df: DataFrame, *keys: str | Column, value: str = "rating"
) -> DataFrame:
    """Compute the count, sum and sum of squares of ``value`` per group."""
    return df.groupBy(*keys).agg(
        count(value).alias("n_ratings"),
        F.sum(value).alias("rating_sum"),
        F.sum(col(value) * col(value)).alias("square_sum"),
    )


def sum_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and sum all other columns, preserving their names."""
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in keys)
    )


def roll_up_moments(
    movie_moments: DataFrame, dimension_df: DataFrame, group_col: str
) -> DataFrame:
    """Roll up per-movie moments by ``group_col``. Movies missing from ``dimension_df`` go in the null group."""
    return sum_by_keys(
        movie_moments.join(
            dimension_df.select("movie_id", group_col), "movie_id", "left"
        ).drop("movie_id"),
        group_col,
    )


def weekly_moments(ratings: DataFrame) -> DataFrame:
    """Compute moments per ``week_date``. Ratings without a timestamp go in the null group."""
    return compute_moments(ratings, nearest_week(col("ts")).alias("week_date"))


def year_moments(movie_moments: DataFrame, movies: DataFrame) -> DataFrame:
    """Roll up per-movie moments by ``release_year``."""
    return roll_up_moments(movie_moments, movie_years(movies), "release_year")


def genre_moments(movie_moments: DataFrame, movies: DataFrame) -> DataFrame:
    """Roll up per-movie moments by the full ``genres`` string."""
    return roll_up_moments(movie_moments, movies, "genres")


def mean_rating() -> Column:
    """Compute the mean rating from the moment columns."""
    return try_divide("rating_sum", "n_ratings")


def scatter() -> Column:
    """Compute the sum of squared deviations from the moment columns; exactly 0 if all values are equal."""
    squared_deviations = col("square_sum") - col("rating_sum") * mean_rating()
    return when(
        squared_deviations > _EPSILON * col("square_sum"), squared_deviations
    ).otherwise(0.0)


def summarize_moments(moments: DataFrame) -> DataFrame:
    """Convert moments to ``n_ratings``, ``mean_rating`` and the sample standard deviation ``sd_rating``."""
    sd_rating = sqrt(try_divide(scatter(), col("n_ratings") - 1))
    return moments.withColumns(
        {"mean_rating": mean_rating(), "sd_rating": sd_rating}
    ).drop(*MOMENT_COLUMNS[1:])


def compute_rating_stats(
    ratings: DataFrame, key: str, count_threshold: int = LOW_COUNT_THRESHOLD
) -> DataFrame:
    """Compute count, mean and standard deviation for each ``key`` with more than ``count_threshold`` ratings."""
    return summarize_moments(
        compute_moments(ratings, key).filter(col("n_ratings") > count_threshold)
    )


def compute_error_bars(
    moments: DataFrame, min_ratings: int = MIN_GENRE_RATINGS
) -> DataFrame:
    """Compute the mean, standard error ``se`` and error bar bounds for groups with at least ``min_ratings``."""
    se = col("sd_rating") / sqrt("n_ratings")
    mean = col("mean_rating")
    margin = BAR_STANDARD_ERRORS * se
    stats_df = summarize_moments(moments.filter(col("n_ratings") >= min_ratings))
    return stats_df.withColumns(
        {"se": se, "bar_low": mean - margin, "bar_high": mean + margin}
    ).drop("sd_rating")


def rank_by_mean(moments: DataFrame, key: str) -> DataFrame:
    """Rank groups by ascending mean in a one-based ``place`` column, breaking ties by ``key``."""
    ranked_df, _ = with_row_index(
        summarize_moments(moments).drop("sd_rating"), ["mean_rating", key], "place"
    )
    return ranked_df.withColumn("place", col("place") + 1)


def overall_means() -> list[Column]:
    """Return the ``n_ratings``, ``plain_mean`` and ``weighted_mean`` aggregates over per-movie totals.

    The weighted mean weights each rating by its movie's rating count.
    """
    n_ratings = col("n_ratings").cast("double")
    return [
        total("n_ratings").alias("n_ratings"),
        try_divide(F.sum("rating_sum"), F.sum(n_ratings)).alias("plain_mean"),
        weighted_mean(mean_rating(), n_ratings * n_ratings).alias("weighted_mean"),
    ]


def summarize_dataset(ratings: DataFrame) -> DataFrame:
    """Return a one-row summary of the dataset.

    ``n_rows`` counts all rows. The rating, user, movie and pair counts and the matrix density
    cover valid ratings only.
    """
    valid_df = filter_valid_ratings(ratings).select(*USER_MOVIE_KEY)
    pair_counts = apply_by_key_frequency(
        valid_df,
        "user_id",
        lambda users: users.of(valid_df)
        .groupBy(*USER_MOVIE_KEY)
        .agg(count("*").alias("n_ratings")),
    )
    totals_df = pair_counts.agg(
        total("n_ratings").alias("n_ratings"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("movie_id").alias("n_movies"),
        count("*").alias("n_pairs"),
    )
    density = try_divide("n_pairs", col("n_users").cast("double") * col("n_movies"))
    return totals_df.select(
        ratings.agg(count("*")).scalar().alias("n_rows"), "*", density.alias("density")
    )


def summarize_by_activity_band(ratings: DataFrame) -> DataFrame:
    """Summarize user and movie standard deviations and means by power-of-two band of rating count."""
    stats_df = union_with_label(
        {
            entity: compute_rating_stats(ratings, key).drop(key)
            for entity, key in ENTITY_ID_COLUMNS.items()
        },
        "side",
    )
    return stats_df.groupBy(
        "side", power_of_two_band(col("n_ratings")).alias("band")
    ).agg(
        count("*").alias("n_ids"),
        avg("sd_rating").alias("mean_sd"),
        F.min("sd_rating").alias("min_sd"),
        F.max("sd_rating").alias("max_sd"),
        F.min("mean_rating").alias("min_mean"),
        F.max("mean_rating").alias("max_mean"),
    )


def moments_by_dimension(ratings: DataFrame, movies: DataFrame) -> dict[str, DataFrame]:
    """Compute moments by movie, user, release year, week and genres, each with its key as the first column."""
    movie_moments = checkpoint(compute_moments(ratings, "movie_id"))
    return {
        "movie": movie_moments,
        "user": compute_moments(ratings, "user_id"),
        "release_year": year_moments(movie_moments, movies),
        "week": weekly_moments(ratings),
        "genres": genre_moments(movie_moments, movies),
    }


def explained_variance(dimension_moments: Mapping[str, DataFrame]) -> DataFrame:
    """Compute ``n_groups`` and ``explained_share``, the between-group fraction of variance, per dimension."""
    agg_exprs = [
        count("*").alias("n_groups"),
        F.sum(scatter()).alias("within_groups"),
        *(F.sum(name).alias(name) for name in MOMENT_COLUMNS),
    ]
    totals_df = union_with_label(
        {name: moments.agg(*agg_exprs) for name, moments in dimension_moments.items()},
        "dimension",
    )
    between_groups = greatest(scatter() - col("within_groups"), lit(0.0))
    explained_share = try_divide(between_groups, scatter())
    return totals_df.select(
        "dimension", "n_groups", explained_share.alias("explained_share")
    )
