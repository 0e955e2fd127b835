"""Jobs that validate, enrich, filter and reshape the ratings table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starloom.functions import dates, text
from starloom.operators import features, matrix, peeling
from starloom.operators.checks import assumption_report
from starloom.operators.lookup import attach
from starloom.operators.summaries import LOW_COUNT_THRESHOLD
from starloom.sources.scratch import resolve_output_folder
from starloom.sources.store import changing
from starloom.sources.tables import (
    USER_MOVIE_KEY,
    RATING_COLUMNS,
    read_table,
    create_small_dataframe,
    read_valid_ratings,
)

PIVOT_COLUMNS = 10


def check_assumptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each data quality check."""
    return assumption_report(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")
    )


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the movie title and genres to every rating row."""
    catalogue = features.build_catalogue_lookup(read_table(spark, data_dir, "movies"))
    return attach(read_table(spark, data_dir, "ratings"), catalogue)


def preview_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first six rows ordered by user, movie and timestamp, with movie metadata."""
    return features.preview(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")
    )


def release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's title and the release year extracted from it."""
    movies = read_table(spark, data_dir, "movies")
    return movies.select(
        "movie_id", "title", text.release_year(col("title")).alias("release_year")
    )


def rating_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the release year and the per-movie and per-user rating counts to every rating row."""
    return features.with_features(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")
    )


def rating_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the rating time to every row, both as a timestamp and rounded to the nearest week."""
    time_columns = {
        "rated_at": dates.instant(col("ts")),
        "week_date": dates.nearest_week(col("ts")),
    }
    return read_table(spark, data_dir, "ratings").withColumns(time_columns)


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct user IDs in the ratings. There is no users table, so samples are drawn from this result."""
    return read_table(spark, data_dir, "ratings").select("user_id").distinct()


def filter_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full rating history of each user with a scoring request."""
    requests = read_table(spark, data_dir, "score_requests")
    return features.semi_join(
        read_table(spark, data_dir, "ratings"), requests, "user_id"
    )


def filter_group_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings for movies with more than two ratings."""
    return features.filter_by_group_size(
        read_valid_ratings(spark, data_dir),
        "movie_id",
        LOW_COUNT_THRESHOLD,
        "n_ratings_movie",
    )


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_feed").select(
        "event_id", *RATING_COLUMNS
    )


def known_users_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows usable as test data: those whose user and movie both appear in the ratings table."""
    return features.filter_known(
        _read_feed(spark, data_dir), read_table(spark, data_dir, "ratings")
    )


def removed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cold-start feed rows (unknown user or movie), which cannot be used as test data."""
    return features.anti_join(
        _read_feed(spark, data_dir), known_users_movies(spark, data_dir)
    )


def append_removed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the ratings with the cold-start feed rows so the result covers every user and movie in the feed."""
    ratings = read_table(spark, data_dir, "ratings")
    cold_start_rows = features.with_is_known(
        _read_feed(spark, data_dir), ratings
    ).filter(~col("is_known"))
    appended_rows = cold_start_rows.select(*RATING_COLUMNS, lit(True).alias("appended"))
    return ratings.withColumn("appended", lit(False)).unionByName(appended_rows)


def project_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the valid ratings to user, movie and rating, the only columns the models read."""
    return read_valid_ratings(spark, data_dir).select(*USER_MOVIE_KEY, "rating")


def latest_rating_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the latest rating per user-movie pair, as required for a rating matrix."""
    return matrix.latest_per_pair(read_valid_ratings(spark, data_dir))


def _get_top_movie_columns(ratings: DataFrame) -> dict[str, int | None]:
    column_names = [f"top_{rank:02d}" for rank in range(1, PIVOT_COLUMNS + 1)]
    return dict.fromkeys(column_names) | dict(
        zip(column_names, matrix.most_rated(ratings, PIVOT_COLUMNS))
    )


def pivot_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot each user's ratings of the ten most-rated movies into columns and write the column-to-movie mapping."""
    ratings = read_valid_ratings(spark, data_dir)
    movie_id_by_column = _get_top_movie_columns(ratings)
    with changing(
        spark, resolve_output_folder(spark, "pivot", output_dir)
    ) as transaction:
        transaction.replace(
            "columns",
            create_small_dataframe(
                spark, movie_id_by_column.items(), "column_name string, movie_id long"
            ),
        )
    return matrix.wide_ratings(ratings, movie_id_by_column)


def unpivot_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a missing-rating flag for every user and each of the ten most-rated movies."""
    ratings = read_valid_ratings(spark, data_dir)
    movie_id_by_column = _get_top_movie_columns(ratings)
    return matrix.missing_cells(
        matrix.wide_ratings(ratings, movie_id_by_column), movie_id_by_column
    )


def rating_triples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add contiguous user and movie indexes to the ratings and write both ID-to-index mapping tables."""
    ratings = read_valid_ratings(spark, data_dir).select(*USER_MOVIE_KEY, "rating")
    indexes = matrix.id_indexes(ratings)
    with changing(
        spark, resolve_output_folder(spark, "indexes", output_dir)
    ) as transaction:
        transaction.replace_all(
            {
                f"{entity}_indexes": lookup.select(f"{entity}_index").rows
                for entity, lookup in indexes.items()
            }
        )
    return matrix.with_indexes(ratings, indexes).select(
        *USER_MOVIE_KEY, "user_index", "movie_index", "rating"
    )


def dense_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-core by iteratively removing users and movies with two or fewer ratings."""
    return peeling.dense_core(read_valid_ratings(spark, data_dir))
