"""Jobs that sample and split the ratings for modelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, count_distinct

from starloom.functions.hashing import draw_order
from starloom.operators import sampling, splitting
from starloom.operators.checks import check_split
from starloom.sources.scratch import checkpoint, resolve_output_folder, temporary_tables
from starloom.sources.store import changing
from starloom.sources.tables import read_table, read_valid_ratings
from starloom.study import store_sets


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rating rows for a deterministic sample of 5,000 users."""
    return sampling.sample_by(
        read_table(spark, data_dir, "ratings"), "user_id", sampling.EXPLORATION_USERS
    )


def sample_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 500 movies from those rated by 500 sampled users, in sampling order."""
    movies = sampling.sample_matrix(read_valid_ratings(spark, data_dir), seed=1).movies
    ranked_movies = sampling.first_rows(
        movies.rows.withColumn("draw", draw_order(1, "movie_id")),
        ["draw"],
        movies.n_rows,
    )
    return ranked_movies.select("movie_id", "place", "n_sample_users")


def sparsity_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a missing-rating flag for each cell in a sample of 500 users by 500 movies."""
    return sampling.sparsity_cells(
        sampling.sample_matrix(read_valid_ratings(spark, data_dir))
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each rating with its quartile stratum and flag exactly 10% as held out."""
    return splitting.stratified_split(read_valid_ratings(spark, data_dir))


def approx_stable_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag about 10% of the ratings as held out, keeping assignments stable as new ratings are added."""
    return splitting.stable_holdout(read_valid_ratings(spark, data_dir))


def warm_holdout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write, check and return the development and validation splits. Every user and movie appears in development."""
    ratings = read_valid_ratings(spark, data_dir)
    with changing(
        spark, resolve_output_folder(spark, "holdout", output_dir)
    ) as transaction:
        splits = transaction.replace(
            "ratings", splitting.dev_and_validation(ratings), partition_by="split"
        )
        check_split(ratings, splits, splitting.DEV)
    return splits


def three_way_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write, check and return the train, test and validation splits, with release year and activity counts."""
    movies = read_table(spark, data_dir, "movies")
    return store_sets(
        read_valid_ratings(spark, data_dir),
        movies,
        resolve_output_folder(spark, "sets", output_dir),
    )


def report_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating, movie and user counts and the mean rating for the development and validation splits."""
    with temporary_tables(spark):
        splits = splitting.dev_and_validation(read_valid_ratings(spark, data_dir))
        split_stats = splits.groupBy("split").agg(
            count("*").alias("n_ratings"),
            count_distinct("movie_id").alias("n_movies"),
            count_distinct("user_id").alias("n_users"),
            avg("rating").alias("mean_rating"),
        )
        return checkpoint(split_stats)
