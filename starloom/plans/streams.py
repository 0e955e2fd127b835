"""Streaming jobs backfilled from a stored table. Each returns its result once all input has been processed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.models.bias import BiasModel
from starloom.sources.folders import join_path
from starloom.sources.scratch import resolve_output_folder
from starloom.sources.store import TableStore
from starloom.sources.tables import read_table, read_valid_ratings
from starloom.streaming import feeds
from starloom.streaming.replay import replay


def _get_deployed_model(spark: SparkSession, data_dir: str, folder: str) -> BiasModel:
    """Load the stream's model, fitting and saving it on first use so predictions are consistent across restarts."""
    model_folder = join_path(folder, "model")
    if not TableStore(spark, model_folder).version:
        BiasModel.fit(read_valid_ratings(spark, data_dir)).save(model_folder)
    return BiasModel.load(spark, model_folder)


def stream_ingest_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse a stream of rating lines, appending valid rows with title and genres and quarantining invalid ones."""
    folder = resolve_output_folder(spark, "line-ingest", output_dir)
    start_query = partial(
        feeds.start_line_ingest, movies=read_table(spark, data_dir, "movies")
    )
    replay(read_table(spark, data_dir, "rating_lines"), folder, start_query)
    return feeds.read_ingested_ratings(spark, folder)


def stream_weekly_mean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the mean rating per week from a feed with late and duplicate events."""
    folder = resolve_output_folder(spark, "weekly-means", output_dir)
    replay(read_table(spark, data_dir, "rating_feed"), folder, feeds.start_weekly_means)
    return feeds.read_weekly_means(spark, folder)


def stream_movie_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each movie's rating count, mean, standard deviation and regularized effect from the feed."""
    folder = resolve_output_folder(spark, "movie-statistics", output_dir)
    replay(
        read_table(spark, data_dir, "rating_feed"), folder, feeds.start_movie_statistics
    )
    return feeds.read_movie_statistics(spark, folder)


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest rating per user-movie pair from a feed with out-of-order events."""
    folder = resolve_output_folder(spark, "latest-ratings", output_dir)
    replay(
        read_table(spark, data_dir, "rating_feed"), folder, feeds.start_latest_ratings
    )
    return feeds.read_latest_ratings(spark, folder)


def stream_score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score a stream of requests with a saved bias model."""
    folder = resolve_output_folder(spark, "scoring", output_dir)
    start_query = partial(
        feeds.start_scoring, model=_get_deployed_model(spark, data_dir, folder)
    )
    replay(read_table(spark, data_dir, "score_requests"), folder, start_query)
    return feeds.read_predictions(spark, folder)


def stream_weekly_rmse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor a deployed bias model's weekly RMSE and coverage on incoming ratings against the accuracy target."""
    folder = resolve_output_folder(spark, "error-monitor", output_dir)
    start_query = partial(
        feeds.start_error_monitor, model=_get_deployed_model(spark, data_dir, folder)
    )
    replay(read_table(spark, data_dir, "rating_feed"), folder, start_query)
    return feeds.read_weekly_errors(spark, folder)
