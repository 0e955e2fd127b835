"""Streaming jobs for rating events, rating lines and scoring requests.

Each ``start_*`` function takes a streaming DataFrame from any source and an output folder, and the
matching ``read_*`` function reads the current result. Writes are incremental: each micro-batch
either appends rows or upserts sums or latest records by key.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    sqrt,
    timestamp_seconds,
    try_divide,
)
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.dates import WEEK_SECONDS, nearest_week
from starloom.functions.numeric import double, squared_error
from starloom.models.bias import (
    DEFAULT_PENALTIES,
    BiasModel,
    MovieTotals,
    sum_residuals,
    regularized_effect,
)
from starloom.models.evaluation import with_meets_target
from starloom.operators.features import build_catalogue_lookup
from starloom.operators.lookup import attach
from starloom.operators.matrix import greatest_per_key
from starloom.operators.summaries import summarize_moments, mean_rating, compute_moments
from starloom.operators.upserts import KeyedTable
from starloom.sources.scratch import checkpoint
from starloom.sources.store import Transaction, TableStore
from starloom.sources.tables import USER_MOVIE_KEY, filter_valid_ratings
from starloom.sources.text_files import sort_rating_lines
from starloom.streaming.sink import start_transactional_sink

_WEEKLY_STATS_TABLE = KeyedTable.of_sums("weeks", "week_date")
_MOVIE_STATS_TABLE = KeyedTable.of_sums("movies", "movie_id")
_WEEKLY_ERRORS_TABLE = KeyedTable.of_sums("errors", "week_date")
_LATEST_RATINGS_TABLE = KeyedTable(
    "latest",
    USER_MOVIE_KEY,
    partial(greatest_per_key, order=["ts", "event_id", "rating"]),
)


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(np.unique(batch["event_id"].to_numpy(), return_index=True)[1])


def deduplicate_stream(feed: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate valid events by ``event_id`` across micro-batches and select ``columns``.

    Duplicates can arrive arbitrarily late, so state must not be expired by a watermark. ``dropDuplicates`` sends
    all duplicates of an event to one task, so each Arrow batch is deduplicated before the shuffle to limit skew.
    """
    events = filter_valid_ratings(feed).select("event_id", *columns)
    return (
        events.mapInArrow(_deduplicate_within_batches, events.schema)
        .dropDuplicates(["event_id"])
        .select(*columns)
    )


def _add_week_date(feed: DataFrame) -> DataFrame:
    return feed.withColumn("week_date", nearest_week(col("ts"))).dropna(
        subset="week_date"
    )


def start_weekly_means(
    feed: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each week's rating count, rating sum and count of late events (logged over a week after event time)."""

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        weekly_totals = batch_df.groupBy("week_date").agg(
            count("*").alias("n_ratings"),
            F.sum("rating").alias("rating_sum"),
            count_if("is_late").alias("n_late"),
        )
        _WEEKLY_STATS_TABLE.upsert(txn, weekly_totals)

    events = _add_week_date(feed).withColumn(
        "is_late", col("logged_at") > timestamp_seconds(col("ts") + WEEK_SECONDS)
    )
    return start_transactional_sink(
        deduplicate_stream(events, "week_date", "rating", "is_late"),
        folder,
        process_batch,
        every,
    )


def read_weekly_means(spark: SparkSession, folder: str) -> DataFrame:
    """Read the weekly means as ``week_date, n_ratings, mean_rating, n_late``."""
    weekly_totals = _WEEKLY_STATS_TABLE.read(TableStore(spark, folder))
    return weekly_totals.select(
        "week_date", "n_ratings", mean_rating().alias("mean_rating"), "n_late"
    )


def start_movie_statistics(
    feed: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the moments of each movie's ratings."""

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        _MOVIE_STATS_TABLE.upsert(txn, compute_moments(batch_df, "movie_id"))

    return start_transactional_sink(
        deduplicate_stream(feed, "movie_id", "rating"), folder, process_batch, every
    )


def read_movie_statistics(
    spark: SparkSession, folder: str, penalty: float = DEFAULT_PENALTIES.movie
) -> DataFrame:
    """Read the movie statistics as ``movie_id, n_ratings, mean_rating, sd_rating, b_movie``.

    Every event changes the global mean and therefore all movie effects, so they are computed on read.
    """
    moments = _MOVIE_STATS_TABLE.read(TableStore(spark, folder))
    b_movie = regularized_effect(
        sum_residuals(double(MovieTotals.stored(moments).weighted_mean)), penalty
    )
    statistics = summarize_moments(moments.withColumn("b_movie", b_movie))
    return statistics.select(
        "movie_id", "n_ratings", "mean_rating", "sd_rating", "b_movie"
    )


def start_latest_ratings(
    feed: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest event for each user-movie pair, ordered by ``ts`` and then ``event_id``.

    The upsert is idempotent, so no deduplication state is needed.
    """

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        _LATEST_RATINGS_TABLE.upsert(txn, batch_df)

    return start_transactional_sink(
        filter_valid_ratings(feed).select(*USER_MOVIE_KEY, "event_id", "rating", "ts"),
        folder,
        process_batch,
        every,
    )


def read_latest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest ratings as ``user_id, movie_id, event_id, rating, ts``."""
    return _LATEST_RATINGS_TABLE.read(TableStore(spark, folder)).select(
        *USER_MOVIE_KEY, "event_id", "rating", "ts"
    )


def start_line_ingest(
    lines: DataFrame, folder: str, movies: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append valid lines to ``ratings`` with title and genres, and invalid lines to ``quarantine`` with a reason."""
    catalogue = build_catalogue_lookup(movies)

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        valid_df, invalid_df = sort_rating_lines(batch_df)
        txn.append(
            "ratings",
            attach(valid_df.drop("file_name"), catalogue.narrowed_to(valid_df)),
        )
        txn.append("quarantine", invalid_df)

    return start_transactional_sink(lines, folder, process_batch, every)


def read_ingested_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ingested ratings as ``line_id, user_id, movie_id, rating, ts, title, genres``."""
    return TableStore(spark, folder).read("ratings")


def start_scoring(
    requests: DataFrame, folder: str, model: BiasModel, every: str | None = None
) -> StreamingQuery:
    """Score each request and append it with its prediction."""

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        txn.append(
            "answers",
            model.narrowed_to(batch_df)
            .predict(batch_df)
            .select(*batch_df.columns, "prediction"),
        )

    return start_transactional_sink(requests, folder, process_batch, every)


def read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the predictions as ``request_id, user_id, movie_id, prediction``."""
    return TableStore(spark, folder).read("answers")


def start_error_monitor(
    feed: DataFrame, folder: str, model: BiasModel, every: str | None = None
) -> StreamingQuery:
    """Maintain each week's sum of squared errors and counts of events with and without a prediction."""

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        # The batch is read several times, so checkpoint it to run the upstream stateful operator only once.
        events = checkpoint(batch_df)
        predictions = model.narrowed_to(events).predict(events)
        weekly_totals = predictions.groupBy("week_date").agg(
            count("prediction").alias("n_scored"),
            count_if(isnull("prediction")).alias("n_missing"),
            F.sum(squared_error(col("prediction"))).alias("error_sum"),
        )
        _WEEKLY_ERRORS_TABLE.upsert(txn, weekly_totals)

    return start_transactional_sink(
        deduplicate_stream(
            _add_week_date(feed), *USER_MOVIE_KEY, "rating", "week_date"
        ),
        folder,
        process_batch,
        every,
    )


def read_weekly_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Read the weekly error metrics as ``week_date, n_scored, n_missing, rmse, meets_target``."""
    weekly_totals = _WEEKLY_ERRORS_TABLE.read(TableStore(spark, folder))
    return with_meets_target(
        weekly_totals.withColumn(
            "rmse", sqrt(try_divide("error_sum", "n_scored"))
        ).drop("error_sum")
    )
