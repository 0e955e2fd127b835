"""Schemas and readers for the input tables of a rating service."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.functions.scale import on_scale
from starloom.operators.grouping import deduplicate_rows
from starloom.sources.folders import join_path

RATING_COLUMNS = ("user_id", "movie_id", "rating", "ts")
USER_MOVIE_KEY = ("user_id", "movie_id")
ENTITY_ID_COLUMNS = {"user": "user_id", "movie": "movie_id"}
OTHER_ENTITY = {"user": "movie", "movie": "user"}

SCHEMAS = {
    "ratings": "user_id long, movie_id long, rating double, ts long",
    "movies": "movie_id long, title string, genres string",
    "rating_feed": "event_id long, user_id long, movie_id long, rating double, ts long, logged_at timestamp",
    "score_requests": "request_id long, user_id long, movie_id long",
    "rating_lines": "line_id long, file_name string, line_text string",
    "movie_lines": "line_id long, line_text string",
    "rating_archives": "archive_id long, file_name string, zip_bytes binary",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``. The table may be a single file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        join_path(data_dir, f"{name}.parquet")
    )


def filter_valid_ratings(df: DataFrame) -> DataFrame:
    """Return the rows whose rating is within the rating scale. Duplicates are kept."""
    return df.where(on_scale(col("rating")))


def read_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rating log, dropping missing and out-of-range ratings."""
    return filter_valid_ratings(read_table(spark, data_dir, "ratings"))


def deduplicate_events(feed: DataFrame, n_rows: int = 0) -> DataFrame:
    """Return valid events deduplicated by ``event_id``. The feed's row count, ``n_rows``, is used to size tasks."""
    return deduplicate_rows(
        filter_valid_ratings(feed).select("event_id", *RATING_COLUMNS),
        "event_id",
        n_rows,
    )


def read_valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the events that arrived after the end of the rating log, dropping duplicates and invalid ratings."""
    feed = read_table(spark, data_dir, "rating_feed")
    return deduplicate_events(feed, feed.count())


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Uses Arrow so that reading it launches no Python tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
