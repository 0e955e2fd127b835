"""Jobs that ingest source files into tables and apply incremental updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.functions.text import replace_separator, split_fixed
from starloom.operators.loading import (
    load_archives,
    load_new_archives,
    load_rating_lines,
)
from starloom.operators.upserts import Catalogue, CurrentRatings, split_into_batches
from starloom.sources.archives import lines_of, stored_archives, unpack_folder
from starloom.sources.scratch import (
    resolve_output_folder,
    allocate_temporary_folder,
    temporary_tables,
)
from starloom.sources.tables import RATING_COLUMNS, read_table
from starloom.sources.text_files import (
    parse_movie_lines,
    parse_rating_lines,
    read_lines,
    stored_lines,
)


def read_archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every line of the rating and catalogue files in the uploaded zip archives."""
    uploads_dir = stored_archives(
        spark, data_dir, allocate_temporary_folder(spark, "uploads")
    )
    return lines_of(unpack_folder(spark, uploads_dir)).select(
        "archive_id", "member_name", "line_no", "line_text"
    )


def ingest_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write typed tables and rejects from the uploaded archives, and return the ratings with title and genres."""
    folder = resolve_output_folder(spark, "ingested", output_dir)
    with temporary_tables(spark):
        uploads_dir = stored_archives(
            spark, data_dir, allocate_temporary_folder(spark, "uploads")
        )
        return load_archives(spark, uploads_dir, folder).read("rated_movies")


def archive_load_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each archive's load status after two incremental runs: the older half, then any not yet loaded."""
    folder = resolve_output_folder(spark, "ledger", output_dir)
    archives = read_table(spark, data_dir, "rating_archives")
    load_new_archives(split_into_batches(archives, "archive_id", 2)[0], folder)
    return load_new_archives(archives, folder).read("ledger").drop("digest")


def read_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the source rating files into typed rows, quarantining invalid lines with a rejection reason."""
    folder = resolve_output_folder(spark, "ratings", output_dir)
    with temporary_tables(spark):
        files = stored_lines(
            spark, data_dir, "rating_lines", allocate_temporary_folder(spark, "files")
        )
        return load_rating_lines(read_lines(spark, files), folder).read("ratings")


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of the source catalogue file into movie ID, title and genres."""
    files = stored_lines(
        spark, data_dir, "movie_lines", allocate_temporary_folder(spark, "files")
    )
    return parse_movie_lines(read_lines(spark, files)).select(
        "movie_id", "title", "genres"
    )


def cast_rating_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the fields of each rating line and add a validation status that tells the producer what to fix."""
    parsed = parse_rating_lines(read_table(spark, data_dir, "rating_lines"))
    return parsed.select("line_id", "n_fields", *RATING_COLUMNS, "verdict")


def normalize_delimiter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the rating lines to tab-delimited text for tools that need a single-character delimiter."""
    return read_table(spark, data_dir, "rating_lines").withColumn(
        "line_text", replace_separator(col("line_text"))
    )


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each catalogue line into exactly three string fields, preserving the raw text of rejected IDs."""
    fields = split_fixed(col("line_text"), 3)
    lines = read_table(spark, data_dir, "movie_lines")
    return lines.select("line_id", *fields).toDF(
        "line_id", "id_text", "title", "genres"
    )


def merge_feed_into_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the ratings table, upsert the feed in batches and return the latest rating per user-movie pair."""
    current_ratings = CurrentRatings(
        spark, resolve_output_folder(spark, "current-ratings", output_dir)
    )
    current_ratings.merge_log(read_table(spark, data_dir, "ratings"))
    for batch in split_into_batches(
        read_table(spark, data_dir, "rating_feed"), "event_id", 2
    ):
        current_ratings.merge_events(batch)
    return current_ratings.read()


def upsert_catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the source catalogue file into the stored catalogue and return each movie with its merge outcome."""
    catalogue = Catalogue(spark, resolve_output_folder(spark, "catalogue", output_dir))
    catalogue.replace(read_table(spark, data_dir, "movies"))
    catalogue.upsert(read_table(spark, data_dir, "movie_lines"))
    return catalogue.read()
