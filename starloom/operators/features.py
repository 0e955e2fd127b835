"""Movie and user feature columns for ratings, and filters by user or movie."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from starloom.functions.text import release_year
from starloom.operators.lookup import Lookup, attach
from starloom.operators.sampling import first_rows
from starloom.session import run_concurrently
from starloom.sources.scratch import checkpoint
from starloom.sources.tables import USER_MOVIE_KEY, ENTITY_ID_COLUMNS

PREVIEW_ROWS = 6


def movie_years(movies: DataFrame) -> DataFrame:
    """Return ``movie_id, release_year``. Titles are parsed once per movie rather than once per rating."""
    return movies.select("movie_id", release_year(col("title")).alias("release_year"))


def build_catalogue_lookup(movies: DataFrame) -> Lookup:
    """Build a lookup of title and genres keyed by ``movie_id``."""
    return Lookup.stored(movies.select("movie_id", "title", "genres"), "movie_id")


def year_lookup(movies: DataFrame) -> Lookup:
    """Build a lookup of release year keyed by ``movie_id``."""
    return Lookup.stored(movie_years(movies), "movie_id")


def preview(
    ratings: DataFrame, movies: DataFrame, n_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first rows ordered by user, movie and timestamp, with their ``place``, title and genres."""
    preview_ratings = checkpoint(
        first_rows(ratings, [*USER_MOVIE_KEY, "ts", "rating"], n_rows)
    )
    preview_movies = attach(
        movies,
        Lookup(preview_ratings.select("movie_id"), ("movie_id",), n_rows),
        how="left_semi",
    )
    return attach(preview_ratings, Lookup(preview_movies, ("movie_id",), n_rows))


def count_by_key(df: DataFrame, key: str, count_col: str = "n_ratings") -> DataFrame:
    """Count the rows for each value of ``key``."""
    return df.groupBy(key).agg(count("*").alias(count_col))


def with_features(
    ratings: DataFrame, movies: DataFrame, count_source: DataFrame | None = None
) -> DataFrame:
    """Add ``release_year``, ``n_ratings_movie`` and ``n_ratings_user``.

    Counts come from ``count_source``, which defaults to ``ratings``. They are aggregated and
    joined back, because a window would put all ratings of the most popular movie into one task.
    """
    count_source = ratings if count_source is None else count_source

    def build_count_lookup(entity: str) -> Lookup:
        key = ENTITY_ID_COLUMNS[entity]
        count_col = f"n_ratings_{entity}"
        return Lookup.computed(
            count_by_key(count_source, key, count_col), key
        ).asked_for(count_col)

    lookup_builders = [
        partial(year_lookup, movies),
        partial(build_count_lookup, "movie"),
        partial(build_count_lookup, "user"),
    ]
    return attach(ratings, *run_concurrently(ratings.sparkSession, lookup_builders))


def filter_by_group_size(
    df: DataFrame, key: str, threshold: int, count_col: str
) -> DataFrame:
    """Keep rows whose ``key`` occurs more than ``threshold`` times, adding the count as ``count_col``."""
    large_groups = count_by_key(df, key, count_col).filter(col(count_col) > threshold)
    return attach(df, Lookup.computed(large_groups, key), how="inner")


def semi_join(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` occurs in ``other``, which may be large and contain duplicates."""
    return attach(df, Lookup.of_keys(other, key), how="left_semi")


def _build_known_id_lookups(history: DataFrame) -> list[Lookup]:
    return run_concurrently(
        history.sparkSession,
        [partial(Lookup.of_keys, history, key) for key in USER_MOVIE_KEY],
    )


def with_is_known(df: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``is_known``, true if both the user and the movie occur in ``history``, not necessarily in the same row."""
    users, movies = _build_known_id_lookups(history)
    flagged = attach(
        df, users.select(_has_user=lit(True)), movies.select(_has_movie=lit(True))
    )
    is_known = col("_has_user").isNotNull() & col("_has_movie").isNotNull()
    return flagged.select(*df.columns, is_known.alias("is_known"))


def filter_known(df: DataFrame, history: DataFrame) -> DataFrame:
    """Drop cold-start rows, keeping those whose user and movie both occur in ``history``."""
    return attach(df, *_build_known_id_lookups(history), how="left_semi")


def anti_join(df: DataFrame, other: DataFrame) -> DataFrame:
    """Keep rows with no null-safe match in ``other`` on the common columns. Duplicates are preserved."""
    common_columns = [name for name in df.columns if name in other.columns]
    return attach(
        df, Lookup.of_keys(other, *common_columns), how="left_anti", null_safe=True
    )
