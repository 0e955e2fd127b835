"""DuckDB reference queries for the preparation jobs."""

from starloom.plans.common_sql import (
    USABLE_RATINGS_CTE,
    WEEK_EXPR,
    RELEASE_YEAR_EXPR,
    query,
)

_FEED_ROWS = "SELECT event_id, user_id, movie_id, rating, ts FROM rating_feed"
_IS_KNOWN = "(user_id IN (SELECT user_id FROM ratings) AND movie_id IN (SELECT movie_id FROM ratings))"

_LATEST_RATINGS_CTES = f"""{USABLE_RATINGS_CTE},
latest AS (
    SELECT *, count(*) OVER pair AS n_rows FROM usable WINDOW pair AS (PARTITION BY user_id, movie_id)
    QUALIFY row_number() OVER (pair ORDER BY ts DESC NULLS LAST, rating DESC) = 1
)"""

_TOP_MOVIES_CTE = """
top_movies AS (
    SELECT movie_id, row_number() OVER (ORDER BY count(*) DESC, movie_id) AS place
    FROM usable GROUP BY movie_id QUALIFY place <= 10
)"""

_QUALITY_CHECKS = {
    "rating_missing": ("ratings", "count(*) FILTER (rating IS NULL)"),
    "rating_off_scale": ("ratings", "count(*) FILTER (rating NOT BETWEEN 0 AND 5)"),
    "ts_missing": ("ratings", "count(*) FILTER (ts IS NULL)"),
    "row_repeated": (
        "ratings",
        "count(*) - count(DISTINCT (user_id, movie_id, rating, ts))",
    ),
    "pair_repeated": ("ratings", "count(*) - count(DISTINCT (user_id, movie_id))"),
    "movie_unlisted": (
        "ratings",
        "count(*) FILTER (movie_id NOT IN (SELECT movie_id FROM movies))",
    ),
    "year_missing": ("movies", f"count(*) FILTER ({RELEASE_YEAR_EXPR} IS NULL)"),
    "genres_missing": ("movies", "count(*) FILTER (genres IS NULL OR genres = '')"),
    "movie_unrated": (
        "movies",
        "count(*) FILTER (movie_id NOT IN (SELECT movie_id FROM ratings))",
    ),
}

CHECK_ASSUMPTIONS = " UNION ALL ".join(
    f"SELECT '{check_name}' AS check_name, count(*) AS n_checked, {failure_count_expr} AS n_failed FROM {table}"
    for check_name, (table, failure_count_expr) in _QUALITY_CHECKS.items()
)

ENRICH_RATINGS = (
    "SELECT ratings.*, title, genres FROM ratings LEFT JOIN movies USING (movie_id)"
)

PREVIEW_RATINGS = f"""
SELECT CAST(row_number() OVER (ORDER BY user_id, movie_id, ts NULLS FIRST, rating NULLS FIRST) AS INTEGER) AS place, *
FROM ({ENRICH_RATINGS}) QUALIFY place <= 6"""

RELEASE_YEAR = (
    f"SELECT movie_id, title, {RELEASE_YEAR_EXPR} AS release_year FROM movies"
)

RATING_FEATURES = f"""
SELECT ratings.*, {RELEASE_YEAR_EXPR} AS release_year,
       count(*) OVER (PARTITION BY movie_id) AS n_ratings_movie,
       count(*) OVER (PARTITION BY user_id) AS n_ratings_user
FROM ratings LEFT JOIN movies USING (movie_id)"""

RATING_WEEKS = f"SELECT *, make_timestamp(ts * 1000000) AS rated_at, {WEEK_EXPR} AS week_date FROM ratings"

DISTINCT_USERS = "SELECT DISTINCT user_id FROM ratings"

FILTER_USERS = (
    "SELECT * FROM ratings WHERE user_id IN (SELECT user_id FROM score_requests)"
)

FILTER_GROUP_SIZE = query(
    USABLE_RATINGS_CTE,
    "SELECT *, count(*) OVER (PARTITION BY movie_id) AS n_ratings_movie FROM usable QUALIFY n_ratings_movie > 2",
)

KNOWN_USERS_MOVIES = f"{_FEED_ROWS} WHERE {_IS_KNOWN}"

REMOVED_ROWS = f"{_FEED_ROWS} WHERE NOT {_IS_KNOWN}"

APPEND_REMOVED_ROWS = f"""
SELECT *, false AS appended FROM ratings
UNION ALL SELECT user_id, movie_id, rating, ts, true FROM ({REMOVED_ROWS})"""

PROJECT_RATINGS = query(
    USABLE_RATINGS_CTE, "SELECT user_id, movie_id, rating FROM usable"
)

LATEST_RATING_PER_PAIR = query(_LATEST_RATINGS_CTES, "SELECT * FROM latest")

_PIVOT_EXPRESSIONS = ", ".join(
    f"max(rating) FILTER (place = {rank}) AS top_{rank:02d}" for rank in range(1, 11)
)

PIVOT_RATINGS = query(
    _LATEST_RATINGS_CTES,
    _TOP_MOVIES_CTE,
    f"SELECT user_id, {_PIVOT_EXPRESSIONS} FROM latest LEFT JOIN top_movies USING (movie_id) GROUP BY 1",
)

UNPIVOT_PRESENCE = query(
    _LATEST_RATINGS_CTES,
    _TOP_MOVIES_CTE,
    """
SELECT user_id, movie_id, rating IS NULL AS is_missing
FROM (SELECT DISTINCT user_id, top_movies.movie_id FROM usable, top_movies)
LEFT JOIN latest USING (user_id, movie_id)""",
)

RATING_TRIPLES = query(
    USABLE_RATINGS_CTE,
    """
SELECT user_id, movie_id, CAST(dense_rank() OVER (ORDER BY user_id) - 1 AS INTEGER) AS user_index,
       CAST(dense_rank() OVER (ORDER BY movie_id) - 1 AS INTEGER) AS movie_index, rating
FROM usable""",
)
