"""DuckDB reference queries for the sampling and splitting jobs."""

from starloom.plans.common_sql import (
    FIRST_HOLDOUT_CTES,
    SPLIT_CTES,
    USABLE_RATINGS_CTE,
    query,
)

_MATRIX_SAMPLE_CTES = f"""{USABLE_RATINGS_CTE},
some_users AS (SELECT user_id FROM usable GROUP BY user_id ORDER BY md5('1:' || user_id) LIMIT 500),
some_movies AS (
    SELECT movie_id, CAST(row_number() OVER (ORDER BY md5('1:' || movie_id)) AS INTEGER) AS place,
           count(DISTINCT user_id) AS n_sample_users
    FROM usable JOIN some_users USING (user_id) GROUP BY movie_id QUALIFY place <= 500
)"""

SAMPLE_USERS = """
SELECT * FROM ratings
WHERE user_id IN (SELECT user_id FROM ratings GROUP BY user_id ORDER BY md5('1:' || user_id) LIMIT 5000)"""

SAMPLE_MOVIES = query(_MATRIX_SAMPLE_CTES, "SELECT * FROM some_movies")

SPARSITY_MAP = query(
    _MATRIX_SAMPLE_CTES,
    """
SELECT user_id, movie_id,
       NOT EXISTS (SELECT 1 FROM usable r WHERE r.user_id = u.user_id AND r.movie_id = m.movie_id) AS is_missing
FROM some_users u, some_movies m""",
)

STRATIFIED_SPLIT = query(
    FIRST_HOLDOUT_CTES,
    "SELECT * EXCLUDE (drawn), drawn AS held_out FROM first_holdout_drawn",
)

WARM_HOLDOUT = query(
    FIRST_HOLDOUT_CTES,
    """
SELECT user_id, movie_id, rating, ts, if(held_out, 'validation', 'dev') AS split, drawn AND NOT held_out AS returned
FROM first_holdout""",
)

THREE_WAY_SPLIT = query(
    SPLIT_CTES,
    """
SELECT *, count(*) FILTER (split <> 'validation') OVER (PARTITION BY movie_id) AS n_ratings_movie,
          count(*) FILTER (split <> 'validation') OVER (PARTITION BY user_id) AS n_ratings_user
FROM labelled""",
)

REPORT_FIGURES = f"""
SELECT split, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, count(DISTINCT user_id) AS n_users,
       avg(rating) AS mean_rating
FROM ({WARM_HOLDOUT}) GROUP BY split"""
