"""DuckDB reference queries for the ingestion jobs."""

from starloom.plans.common_sql import (
    CATALOGUE_LINES_CTE,
    EVENTS_CTE,
    TYPED_LINES_CTE,
    USABLE_RATINGS_CTE,
    query,
)

READ_RATINGS = query(
    TYPED_LINES_CTE,
    "SELECT user_id, movie_id, rating, ts FROM typed_lines WHERE verdict = 'ok'",
)

READ_MOVIES = query(
    CATALOGUE_LINES_CTE, "SELECT movie_id, title, genres FROM catalogue_lines"
)

CAST_RATING_FIELDS = query(TYPED_LINES_CTE, "SELECT * FROM typed_lines")

NORMALIZE_DELIMITER = "SELECT line_id, file_name, replace(line_text, '::', chr(9)) AS line_text FROM rating_lines"

SPLIT_FIELDS = query(
    CATALOGUE_LINES_CTE, "SELECT line_id, id_text, title, genres FROM catalogue_lines"
)

MERGE_FEED_INTO_RATINGS = query(
    USABLE_RATINGS_CTE,
    EVENTS_CTE,
    """
SELECT user_id, movie_id, rating, ts,
       CASE WHEN count(event_id) OVER pair = count(*) OVER pair THEN 'inserted'
            WHEN event_id IS NULL THEN 'kept' ELSE 'updated' END AS outcome
FROM (SELECT * FROM usable UNION ALL BY NAME SELECT * FROM new_events)
WINDOW pair AS (PARTITION BY user_id, movie_id)
QUALIFY row_number() OVER (pair ORDER BY ts DESC NULLS LAST, event_id DESC NULLS LAST, rating DESC) = 1""",
)

UPSERT_CATALOGUE = query(
    CATALOGUE_LINES_CTE,
    """
delivered AS (
    SELECT * FROM catalogue_lines WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_id DESC) = 1
)""",
    """
SELECT movie_id, if(line_id IS NULL, m.title, d.title) AS title, if(line_id IS NULL, m.genres, d.genres) AS genres,
       CASE WHEN m.movie_id IS NULL THEN 'inserted'
            WHEN line_id IS NULL OR (m.title = d.title AND m.genres = d.genres) THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM movies m FULL JOIN delivered d USING (movie_id)""",
)
