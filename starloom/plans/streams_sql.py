"""DuckDB reference queries for the final results of the streaming jobs."""

from starloom.plans.common_sql import (
    BIAS_MODEL_CTE,
    EVENTS_CTE,
    TYPED_LINES_CTE,
    WEEK_EXPR,
    build_bias_fit_cte,
    clip_sql,
    query,
    rmse_sql,
    build_scored_cte,
)

_BIAS = "mu + b_movie + b_user"

STREAM_INGEST_LINES = query(
    TYPED_LINES_CTE,
    """
SELECT line_id, user_id, movie_id, rating, ts, title, genres
FROM typed_lines LEFT JOIN movies USING (movie_id) WHERE verdict = 'ok'""",
)

STREAM_WEEKLY_MEAN = query(
    EVENTS_CTE,
    f"""
SELECT {WEEK_EXPR} AS week_date, count(*) AS n_ratings, avg(rating) AS mean_rating,
       count(*) FILTER (epoch_us(logged_at) > (ts + 604800) * 1000000) AS n_late
FROM new_events WHERE ts IS NOT NULL GROUP BY 1""",
)

STREAM_MOVIE_EFFECTS = query(
    EVENTS_CTE,
    build_bias_fit_cte("new_events"),
    """
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating, stddev_samp(rating) AS sd_rating, b_movie
FROM explained GROUP BY ALL""",
)

STREAM_LATEST_RATINGS = query(
    EVENTS_CTE,
    """
SELECT user_id, movie_id, event_id, rating, ts FROM new_events
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, event_id DESC) = 1""",
)

STREAM_SCORE_REQUESTS = query(
    BIAS_MODEL_CTE,
    build_scored_cte("score_requests"),
    f"SELECT request_id, user_id, movie_id, {clip_sql(_BIAS)} AS prediction FROM scored",
)

STREAM_WEEKLY_RMSE = query(
    BIAS_MODEL_CTE,
    EVENTS_CTE,
    build_scored_cte("new_events"),
    f"""
SELECT {WEEK_EXPR} AS week_date, count({_BIAS}) AS n_scored, count(*) - n_scored AS n_missing,
       {rmse_sql(_BIAS)} AS rmse, rmse < 0.8649 AS meets_target
FROM scored WHERE ts IS NOT NULL GROUP BY 1""",
)
