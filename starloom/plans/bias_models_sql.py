"""DuckDB reference queries for the bias model jobs."""

from starloom.plans.common_sql import (
    BIAS_MODEL_CTE,
    ENRICHED_RATINGS_CTE,
    EVENTS_CTE,
    PENALTY_GRID_CTE,
    USABLE_RATINGS_CTE,
    YEAR_FIT_CTE,
    build_bias_fit_cte,
    clip_sql,
    query,
    rmse_sql,
    build_scored_cte,
    trials,
)

_BIAS = "mu + b_movie + b_user"
_BIAS_YEAR = f"{_BIAS} + b_year"
_REQUEST = "request_id, user_id, movie_id"
_TRIALS_ON_FEED = ", ".join(
    [
        USABLE_RATINGS_CTE,
        EVENTS_CTE,
        trials("SELECT *, 0 AS run FROM usable", "SELECT *, 0 AS run FROM new_events"),
    ]
)
_SURFACE = f"""
surface AS MATERIALIZED (
    SELECT movie_step, user_step, lambda_movie, lambda_user, count(*) AS n, {rmse_sql('estimate')} AS rmse
    FROM trials GROUP BY ALL
)"""

MOVIE_EFFECTS = query(
    BIAS_MODEL_CTE,
    "SELECT movie_id, n_movie AS n_ratings, mu, b_movie FROM movie_fit, anchor",
)

USER_EFFECTS = query(
    BIAS_MODEL_CTE, "SELECT user_id, n_user AS n_ratings, b_user FROM user_fit"
)

YEAR_EFFECTS = query(
    BIAS_MODEL_CTE,
    "SELECT fitted_year AS release_year, n_year AS n_ratings, b_year FROM year_fit",
)

GENRE_EFFECTS = query(
    BIAS_MODEL_CTE,
    f"""
SELECT genres, count(*) AS n_ratings, avg(rating - mu) AS raw_effect, avg(rating - ({_BIAS})) AS b_genres
FROM explained GROUP BY genres""",
)

ATTACH_EFFECTS = query(
    BIAS_MODEL_CTE,
    build_scored_cte("usable"),
    f"SELECT * EXCLUDE (mu), rating - ({_BIAS_YEAR}) AS residual FROM scored",
)

PREDICT_BIAS = query(
    BIAS_MODEL_CTE,
    build_scored_cte("score_requests"),
    f"SELECT {_REQUEST}, {_BIAS} AS raw_prediction, {clip_sql(_BIAS)} AS prediction FROM scored",
)

PREDICT_BIAS_YEAR = query(
    BIAS_MODEL_CTE,
    build_scored_cte("score_requests"),
    f"SELECT {_REQUEST}, b_movie, b_user, b_year, {clip_sql(_BIAS_YEAR)} AS prediction FROM scored",
)

PREDICT_UNREGULARIZED = query(
    ENRICHED_RATINGS_CTE,
    build_bias_fit_cte("described", "0", "0", "avg(rating)"),
    YEAR_FIT_CTE,
    build_scored_cte("score_requests"),
    f"SELECT {_REQUEST}, {clip_sql(_BIAS)} AS prediction FROM scored",
)

RECOMMEND_UNSEEN_MOVIES = query(
    BIAS_MODEL_CTE,
    """
chart AS (
    SELECT movie_id, (sum(rating) - count(*) * mu) / (count(*) + 1) AS b_movie,
           row_number() OVER (ORDER BY b_movie DESC, movie_id) AS rank
    FROM usable, anchor GROUP BY movie_id, mu
),
unseen AS (
    SELECT * FROM (SELECT * FROM user_fit JOIN chart ON rank <= n_user + 10) ANTI JOIN usable USING (user_id, movie_id)
)""",
    f"""
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY rank) AS INTEGER) AS place, movie_id,
       {clip_sql(_BIAS)} AS prediction
FROM unseen, anchor QUALIFY place <= 10""",
)

LAMBDA_GRID = query(
    PENALTY_GRID_CTE,
    _TRIALS_ON_FEED,
    _SURFACE,
    "SELECT *, row_number() OVER (ORDER BY rmse, movie_step, user_step) = 1 AS is_best FROM surface",
)

BEST_LAMBDAS = (
    f"SELECT lambda_movie, lambda_user, n, rmse FROM ({LAMBDA_GRID}) WHERE is_best"
)

LAMBDA_PROFILES = query(
    f"grid AS MATERIALIZED ({LAMBDA_GRID})",
    """
SELECT 'movie' AS axis, movie_step AS step, lambda_movie, lambda_user, rmse
FROM grid WHERE user_step = (SELECT user_step FROM grid WHERE is_best)
UNION ALL SELECT 'user', user_step, lambda_movie, lambda_user, rmse
FROM grid WHERE movie_step = (SELECT movie_step FROM grid WHERE is_best)""",
)

LAMBDA_CROSS_VALIDATION = query(
    USABLE_RATINGS_CTE,
    "folded AS (SELECT *, CAST('0x' || md5('1:' || user_id || ':' || movie_id)[:8] AS BIGINT) % 5 AS fold FROM usable)",
    PENALTY_GRID_CTE,
    trials(
        "SELECT * FROM folded JOIN range(5) runs(run) ON run <> fold",
        "SELECT *, fold AS run FROM folded",
    ),
    _SURFACE,
    "SELECT * EXCLUDE (rmse), rmse AS cv_rmse FROM surface",
)

_SCOPES = {
    "all": "true",
    "known": "b_user IS NOT NULL AND b_movie IS NOT NULL",
    "new_user": "b_user IS NULL AND b_movie IS NOT NULL",
    "new_movie": "b_user IS NOT NULL AND b_movie IS NULL",
    "both_new": "b_user IS NULL AND b_movie IS NULL",
}

PREDICTION_RMSE = query(
    BIAS_MODEL_CTE,
    EVENTS_CTE,
    build_scored_cte("new_events"),
    " UNION ALL ".join(f"""
SELECT '{scope}' AS scope, count(*) AS n, n - count({_BIAS}) AS n_missing,
       CASE WHEN n_missing = 0 THEN {rmse_sql(_BIAS)} END AS rmse
FROM scored WHERE {predicate}""" for scope, predicate in _SCOPES.items()),
)

_METHODS = {
    "mean": "plain_mean",
    "movie": "mu + b_movie",
    "bias": _BIAS,
    "bias_year": _BIAS_YEAR,
}
_METHOD_ERRORS = " UNION ALL ".join(
    f"SELECT {position} AS place, '{method}' AS method, count(*) AS n, {rmse_sql(prediction)} AS rmse FROM tested"
    for position, (method, prediction) in enumerate(_METHODS.items(), 1)
)

MODEL_COMPARISON = query(
    BIAS_MODEL_CTE,
    EVENTS_CTE,
    build_scored_cte("new_events"),
    f"tested AS (SELECT *, (SELECT avg(rating) FROM usable) AS plain_mean FROM scored WHERE {_SCOPES['known']})",
    f"""
SELECT *, round_even(100 * (lag(rmse) OVER places - rmse) / nullif(lag(rmse) OVER places, 0), 2) AS improvement_pct
FROM ({_METHOD_ERRORS}) WINDOW places AS (ORDER BY place)""",
)

RMSE_BY_SUPPORT = query(
    "penalties(lambda_movie, lambda_user) AS (VALUES (1, 2), (0, 0))",
    _TRIALS_ON_FEED,
    f"""
SELECT side, CAST(2 ** floor(log2(if(side = 'movie', n_movie, n_user))) AS BIGINT) AS band, count(*) // 2 AS n,
       sqrt(avg(pow({clip_sql('estimate')} - rating, 2)) FILTER (lambda_movie = 1)) AS rmse_regularized,
       sqrt(avg(pow({clip_sql('estimate')} - rating, 2)) FILTER (lambda_movie = 0)) AS rmse_unregularized
FROM trials, (VALUES ('movie'), ('user')) sides(side) GROUP BY ALL""",
)

YEARLY_BACKTEST = query(
    USABLE_RATINGS_CTE,
    """
dated AS (SELECT *, year(make_timestamp(ts * 1000000))::INTEGER AS rating_year FROM usable WHERE ts IS NOT NULL),
runs AS (SELECT rating_year AS run, count(*) AS n_rows FROM dated GROUP BY 1),
penalties(lambda_movie, lambda_user) AS (VALUES (1, 2))""",
    trials(
        "SELECT * FROM dated JOIN runs ON rating_year < run",
        "SELECT *, rating_year AS run FROM dated",
    ),
    f"""
SELECT run AS rating_year, CAST(sum(n_rows) OVER (ORDER BY run) - n_rows AS BIGINT) AS n_train,
       count(estimate) AS n_scored, n_rows - count(estimate) AS n_missing, {rmse_sql('estimate')} AS rmse
FROM runs LEFT JOIN trials USING (run) GROUP BY run, n_rows QUALIFY n_train > 0""",
)

SAVE_LOAD_MODEL = query(
    BIAS_MODEL_CTE,
    """
SELECT 'mu' AS term, NULL::BIGINT AS term_key, mu AS effect FROM anchor
UNION ALL SELECT 'movie', movie_id, b_movie FROM movie_fit
UNION ALL SELECT 'user', user_id, b_user FROM user_fit
UNION ALL SELECT 'year', fitted_year, b_year FROM year_fit""",
)

REFRESH_BIAS_MODEL = query(
    USABLE_RATINGS_CTE,
    EVENTS_CTE,
    "everything AS (SELECT * FROM (SELECT * FROM usable UNION ALL BY NAME SELECT * FROM new_events))",
    build_bias_fit_cte("everything"),
    """
SELECT 'mu' AS term, NULL::BIGINT AS term_key, (SELECT count(*) FROM everything) AS n_ratings, mu AS effect FROM anchor
UNION ALL SELECT 'movie', * FROM movie_fit
UNION ALL SELECT 'user', * FROM user_fit""",
)
