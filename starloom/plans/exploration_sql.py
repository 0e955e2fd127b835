"""DuckDB reference queries for the exploration jobs."""

from starloom.plans.common_sql import (
    ENRICHED_RATINGS_CTE,
    USABLE_RATINGS_CTE,
    WEIGHTED_MEAN_EXPR,
    query,
)

_DIMENSIONS = {
    "movie": "movie_id",
    "user": "user_id",
    "release_year": "release_year",
    "week": "week_date",
    "genres": "genres",
}


def _build_summary_sql(group_key: str) -> str:
    aggregates = "count(*) AS n_ratings, sum(rating) / count(*) AS mean_rating, stddev_samp(rating) AS sd_rating"
    return query(
        ENRICHED_RATINGS_CTE,
        f"SELECT {group_key}, {aggregates} FROM described GROUP BY 1",
    )


def _build_means_sql(group_key: str) -> str:
    return f"SELECT * EXCLUDE (sd_rating) FROM ({_build_summary_sql(group_key)})"


def _build_histogram_sql(group_key: str, count_alias: str) -> str:
    return query(
        f"means AS ({_build_means_sql(group_key)})",
        """
layout AS (
    SELECT (max(mean_rating) - min(mean_rating)) / 9 AS w,
           if(w = 0, min(mean_rating), w / 2 + floor((min(mean_rating) - w / 2) / w) * w) AS o
    FROM means
),
binned AS (SELECT if(w = 0, 1, greatest(1, ceil((mean_rating - o) / w - 1e-8))) AS chosen FROM means, layout)""",
        f"""
SELECT CAST(number AS INTEGER) AS bin, o + (number - 1) * w AS bin_low, o + number * w AS bin_high,
       (SELECT count(*) FROM binned WHERE chosen = number) AS {count_alias}
FROM range(1, 11) numbers(number), layout WHERE w > 0 OR (w = 0 AND number = 1)""",
    )


def _build_local_regression_sql(group_key: str, x_expr: str) -> str:
    return query(
        f"points AS (SELECT CAST({x_expr} AS DOUBLE) AS px, mean_rating AS py FROM ({_build_means_sql(group_key)}) WHERE px IS NOT NULL)",
        """
extent AS (SELECT count(*) AS n, min(px) AS low, max(px) AS high FROM points HAVING n >= 8),
positions AS (
    SELECT step AS grid_index, low + (high - low) * step / 79 AS x, NULL AS y FROM range(80) steps(step), extent
    UNION ALL SELECT -1, px, py FROM points
),
reaches AS (
    SELECT grid_index, x, y, abs(px - x) AS h FROM positions, points, extent
    QUALIFY row_number() OVER (PARTITION BY grid_index, x ORDER BY h) = floor(0.75 * n)
),
offsets AS (
    SELECT *, (1 - (abs(px - x) / h) ** 3) ** 3 AS w, sum(w * px) OVER near / sum(w) OVER near AS centre
    FROM reaches, points WHERE abs(px - x) < h WINDOW near AS (PARTITION BY grid_index, x)
),
lines AS (
    SELECT *, sum(w) OVER near AS s0, sum(w * u ** 2) OVER near AS s2, sum(w * u ** 3) OVER near AS s3
    FROM (SELECT *, px - centre AS u, x - centre AS u0 FROM offsets) WINDOW near AS (PARTITION BY grid_index, x)
),
parabolas AS (SELECT *, u * (u - s3 / s2) - s2 / s0 AS q, u0 * (u0 - s3 / s2) - s2 / s0 AS q0 FROM lines),
shares AS (
    SELECT *, w * (1 / s0 + u * u0 / s2 + q * q0 / sum(w * q * q) OVER (PARTITION BY grid_index, x)) AS l
    FROM parabolas
),
fits AS (
    SELECT grid_index, x, y, sum(l * py) AS fit, sqrt(sum(l * l)) AS norm, sum(l) FILTER (px = x) AS own
    FROM shares GROUP BY ALL
),
noise AS (SELECT sqrt(sum((y - fit) ** 2) / (count(*) - sum(own))) AS sigma FROM fits WHERE grid_index < 0)""",
        """
SELECT CAST(grid_index AS INTEGER) AS grid_index, x, fit,
       fit - 1.96 * sigma * norm AS band_low, fit + 1.96 * sigma * norm AS band_high
FROM fits, noise WHERE grid_index >= 0""",
    )


DATASET_SUMMARY = query(
    USABLE_RATINGS_CTE,
    """
SELECT (SELECT count(*) FROM ratings) AS n_rows, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies, count(DISTINCT (user_id, movie_id)) AS n_pairs,
       n_pairs / nullif(n_users * n_movies, 0) AS density
FROM usable""",
)

WEIGHTED_MEAN_RATING = query(
    USABLE_RATINGS_CTE,
    f"""
SELECT count(*) AS n_ratings, avg(rating) AS plain_mean, {WEIGHTED_MEAN_EXPR} AS weighted_mean
FROM (SELECT rating, count(*) OVER (PARTITION BY movie_id) AS weight FROM usable)""",
)

MOVIE_POPULARITY = _build_means_sql("movie_id")

USER_MEAN_RATING = _build_means_sql("user_id")

YEAR_MEAN_RATING = _build_means_sql("release_year")

WEEKLY_MEAN_RATING = _build_means_sql("week_date")

FREQUENT_GENRES = f"SELECT genres, n_ratings FROM ({_build_means_sql('genres')}) WHERE n_ratings >= 5000"

GENRE_ERROR_BARS = f"""
SELECT genres, n_ratings, mean_rating, sd_rating / sqrt(n_ratings) AS se,
       mean_rating - 2 * se AS bar_low, mean_rating + 2 * se AS bar_high
FROM ({_build_summary_sql('genres')}) WHERE n_ratings >= 5000"""

GENRES_BY_MEAN = f"""
SELECT *, row_number() OVER (ORDER BY mean_rating, genres NULLS FIRST) AS place FROM ({_build_means_sql('genres')})"""

MOVIE_RATING_SPREAD = (
    f"SELECT * FROM ({_build_summary_sql('movie_id')}) WHERE n_ratings > 2"
)

USER_RATING_SPREAD = (
    f"SELECT * FROM ({_build_summary_sql('user_id')}) WHERE n_ratings > 2"
)

MOVIE_MEAN_HISTOGRAM = _build_histogram_sql("movie_id", "n_movies")

USER_MEAN_HISTOGRAM = _build_histogram_sql("user_id", "n_users")

YEAR_TREND = _build_local_regression_sql("release_year", "release_year")

WEEKLY_TREND = _build_local_regression_sql("week_date", "week_date - DATE '1970-01-01'")

EXPLORATION_REPORT = " UNION ALL ".join(
    f"SELECT '{dimension}' AS dimension, CAST({group_key} AS VARCHAR) AS group_key, * EXCLUDE ({group_key}) FROM ({_build_summary_sql(group_key)})"
    for dimension, group_key in _DIMENSIONS.items()
)

_ID_STATS_CTE = f"ids AS (SELECT dimension AS side, * FROM ({EXPLORATION_REPORT}) WHERE dimension IN ('movie', 'user'))"

SPREAD_BY_ACTIVITY = query(
    _ID_STATS_CTE,
    """
SELECT side, CAST(2 ** floor(log2(n_ratings)) AS BIGINT) AS band, count(*) AS n_ids, avg(sd_rating) AS mean_sd,
       min(sd_rating) AS min_sd, max(sd_rating) AS max_sd, min(mean_rating) AS min_mean, max(mean_rating) AS max_mean
FROM ids WHERE n_ratings > 2 GROUP BY ALL""",
)

ACTIVITY_CONCENTRATION = query(
    _ID_STATS_CTE,
    """
tenths AS (
    SELECT side, CAST(tenth + 1 AS INTEGER) AS decile, count(*) AS n_ids, CAST(sum(n_ratings) AS BIGINT) AS n_ratings
    FROM (
        SELECT *, 10 * (row_number() OVER (own ORDER BY n_ratings DESC) - 1) // count(*) OVER own AS tenth
        FROM ids WINDOW own AS (PARTITION BY side)
    ) GROUP BY ALL
)""",
    """
SELECT *, n_ratings / sum(n_ratings) OVER own AS rating_share,
          sum(n_ratings) OVER (own ORDER BY decile) / sum(n_ratings) OVER own AS running_share
FROM tenths WINDOW own AS (PARTITION BY side)""",
)

VARIANCE_EXPLAINED = query(
    USABLE_RATINGS_CTE,
    "overall AS (SELECT avg(rating) AS mean, nullif(var_pop(rating) * count(*), 0) AS squares FROM usable)",
    f"""
SELECT dimension, count(n_ratings) AS n_groups, sum(n_ratings * (mean_rating - mean) ** 2 / squares) AS explained_share
FROM unnest({list(_DIMENSIONS)}) dimensions(dimension) LEFT JOIN ({EXPLORATION_REPORT}) USING (dimension), overall
GROUP BY dimension""",
)
