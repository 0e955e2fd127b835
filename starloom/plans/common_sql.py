"""Common table expressions (CTEs) shared by the DuckDB reference queries.

The queries favour clarity and deliberately differ from the Spark implementation: they rank with
window functions, join on individual ratings, and refit the model for every hyperparameter setting.
"""


def query(*parts: str) -> str:
    """Build a SQL statement from CTEs followed by the final SELECT."""
    *ctes, final_select = parts
    return f"WITH {', '.join(ctes)} {final_select}"


def clip_sql(expr: str) -> str:
    """Return SQL that clips ``expr`` to the rating scale."""
    return f"CASE WHEN {expr} > 5 THEN 5 WHEN {expr} < 0 THEN 0 ELSE {expr} END"


def rmse_sql(prediction: str) -> str:
    """Return SQL for the root mean squared error of the clipped prediction."""
    return f"sqrt(avg(pow({clip_sql(prediction)} - rating, 2)))"


RELEASE_YEAR_EXPR = r"TRY_CAST(regexp_extract(title, '\(([0-9]{4})\)', 1) AS INTEGER)"
WEEK_EXPR = "DATE '1970-01-04' + 7 * CAST(floor((ts + 43200) / 604800) AS INTEGER)"

USABLE_RATINGS_CTE = "usable AS (SELECT * FROM ratings WHERE rating BETWEEN 0 AND 5)"
EVENTS_CTE = (
    "new_events AS (SELECT DISTINCT * FROM rating_feed WHERE rating BETWEEN 0 AND 5)"
)
ENRICHED_RATINGS_CTE = f"""{USABLE_RATINGS_CTE},
described AS (
    SELECT usable.*, genres, {RELEASE_YEAR_EXPR} AS release_year, {WEEK_EXPR} AS week_date
    FROM usable LEFT JOIN movies USING (movie_id)
)"""

WEIGHTED_MEAN_EXPR = "sum(rating * weight) / sum(weight)"

PENALTY_GRID_CTE = """
penalties AS (
    SELECT CAST(step // 21 AS INTEGER) AS movie_step, CAST(step % 21 AS INTEGER) AS user_step,
           0.15::DOUBLE * movie_step AS lambda_movie, 0.15::DOUBLE * user_step AS lambda_user
    FROM range(441) steps(step)
)"""


def build_bias_fit_cte(
    train_table: str,
    movie_penalty: str = "1",
    user_penalty: str = "2",
    mean_expr: str = WEIGHTED_MEAN_EXPR,
) -> str:
    """Build the CTEs ``anchor`` (mu), ``movie_fit``, ``user_fit`` and ``explained`` (rows with their effects)."""
    return f"""
anchor AS (SELECT {mean_expr} AS mu FROM (SELECT rating, count(*) OVER (PARTITION BY movie_id) AS weight FROM {train_table})),
movie_fit AS (
    SELECT movie_id, count(*) AS n_movie, sum(rating - mu) / (count(*) + {movie_penalty}) AS b_movie
    FROM {train_table}, anchor GROUP BY movie_id
),
user_fit AS (
    SELECT user_id, count(*) AS n_user, sum(rating - mu - b_movie) / (count(*) + {user_penalty}) AS b_user
    FROM {train_table} JOIN movie_fit USING (movie_id), anchor GROUP BY user_id
),
explained AS (SELECT * FROM {train_table} JOIN movie_fit USING (movie_id) JOIN user_fit USING (user_id), anchor)"""


YEAR_FIT_CTE = """
year_fit AS (
    SELECT release_year AS fitted_year, count(*) AS n_year, avg(rating - mu - b_movie - b_user) AS b_year
    FROM explained GROUP BY release_year
)"""

BIAS_MODEL_CTE = (
    f"{ENRICHED_RATINGS_CTE}, {build_bias_fit_cte('described')}, {YEAR_FIT_CTE}"
)


def build_scored_cte(pairs_table: str) -> str:
    """Build the ``scored`` CTE, which joins ``pairs_table`` to mu and the movie, user and year effects."""
    return f"""
scored AS (
    SELECT pairs.*, mu, b_movie, b_user, b_year
    FROM {pairs_table} pairs
    LEFT JOIN movies USING (movie_id) LEFT JOIN movie_fit USING (movie_id) LEFT JOIN user_fit USING (user_id)
    LEFT JOIN year_fit ON fitted_year IS NOT DISTINCT FROM {RELEASE_YEAR_EXPR}, anchor
)"""


def trials(train_query: str, test_query: str) -> str:
    """Build the ``trials`` CTE, which scores the test rows for each penalty pair in ``penalties``.

    Models are fitted separately per ``run``. Test rows with an unseen user or movie are excluded.
    """
    return f"""
weighted AS (SELECT *, count(*) OVER (PARTITION BY run, movie_id) AS weight FROM ({train_query})),
centred AS (
    SELECT *, sum(rating * weight) OVER (PARTITION BY run) / sum(weight) OVER (PARTITION BY run) AS mu FROM weighted
),
movie_trials AS (
    SELECT run, mu, lambda_movie, movie_id, count(*) AS n_movie,
           sum(rating - mu) / (count(*) + lambda_movie) AS b_movie
    FROM centred, (SELECT DISTINCT lambda_movie FROM penalties) GROUP BY run, mu, lambda_movie, movie_id
),
user_trials AS (
    SELECT run, lambda_movie, user_id, count(*) AS n_user, sum(rating - centred.mu - b_movie) AS residual
    FROM centred JOIN movie_trials USING (run, movie_id) GROUP BY ALL
),
known_movies AS MATERIALIZED (SELECT * FROM ({test_query}) JOIN movie_trials USING (run, movie_id)),
known_pairs AS MATERIALIZED (SELECT * FROM known_movies JOIN user_trials USING (run, lambda_movie, user_id)),
trials AS (
    SELECT *, mu + b_movie + residual / (n_user + lambda_user) AS estimate
    FROM known_pairs JOIN penalties USING (lambda_movie)
)"""


def build_holdout_ctes(name: str, source: str, seed: int) -> str:
    """Build the CTEs ``<name>_drawn``, which flags a stratified sample, and ``<name>``, which adds ``held_out``.

    A sampled row is held out only if its user and movie both appear in the unsampled rows.
    """
    return f"""
{name}_breaks AS (
    SELECT list_sort(list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]))) AS breaks FROM {source}
),
{name}_drawn AS MATERIALIZED (
    SELECT user_id, movie_id, rating, ts, stratum,
           row_number() OVER (
               PARTITION BY stratum
               ORDER BY md5('{seed}:' || user_id || ':' || movie_id), rating, ts NULLS FIRST
           ) <= (count(*) OVER (PARTITION BY stratum) + 9) // 10 AS drawn
    FROM (
        SELECT *, CAST(len(list_filter(breaks[2:-2], lambda edge: edge < rating)) AS INTEGER) AS stratum
        FROM {source}, {name}_breaks
    )
),
{name} AS MATERIALIZED (
    SELECT *, drawn AND user_id IN (SELECT user_id FROM {name}_drawn WHERE NOT drawn)
                    AND movie_id IN (SELECT movie_id FROM {name}_drawn WHERE NOT drawn) AS held_out
    FROM {name}_drawn
)"""


FIRST_HOLDOUT_CTES = (
    f"{USABLE_RATINGS_CTE}, {build_holdout_ctes('first_holdout', 'usable', 1)}"
)
SPLIT_CTES = f"""{FIRST_HOLDOUT_CTES},
dev AS (SELECT user_id, movie_id, rating, ts FROM first_holdout WHERE NOT held_out),
{build_holdout_ctes('second_holdout', 'dev', 2)},
labelled AS (
    SELECT user_id, movie_id, rating, ts, split, {RELEASE_YEAR_EXPR} AS release_year
    FROM (
        SELECT *, 'validation' AS split FROM first_holdout WHERE held_out
        UNION ALL SELECT *, if(held_out, 'test', 'train') FROM second_holdout
    ) LEFT JOIN movies USING (movie_id)
)"""


def _parse_number_sql(field: str, pattern: str, data_type: str) -> str:
    trimmed = f"trim({field}, ' ')"
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN TRY_CAST({trimmed} AS {data_type}) END"


_INTEGER_FORMAT = ("[0-9]{1,18}", "BIGINT")
_DECIMAL_FORMAT = ("[0-9]+([.][0-9]+)?", "DOUBLE")

TYPED_LINES_CTE = f"""
typed_lines AS (
    SELECT line_id, CAST(len(fields) AS INTEGER) AS n_fields,
           {_parse_number_sql('fields[1]', *_INTEGER_FORMAT)} AS user_id,
           {_parse_number_sql('fields[2]', *_INTEGER_FORMAT)} AS movie_id,
           {_parse_number_sql('fields[3]', *_DECIMAL_FORMAT)} AS rating,
           {_parse_number_sql('fields[4]', *_INTEGER_FORMAT)} AS ts,
           CASE WHEN n_fields <> 4 THEN 'field_count'
                WHEN user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR ts IS NULL THEN 'bad_number'
                WHEN rating > 5 THEN 'off_scale' ELSE 'ok' END AS verdict
    FROM (SELECT line_id, string_split(line_text, '::') AS fields FROM rating_lines)
)"""

CATALOGUE_LINES_CTE = f"""
catalogue_lines AS (
    SELECT line_id, fields[1] AS id_text, {_parse_number_sql('fields[1]', *_INTEGER_FORMAT)} AS movie_id,
           coalesce(fields[2], '') AS title, coalesce(array_to_string(fields[3:], '::'), '') AS genres
    FROM (SELECT line_id, string_split(line_text, '::') AS fields FROM movie_lines)
)"""
